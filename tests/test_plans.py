"""Physical-plan checks: no row-at-a-time Python, filters reach the scan, one scan per table."""

import pytest

from quarry.plans import ab_test, games, readers, startups, tickets, venues

QUERIES = [
    (tickets, "ticket_orders_clean"), (tickets, "autumn_daily_kpis"), (tickets, "device_gap_rank_test"),
    (tickets, "order_gap_days"), (ab_test, "history_daily_users"), (ab_test, "session_number_check"),
    (ab_test, "daily_sessions_t_test"), (games, "games_clean"), (venues, "venue_seat_boxplot"),
    (readers, "reader_hours_density"), (startups, "education_coverage_by_size"),
]


def _final_plan(df):
    """The final adaptive plan of ``df`` itself (running it through ``collect``)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("module,name", QUERIES, ids=[n for _, n in QUERIES])
def test_no_python_over_rows(spark, data_root, module, name):
    plan = _final_plan(getattr(module, name)(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"):
        assert node not in plan


def test_phik_python_runs_on_summary_rows_only(spark, data_root):
    plan = _final_plan(venues.venue_rating_phik(spark, f"{data_root}/sf0.001"))
    assert plan.count("FlatMapGroupsInPandas") == 1 and "BatchEvalPython" not in plan


def test_history_filter_is_pushed_into_the_scan(spark, data_root):
    plan = _final_plan(ab_test.history_daily_users(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNull(test_group)]" in plan
    assert "ReadSchema: struct<user_id:string,session_date:date,registration_flag:int,test_group:string>" in plan


def test_clean_orders_scan_each_table_once(spark, data_root):
    plan = _final_plan(tickets.ticket_orders_clean(spark, f"{data_root}/sf0.001"))
    assert "isFinalPlan=true" in plan
    assert plan.count("ticket_orders.parquet") == 1
    assert plan.count("shows.parquet") == 1 and plan.count("fx_rates.parquet") == 1


def test_order_gaps_shuffle_the_table_once_for_the_distinct(spark, data_root):
    plan = _final_plan(tickets.order_gap_days(spark, f"{data_root}/sf0.001"))
    assert plan.count("ticket_orders.parquet") == 2 and plan.count("SortMergeJoin") == 0
