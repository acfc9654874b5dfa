"""Incremental jobs on small delivery folders built by the tests."""

import datetime as dt

from pyspark.sql import functions as F

from quarry.sources.schemas import SCHEMAS
from quarry.sources.versioned import read_versions
from quarry.streaming.dedup import run_session_dedup
from quarry.streaming.rollups import run_ab_daily_monitor, run_ticket_daily_totals
from quarry.streaming.upsert import run_order_upsert

T0 = dt.datetime(2024, 6, 1, 10, 0)


def _order(order_id, user, day, revenue, tickets, loaded_days=0, currency="rub"):
    ts = T0 + dt.timedelta(days=day)
    return (order_id, user, ts.date(), ts, 1, "нет", 0, currency, "mobile", revenue, "p", tickets, 10.0, None,
            ts + dt.timedelta(days=loaded_days))


def _deliver(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


def test_ticket_daily_totals_resume_without_double_counting(spark, tmp_path):
    schema = SCHEMAS["ticket_orders"]
    first = [_order(1, "u1", 0, 5.0, 1), _order(2, "u1", 0, None, 2), _order(3, "u2", 1, 7.0, 1)]
    second = [_order(4, "u3", 0, 1.0, 3, loaded_days=5),      # late row for day 0
              _order(3, "u2", 1, 7.0, 1),                      # the same row delivered again counts again
              _order(5, "u4", 2, None, 1, currency="kzt")]
    src = tmp_path / "in"
    _deliver(spark, first, schema, str(src / "d000"))
    out = str(tmp_path / "job")
    run_ticket_daily_totals(spark, f"{src}/*", out)
    _deliver(spark, second, schema, str(src / "d001"))
    result = run_ticket_daily_totals(spark, f"{src}/*", out)
    got = {(r.created_dt_msk.day, r.currency_code): (r.orders, r.buyers, r.tickets, r.revenue) for r in result.collect()}
    assert got == {(1, "rub"): (3, 2, 6, 6.0), (2, "rub"): (2, 1, 2, 14.0), (3, "kzt"): (1, 1, 1, None)}
    again = run_ticket_daily_totals(spark, f"{src}/*", out)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, result.collect()), key=repr)


def _session(user, sid, day, pages, group="A", hours=9):
    ts = dt.datetime(2025, 10, 14 + day, hours)
    return (user, sid, ts.date(), ts, dt.date(2025, 10, 1), 1, 0, pages, "EU", "PC", group)


def test_ab_monitor_and_dedup_count_repeats_once(spark, tmp_path):
    schema = SCHEMAS["app_sessions"]
    src = tmp_path / "in"
    _deliver(spark, [_session("u1", "s1", 0, 5), _session("u2", "s2", 0, 1, "B"), _session("h", "s0", 0, 2, None)],
             schema, str(src / "d000"))
    _deliver(spark, [_session("u1", "s1", 0, 5), _session("u1", "s3", 0, 2), _session("u3", "s4", 1, 4, "B")],
             schema, str(src / "d001"))
    monitor = run_ab_daily_monitor(spark, f"{src}/*", str(tmp_path / "monitor"))
    got = {(r.session_date.day, r.test_group): (r.sessions, r.users, r.good_sessions, r.good_rate)
           for r in monitor.collect()}
    assert got == {(14, "A"): (2, 1, 1, 0.5), (14, "B"): (1, 1, 0, 0.0), (15, "B"): (1, 1, 1, 1.0)}
    distinct = run_session_dedup(spark, f"{src}/*", str(tmp_path / "dedup"))
    assert distinct.count() == 5
    assert distinct.columns == schema.fieldNames()
    _deliver(spark, [_session("u1", "s1", 0, 5), _session("u9", "s9", 1, 3)], schema, str(src / "d002"))
    distinct = run_session_dedup(spark, f"{src}/*", str(tmp_path / "dedup"))
    assert distinct.count() == 6 and distinct.where(F.col("session_id") == "s1").count() == 1


def test_upsert_keeps_latest_version_whatever_the_arrival_order(spark, tmp_path):
    schema = SCHEMAS["ticket_orders"]
    src = tmp_path / "in"
    newer = _order(7, "u1", 0, 9.0, 1, loaded_days=3)
    older = _order(7, "u1", 0, 5.0, 1, loaded_days=1)
    _deliver(spark, [newer, _order(8, "u2", 0, 1.0, 1)], schema, str(src / "d000"))
    _deliver(spark, [older, _order(9, "u3", 1, 2.0, 2), _order(9, "u3", 1, 2.0, 2)], schema, str(src / "d001"))
    out = str(tmp_path / "job")
    table = run_order_upsert(spark, f"{src}/*", out, buckets=4)
    got = {r.order_id: r.revenue for r in table.collect()}
    assert got == {7: 9.0, 8: 1.0, 9: 2.0}
    replay = run_order_upsert(spark, f"{src}/*", out, buckets=4)
    assert replay.count() == 3


def test_upsert_stores_a_backlog_once_and_merges_later_deliveries(spark, tmp_path):
    schema = SCHEMAS["ticket_orders"]
    src, out = tmp_path / "in", str(tmp_path / "job")
    for k in range(4):
        _deliver(spark, [_order(k, "u1", 0, 1.0, 1), _order(k + 1, "u1", 0, 2.0, 1, loaded_days=1)], schema,
                 str(src / f"d{k:03d}"))
    table = run_order_upsert(spark, f"{src}/*", out, buckets=1)
    assert {r.order_id: r.revenue for r in table.collect()} == {0: 1.0, 1: 2.0, 2: 2.0, 3: 2.0, 4: 2.0}
    assert read_versions(spark, f"{out}/target", schema).count() == 5
    _deliver(spark, [_order(0, "u1", 0, 3.0, 1, loaded_days=2), _order(1, "u1", 0, 0.0, 1), _order(9, "u2", 0, 9.0, 1)],
             schema, str(src / "d004"))
    table = run_order_upsert(spark, f"{src}/*", out, buckets=1)
    assert {r.order_id: r.revenue for r in table.collect()} == {0: 3.0, 1: 2.0, 2: 2.0, 3: 2.0, 4: 2.0, 9: 9.0}
    assert read_versions(spark, f"{out}/target", schema).count() == 5 + 6


def test_daily_totals_write_the_days_of_a_backlog_once(spark, tmp_path):
    schema = SCHEMAS["ticket_orders"]
    src, out = tmp_path / "in", str(tmp_path / "job")
    for k in range(3):
        _deliver(spark, [_order(k, f"u{k % 2}", 0, 1.0, 1), _order(k + 10, "u5", 1, 2.0, 2)], schema, str(src / f"d{k:03d}"))
    result = run_ticket_daily_totals(spark, f"{src}/*", out)
    assert {(r.created_dt_msk.day, r.orders, r.buyers, r.tickets, r.revenue) for r in result.collect()} == \
        {(1, 3, 2, 3, 3.0), (2, 3, 1, 6, 6.0)}
    assert read_versions(spark, f"{out}/output", result.schema).count() == 2
