"""Jobs that write their outputs: CSV ingest with quarantine, cleaning jobs, reruns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.plans import ab_test, games, readers, startups, tickets, venues
from quarry.sources.csv import ingest_csv
from quarry.sources.schemas import SCHEMAS
from quarry.sources.tables import load_named_tables
from quarry.sources.versioned import read_latest, read_versions

QUARANTINE_SCHEMA = {"type": "struct", "fields": [
    {"name": "failed_columns", "type": "string", "nullable": True, "metadata": {}},
    {"name": "raw_row", "type": "string", "nullable": True, "metadata": {}}]}


def test_csv_ingest_quarantines_unparsable_rows(spark, tmp_path):
    # made-up export lines, including deliberately broken ones
    text = "\n".join([
        "order_id,user_id,created_dt_msk,created_ts_msk,event_id,cinema_circuit,age_limit,currency_code,"
        "device_type_canonical,revenue,service_name,tickets_count,total,days_since_prev,loaded_at",
        '1,a1,2024-06-01,2024-06-01 10:00:00,5,нет,16,rub,mobile,12.5,"Билеты, и точка",2,100.0,NA,'
        "2024-06-01 10:01:00.123456",
        "2,a2,2024-06-02,2024-06-02 11:00:00,6,Другое,0,kzt,desktop,NaN,Весь зал,1,50.0,,2024-06-02 11:00:00",
        "3,a3,not-a-date,2024-06-02 11:00:00,6,x,0,rub,mobile,1.0,p,1,1.0,,2024-06-02 11:00:00",
        "4,a4,2024-06-03,2024-06-03 09:00:00,7,x,twelve,rub,mobile,1.0,p,1,1.0,3,2024-06-03 09:00:00",
        "5,a5,2024-06-03,2024-06-03 09:00:00,7,x,0,rub,mobile,1d,p,1,1.0,3,2024-06-03 09:00:00",
        "6,a6,2024-06-03,2024-06-03 09:00:00,7,x,0,rub",
        "7,a7,2024-06-03,2024-06-03 09:00:00,7,x,0,rub,mobile,1.0,p,1,1.0,3,2024-06-03 09:00:00,extra",
    ])
    src = tmp_path / "csv"
    src.mkdir()
    (src / "part-0.csv").write_text(text + "\n", encoding="utf-8")
    out = str(tmp_path / "out")
    table = ingest_csv(spark, str(src), SCHEMAS["ticket_orders"], out)
    rows = {r.order_id: r for r in table.collect()}
    assert set(rows) == {1, 2}
    assert rows[1].service_name == "Билеты, и точка" and rows[1].days_since_prev is None
    assert rows[1].loaded_at == dt.datetime(2024, 6, 1, 10, 1, 0, 123456)
    assert rows[2].revenue is None and rows[2].cinema_circuit == "Другое"
    bad = {r.failed_columns for r in
           read_latest(spark, f"{out}/quarantine", StructType.fromJson(QUARANTINE_SCHEMA)).collect()}
    assert bad == {"created_dt_msk", "age_limit", "revenue", "_malformed_line"}
    again = ingest_csv(spark, str(src), SCHEMAS["ticket_orders"], out)
    assert again.count() == 2
    # the rerun added a version; readers see one copy, nothing was deleted
    assert read_versions(spark, f"{out}/table", SCHEMAS["ticket_orders"]).count() == 4


def test_missing_tables_are_reported_not_fatal(spark, data_root):
    tables, missing, report = load_named_tables(spark, f"{data_root}/sf0.001", ["games", "degrees", "people"])
    assert set(tables) == {"games", "people"} and missing == ["degrees"]
    got = {r.table_name: (r.position, r.loaded, r.rows) for r in report.collect()}
    assert got["degrees"] == (2, False, None) and got["games"][1] is True and got["games"][2] > 0


def test_cleaning_jobs_write_and_rerun_replaces(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    out = str(tmp_path / "jobs")
    stages = tickets.run_ticket_orders_clean(spark, base, f"{out}/tickets")
    counts = [r.rows for r in stages.orderBy("step").collect()]
    assert counts == sorted(counts, reverse=True) and len(counts) == 5
    schema = tickets.ticket_orders_clean(spark, base).schema
    clean = read_latest(spark, f"{out}/tickets/clean", schema)
    assert clean.count() == counts[-1] == tickets.ticket_orders_clean(spark, base).count()
    tickets.run_ticket_orders_clean(spark, base, f"{out}/tickets")
    assert read_latest(spark, f"{out}/tickets/clean", schema).count() == counts[-1]

    sessions = ab_test.run_app_sessions_load(spark, base, f"{out}/sessions")
    assert sessions.count() == ab_test.app_sessions_load(spark, base).count()
    quarantine = read_latest(spark, f"{out}/sessions/quarantine",
                             StructType([*SCHEMAS["app_sessions"].fields, StructField("failed_rules", StringType())]))
    assert quarantine.where(F.col("failed_rules") == "").count() == 0

    attrition = games.run_games_cleaning(spark, base, f"{out}/games").orderBy("step").collect()
    assert [r.stage for r in attrition] == ["raw", "complete", "distinct"]

    dropped = venues.run_venue_cleaning(spark, base, f"{out}/venues").collect()[0].case_repeats_dropped
    assert dropped == venues.venue_case_duplicates(spark, base).count()

    split = startups.run_company_round_split(spark, base, f"{out}/startups")
    assert split.where(F.col("stage") == "distinct_companies").collect()[0].rows == \
        startups.company_round_split(spark, base).count()


def test_reports_agree_with_their_queries(spark, data_root):
    base = f"{data_root}/odd"
    report = games.games_report(spark, base)
    assert report.columns == ["section", "item", "value"]
    tops = {r.item: r.value for r in report.where(F.col("section") == "top_platform").collect()}
    assert tops == {r.platform: float(r.games) for r in games.games_top_platforms(spark, base).collect()}
    sales = tickets.ticket_sales_report(spark, base)
    orders = {r.item: r.value for r in sales.where(F.col("section") == "autumn_daily_orders").collect()}
    assert orders == {str(r.created_dt_msk): float(r.orders) for r in tickets.autumn_daily_kpis(spark, base).collect()}
    sections = {r.section for r in venues.venue_market_report(spark, base).select("section").distinct().collect()}
    assert {"category_share", "rating_phik", "median_seats"} <= sections
    funding = {r.section for r in startups.funding_report(spark, base).select("section").distinct().collect()}
    assert {"table_rows", "funding_quantile", "mean_rounds"} <= funding
    ab = {r.item for r in ab_test.ab_test_report(spark, base).where(F.col("section") == "plan").collect()}
    assert ab == {"sample_per_arm", "avg_daily_users", "days_two_arms"}


def test_job_tables_hold_what_the_plain_queries_return(spark, data_root):
    base = f"{data_root}/odd"
    pairs = [(tickets.ticket_orders_table, tickets.ticket_orders_clean), (games.games_table, games.games_clean),
             (ab_test.app_sessions_table, ab_test.app_sessions_load), (venues.venues_table, venues.venues_clean),
             (readers.readers_table, readers.reader_hours_dedup),
             (startups.companies_table, startups.company_round_split)]
    for job, query in pairs:
        written, expected = job(spark, base), query(spark, base)
        assert written.schema.simpleString() == expected.schema.simpleString()
        assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0


def test_report_sections_match_their_queries(spark, data_root):
    base = f"{data_root}/odd"

    def section(report, name):
        return {r.item: r.value for r in report.where(F.col("section") == name).collect()}

    venue_report = venues.venue_market_report(spark, base)
    assert section(venue_report, "median_bill") == {
        r.district: r.median for r in venues.venue_bill_by_district(spark, base).collect()}
    assert section(venue_report, "chain_share") == {
        r.category: r.share for r in venues.venue_chain_share(spark, base).where("chain = 1").collect()}
    assert sum(section(venue_report, "district_share").values()) == pytest.approx(1)
    funding = startups.funding_report(spark, base)
    overlap = startups.person_key_overlap(spark, base).first()
    assert section(funding, "person_key_overlap") == {
        c: overlap[c] for c in ["both", "people_only", "education_only"]}
    assert sum(section(funding, "token_price_sales").values()) == startups.token_price_acquisitions(spark, base).count()
    assert section(funding, "company_key_overlap") == {
        r.tables: r["keys"] for r in startups.company_key_overlap(spark, base).collect()}
