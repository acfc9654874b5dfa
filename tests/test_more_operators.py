"""Column housekeeping, grouped summaries, suffixed joins and multi-table key overlap."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, ShortType

from quarry.operators.aggregate import (
    activity_kpis, aggregate_of_aggregates, conditional_distinct_rate, global_summary, group_having,
    head_tail, period_change, sort_rows,
)
from quarry.operators.clean import dedup_normalized, fill_missing, filter_first_period, sentinel_to_null
from quarry.operators.columns import (
    cast_columns, date_parts, narrowest_integer_types, normalize_columns, parse_datetime, project_columns,
    snake_case,
)
from quarry.operators.joins import intersect_keys, join_left_suffixed, key_overlap_many
from quarry.sources.tables import load_named_tables


def test_normalize_columns_and_collisions(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Year of  Release` int, `EU sales` int, `company_ID` int")
    assert snake_case("Critic  Score") == "critic_score"
    assert normalize_columns(df).columns == ["year_of_release", "eu_sales", "company_id"]
    assert normalize_columns(df, {2: "round_company_id"}).columns[2] == "round_company_id"
    clash = spark.createDataFrame([(1, 2)], "`company  id` int, `Company_Id` int")
    with pytest.raises(ValueError):
        normalize_columns(clash)


def test_projection_and_casts(spark):
    df = spark.createDataFrame([(1, 300, "x"), (2, -5, None)], "a long, b long, c string")
    assert project_columns(df, keep=[2, "a"]).columns == ["c", "a"]
    assert project_columns(df, drop=[0]).columns == ["b", "c"]
    types = narrowest_integer_types(df, ["a", "b"])
    assert types == {"a": ByteType(), "b": ShortType()}
    assert cast_columns(df, {"a": IntegerType()}).schema["a"].dataType == IntegerType()


def test_dates(spark):
    df = spark.createDataFrame([("2024-06-03 10:00:00",)], "s string")
    row = df.select(parse_datetime("s").alias("ts"), *[c.alias(n) for n, c in
                                                       date_parts(parse_datetime("s")).items()]).collect()[0]
    assert row.ts == dt.datetime(2024, 6, 3, 10) and (row.year, row.month, row.weekday) == (2024, 6, 0)


def test_sentinels_and_normalized_dedup(spark):
    df = spark.createDataFrame([(None, None), (3.0, "a")], "seats double, hours string")
    filled = fill_missing(df, {"seats": -1.0, "hours": ""})
    assert [tuple(r) for r in filled.collect()] == [(-1.0, ""), (3.0, "a")]
    assert [tuple(r) for r in sentinel_to_null(filled, {"seats": -1.0, "hours": ""}).collect()] == \
        [(None, None), (3.0, "a")]
    names = spark.createDataFrame([("2", "Кафе", "Ул 1"), ("1", "кафе", "ул 1"), ("3", "Бар", "Ул 1")],
                                  "id string, name string, address string")
    assert sorted(r.id for r in dedup_normalized(names, ["name", "address"], ["id"]).collect()) == ["1", "3"]
    days = spark.createDataFrame([(dt.date(2024, 1, 2), 1), (dt.date(2024, 1, 1), 2), (dt.date(2024, 1, 1), 3)],
                                 "d date, x int")
    assert sorted(r.x for r in filter_first_period(days, "d").collect()) == [2, 3]


def test_suffixed_join_and_intersections(spark):
    people = spark.createDataFrame([(1, "ann"), (2, "bob")], "id long, name string")
    edu = spark.createDataFrame([(10, 1, "uni"), (11, 1, "college")], "id long, person_id long, name string")
    out = join_left_suffixed(people, edu, "id", "person_id", ("_p", "_e"))
    assert set(out.columns) == {"id_p", "name_p", "id_e", "person_id", "name_e"}
    assert out.count() == 3
    assert sorted(r.key for r in intersect_keys(people, "id", edu, "person_id").collect()) == [1]
    a = spark.createDataFrame([(1,), (2,), (3,), (None,)], "k int")
    b = spark.createDataFrame([(2,), (3,), (4,)], "k int")
    c = spark.createDataFrame([(3,), (5,)], "k int")
    got = {r.tables: (r.keys, r.share_of_main) for r in
           key_overlap_many({"a": (a, "k"), "b": (b, "k"), "c": (c, "k")}, main="a").collect()}
    assert got == {"a": (3, 1), "b": (3, 1), "c": (2, 2 / 3), "a+b": (2, 2 / 3), "a+c": (1, 1 / 3), "b+c": (1, 1 / 3),
                   "a+b+c": (1, 1 / 3)}


def test_grouped_summaries(spark):
    rows = [(dt.date(2024, 1, 1), "u1", 1, 10.0), (dt.date(2024, 1, 1), "u2", 0, 20.0),
            (dt.date(2024, 1, 2), "u1", 0, 30.0), (dt.date(2024, 1, 2), "u1", 0, None)]
    df = spark.createDataFrame(rows, "d date, u string, reg int, v double")
    rates = {r.d.day: r.rate for r in conditional_distinct_rate(df, ["d"], "u", F.col("reg") == 1).collect()}
    assert rates == {1: 0.5, 2: None}
    having = group_having(df, ["d"], {"n": F.count(F.lit(1))}, F.col("n") > 1).count()
    assert having == 2
    mean_daily = aggregate_of_aggregates(df, ["d"], {"users": F.count_distinct("u")}, [],
                                         {"mean_users": F.avg("users")}).collect()[0].mean_users
    assert mean_daily == 1.5
    assert global_summary(df, {"n": F.count(F.lit(1)), "top": F.max("v")}).collect()[0].asDict() == {"n": 4, "top": 30.0}
    kp = {r.d.day: (r.orders, r.users, r.orders_per_user, r.mean_value)
          for r in activity_kpis(df, "d", "u", None, "v").collect()}
    assert kp == {1: (2, 2, 1.0, 15.0), 2: (2, 1, 2.0, 30.0)}
    seasons = spark.createDataFrame([("x", "s", 10.0), ("x", "a", 15.0), ("y", "a", 1.0), ("z", "s", 0.0),
                                     ("z", "a", 1.0)], "k string, season string, v double")
    ch = {r.k: r.change_pct for r in period_change(seasons, ["k"], "season", "s", "a", "v").collect()}
    assert ch == {"x": 50.0, "y": None, "z": None}


def test_sorting_with_missing_last(spark):
    df = spark.createDataFrame([(1, None), (2, 5.0), (3, 1.0)], "id int, v double")
    assert [r.id for r in sort_rows(df, [("v", "desc")]).collect()] == [2, 3, 1]
    assert [r.id for r in sort_rows(df, ["v"]).collect()] == [3, 2, 1]
    assert [r.id for r in head_tail(df, 2, ["id"], last=True).collect()] == [3, 2]


def test_csv_tables_by_name(spark, tmp_path):
    # a made-up acquisitions export
    (tmp_path / "acquisitions.csv").write_text(
        "id,acquiring_company_id,acquired_company_id,term_code,price_amount,acquired_at\n"
        "1,10,20,cash,0,2010-01-02\n2,11,21,,1,\n", encoding="utf-8")
    tables, missing, report = load_named_tables(spark, str(tmp_path), ["acquisitions", "fund"], fmt="csv")
    assert missing == ["fund"] and tables["acquisitions"].count() == 2
    assert {r.table_name: r.rows for r in report.collect()} == {"acquisitions": 2, "fund": None}


def test_histogram_per_group(spark):
    from quarry.operators.aggregate import histogram

    df = spark.createDataFrame([("a", 0.0), ("a", 10.0), ("a", 5.0), ("b", 1.0), (None, 3.0)], "g string, v double")
    got = {(r.g, r.bin): r.rows for r in histogram(df, "v", 2, by="g").collect()}
    assert got == {("a", 1): 1, ("a", 2): 2, ("b", 1): 1, ("b", 2): 0}


def test_density_equals_the_sum_of_all_kernels(spark):
    import random

    import numpy as np

    from quarry.operators.inference import kde_density

    rng = random.Random(4)
    values = np.array([rng.gauss(10, 3) for _ in range(2000)] + [500.0, 10.0, 10.0])
    df = spark.createDataFrame([("c", float(v)) for v in values] + [("d", 1.0)], "g string, v double")
    found = kde_density(df, "v", "g", clip=(0, 30)).collect()
    h = values.std(ddof=1) * len(values) ** -0.2
    assert len(found) == 200
    for r in found:
        kernels = np.exp(-0.5 * ((r.hours - values) / h) ** 2) / np.sqrt(2 * np.pi)
        assert abs(r.density - kernels.mean() / h) < 1e-10 / h


def test_cli_lists_jobs():
    from quarry.__main__ import JOBS

    assert "ticket-orders-clean" in JOBS and "ticket-orders-upsert" in JOBS
