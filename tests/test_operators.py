"""Cleaning, profiling, join, aggregate and window operators on small built tables."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.functions.calendar import day_type, season_of
from quarry.functions.flags import equals_flag, score_band, size_band, threshold_flag
from quarry.functions.parsing import coerce_numeric, price_midpoint
from quarry.operators.aggregate import histogram, pivot_counts, segment_shares, share_within_group, top_k
from quarry.operators.clean import dedup_keep_first, impute_group_mean, split_entity, surplus_rows
from quarry.operators.joins import convert_currency, filter_to_span, key_overlap
from quarry.operators.quality import (
    copy_count, distinct_values, key_audit, nested_copy_counts, null_profile, row_attrition, schema_profile,
)
from quarry.operators.sampling import sample_rows
from quarry.operators.windows import ordinal_within_key, previous_value, time_bucket


def test_coerce_numeric(spark):
    rows = [("1.5",), (" 2 ",), ("tbd",), ("unknown",), ("1d",), ("",), (None,), ("-3e2",), (".5",)]
    got = [r.x for r in spark.createDataFrame(rows, "s string").select(coerce_numeric("s").alias("x")).collect()]
    assert got == [1.5, 2.0, None, None, None, None, None, -300.0, 0.5]


def test_price_midpoint(spark):
    rows = [("Средний счёт:1000–1500 ₽",), ("Средний счёт:от 500 ₽",), ("Средний счёт:500 ₽",),
            ("Средний счёт:1 000-1 200 ₽",), ("Цена одной чашки капучино:150–200 ₽",),
            ("Цена чашки капучино:150–200 ₽",), ("Цена бокала пива:300–400 ₽",), (None,), ("Средний счёт:",)]
    df = spark.createDataFrame(rows, "t string").select(
        price_midpoint("t", "Средний счёт").alias("bill"), price_midpoint("t", "Цена одной чашки капучино").alias("cup"))
    got = [(r.bill, r.cup) for r in df.collect()]
    assert got == [(1250.0, None), (500.0, None), (500.0, None), (1100.0, None), (None, 175.0), (None, None),
                   (None, None), (None, None), (None, None)]


def test_flags_and_bands(spark):
    df = spark.createDataFrame([(v,) for v in [None, 0.0, 2.99, 3.0, 7.99, 8.0, 10.0, 10.5, -1.0]], "s double")
    bands = [(8, 10, True, "high"), (3, 8, False, "mid"), (0, 3, False, "low")]
    got = [r.b for r in df.select(score_band("s", bands, "none").alias("b")).collect()]
    assert got == ["none", "low", "low", "mid", "mid", "high", "high", "none", "none"]
    flags = df.select(threshold_flag("s", 3).alias("t"), equals_flag("s", 8.0).alias("e")).collect()
    assert [r.t for r in flags] == [0, 0, 0, 1, 1, 1, 1, 1, 0]
    assert [r.e for r in flags] == [0, 0, 0, 0, 0, 1, 0, 0, 0]
    staff = spark.createDataFrame([(v,) for v in [None, 1, 5, 6, 15, 16, 100, 101, 250, 251]], "n int")
    intervals = [(None, 5, "micro"), (15, 100, "small"), (100, 250, "medium")]
    got = [r.b for r in staff.select(size_band("n", intervals).alias("b")).collect()]
    assert got == [None, "micro", "micro", None, None, "small", "small", "medium", "medium", None]


def test_season_and_day_type(spark):
    days = [dt.date(2024, m, 1) for m in range(1, 13)] + [dt.date(2024, 6, 7), dt.date(2024, 6, 8), dt.date(2024, 6, 9)]
    df = spark.createDataFrame([(d,) for d in days], "d date").select(season_of("d").alias("s"), day_type("d").alias("t"))
    rows = df.collect()
    assert [r.s for r in rows[:12]] == ["зима", "зима", "весна", "весна", "весна", "лето", "лето", "лето", "осень",
                                        "осень", "осень", "зима"]
    assert [r.t for r in rows[12:]] == ["будний", "выходной", "выходной"]


def test_keep_first_is_order_exact_and_idempotent(spark):
    rows = [(1, 30, "c"), (1, 10, "a"), (1, 20, "b"), (2, 5, "x"), (None, 1, "n1"), (None, 2, "n2")]
    df = spark.createDataFrame(rows, "k int, o int, v string")
    once = dedup_keep_first(df, ["k"], ["o"])
    got = sorted((r.k if r.k is not None else -1, r.v) for r in once.collect())
    assert got == [(-1, "n1"), (1, "a"), (2, "x")]
    twice = dedup_keep_first(once, ["k"], ["o"])
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


def test_keep_first_nulls_last(spark):
    rows = [("ann", 1, None), ("ann", 1, 7), ("ann", 2, 1)]
    df = spark.createDataFrame(rows, "name string, pid int, eid int")
    r = dedup_keep_first(df, ["name"], ["pid", ("eid", True)]).collect()[0]
    assert (r.pid, r.eid) == (1, 7)


def test_keep_first_with_hot_key(spark):
    # made-up skew: one key holds most rows
    rows = [(0, i) for i in range(5000)] + [(k, k) for k in range(1, 50)]
    df = spark.createDataFrame(rows, "k int, o int").repartition(8)
    got = {r.k: r.o for r in dedup_keep_first(df, ["k"], ["o"]).collect()}
    assert got[0] == 0 and len(got) == 50


def test_impute_group_mean(spark):
    rows = [("p", 2000, 1.0), ("p", 2000, 3.0), ("p", 2000, None), ("p", 2001, None), (None, 2000, None)]
    df = spark.createDataFrame(rows, "pl string, y int, s double")
    got = sorted((r.pl or "", r.y, r.s if r.s is not None else -1) for r in impute_group_mean(df, ["s"], ["pl", "y"]).collect())
    assert got == [("", 2000, -1), ("p", 2000, 1.0), ("p", 2000, 2.0), ("p", 2000, 3.0), ("p", 2001, -1)]


def test_surplus_rows_and_split(spark):
    rows = [("b", "Cafe", "Main 1"), ("a", "cafe", "MAIN 1"), ("c", "Cafe", "Main 1 "), ("d", "Bar", "X")]
    df = spark.createDataFrame(rows, "id string, name string, address string")
    got = sorted(tuple(r) for r in surplus_rows(df, [F.lower("name"), F.lower("address")], "id").select(
        "id", "kept_id").collect())
    assert got == [("b", "a")]
    halves = spark.createDataFrame([(1, "x"), (1, "x"), (None, None), (2, None)], "a int, b string")
    assert sorted(tuple(r) for r in split_entity(halves, ["a", "b"]).collect()) == [(1, "x"), (2, None)]


def test_profiles(spark):
    rows = [("x", None, 1.0), ("x", None, 1.0), ("tbd", "k", None), (None, "k", 2.0)]
    df = spark.createDataFrame(rows, "a string, b string, c double")
    nulls = {r.column_name: (r.rows, r.missing) for r in null_profile(df).collect()}
    assert nulls == {"a": (4, 1), "b": (4, 2), "c": (4, 1)}
    sp = [tuple(r) for r in schema_profile(df).collect()]
    assert sp == [(1, "a", "string", 3, 4), (2, "b", "string", 2, 4), (3, "c", "double", 3, 4)]
    cc = copy_count(df).collect()[0]
    assert (cc.rows, cc.distinct_rows, cc.copies) == (4, 3, 1)
    dv = {(r.column_name, r.value): r.rows for r in distinct_values(df, ["a"]).collect()}
    assert dv == {("a", "x"): 2, ("a", "tbd"): 1, ("a", None): 1}
    ka = key_audit(df, "t").collect()[0]
    assert (ka.rows, ka.null_keys, ka.distinct_keys, ka.repeated_keys, ka.row_copies) == (4, 1, 2, 1, 1)
    nc = nested_copy_counts(df, {"all": ["a", "b", "c"], "ab": ["a", "b"], "a": ["a"]}).collect()[0]
    assert (nc.rows, nc.all, nc.ab, nc.a) == (4, 1, 1, 1)
    ra = [tuple(r) for r in row_attrition([("raw", df), ("no_null_a", df.where("a is not null"))]).collect()]
    assert ra == [(1, "raw", 4, 0, 0.0), (2, "no_null_a", 3, 1, 0.25)]


def test_empty_table_profiles(spark):
    empty = spark.createDataFrame([], "a string")
    assert [tuple(r) for r in null_profile(empty).collect()] == [("a", 0, 0, None)]
    assert tuple(copy_count(empty).collect()[0]) == (0, 0, 0)


def test_currency_conversion_exact_date_only(spark):
    orders = spark.createDataFrame(
        [(1, dt.date(2024, 6, 1), "rub", 100.0), (2, dt.date(2024, 6, 1), "kzt", 1000.0),
         (3, dt.date(2024, 6, 2), "kzt", 1000.0), (4, dt.date(2024, 6, 1), "kzt", None),
         (5, dt.date(2024, 6, 1), "usd", 5.0)], "id int, d date, cur string, rev double")
    rates = spark.createDataFrame([(dt.date(2024, 6, 1), 100, 19.5, "kzt")], "data date, nominal int, curs double, cdx string")
    got = {r.id: r.rub for r in convert_currency(orders, rates, "rev", "d", "cur", out="rub").collect()}
    assert got == {1: 100.0, 2: 195.0, 3: None, 4: None, 5: None}
    span = filter_to_span(rates, "data", orders, "d").count()
    assert span == 1


def test_key_overlap(spark):
    left = spark.createDataFrame([(1,), (2,), (2,), (None,), (3,)], "k int")
    right = spark.createDataFrame([(2,), (3,), (4,), (None,)], "k int")
    r = key_overlap(left, "k", right, "k").collect()[0]
    assert (r.left_keys, r.right_keys, r.both, r.left_only, r.right_only) == (3, 3, 2, 1, 1)


def test_shares_and_pivot(spark):
    rows = [("s", "a"), ("s", "a"), ("s", None), ("s", "b"), ("w", "a")]
    df = spark.createDataFrame(rows, "season string, cat string")
    got = {(r.season, r.cat): (r.rows, r.share) for r in share_within_group(df, ["season"], "cat").collect()}
    assert got == {("s", "a"): (2, 0.5), ("s", "b"): (1, 0.25), ("w", "a"): (1, 1.0)}
    seg = segment_shares(df, ["season"], ["cat"]).collect()
    assert sum(r.share for r in seg if r.season == "s") == pytest.approx(0.75)
    wide = {r.cat: (r.s, r.w) for r in pivot_counts(df.where("cat is not null"), ["cat"], "season",
                                                    {"s": "s", "w": "w"}).collect()}
    assert wide == {"a": (2, 1), "b": (1, 0)}
    top = [tuple(r) for r in top_k(df.groupBy("cat").count().where("cat is not null"),
                                   [F.col("count").desc(), F.col("cat")], 1).collect()]
    assert top == [("a", 3, 1)]


def test_histogram_edges(spark):
    values = [0.0, 1.0, 2.0, 3.0, 10.0]
    bins = histogram(spark.createDataFrame([(v,) for v in values] + [(None,)], "v double"), "v", 5).collect()
    assert [r.rows for r in sorted(bins, key=lambda r: r.bin)] == [2, 2, 0, 0, 1]
    flat = histogram(spark.createDataFrame([(4.0,), (4.0,)], "v double"), "v", 3).collect()
    assert sorted((r.bin, r.rows) for r in flat) == [(1, 2), (2, 0), (3, 0)]


def _plain_previous(df):
    w = Window.partitionBy("k").orderBy("ts", "id")
    return {r.id: r.p for r in df.withColumn("p", F.lag("d").over(w)).collect()}


def test_bucketed_windows_equal_plain_windows(spark):
    base = dt.datetime(2024, 6, 1)
    rows = []
    for i in range(400):
        k = "hot" if i % 3 else f"u{i % 17}"
        ts = base + dt.timedelta(hours=(i * 7) % 500, minutes=i % 60)
        rows.append((i, k, ts, ts.date()))
    df = spark.createDataFrame(rows, "id int, k string, ts timestamp_ntz, d date")
    got = {r.id: r.previous for r in previous_value(df, "k", ["ts", "id"], "d", time_bucket("ts", 3600)).collect()}
    assert got == _plain_previous(df)
    copies = df.unionByName(df.where("id % 5 = 0"))
    from_raw = previous_value(df, "k", ["ts", "id"], "d", time_bucket("ts", 3600), summary_source=copies)
    assert {r.id: r.previous for r in from_raw.collect()} == _plain_previous(df)
    w = Window.partitionBy("k").orderBy("ts", "id")
    plain = {r.id: r.n for r in df.withColumn("n", F.row_number().over(w)).collect()}
    bucketed = {r.id: r.ordinal for r in ordinal_within_key(df, "k", ["ts", "id"], time_bucket("ts", 7200)).collect()}
    assert bucketed == plain


def test_sample_rows_repeatable_and_partition_free(spark):
    rows = [(i % 9, "x") for i in range(60)] + [(100, "copy")] * 40
    df = spark.createDataFrame(rows, "a int, b string")
    one = sorted(tuple(r) for r in sample_rows(df, 5, 7).collect())
    two = sorted(tuple(r) for r in sample_rows(df.repartition(6), 5, 7).collect())
    assert one == two and len(one) == 5
    assert any(sorted(tuple(r) for r in sample_rows(df, 5, s).collect()) != one for s in range(8, 14))
    assert sample_rows(df.limit(3), 5, 1).count() == 3


def test_sample_rows_gives_each_stored_row_the_same_chance(spark):
    # 40 of 100 stored rows are copies of one row; they should fill about 40% of draws
    rows = [(i, "x") for i in range(60)] + [(-1, "copy")] * 40
    df = spark.createDataFrame(rows, "a int, b string")
    copies = sum(r.b == "copy" for s in range(80) for r in sample_rows(df, 5, s).collect())
    assert 0.3 < copies / 400 < 0.5
