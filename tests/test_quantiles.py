"""Distributed exact quantiles and ranks against numpy on small built tables."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.quantiles import (
    approx_quantiles, boxplot_stats, describe_numeric, exact_quantiles, iqr_fences, ranked_values,
    trim_by_quantile,
)


@pytest.fixture(autouse=True)
def several_ranges(monkeypatch):
    monkeypatch.setattr("quarry.operators.quantiles.RANGE_VALUES", 10)


def test_medians_of_many_groups(spark, monkeypatch):
    monkeypatch.setattr("quarry.operators.quantiles.RANGE_VALUES", 50_000)
    df = spark.range(300_000).selectExpr("id % 100000 as g", "cast(pmod(xxhash64(id), 1000) as double) as v")
    expected = df.toPandas().groupby("g")["v"].median()
    found = exact_quantiles(df, "v", [0.5], "g").toPandas().set_index("g")["value"]
    assert len(found) == 100_000 and (found.sort_index() == expected.sort_index()).all()


def _rows(seed=7):
    rng = random.Random(seed)
    rows = [(rng.choice(["a", "b"]), float(rng.choice([rng.randint(0, 20), round(rng.random() * 50, 2)])))
            for _ in range(2500)]
    # odd rows: a one-value group, a constant group, a null value and a null group key
    rows += [("single", 3.5), ("const", 2.0), ("const", 2.0), ("const", 2.0), ("a", None), (None, 1.0)]
    return rows


@pytest.mark.parametrize("buckets", [1, 4, 128, None])
def test_exact_quantiles_match_numpy(spark, buckets):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r.g, r.p): r.value
           for r in exact_quantiles(df, "v", probs, "g", buckets=buckets).collect()}
    groups = {g for g, v in rows if g is not None and v is not None}
    assert {g for g, _ in got} == groups
    for g in groups:
        values = np.array([v for gg, v in rows if gg == g and v is not None])
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.quantile(values, p)), rel=1e-12, abs=1e-12)


def test_quantiles_of_many_distinct_values(spark):
    df = spark.range(5000).selectExpr("cast(id as double) as v")
    got = exact_quantiles(df, "v", [0.5, 0.99]).collect()
    assert {r.p: r.value for r in got} == {0.5: 2499.5, 0.99: float(np.quantile(np.arange(5000), 0.99))}


def test_ranked_values_counts_rows_below(spark):
    rows = [("x", float(v)) for v in [5, 1, 1, 3, 3, 3, 9]]
    ranked = ranked_values(spark.createDataFrame(rows, "g string, v double"), "v", "g", buckets=3)
    got = {r.v: (r.n, r.below_n, r.total_n) for r in ranked.collect()}
    assert got == {1.0: (2, 0, 7), 3.0: (3, 2, 7), 5.0: (1, 5, 7), 9.0: (1, 6, 7)}


def test_describe_and_boxplot(spark):
    values = [1.0, 2.0, 2.0, 3.0, 4.0, 100.0, -50.0]
    df = spark.createDataFrame([("k", v) for v in values] + [("k", None)], "g string, v double")
    d = describe_numeric(df, "v", "g").collect()[0]
    arr = np.array(values)
    assert d.n == 7 and d.mean == pytest.approx(arr.mean()) and d.std == pytest.approx(arr.std(ddof=1))
    assert (d.q25, d.median, d.q75) == tuple(np.quantile(arr, [0.25, 0.5, 0.75]))
    b = boxplot_stats(df, "v", "g").collect()[0]
    q1, q3 = np.quantile(arr, [0.25, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert b.lower_whisker == arr[arr >= lo].min() and b.upper_whisker == arr[arr <= hi].max()
    assert b.outliers == int(((arr < lo) | (arr > hi)).sum()) == 2


def test_single_value_std_is_null(spark):
    d = describe_numeric(spark.createDataFrame([("k", 5.0)], "g string, v double"), "v", "g").collect()[0]
    assert d.n == 1 and d.std is None and d.median == 5.0


def test_trim_is_strict_and_floor_applies_after(spark):
    # 0.99 quantile of 1..100 is 99.01; the floor 0 drops negatives only after the bound is computed
    df = spark.createDataFrame([(float(v),) for v in range(-5, 101)], "v double")
    kept = sorted(r.v for r in trim_by_quantile(df, "v", 0.99, floor=0).collect())
    bound = np.quantile(np.arange(-5, 101), 0.99)
    assert kept == [float(v) for v in range(0, 101) if v < bound]


def test_iqr_fences_empty_gives_nulls(spark):
    empty = spark.createDataFrame([], "v double")
    r = iqr_fences(empty, "v", 2.5, {"p95": 0.95}).collect()
    assert len(r) == 1 and r[0].n == 0 and r[0].q1 is None and r[0].pct_below_upper is None


def test_approx_quantiles_are_data_values_within_rank_error(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, "g string, v double")
    for r in approx_quantiles(df, "v", [0.01, 0.5, 0.99], "g").where(F.col("g") == "a").collect():
        values = sorted(v for g, v in rows if g == "a" and v is not None)
        assert r.value in values
        n = len(values)
        lo = sum(1 for v in values if v < r.value) + 1
        hi = sum(1 for v in values if v <= r.value)
        assert lo - 0.001 * n - 1 <= r.p * n <= hi + 0.001 * n + 1
