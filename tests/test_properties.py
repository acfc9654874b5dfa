"""Property tests: quantiles, shares, deduplication and rank sums on generated tables."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators.aggregate import share_within_group, value_counts
from quarry.operators.clean import dedup_keep_first
from quarry.operators.inference import mann_whitney_u
from quarry.operators.quantiles import exact_quantiles

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
values = st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                            st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-100, 100))),
                  min_size=1, max_size=60)


@SETTINGS
@given(rows=values, parts=st.integers(1, 4), buckets=st.sampled_from([1, 3, 16]))
def test_quantiles_equal_numpy_for_any_partitioning(spark, rows, parts, buckets):
    df = spark.createDataFrame(rows, "g string, v double").repartition(parts)
    got = exact_quantiles(df, "v", [0.0, 0.3, 0.5, 0.99, 1.0], "g", buckets=buckets).collect()
    for r in got:
        vals = np.array([v for g, v in rows if g == r.g and v is not None])
        assert r.value == pytest.approx(float(np.quantile(vals, r.p)), rel=1e-9, abs=1e-9)
    assert {r.g for r in got} == {g for g, v in rows if g is not None and v is not None}


@SETTINGS
@given(rows=values)
def test_shares_sum_to_one(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    counted = value_counts(df, "g").collect()
    if counted:
        assert sum(r.share for r in counted) == pytest.approx(1.0)
    within = share_within_group(df.where("g is not null"), ["g"], "v").collect()
    for g in {r.g for r in within}:
        assert sum(r.share for r in within if r.g == g) <= 1.0 + 1e-9


@SETTINGS
@given(rows=values)
def test_keep_first_is_idempotent(spark, rows):
    indexed = [(g, v, i) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(indexed, "g string, v double, i int")
    once = dedup_keep_first(df, ["g"], ["i"])
    twice = dedup_keep_first(once, ["g"], ["i"])
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    firsts = {}
    for g, v, i in indexed:
        firsts.setdefault(g, (g, v, i))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(firsts.values(), key=repr)


@SETTINGS
@given(a=st.lists(st.integers(0, 6), min_size=1, max_size=30), b=st.lists(st.integers(0, 6), min_size=1, max_size=30))
def test_rank_sums_add_up(spark, a, b):
    df = spark.createDataFrame([("x", float(v)) for v in a] + [("y", float(v)) for v in b], "s string, v double")
    u1 = mann_whitney_u(df, "s", "v", "x", "y", buckets=2).collect()[0]
    u2 = mann_whitney_u(df, "s", "v", "y", "x", buckets=2).collect()[0]
    if u1.u is not None:
        assert u1.u + u2.u == pytest.approx(len(a) * len(b))
