"""Statistical tests against brute-force and closed-form values."""

import math
import random

import numpy as np
import pytest

from quarry.operators.inference import (
    kde_density, levene_and_t_test, mann_whitney_u, proportion_z_test, sample_size_per_arm,
)
from quarry.operators.phik import binned_bivariate_normal, phik_against, phik_from_chi2


def _mw_brute(a, b):
    u = sum((x > y) + 0.5 * (x == y) for x in a for y in b)
    pooled = list(a) + list(b)
    n1, n2, n = len(a), len(b), len(pooled)
    ties = sum(t ** 3 - t for t in (pooled.count(v) for v in set(pooled)))
    sigma = math.sqrt(n1 * n2 / 12 * (n + 1 - ties / (n * (n - 1))))
    z = (u - n1 * n2 / 2 - 0.5) / sigma
    return u, z, 0.5 * math.erfc(z / math.sqrt(2))


@pytest.mark.parametrize("seed", [1, 2])
def test_mann_whitney_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    a = [float(rng.randint(0, 12)) for _ in range(80)]
    b = [float(rng.randint(0, 10)) for _ in range(60)] + [2.5]
    rows = [("m", x) for x in a] + [("d", x) for x in b] + [("m", None), ("other", 1.0)]
    r = mann_whitney_u(spark.createDataFrame(rows, "s string, v double").repartition(3), "s", "v", "m", "d",
                       buckets=4).collect()[0]
    u, z, p = _mw_brute(a, b)
    assert (r.n1, r.n2) == (80, 61)
    assert r.u == pytest.approx(u) and r.z == pytest.approx(z) and r.p_value == pytest.approx(p, rel=1e-9)


def test_mann_whitney_u_sums_to_product(spark):
    rng = random.Random(5)
    rows = [("x", float(rng.randint(0, 5))) for _ in range(30)] + [("y", float(rng.randint(0, 5))) for _ in range(20)]
    df = spark.createDataFrame(rows, "s string, v double")
    u1 = mann_whitney_u(df, "s", "v", "x", "y").collect()[0].u
    u2 = mann_whitney_u(df, "s", "v", "y", "x").collect()[0].u
    assert u1 + u2 == pytest.approx(30 * 20)


def test_mann_whitney_empty_sample_gives_nulls(spark):
    r = mann_whitney_u(spark.createDataFrame([("x", 1.0)], "s string, v double"), "s", "v", "x", "y").collect()[0]
    assert (r.n1, r.n2, r.u, r.z, r.p_value) == (1, 0, None, None, None)


def _levene_t(a, b):
    a, b = np.array(a, float), np.array(b, float)
    da, db = np.abs(a - np.median(a)), np.abs(b - np.median(b))
    grand = np.concatenate([da, db]).mean()
    between = len(da) * (da.mean() - grand) ** 2 + len(db) * (db.mean() - grand) ** 2
    within = ((da - da.mean()) ** 2).sum() + ((db - db.mean()) ** 2).sum()
    f = between / (within / (len(a) + len(b) - 2))
    return f


def test_levene_and_student_t(spark):
    a = [10, 12, 11, 13, 9, 12, 14, 10]
    b = [11, 13, 12, 15, 10, 14, 13, 12, 16]
    rows = [("A", float(x)) for x in a] + [("B", float(x)) for x in b]
    r = levene_and_t_test(spark.createDataFrame(rows, "g string, x double"), "g", "x").collect()[0]
    assert r.levene_f == pytest.approx(_levene_t(a, b))
    assert r.equal_var is True and r.df == pytest.approx(len(a) + len(b) - 2)
    sp = ((len(a) - 1) * np.var(a, ddof=1) + (len(b) - 1) * np.var(b, ddof=1)) / (len(a) + len(b) - 2)
    t = (np.mean(a) - np.mean(b)) / math.sqrt(sp * (1 / len(a) + 1 / len(b)))
    assert r.t_stat == pytest.approx(t)
    assert 0 < r.t_p < 1 and 0 < r.levene_p <= 1


def test_welch_when_variances_differ(spark):
    rng = random.Random(3)
    a = [rng.gauss(0, 1) for _ in range(40)]
    b = [rng.gauss(0.3, 6) for _ in range(40)]
    rows = [("A", x) for x in a] + [("B", x) for x in b]
    r = levene_and_t_test(spark.createDataFrame(rows, "g string, x double"), "g", "x").collect()[0]
    assert r.equal_var is False
    va, vb = np.var(a, ddof=1) / 40, np.var(b, ddof=1) / 40
    assert r.t_stat == pytest.approx((np.mean(a) - np.mean(b)) / math.sqrt(va + vb))
    assert r.df == pytest.approx((va + vb) ** 2 / (va ** 2 / 39 + vb ** 2 / 39))


def test_t_test_tail_matches_normal_for_large_df(spark):
    # with 4,000 degrees of freedom the t tail is close to the normal tail
    rows = [("A", float(i % 7)) for i in range(2000)] + [("B", float(i % 7) + 0.1) for i in range(2002)]
    r = levene_and_t_test(spark.createDataFrame(rows, "g string, x double"), "g", "x").collect()[0]
    assert r.t_p == pytest.approx(math.erfc(abs(r.t_stat) / math.sqrt(2)), rel=2e-3)


def test_proportion_z_test(spark):
    rows = [("A", i < 30) for i in range(100)] + [("B", i < 45) for i in range(120)]
    r = proportion_z_test(spark.createDataFrame(rows, "g string, ok boolean"), "g",
                          __import__("pyspark.sql.functions", fromlist=["col"]).col("ok")).collect()[0]
    pa, pb, p = 30 / 100, 45 / 120, 75 / 220
    z = (pa - pb) / math.sqrt(p * (1 - p) * (1 / 100 + 1 / 120))
    assert (r.n_a, r.n_b, r.successes_a, r.successes_b) == (100, 120, 30, 45)
    assert r.z == pytest.approx(z) and r.p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)))


def test_sample_size():
    assert math.floor(sample_size_per_arm(0.03)) == 17441


def test_kde_matches_numpy(spark):
    rng = random.Random(9)
    xs = [round(rng.expovariate(0.2), 1) for _ in range(300)] + [0.0, 0.0, 60.0]
    r = kde_density(spark.createDataFrame([("c", x) for x in xs] + [("lonely", 1.0)], "g string, v double"),
                    "v", "g", points=200, clip=(0, 50)).collect()
    assert {row.g for row in r} == {"c"} and len(r) == 200
    arr = np.array(xs)
    h = arr.std(ddof=1) * len(arr) ** -0.2
    lo, hi = max(arr.min() - 3 * h, 0), min(arr.max() + 3 * h, 50)
    for row in r:
        g = lo + (hi - lo) * row.point / 199
        expected = np.exp(-0.5 * ((g - arr) / h) ** 2).sum() / math.sqrt(2 * math.pi) / (len(arr) * h)
        assert row.hours == pytest.approx(g) and row.density == pytest.approx(expected, rel=1e-9)


def test_binned_bivariate_normal_is_a_distribution():
    for rho in (0.0, 0.5, 0.95, 1.0):
        p = binned_bivariate_normal(rho, 10, 7)
        # the grid covers [-5, 5]^2, which leaves out about 1e-6 of the mass
        assert p.sum() == pytest.approx(1.0, abs=1e-5) and (p >= -1e-12).all()


def test_phik_recovers_known_correlation(spark):
    rng = np.random.default_rng(11)
    n = 20000
    for rho in (0.0, 0.6):
        xy = rng.multivariate_normal([0, 0], [[1, rho], [rho, 1]], size=n)
        rows = [(float(x), float(y), "c%d" % int(y > 0.3)) for x, y in xy]
        df = spark.createDataFrame(rows, "x double, y double, cat string")
        got = {r.other_column: r for r in phik_against(df, "x", ["y"], ["x", "y"], bins=10).collect()}
        assert 0.0 <= got["y"].phik <= 1.0
        assert got["y"].phik == pytest.approx(rho, abs=0.05)


def test_phik_from_chi2_edges():
    assert phik_from_chi2(3.0, 100, 5, 5, pedestal=16.0) == 0.0
    assert phik_from_chi2(100 * 4.0, 100, 5, 5, pedestal=16.0) == 1.0
    mid = phik_from_chi2(150.0, 100, 5, 5, pedestal=16.0)
    assert 0.0 < mid < 1.0
