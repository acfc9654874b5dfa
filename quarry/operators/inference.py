"""Hypothesis tests, kernel density and experiment sizing, computed on Spark.

Every test reduces the data to a few summary rows with Spark aggregates and then
evaluates the statistic and its tail probability as column expressions, so nothing
data-sized reaches the driver or a Python worker.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.distributions import f_upper_tail, normal_quantile, normal_sf, student_t_two_sided_p
from quarry.operators._util import as_list, attach_by_key, non_null_keys, safe_div
from quarry.operators.quantiles import group_median, ranked_values


def mann_whitney_u(df: DataFrame, sample: str, value: str, first, second, by=None,
                   buckets: int | None = None) -> DataFrame:
    """One-sided Mann-Whitney U test that sample ``first`` tends to be greater.

    Mid-ranks over the pooled values, U = R1 - n1(n1+1)/2, tie-corrected variance
    n1·n2/12·(N + 1 - Σ(t³-t)/(N(N-1))), z = (U - n1·n2/2 - 0.5)/σ (continuity
    corrected) and p = 1 - Φ(z); the normal approximation is always used. Ranks are
    never materialised: U = Σ over distinct values of n1(v)·(n2 below v + n2(v)/2),
    from :func:`ranked_values`. One row per ``by`` group with n1, n2, u, z, p_value;
    u, z and p_value are null when a sample is empty or σ is 0.
    """
    by = as_list(by)
    data = df.where(F.col(sample).isin(first, second))
    ranked = ranked_values(data, value, by,
                           counts={"n1": F.col(sample) == F.lit(first), "n2": F.col(sample) == F.lit(second)},
                           below=["n2"], buckets=buckets)
    t = (F.col("n1") + F.col("n2")).cast("double")
    sums = ranked.groupBy(*by).agg(
        F.sum("n1").alias("n1"), F.sum("n2").alias("n2"),
        F.sum(F.col("n1").cast("double") * (F.col("below_n2").cast("double") + F.col("n2").cast("double") / 2))
        .alias("_u"),
        F.sum(t * t * t - t).alias("_ties"))
    # Without groups this is a global aggregate: one row even when both samples are empty.
    sums = sums.withColumn("n1", F.coalesce(F.col("n1"), F.lit(0))).withColumn("n2", F.coalesce(F.col("n2"), F.lit(0)))
    n1 = F.col("n1").cast("double")
    n2 = F.col("n2").cast("double")
    big_n = n1 + n2
    var = n1 * n2 / 12 * (big_n + 1 - safe_div(F.col("_ties"), big_n * (big_n - 1)))
    sigma = F.sqrt(var)
    valid = (F.col("n1") > 0) & (F.col("n2") > 0) & (var > 0)
    z = F.when(valid, (F.col("_u") - n1 * n2 / 2 - 0.5) / sigma)
    out = sums.select(*by, F.col("n1").cast("bigint").alias("n1"), F.col("n2").cast("bigint").alias("n2"),
                      F.when(valid, F.col("_u")).alias("u"), z.alias("z"))
    return out.withColumn("p_value", normal_sf(F.col("z")))


def _two_sample_moments(x: DataFrame, sample: str, value: str, a, b, by: list[str]) -> DataFrame:
    aggs = []
    for tag, label in (("a", a), ("b", b)):
        v = F.when(F.col(sample) == F.lit(label), F.col(value).cast("double"))
        aggs += [F.count(v).alias(f"n_{tag}"), F.avg(v).alias(f"mean_{tag}"), F.var_samp(v).alias(f"var_{tag}")]
    return x.groupBy(*by).agg(*aggs)


def levene_and_t_test(df: DataFrame, sample: str, value: str, a="A", b="B", alpha: float = 0.05, by=None) -> DataFrame:
    """Median-centred Levene (Brown-Forsythe) test of equal variances of two samples,
    then a two-sided t-test of mean a - mean b: Student's pooled test when Levene's
    p > alpha, otherwise Welch's. One row per ``by`` group: n_a, n_b, levene_f, levene_p,
    equal_var, t_stat, df, t_p. Statistics are null when a sample has fewer than two values
    or zero variance. Rows with a null group key are left out."""
    by = as_list(by)
    x = non_null_keys(df.where(F.col(sample).isin(a, b) & F.col(value).isNotNull()), by)
    medians = group_median(x, value, [*by, sample], name="_med")
    dev = attach_by_key(x, medians, [*by, sample]).withColumn("_d", F.abs(F.col(value) - F.col("_med")))
    # One-way ANOVA on absolute deviations with two groups.
    d = _two_sample_moments(dev, sample, "_d", a, b, by).select(
        *by, *[F.col(c).alias(f"d_{c}") for c in ["n_a", "mean_a", "var_a", "n_b", "mean_b", "var_b"]])
    m = _two_sample_moments(x, sample, value, a, b, by)
    both = attach_by_key(m, d, by)
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    grand = (na * F.col("d_mean_a") + nb * F.col("d_mean_b")) / (na + nb)
    between = na * F.pow(F.col("d_mean_a") - grand, 2) + nb * F.pow(F.col("d_mean_b") - grand, 2)
    within = (na - 1) * F.col("d_var_a") + (nb - 1) * F.col("d_var_b")
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & (F.col("var_a") > 0) & (F.col("var_b") > 0)
    lev_f = F.when(ok & (within > 0), between / (within / (na + nb - 2)))
    lev_p = f_upper_tail(lev_f, F.lit(1.0), na + nb - 2)
    s = both.select(*by, "n_a", "n_b", "mean_a", "mean_b", "var_a", "var_b",
                    lev_f.alias("levene_f"), lev_p.alias("levene_p"))
    s = s.withColumn("equal_var", F.col("levene_p") > alpha)
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    pooled = ((na - 1) * F.col("var_a") + (nb - 1) * F.col("var_b")) / (na + nb - 2)
    se_student = F.sqrt(pooled * (1 / na + 1 / nb))
    wa, wb = F.col("var_a") / na, F.col("var_b") / nb
    se_welch = F.sqrt(wa + wb)
    welch_df = F.pow(wa + wb, 2) / (F.pow(wa, 2) / (na - 1) + F.pow(wb, 2) / (nb - 1))
    valid = ok & F.col("equal_var").isNotNull()
    diff = F.col("mean_a") - F.col("mean_b")
    t_stat = F.when(valid, F.when(F.col("equal_var"), diff / se_student).otherwise(diff / se_welch))
    dof = F.when(valid, F.when(F.col("equal_var"), na + nb - 2).otherwise(welch_df))
    s = s.select(*by, F.col("n_a").cast("bigint"), F.col("n_b").cast("bigint"), "levene_f", "levene_p", "equal_var",
                 t_stat.alias("t_stat"), dof.alias("df"))
    return s.withColumn("t_p", student_t_two_sided_p(F.col("t_stat"), F.col("df")))


def proportion_z_test(df: DataFrame, sample: str, success: Column, a="A", b="B", by=None) -> DataFrame:
    """Two-sided pooled two-proportion z-test without continuity correction, a first.

    One row per ``by`` group: n_a, n_b, successes_a, successes_b, z, p_value (null when the
    pooled rate is 0 or 1, or a sample is empty). Rows with a null group key are left out."""
    by = as_list(by)
    x = non_null_keys(df.where(F.col(sample).isin(a, b)), by)
    good = F.coalesce(success, F.lit(False))
    counts = x.groupBy(*by).agg(
        F.count_if(F.col(sample) == F.lit(a)).alias("n_a"), F.count_if(F.col(sample) == F.lit(b)).alias("n_b"),
        F.count_if((F.col(sample) == F.lit(a)) & good).alias("successes_a"),
        F.count_if((F.col(sample) == F.lit(b)) & good).alias("successes_b"))
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    pa, pb = safe_div(F.col("successes_a"), na), safe_div(F.col("successes_b"), nb)
    p = safe_div(F.col("successes_a") + F.col("successes_b"), na + nb)
    valid = (p > 0) & (p < 1) & (F.col("n_a") > 0) & (F.col("n_b") > 0)
    z = F.when(valid, (pa - pb) / F.sqrt(p * (1 - p) * (1 / na + 1 / nb)))
    out = counts.select(*by, "n_a", "n_b", "successes_a", "successes_b", z.alias("z"))
    return out.withColumn("p_value", 2 * normal_sf(F.abs(F.col("z"))))


#: Terms of the series by which a cell of values counts in a density, and cells per bandwidth.
KERNEL_TERMS, CELLS_PER_BANDWIDTH = 13, 2


def hermite(k: int) -> list[float]:
    """Coefficients of the probabilists' Hermite polynomial, lowest power first."""
    before, now = [0.0], [1.0]
    for n in range(k):
        before, now = now, [a - n * b for a, b in zip([0.0, *now], [*before, 0.0, 0.0])]
    return now


def kde_density(df: DataFrame, value: str, by=None, points: int = 200, clip=(None, None)) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth h = s·n^(-1/5), per group.

    The grid has ``points`` equally spaced points from max(min - 3h, clip_lo) to
    min(max + 3h, clip_hi); the clip bounds only the grid, all values count, nothing
    is renormalised. Values are first summed up in cells of half a bandwidth, by powers of
    their distance d from the middle. The kernel at u - d is exp(-u²/2)·Σ He_k(u)·d^k/k!,
    so these sums give the density with an error below 1e-9 of a single kernel's peak. The
    cost is occupied cells x grid points, however many distinct values there are. Groups with
    n < 2 or s = 0 give no rows.
    """
    by = as_list(by)
    data = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_x"))
    stats = data.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("_x").alias("_s"),
                                  F.min("_x").alias("_min"), F.max("_x").alias("_max"))
    stats = stats.where((F.col("_n") >= 2) & (F.col("_s") > 0))
    h = F.col("_s") * F.pow(F.col("_n").cast("double"), -0.2)
    lo = F.col("_min") - 3 * h
    hi = F.col("_max") + 3 * h
    if clip[0] is not None:
        lo = F.greatest(lo, F.lit(float(clip[0])))
    if clip[1] is not None:
        hi = F.least(hi, F.lit(float(clip[1])))
    stats = stats.select(*by, "_n", h.alias("_h"), lo.alias("_glo"), hi.alias("_ghi"))
    grid = stats.select(*by, "_n", "_h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
                        "_glo", "_ghi")
    grid = grid.select(*by, "_n", "_h", F.col("point").cast("int"),
                       (F.col("_glo") + (F.col("_ghi") - F.col("_glo")) * F.col("point") / (points - 1)).alias("hours"))
    scaled = F.col("_x") / F.col("_h")
    cells = attach_by_key(data, stats.select(*by, "_h"), by).select(
        *by, F.rint(scaled * CELLS_PER_BANDWIDTH).alias("_cell"), scaled.alias("_scaled"))
    d = F.col("_scaled") - F.col("_cell") / CELLS_PER_BANDWIDTH
    cells = cells.groupBy(*by, "_cell").agg(*[F.sum(F.pow(d, F.lit(k))).alias(f"_m{k}") for k in range(KERNEL_TERMS)])
    # The grid is groups x points rows; the join fans each cell out to its group's grid.
    joined = attach_by_key(cells, grid, by).withColumn("_u", F.col("hours") / F.col("_h") - F.col("_cell") / CELLS_PER_BANDWIDTH)
    u, series = F.col("_u"), F.lit(0.0)
    for k in range(KERNEL_TERMS):
        polynomial = F.lit(0.0)
        for c in reversed(hermite(k)):
            polynomial = polynomial * u + c
        series = series + F.col(f"_m{k}") * polynomial / math.factorial(k)
    phi = F.exp(-0.5 * u * u) / math.sqrt(2 * math.pi)
    dens = joined.groupBy(*by, "point", "hours", "_n", "_h").agg(F.sum(series * phi).alias("_sum"))
    return dens.select(*by, "point", "hours", (F.col("_sum") / (F.col("_n") * F.col("_h"))).alias("density"))


def sample_size_per_arm(effect: float, alpha: float = 0.05, power: float = 0.8) -> float:
    """Per-arm sample size of a two-sided two-sample z-test for a standardized effect:
    2·((z(1-alpha/2) + z(power)) / effect)^2."""
    return 2 * ((normal_quantile(1 - alpha / 2) + normal_quantile(power)) / effect) ** 2
