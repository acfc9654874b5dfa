"""Exact order statistics without a global sort or a per-group in-memory sort.

The core, :func:`ranked_values`, reduces a column to one row per distinct value (per
group) with its counts and the number of rows strictly below it. The running sums are
taken within value buckets whose split points come from an approximate quantile of
the distinct values, plus broadcast per-bucket offsets. A hot group therefore spreads
over many buckets, each bucket is sorted by its own task, and no task ever holds a
whole group. Exact quantiles (linear interpolation between order statistics, as in
``numpy.quantile`` / DuckDB ``quantile_cont``), box-plot figures, outlier fences and
quantile trims are built on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators._util import as_list, attach_by_key, attach_one_row, safe_div
from quarry.session import materialize


#: Distinct values of a group from which on it is ranked in several ranges.
RANGE_VALUES = 50_000


def _below(splits: Column, value: Column) -> Column:
    """How many of the sorted ``splits`` are below ``value``: first by every 64th, then within those 64."""
    step = 64
    coarse = F.filter(F.transform(F.sequence(F.lit(1), F.greatest(F.floor(F.size(splits) / step), F.lit(1)).cast("int")),
                                  lambda k: F.get(splits, k * step - 1)), lambda s: s < value)
    start = F.size(coarse) * step
    return start + F.size(F.filter(F.slice(splits, start + 1, F.lit(step)), lambda s: s < value))


def ranked_values(df: DataFrame, value: str, by=None, counts: dict[str, Column | None] | None = None,
                  below: Sequence[str] | None = None, buckets: int | None = None) -> DataFrame:
    """One row per group and distinct non-null ``value``.

    ``counts`` maps an output name to a row condition (None = every row). For each name
    in ``below`` the result has ``below_<name>``: rows of that count with a strictly
    smaller value in the same group, and ``total_<name>``: rows of that count in the
    group. Rows with a null value or group key are ignored. A group with many distinct
    values is ranked in ``buckets`` ranges, by default as many as there are shuffle
    partitions; smaller groups are one range each.
    """
    by = as_list(by)
    counts = counts or {"n": None}
    below = list(below) if below is not None else list(counts)
    if buckets is None:
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    data = df.where(F.col(value).isNotNull())
    for k in by:
        data = data.where(F.col(k).isNotNull())
    aggs = [(F.count(F.lit(1)) if cond is None else F.count_if(cond)).alias(name)
            for name, cond in counts.items()]
    distinct_values = data.groupBy(*by, value).agg(*aggs)

    # Every branch below reads all count columns through this (always true) condition,
    # so column pruning leaves the distinct-value subtree identical in each branch and
    # its shuffle, with everything upstream, runs once and is reused.
    always = F.lit(True)
    for name in counts:
        always = always & (F.col(name) >= 0)
    if buckets <= 1:
        bucketed = distinct_values.withColumn("_bucket", F.lit(0))
    else:
        probs = [i / buckets for i in range(1, buckets)]
        splits = F.percentile_approx(F.when(always, F.col(value)), probs, max(100, 8 * buckets))
        splits = distinct_values.groupBy(*by).agg(F.when(F.count(F.lit(1)) > RANGE_VALUES, splits).alias("_splits"))
        bucketed = attach_by_key(distinct_values, splits, by).withColumn(
            "_bucket", F.when(F.col("_splits").isNull(), 0).otherwise(_below(F.col("_splits"), F.col(value)))).drop("_splits")

    # Per-bucket totals are tiny (groups x buckets); their prefix sums give each bucket's offset.
    bucket_totals = bucketed.groupBy(*by, "_bucket").agg(
        *[F.sum(F.when(always, F.col(n))).alias(f"_bt_{n}") for n in below])

    in_bucket = Window.partitionBy(*by, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    for name in below:
        bucketed = bucketed.withColumn(f"_in_{name}", F.coalesce(F.sum(name).over(in_bucket), F.lit(0)))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = bucket_totals.select(
        *by, "_bucket",
        *[F.coalesce(F.sum(f"_bt_{n}").over(before), F.lit(0)).alias(f"_off_{n}") for n in below],
        *[F.sum(f"_bt_{n}").over(whole).alias(f"total_{n}") for n in below])
    ranked = bucketed.join(offsets, on=[*by, "_bucket"])
    return ranked.select(
        *by, value, *counts.keys(),
        *[(F.col(f"_off_{n}") + F.col(f"_in_{n}")).alias(f"below_{n}") for n in below],
        *[F.col(f"total_{n}") for n in below])


def _prob_label(p: float) -> str:
    return ("p" + repr(float(p))).replace(".", "_").replace("-", "m")


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by=None,
                    buckets: int | None = None, name: str = "value") -> DataFrame:
    """Exact quantiles per group: one row per group and p, columns ``(*by, p, name)``.

    The p quantile of n sorted values x_0..x_{n-1} is x_k + (x_{k+1} - x_k)·f at position
    p·(n-1) = k + f. Groups without a non-null value produce no row.
    """
    by = as_list(by)
    ranked = ranked_values(df, value, by, buckets=buckets)
    targets = F.array(*[F.lit(float(p)) for p in probs])

    def position(p: Column) -> Column:
        return p * (F.col("total_n") - 1)

    def lower_index(p: Column) -> Column:
        return F.floor(position(p))

    def upper_index(p: Column) -> Column:
        return F.least(lower_index(p) + 1, F.col("total_n") - 1)

    def covers(idx: Column) -> Column:
        return (F.col("below_n") <= idx) & (idx < F.col("below_n") + F.col("n"))

    hits = ranked.select(
        *by, value, "total_n", "below_n", "n",
        F.explode(F.filter(targets, lambda p: covers(lower_index(p)) | covers(upper_index(p)))).alias("p"))
    picked = hits.groupBy(*by, "p").agg(
        F.max(F.when(covers(lower_index(F.col("p"))), F.col(value))).cast("double").alias("_lo"),
        F.max(F.when(covers(upper_index(F.col("p"))), F.col(value))).cast("double").alias("_hi"),
        F.first("total_n").alias("total_n"))
    frac = position(F.col("p")) - lower_index(F.col("p"))
    return picked.select(*by, "p", (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * frac).alias(name))


def quantile_columns(df: DataFrame, value: str, probs: dict[str, float], by=None,
                     buckets: int | None = None) -> DataFrame:
    """Exact quantiles per group as named columns, e.g. ``{'q1': .25, 'q3': .75}``."""
    by = as_list(by)
    long = exact_quantiles(df, value, list(probs.values()), by, buckets, name="_quantile")
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("_quantile"))).alias(name)
            for name, p in probs.items()]
    return long.groupBy(*by).agg(*aggs)


def group_median(df: DataFrame, value: str, by=None, name: str = "median",
                 buckets: int | None = None) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count)."""
    return quantile_columns(df, value, {name: 0.5}, by, buckets)


def describe_numeric(df: DataFrame, value: str, by=None, buckets: int | None = None) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of ``value`` per group.

    One row per group with at least one non-null value; ``std`` is null when n = 1.
    """
    by = as_list(by)
    data = df.where(F.col(value).isNotNull())
    for k in by:
        data = data.where(F.col(k).isNotNull())
    moments = data.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).cast("double").alias("min"), F.max(value).cast("double").alias("max"))
    quarts = quantile_columns(data, value, {"q25": 0.25, "median": 0.5, "q75": 0.75}, by, buckets)
    joined = moments.join(quarts, on=by) if by else attach_one_row(moments, quarts)
    return joined.select(*by, "n", "mean", F.when(F.col("n") > 1, F.col("std")).alias("std"),
                         "min", "q25", "median", "q75", "max")


def boxplot_stats(df: DataFrame, value: str, by=None, whisker: float = 1.5,
                  buckets: int | None = None) -> DataFrame:
    """Box-plot figures per group: n, q1, median, q3, whisker ends and outlier count.

    Whiskers end at the most extreme data within ``whisker`` IQRs of the quartiles.
    The second pass runs over distinct values with counts, not raw rows.
    """
    by = as_list(by)
    data = df.where(F.col(value).isNotNull())
    for k in by:
        data = data.where(F.col(k).isNotNull())
    quarts = quantile_columns(data, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by, buckets)
    quarts = quarts.withColumn("iqr", F.col("q3") - F.col("q1"))
    counted = data.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    lo_fence = F.col("q1") - whisker * F.col("iqr")
    hi_fence = F.col("q3") + whisker * F.col("iqr")
    v = F.col(value).cast("double")
    stats = attach_by_key(counted, quarts, by).groupBy(*by, "q1", "median", "q3").agg(
        F.sum("_c").alias("n"),
        F.min(F.when(v >= lo_fence, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi_fence, v)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((v < lo_fence) | (v > hi_fence), F.col("_c"))), F.lit(0)).alias("outliers"))
    return stats.select(*by, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3",
                        "lower_whisker", "upper_whisker", F.col("outliers").cast("bigint").alias("outliers"))


def trim_by_quantile(df: DataFrame, value: str, q: float, by=None, floor=None,
                     buckets: int | None = None) -> DataFrame:
    """Keep rows with ``floor <= value < quantile_q(value)`` of their group.

    The bound is strict and computed over all non-null values of the group before the
    floor applies. Rows with a null value (or group key) are dropped. The bounds (one
    row per group) are computed eagerly, in one job, and written to the shared folder.
    """
    by = as_list(by)
    # The bounds (one row per group) are written once to the shared folder, so the trimmed table's plan reads a small table instead of repeating the
    # quantile computation wherever the result is used.
    bound = materialize(quantile_columns(df, value, {"_bound": q}, by, buckets), "quantile-bounds")
    # A written table carries its real size, so the planner broadcasts it when it is small.
    kept = attach_by_key(df, bound, by)
    cond = F.col(value) < F.col("_bound")
    if floor is not None:
        cond = cond & (F.col(value) >= F.lit(floor))
    return kept.where(cond).drop("_bound")


def iqr_fences(df: DataFrame, value: str, k: float = 2.5, extra_probs: dict[str, float] | None = None,
               buckets: int | None = None) -> DataFrame:
    """One row: n, q1, q3, iqr, lower and upper fences at ``k`` IQRs, extra quantiles, and
    the percent of values strictly below the upper fence. The lower fence is raised to
    the minimum value when it falls below it. Every figure is null when n = 0."""
    probs = {"q1": 0.25, "q3": 0.75, **(extra_probs or {})}
    data = df.where(F.col(value).isNotNull())
    base = data.agg(F.count(F.lit(1)).alias("n"), F.min(value).alias("_min"))
    quarts = quantile_columns(data, value, probs, None, buckets)
    joined = base.join(quarts, how="left")  # one row on each side, possibly none on the right
    joined = (joined.withColumn("iqr", F.col("q3") - F.col("q1"))
              .withColumn("upper", F.col("q3") + k * F.col("iqr"))
              .withColumn("lower", F.greatest(F.col("q1") - k * F.col("iqr"), F.col("_min").cast("double"))))
    below = attach_one_row(data.select(value), joined.select("upper")).agg(
        F.count_if(F.col(value) < F.col("upper")).alias("_below"))
    out = joined.crossJoin(below)
    extra = list((extra_probs or {}).keys())
    return out.select(
        F.col("n").cast("bigint").alias("n"), "q1", "q3", "iqr", "lower", "upper", *extra,
        F.when(F.col("n") > 0, 100.0 * safe_div(F.col("_below"), F.col("n"))).alias("pct_below_upper"))


def descending_rank(df: DataFrame, value: str, by=None, name: str = "rank") -> DataFrame:
    """Add ``name`` = 1 + rows of the group with a larger ``value`` (ties share a rank).

    Ranks come from the distinct values, so no task sorts a whole group. ``df``, an
    aggregated table, is written once to the shared folder, as it is read twice.
    """
    by = as_list(by)
    rows = materialize(df, "ranked-rows")
    ranks = ranked_values(rows, value, by).select(
        *by, value, (1 + F.col("total_n") - F.col("below_n") - F.col("n")).cast("bigint").alias(name))
    return rows.join(ranks, on=[*by, value], how="left")


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float], by=None,
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna, bounded memory per group): actual data
    values whose rank is within ``1/accuracy`` of n of the target rank."""
    by = as_list(by)
    data = df.where(F.col(value).isNotNull())
    arr = data.groupBy(*by).agg(F.percentile_approx(value, [float(p) for p in probs], accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("value"))
    return arr.select(*by, F.inline(pairs)).select(*by, "p", F.col("value").cast("double").alias("value"))

