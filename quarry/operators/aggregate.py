"""Grouped aggregates and reshaping: value counts, shares, top-k, pivots, histograms."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators._util import as_list, attach_by_key, attach_one_row, safe_div


def value_counts(df: DataFrame, col: str, name: str = "rows", share: str = "share") -> DataFrame:
    """Rows per non-null value of ``col`` and their share of the non-null rows."""
    data = df.where(F.col(col).isNotNull())
    counts = data.groupBy(col).agg(F.count(F.lit(1)).alias(name))
    total = data.agg(F.count(F.lit(1)).alias("_total"))
    return attach_one_row(counts, total).select(col, name, safe_div(F.col(name), F.col("_total")).alias(share))


def share_within_group(df: DataFrame, group: Sequence[str], category: str, name: str = "rows",
                       share: str = "share") -> DataFrame:
    """Rows per (group, category) and their share of the group's rows.

    The denominator counts rows whose category is null; those rows get no output row.
    The share window runs over the aggregated table (one row per group and category).
    """
    group = as_list(group)
    counts = df.groupBy(*group, category).agg(F.count(F.lit(1)).alias(name))
    total = F.sum(name).over(Window.partitionBy(*group))
    return (counts.withColumn(share, safe_div(F.col(name), total))
            .where(F.col(category).isNotNull()))


def segment_shares(df: DataFrame, group: Sequence[str], segments: Sequence[str], name: str = "rows",
                   share: str = "share") -> DataFrame:
    """``share_within_group`` for several segment columns at once, long form:
    (*group, segment, value, rows, share) with the value written as text."""
    group = as_list(group)
    long = df.select(*group, F.explode(F.array(*[
        F.struct(F.lit(s).alias("segment"), F.col(s).cast("string").alias("value")) for s in segments
    ])).alias("_s")).select(*group, "_s.*")
    return share_within_group(long, [*group, "segment"], "value", name, share)


def share_of_total(df: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Add ``share_name = measure / sum(measure over all rows)`` for each pair in
    ``measures`` (share name -> measure column); null when the total is 0."""
    totals = df.agg(*[F.sum(m).alias(f"_tot_{m}") for m in set(measures.values())])
    out = attach_one_row(df, totals)
    for share, m in measures.items():
        out = out.withColumn(share, safe_div(F.col(m), F.col(f"_tot_{m}")))
    return out.drop(*[f"_tot_{m}" for m in set(measures.values())])


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Dense 1..n ranking of an aggregated table (one row per group) by ``order``.

    The ranking window is unpartitioned, so use it on group-level results whose size is
    bounded by the domain (regions, partners, categories), never on raw rows.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (distributed top-k), ranked 1..k."""
    return rank_rows(df.orderBy(*order).limit(k), order, name)


def pivot_counts(df: DataFrame, index: Sequence[str], column: str, values: dict[str, object]) -> DataFrame:
    """Long to wide with an explicit value list: one column per ``values`` entry
    (output name -> value of ``column``), 0 where a cell has no rows."""
    return df.groupBy(*index).agg(*[F.count_if(F.col(column) == F.lit(v)).alias(n) for n, v in values.items()])


def pivot_wide(df: DataFrame, index: Sequence[str], column: str, values: dict[str, object], value: str,
               agg: Callable[[Column], Column] = F.avg, overall: str | None = None) -> DataFrame:
    """Long to wide like :func:`pivot_counts`, with ``agg`` of ``value`` in the cells, null
    where a cell has no value. ``overall`` names a column for all rows of the index."""
    cells = [agg(F.when(F.col(column) == F.lit(v), F.col(value))).alias(n) for n, v in values.items()]
    return df.groupBy(*index).agg(*cells, *([agg(F.col(value)).alias(overall)] if overall else []))


def histogram(df: DataFrame, col: str, bins: int, name: str = "rows", by=None) -> DataFrame:
    """Equal-width histogram over [min, max] of ``col`` (per group with ``by``); the
    last bin includes the max.

    Every bin 1..bins is returned, empty ones with 0. Bin edges are lo + k·width and a
    value on an edge belongs to the upper bin. When max = min every value is in bin 1.
    """
    by = as_list(by)
    data = df.where(F.col(col).isNotNull()).select(*by, F.col(col).cast("double").alias("_v"))
    for k in by:
        data = data.where(F.col(k).isNotNull())
    span = data.groupBy(*by).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins

    def edge(k: Column) -> Column:
        return F.col("_lo") + k * width

    raw = F.floor(F.try_divide(F.col("_v") - F.col("_lo"), width))
    k0 = F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)))
    # One span row per group: a one-row broadcast without groups, otherwise left to the planner.
    binned = attach_by_key(data, span, by).withColumn("_k", k0.cast("int"))
    # Correct float rounding against the edges themselves.
    flat = F.col("_hi") == F.col("_lo")
    binned = binned.withColumn("_k", F.when(flat, F.col("_k"))
                               .when(F.col("_v") < edge(F.col("_k")), F.col("_k") - 1)
                               .when((F.col("_v") >= edge(F.col("_k") + 1)) & (F.col("_k") < bins - 1), F.col("_k") + 1)
                               .otherwise(F.col("_k")))
    counts = binned.groupBy(*by, "_k").agg(F.count(F.lit(1)).alias(name))
    grid = span.select(*by, "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("_k"))
    return (grid.join(counts, on=[*by, "_k"], how="left")
            .select(*by, (F.col("_k") + 1).cast("int").alias("bin"), edge(F.col("_k")).alias("bin_lo"),
                    edge(F.col("_k") + 1).alias("bin_hi"),
                    F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)))


def group_vs_overall(df: DataFrame, group: Sequence[str], value: str, name: str = "mean",
                     overall: str = "overall") -> DataFrame:
    """Group means beside the mean over all rows (not the mean of group means)."""
    group = as_list(group)
    per = df.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"), F.avg(value).alias(name))
    tot = df.agg(F.avg(value).alias(overall))
    return attach_one_row(per, tot).withColumn("diff", F.col(name) - F.col(overall))


def group_summary(df: DataFrame, keys: Sequence[str], aggs: dict[str, Column]) -> DataFrame:
    """Several named aggregates per group in one pass (count, distinct, sum, mean, ...)."""
    return df.groupBy(*as_list(keys)).agg(*[a.alias(n) for n, a in aggs.items()])


def group_having(df: DataFrame, keys: Sequence[str], aggs: dict[str, Column], predicate: Column) -> DataFrame:
    """``group_summary`` followed by a filter on the aggregates."""
    return group_summary(df, keys, aggs).where(predicate)


def global_summary(df: DataFrame, aggs: dict[str, Column]) -> DataFrame:
    """Whole-table aggregates as one row."""
    return df.agg(*[a.alias(n) for n, a in aggs.items()])


def conditional_distinct_rate(df: DataFrame, keys: Sequence[str], id_col: str, predicate: Column,
                              name: str = "rate") -> DataFrame:
    """Distinct ids meeting ``predicate`` over all distinct ids, per group; null when no
    id meets it (a day with no registered user has no rate)."""
    per = df.groupBy(*as_list(keys)).agg(F.count_distinct(id_col).alias("ids"),
                                         F.count_distinct(F.when(predicate, F.col(id_col))).alias("matching"))
    return per.withColumn(name, F.when(F.col("matching") > 0, safe_div(F.col("matching"), F.col("ids"))))


def aggregate_of_aggregates(df: DataFrame, inner_keys: Sequence[str], inner: dict[str, Column],
                            outer_keys: Sequence[str], outer: dict[str, Column]) -> DataFrame:
    """Aggregate per inner group, then aggregate those results per outer group (e.g. the
    mean of daily users, or the unweighted mean of per-company rates by size band)."""
    first = group_summary(df, inner_keys, inner)
    return group_summary(first, outer_keys, outer)


def period_change(df: DataFrame, keys: Sequence[str], period: str, base, target, value: str,
                  name: str = "change_pct") -> DataFrame:
    """Per group: mean of ``value`` in the base and target periods and the percent change
    (target - base) / base × 100; null when a mean is missing or the base is 0."""
    x = df.where(F.col(period).isin(base, target))
    means = x.groupBy(*as_list(keys)).agg(
        F.avg(F.when(F.col(period) == F.lit(base), F.col(value))).alias("base_mean"),
        F.avg(F.when(F.col(period) == F.lit(target), F.col(value))).alias("target_mean"))
    return means.withColumn(name, F.try_divide(F.col("target_mean") - F.col("base_mean"), F.col("base_mean")) * 100)


def activity_kpis(df: DataFrame, period, user: str, order: str | None, value: str) -> DataFrame:
    """Orders (distinct ``order`` ids, or rows when None), distinct users, orders per user
    and mean ``value`` per period."""
    orders = F.count(F.lit(1)) if order is None else F.count_distinct(order)
    per = df.groupBy(period).agg(orders.alias("orders"), F.count_distinct(user).alias("users"),
                                 F.avg(value).alias("mean_value"))
    return per.withColumn("orders_per_user", safe_div(F.col("orders"), F.col("users")))


def sort_rows(df: DataFrame, keys: Sequence) -> DataFrame:
    """Sort by ``keys`` (names, or ``(name, 'desc')``) with missing values last."""
    order = []
    for k in keys:
        name, direction = (k, "asc") if isinstance(k, str) else k
        order.append(F.col(name).desc_nulls_last() if direction == "desc" else F.col(name).asc_nulls_last())
    return df.orderBy(*order)


def head_tail(df: DataFrame, n: int, order_by: Sequence, last: bool = False) -> DataFrame:
    """The first (or last) ``n`` rows under an explicit order; a distributed top-n. Missing values
    sort last, so ``last`` returns them first."""
    keys = [(k, "asc") if isinstance(k, str) else k for k in order_by]
    if not last:
        return sort_rows(df, keys).limit(n)
    backwards = [F.col(k).asc_nulls_first() if d == "desc" else F.col(k).desc_nulls_first() for k, d in keys]
    return df.orderBy(*backwards).limit(n)
