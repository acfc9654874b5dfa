"""Cleaning: deduplication, missing values, group-mean imputation, entity splits.

Keep-first deduplication is an aggregate (``min_by`` over an explicit order), not a
window: partial aggregation collapses a hot key on the map side, so a key holding a
third of the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators._util import as_list


def _order_key(order_by: Sequence) -> Column:
    parts = []
    for i, item in enumerate(order_by):
        if isinstance(item, tuple):
            c, nulls_last = item
        else:
            c, nulls_last = item, False
        c = F.col(c) if isinstance(c, str) else c
        if nulls_last:
            parts.append(c.isNull().alias(f"_nl{i}"))
        parts.append(c.alias(f"_o{i}"))
    return F.struct(*parts)


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence) -> DataFrame:
    """First row per key (nulls equal) under ``order_by``.

    ``order_by`` lists columns ascending; an item ``(column, True)`` sorts nulls last.
    The order must be unique within a key for the result to be deterministic.
    """
    keys = as_list(keys)
    cols = df.columns
    row = F.struct(*[F.col(f"`{c}`") for c in cols])
    kept = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.min_by(row, _order_key(order_by)).alias("_row"))
    return kept.select("_row.*")


def surplus_rows(df: DataFrame, keys: Sequence, order_by: str, kept_name: str = "kept_id") -> DataFrame:
    """Rows that are not first in their key group: each with the group's first value of
    ``order_by`` (which must be unique per row) as ``kept_name``."""
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    key_names = [f"_k{i}" for i in range(len(key_cols))]
    keyed = df.select("*", *[c.alias(n) for c, n in zip(key_cols, key_names)])
    firsts = keyed.groupBy(*key_names).agg(F.min(order_by).alias(kept_name), F.count(F.lit(1)).alias("_n"))
    multi = firsts.where(F.col("_n") > 1)
    return (keyed.join(multi, on=key_names).where(F.col(order_by) != F.col(kept_name))
            .drop(*key_names, "_n"))


def dedup_exact(df: DataFrame) -> DataFrame:
    """Whole-row deduplication; null equals null."""
    return df.distinct()


def drop_missing(df: DataFrame, cols: Sequence[str], how: str = "any") -> DataFrame:
    return df.na.drop(how=how, subset=list(cols))


def all_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNull()
    return cond


def impute_group_mean(df: DataFrame, cols: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Fill nulls of each column with that column's mean over rows sharing ``keys``.

    A value stays null when its group has no value or a key is null. The means are a
    grouped aggregate joined back (not a window), so skewed groups are pre-aggregated.
    """
    keys = as_list(keys)
    means = df.groupBy(*keys).agg(*[F.avg(c).alias(f"_mean_{c}") for c in cols])
    joined = df.join(means, on=keys, how="left")
    return joined.select(*[F.coalesce(F.col(c), F.col(f"_mean_{c}")).alias(c) if c in cols else F.col(c)
                           for c in df.columns])


def split_entity(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project one entity's columns out of a pre-joined table, drop projections whose
    values are all null, and collapse equal projections (null equals null)."""
    part = df.select(*cols)
    return part.where(~all_null(cols)).distinct()


def fill_missing(df: DataFrame, values: dict) -> DataFrame:
    """Fill nulls with sentinels per column (e.g. -1 or '')."""
    return df.na.fill(values)


def sentinel_to_null(df: DataFrame, sentinels: dict) -> DataFrame:
    """The inverse of :func:`fill_missing`: turn sentinel values back into null."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit(v)) for c, v in sentinels.items()})


def dedup_normalized(df: DataFrame, text_keys: Sequence[str], order_by: Sequence) -> DataFrame:
    """Keep the first row per lower-cased text key (Unicode lower case); other text is
    compared as stored."""
    keyed = df.withColumns({f"_norm_{k}": F.lower(F.col(k)) for k in text_keys})
    kept = dedup_keep_first(keyed, [f"_norm_{k}" for k in text_keys], order_by)
    return kept.drop(*[f"_norm_{k}" for k in text_keys])


def filter_first_period(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` equals its minimum (the first day of a test, for example)."""
    first = df.agg(F.min(col).alias("_first"))
    return df.crossJoin(F.broadcast(first)).where(F.col(col) == F.col("_first")).drop("_first")
