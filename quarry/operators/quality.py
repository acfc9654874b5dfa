"""Data-quality profiles: missing values, schema, distinct values, copies, key audits,
row attrition between cleaning stages and coverage shares. Each profile is one or two
aggregates over the table, never a per-column job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators._util import as_list, safe_div


def _stack(rows: list[list[Column]], names: list[str]) -> Column:
    """``stack`` expression turning one wide row into len(rows) long rows."""
    flat = [c for row in rows for c in row]
    return F.stack(F.lit(len(rows)), *flat).alias(*names)


def null_profile(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Per column: rows, missing (null) count and share, in one pass over the table.

    Text tokens such as 'unknown' are values, not missing. Columns come out in table
    order with ``column_name`` as stored.
    """
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_m{i}") for i, c in enumerate(cols)])
    rows = [[F.lit(c), F.col(f"_m{i}")] for i, c in enumerate(cols)]
    long = wide.select("_rows", _stack(rows, ["column_name", "missing"]))
    prefix = [F.lit(table_name).alias("table_name")] if table_name is not None else []
    return long.select(*prefix, "column_name", F.col("_rows").alias("rows"),
                       F.col("missing").cast("bigint").alias("missing"),
                       safe_div(F.col("missing"), F.col("_rows")).alias("share"))


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column in table order: position, name, Spark type name, non-null count, rows."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    rows = [[F.lit(i + 1), F.lit(f.name), F.lit(f.dataType.simpleString()), F.col(f"_c{i}")]
            for i, f in enumerate(fields)]
    return wide.select("_rows", _stack(rows, ["position", "column_name", "data_type", "non_null"])).select(
        F.col("position").cast("int"), "column_name", "data_type",
        F.col("non_null").cast("bigint"), F.col("_rows").alias("rows"))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Row count of every distinct value (null included) of each listed column,
    compared as stored. One shuffle over an unpivoted (column, value) projection."""
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
        for c in cols])).alias("_p")).select("_p.*")
    return pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def copy_count(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """One row: rows, distinct rows over ``subset`` (all columns by default; null equals
    null), and copies = rows beyond the first of each group of equal rows."""
    cols = as_list(subset) or df.columns
    grouped = df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("_c"))
    return grouped.agg(F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("copies"))


def nested_copy_counts(df: DataFrame, key_sets: dict[str, Sequence[str]]) -> DataFrame:
    """Copies under successively coarser keys, from one scan: each level groups the rows of the
    level before and carries its counts along.

    ``key_sets`` maps an output name to its key columns; each set must be a subset of
    the one before. Output: ``rows`` and, per name, rows minus distinct keys.
    """
    names = list(key_sets)
    level, carried = df, {"rows": F.count(F.lit(1))}
    for name in names:
        level = level.groupBy(*[F.col(f"`{c}`") for c in key_sets[name]]).agg(*[v.alias(f"_n_{k}") for k, v in carried.items()])
        carried = {k: F.sum(f"_n_{k}") for k in carried} | {name: F.count(F.lit(1))}
    out = level.agg(*[F.coalesce(v, F.lit(0)).cast("bigint").alias(k) for k, v in carried.items()])
    return out.select("rows", *[(F.col("rows") - F.col(n)).alias(n) for n in names])


def key_audit(df: DataFrame, table_name: str, key: str | None = None) -> DataFrame:
    """Audit a key column (the first column by default): rows, null keys, distinct
    non-null keys, repeated keys and whole-row copies, compared exactly. One scan: equal
    rows are counted first, then their counts per key."""
    key = key or df.columns[0]
    contents = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_c"))
    keys = contents.groupBy(F.col(f"`{key}`").alias("_key")).agg(F.sum("_c").alias("_rows"), F.count(F.lit(1)).alias("_contents"))
    total = keys.agg(F.sum("_rows").alias("rows"), F.sum("_contents").alias("contents"), F.count("_key").alias("distinct_keys"),
                     F.sum(F.when(F.col("_key").isNull(), F.col("_rows"))).alias("null_keys"))
    rows, contents, nulls = (F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("rows", "contents", "null_keys"))
    return total.select(
        F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"), rows.alias("rows"), nulls.alias("null_keys"),
        F.col("distinct_keys").cast("bigint"), (rows - nulls - F.col("distinct_keys")).cast("bigint").alias("repeated_keys"),
        (rows - contents).alias("row_copies"))


def row_attrition(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Rows after each named stage, rows removed since the previous stage, and the
    removed share of the first stage's rows. One tiny count per stage."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(i + 1).alias("step"), F.lit(name).alias("stage"), "rows")
        for i, (name, df) in enumerate(stages)]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return attrition_of_counts(counts)


def attrition_of_counts(counts: DataFrame) -> DataFrame:
    """:func:`row_attrition` of stages that are counted already: ``step``, ``stage`` and ``rows``."""
    # The window spans one row per stage only.
    w = Window.orderBy("step")
    first = F.first("rows").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    removed = F.coalesce(F.lag("rows").over(w) - F.col("rows"), F.lit(0))
    return counts.select(F.col("step").cast("int"), "stage", F.col("rows").cast("bigint"),
                         removed.cast("bigint").alias("removed"),
                         safe_div(removed, first).alias("removed_share"))


def coverage_share(df: DataFrame, cols: Sequence[str], by=None, name: str = "share") -> DataFrame:
    """Share of rows with at least one of ``cols`` present, per group."""
    by = as_list(by)
    present = F.lit(False)
    for c in cols:
        present = present | F.col(c).isNotNull()
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.count_if(present).alias("covered")).select(
        *by, "rows", "covered", safe_div(F.col("covered"), F.col("rows")).alias(name))
