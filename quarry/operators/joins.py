"""Joins: enrichment, exact-date currency conversion, span filters, key overlap."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators._util import attach_one_row, safe_div


def join_left(left: DataFrame, right: DataFrame, on: Sequence[str], flag: str | None = None) -> DataFrame:
    """Left equi-join; optionally add a boolean ``flag`` telling whether a right row matched.

    The right side must be unique on ``on`` for the row count to be preserved.
    """
    if flag is None:
        return left.join(right, on=list(on), how="left")
    marked = right.withColumn("_matched", F.lit(True))
    return (left.join(marked, on=list(on), how="left")
            .withColumn(flag, F.coalesce(F.col("_matched"), F.lit(False))).drop("_matched"))


def convert_currency(df: DataFrame, rates: DataFrame, amount: str, date: str, currency: str,
                     base: str = "rub", out: str = "amount_base", rate_date: str = "data",
                     rate_currency: str = "cdx", rate: str = "curs", nominal: str = "nominal") -> DataFrame:
    """Convert ``amount`` to the base currency with the rate of the same date.

    Base-currency rows keep their amount; others become amount × rate / nominal from the
    rate row whose date equals ``date`` and whose currency matches. No rate that day, a
    null amount or an unknown currency gives null; rates are never carried forward.
    The rate table has one row per day and currency, so the planner broadcasts it from
    its file size; a larger one is joined by a shuffle.
    """
    r = rates.select(F.col(rate_date).alias("_r_date"), F.col(rate_currency).alias("_r_cur"),
                     F.col(rate).alias("_r_rate"), F.col(nominal).alias("_r_nominal"))
    joined = df.join(r, (F.col(date) == F.col("_r_date")) & (F.col(currency) == F.col("_r_cur")), "left")
    converted = (F.when(F.col(currency) == F.lit(base), F.col(amount))
                 .otherwise(F.col(amount) * F.col("_r_rate") / F.col("_r_nominal")))
    return joined.withColumn(out, converted.cast("double")).drop("_r_date", "_r_cur", "_r_rate", "_r_nominal")


def filter_to_span(df: DataFrame, col: str, other: DataFrame, other_col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` lies within [min, max] of ``other.other_col``."""
    span = other.agg(F.min(other_col).alias("_lo"), F.max(other_col).alias("_hi"))
    return (attach_one_row(df, span).where(F.col(col).between(F.col("_lo"), F.col("_hi")))
            .drop("_lo", "_hi"))


def semi_join_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key appears in ``keys``."""
    return df.join(keys.select(*on).distinct(), on=list(on), how="left_semi")


def key_overlap(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Distinct non-null keys on each side and their overlap, in one shuffle on the key.

    One row: left_keys, right_keys, both, left_only, right_only, left_share, right_share.
    """
    tagged = (left.select(F.col(left_key).alias("_k"), F.lit(1).alias("_l"), F.lit(0).alias("_r"))
              .unionByName(right.select(F.col(right_key).alias("_k"), F.lit(0).alias("_l"), F.lit(1).alias("_r")))
              .where(F.col("_k").isNotNull()))
    member = tagged.groupBy("_k").agg(F.max("_l").alias("_l"), F.max("_r").alias("_r"))
    counts = member.agg(
        F.count_if(F.col("_l") == 1).alias("left_keys"), F.count_if(F.col("_r") == 1).alias("right_keys"),
        F.count_if((F.col("_l") == 1) & (F.col("_r") == 1)).alias("both"))
    return counts.select(
        "left_keys", "right_keys", "both",
        (F.col("left_keys") - F.col("both")).alias("left_only"),
        (F.col("right_keys") - F.col("both")).alias("right_only"),
        safe_div(F.col("both"), F.col("left_keys")).alias("left_share"),
        safe_div(F.col("both"), F.col("right_keys")).alias("right_share"))


def join_left_suffixed(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
                       suffixes: tuple[str, str] = ("_x", "_y"), how: str = "left") -> DataFrame:
    """Join on differently named keys; columns present on both sides get suffixes."""
    clash = (set(left.columns) & set(right.columns))
    lren = {c: c + suffixes[0] for c in clash}
    rren = {c: c + suffixes[1] for c in clash}
    lk, rk = lren.get(left_on, left_on), rren.get(right_on, right_on)
    l2, r2 = left.withColumnsRenamed(lren), right.withColumnsRenamed(rren)
    return l2.join(r2, l2[lk] == r2[rk], how)


def intersect_keys(left: DataFrame, left_key: str, right: DataFrame, right_key: str, name: str = "key") -> DataFrame:
    """Distinct non-null keys present on both sides."""
    a = left.select(F.col(left_key).alias(name)).where(F.col(name).isNotNull())
    b = right.select(F.col(right_key).alias(name)).where(F.col(name).isNotNull())
    return a.intersect(b)


def role_overlap(df: DataFrame, key: str, roles: dict[str, Column], name: str = "keys") -> DataFrame:
    """Distinct non-null keys in every combination of ``roles`` (name -> row condition).

    A key has a role when one of its rows meets the condition, and counts in each
    combination of its roles, whatever others it has. ``share`` is the part of the keys
    with any role. One shuffle on the key; a row per combination, smallest first.
    """
    has = [F.max(F.coalesce(cond, F.lit(False))).alias(role) for role, cond in roles.items()]
    member = df.where(F.col(key).isNotNull()).groupBy(key).agg(*has)
    combos = [c for size in range(1, len(roles) + 1) for c in combinations(roles, size)]
    counts = member.agg(F.count_if(reduce(Column.__or__, map(F.col, roles))).alias("_any"),
                        *[F.count_if(reduce(Column.__and__, map(F.col, c))).alias("+".join(c)) for c in combos])
    rows = F.stack(F.lit(len(combos)), *[x for c in combos for x in (F.lit("+".join(c)), F.col("+".join(c)))])
    return counts.select("_any", rows.alias("roles", name)).select(
        "roles", name, safe_div(F.col(name), F.col("_any")).alias("share"))


def key_overlap_many(tables: dict[str, tuple[DataFrame, str]], main: str | None = None) -> DataFrame:
    """Assess a join key across several tables in one shuffle on the key.

    Output: one row per combination of tables (``tables`` = their names joined by '+', in the
    given order), with ``keys`` = distinct non-null keys that all of them have, whatever other
    tables have them too, and, when ``main`` is given, ``share_of_main`` = keys / distinct keys
    of main. Each key has one mask of the tables that hold it; the masks' counts are then summed
    up for every combination.
    """
    names = list(tables)
    tagged = reduce(DataFrame.unionByName, [df.select(F.col(key).alias("_k"), F.lit(1 << i).alias("_mask"))
                                            for i, (df, key) in enumerate(tables.values())])
    masks = (tagged.where(F.col("_k").isNotNull()).groupBy("_k").agg(F.bit_or("_mask").alias("_mask"))
             .groupBy("_mask").agg(F.count(F.lit(1)).alias("_n")))
    combos = {mask: "+".join(n for i, n in enumerate(names) if mask >> i & 1) for mask in range(1, 1 << len(names))}
    has = lambda mask: F.sum(F.when(F.col("_mask").bitwiseAND(mask) == mask, F.col("_n")))
    counts = masks.agg(*[F.coalesce(has(mask), F.lit(0)).alias(f"_c{mask}") for mask in combos])
    rows = F.stack(F.lit(len(combos)), *[x for mask, name in combos.items() for x in (F.lit(name), F.col(f"_c{mask}"))])
    if main is None:
        return counts.select(rows.alias("tables", "keys"))
    whole = F.col(f"_c{1 << names.index(main)}")
    return counts.select(whole.alias("_main"), rows.alias("tables", "keys")).select(
        "tables", "keys", safe_div(F.col("keys"), F.col("_main")).alias("share_of_main"))


def shared_values(tables: dict[str, DataFrame], types: Sequence[str] = ("bigint", "string")) -> DataFrame:
    """Which columns of different tables could join them, judged by their values.

    One row per ordered pair of columns of one of the ``types`` from two tables: table_name,
    column_name, other_table, other_column, distinct_values of the first, how many of them the
    other has too (``shared``), their ``share``, and ``other_unique``, whether no non-null value
    of the other repeats. Text is compared as stored. Every value gets one mask of the columns
    that hold it, in one shuffle; pairs are read off the few different masks.
    """
    columns = [(table, f.name, f.dataType.simpleString()) for table, df in tables.items() for f in df.schema.fields
               if f.dataType.simpleString() in types]
    if len(columns) > 63:
        raise ValueError("at most 63 columns can be compared at once")
    parts, filled = [], []
    for table, df in tables.items():
        own = [(i, name) for i, (t, name, _) in enumerate(columns) if t == table]
        values = F.explode(F.array(*[F.struct(F.lit(columns[i][2]).alias("type"), F.col(f"`{name}`").cast("string").alias("value"),
                                              F.lit(1 << i).cast("bigint").alias("mask")) for i, name in own]))
        parts.append(df.select(values.alias("v")).select("v.*").where(F.col("value").isNotNull()))
        counts = [x for i, name in own for x in (F.lit(i), F.col(f"`c{i}`"))]
        filled.append(df.agg(*[F.count(F.col(f"`{name}`")).alias(f"c{i}") for i, name in own])
                      .select(F.stack(F.lit(len(own)), *counts).alias("column", "filled")))
    masks = (reduce(DataFrame.unionByName, parts).groupBy("type", "value").agg(F.bit_or("mask").alias("mask"))
             .groupBy("mask").agg(F.count(F.lit(1)).alias("n")))
    # From here on there is a row for each pair of columns at most.
    held = F.filter(F.array(*map(F.lit, range(len(columns)))), lambda i: F.getbit("mask", i) == 1)
    met = masks.select("n", held.alias("held")).select("n", "held", F.explode("held").alias("a")).select(
        "n", "a", F.explode("held").alias("b")).groupBy("a", "b").agg(F.sum("n").alias("shared"))
    spark = masks.sparkSession
    pairs = spark.createDataFrame([(i, j, *a[:2], *b[:2]) for i, a in enumerate(columns) for j, b in enumerate(columns)
                                   if a[0] != b[0] and a[2] == b[2]],
                                  "a int, b int, table_name string, column_name string, other_table string, other_column string")
    distinct = met.where("a = b")
    own = distinct.select("a", F.col("shared").alias("distinct_values"))
    other = reduce(DataFrame.unionByName, filled).join(distinct.select(F.col("a").alias("column"), F.col("shared").alias("values")), "column", "left")
    other = other.select(F.col("column").alias("b"), (F.col("filled") == F.coalesce("values", F.lit(0))).alias("other_unique"))
    found = pairs.join(met, ["a", "b"], "left").join(own, "a", "left").join(other, "b", "left")
    shared, values = (F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("shared", "distinct_values"))
    return found.select("table_name", "column_name", "other_table", "other_column", values, shared,
                        safe_div(shared, values).alias("share"), "other_unique")
