"""Ordered per-key computations that stay balanced when one key is huge.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task; a key
holding a third of the rows would sort a third of the table alone. These operators
window within (key, bucket) instead, where the bucket is a coarse, order-preserving
function of the sort column (e.g. the hour of a timestamp), and carry state across
buckets through a per-(key, bucket) summary, whose window is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_bucket(ts: str, seconds: int = 3600) -> Column:
    """An order-preserving bucket of a wall-clock timestamp: whole ``seconds`` since
    1970-01-01 00:00 on the same clock, independent of the session time zone."""
    c = F.col(ts)
    wall_seconds = (F.unix_date(F.to_date(c)).cast("bigint") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60
                    + F.second(c))
    return F.floor(wall_seconds / F.lit(seconds))


def previous_value(df: DataFrame, key: str, order: list[str], value: str, bucket: Column,
                   out: str = "previous", summary_source: DataFrame | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key under ``order``
    (null for a key's first row). ``bucket`` must not decrease along ``order``.

    ``summary_source`` may give cheaper rows for the per-bucket summary (the last value
    of each key and bucket), e.g. the raw rows before a whole-row distinct, whose exact
    copies do not change that value; the summary is then a map-side-combined aggregate
    over them instead of a second pass over ``df``."""
    if summary_source is not None:
        src = summary_source.withColumn("_b", bucket)
        last = src.groupBy(key, "_b").agg(F.max_by(value, F.struct(*order)).alias("_last"))
        last = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(key).orderBy("_b")))
        b = df.withColumn("_b", bucket)
        w = Window.partitionBy(key, "_b").orderBy(*order)
        b = b.withColumn("_prev_in", F.lag(value).over(w)).withColumn("_first", F.row_number().over(w) == 1)
        joined = b.join(last.select(key, "_b", "_carry"), on=[key, "_b"])
        return (joined.withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev_in")))
                .drop("_b", "_prev_in", "_first", "_carry"))
    b = df.withColumn("_b", bucket)
    w = Window.partitionBy(key, "_b").orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    b = (b.withColumn("_prev_in", F.lag(value).over(w)).withColumn("_first", F.row_number().over(w) == 1)
         .withColumn("_bucket_last", F.last(value).over(whole)))
    # One row per (key, bucket), from data the window already partitioned that way.
    last = b.groupBy(key, "_b").agg(F.first("_bucket_last").alias("_last"))
    last = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(key).orderBy("_b")))
    joined = b.join(last.select(key, "_b", "_carry"), on=[key, "_b"])
    return (joined.withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev_in")))
            .drop("_b", "_prev_in", "_first", "_carry", "_bucket_last"))


def ordinal_within_key(df: DataFrame, key: str, order: list[str], bucket: Column,
                       out: str = "ordinal") -> DataFrame:
    """Add ``out``: 1 for a key's first row under ``order``, 2 for the next, and so on."""
    b = df.withColumn("_b", bucket)
    b = b.withColumn("_rn", F.row_number().over(Window.partitionBy(key, "_b").orderBy(*order)))
    sizes = b.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    joined = b.join(sizes.select(key, "_b", "_offset"), on=[key, "_b"])
    return joined.withColumn(out, (F.col("_offset") + F.col("_rn")).cast("int")).drop("_b", "_rn", "_offset")
