"""Append-only versioned output tables.

A job never deletes or overwrites earlier output. Each write adds a new version,
``<root>/data/.../_version=<v>/``, and after the data is fully written it appends a
commit record to ``<root>/_commits``. Readers see the latest committed version, of the
whole table or per key (per day, per bucket). A rerun therefore replaces what readers
see, and a write that stopped half-way is never read. Old versions stay in place for
the storage's retention policy to expire.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

VERSION = "_version"
_COMMITS = StructType([StructField("version", StringType(), False)])


def new_version() -> str:
    """A version id that sorts after every earlier one."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str, version: str, partition_by: Sequence[str] = (),
                  clustered: bool = False) -> None:
    """Append ``df`` as ``version`` of the table at ``root``, then commit it. ``clustered`` says that
    the rows of a partition are together already, which saves a shuffle."""
    if partition_by and not clustered:
        # One task holds a whole partition unless it is large, so files don't multiply.
        df = df.hint("rebalance", *partition_by)
    (df.withColumn(VERSION, F.lit(version)).write.mode("append")
     .partitionBy(*partition_by, VERSION).parquet(f"{root}/data"))
    spark = df.sparkSession
    spark.createDataFrame([(version,)], _COMMITS).coalesce(1).write.mode("append").json(f"{root}/_commits")


def _missing(error: AnalysisException) -> bool:
    condition = getattr(error, "getCondition", None) or getattr(error, "getErrorClass")
    return condition() == "PATH_NOT_FOUND"


def read_versions(spark: SparkSession, root: str, schema: StructType) -> DataFrame | None:
    """Every committed row with its ``_version``; None when nothing was committed yet.
    ``schema`` lists the table's columns, partition columns included."""
    try:
        commits = spark.read.schema(_COMMITS).json(f"{root}/_commits")
        data = spark.read.schema(StructType([*schema.fields, StructField(VERSION, StringType(), True)])) \
            .parquet(f"{root}/data")
    except AnalysisException as error:
        if _missing(error):
            return None
        raise
    return data.join(F.broadcast(commits.select(F.col("version").alias(VERSION))), on=VERSION, how="left_semi")


def read_latest(spark: SparkSession, root: str, schema: StructType, per: Sequence[str] = ()) -> DataFrame | None:
    """The latest committed version of the table, or of each group of ``per`` columns."""
    rows = read_versions(spark, root, schema)
    if rows is None:
        return None
    per = list(per)
    if not per:
        # The log names the version, so one without rows counts too and older folders are skipped.
        newest = spark.read.schema(_COMMITS).json(f"{root}/_commits").agg(F.max("version")).first()[0]
        return rows.where(F.col(VERSION) == newest).select(*schema.fieldNames())
    # One short row per folder; without the hint the whole table may be shuffled to find its newest rows.
    latest = F.broadcast(rows.groupBy(*per).agg(F.max(VERSION).alias(VERSION)))
    picked = rows.join(latest, on=[*per, VERSION], how="left_semi")
    return picked.select(*schema.fieldNames())


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> str:
    """Write ``df`` as a new committed version of the table at ``path``; returns the version."""
    version = new_version()
    write_version(df, path, version, partition_by or ())
    return version


def read_output(spark: SparkSession, path: str, like: DataFrame | None = None, schema=None) -> DataFrame:
    """The latest committed version of a table written by :func:`write_table`."""
    return read_latest(spark, path, schema if schema is not None else like.schema)
