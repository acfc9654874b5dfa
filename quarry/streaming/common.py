"""Shared pieces of the incremental jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_deliveries(spark: SparkSession, source: str, schema: StructType,
                    files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files under ``source`` (a folder or a glob of folders), oldest first.

    All files that wait when a run starts are one micro-batch. Each micro-batch reads stored state
    again and writes a new version of it, so with ``files_per_batch`` files in each a long backlog
    costs the square of its size."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_to_completion(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        condition = getattr(error, "getCondition", None) or getattr(error, "getErrorClass")
        if condition() == "PATH_NOT_FOUND":
            return None
        raise


def touched_values(df: DataFrame, column: str) -> list:
    """Distinct values of a low-cardinality column of one micro-batch (its days or
    buckets), used to prune state partitions."""
    return [r[0] for r in df.select(column).distinct().collect()]


def day_filter(column: str, days: list):
    return F.col(column).isin(days) if days else F.lit(False)
