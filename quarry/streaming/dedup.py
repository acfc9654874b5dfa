"""Streaming deduplication of whole rows, however late a repeat arrives.

The output table itself is the memory of what was emitted: each batch keeps its
distinct rows that are not already in the output partitions of the same event day
(null equals null) and appends them. A replayed batch finds its rows already written
and appends nothing, so no row is ever emitted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarry.sources.schemas import SCHEMAS
from quarry.streaming.common import day_filter, read_deliveries, read_if_exists, run_to_completion, touched_values


def run_distinct_rows(spark: SparkSession, source: str, schema: StructType, out_dir: str, day: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Append every new distinct row of the stream to ``out_dir/output`` (partitioned by ``day``)."""
    output_path = f"{out_dir}/output"
    cols = schema.fieldNames()

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.distinct()
        days = touched_values(fresh, day)
        existing = read_if_exists(spark, output_path, schema)
        if existing is not None and days:
            seen = existing.where(day_filter(day, days))
            cond = [fresh[c].eqNullSafe(seen[c]) for c in cols]
            fresh = fresh.join(seen, on=cond, how="left_anti")
        fresh.write.mode("append").partitionBy(day).parquet(output_path)

    run_to_completion(read_deliveries(spark, source, schema, files_per_batch), handle, f"{out_dir}/_checkpoint")
    return read_if_exists(spark, output_path, schema).select(*cols)


def run_session_dedup(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Distinct app sessions from a stream of (possibly repeated) deliveries."""
    return run_distinct_rows(spark, source, SCHEMAS["app_sessions"], out_dir, "session_date", files_per_batch)
