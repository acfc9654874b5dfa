"""Merge streamed order deliveries into a table keyed by order_id, latest version wins.

The target is hash-partitioned into buckets of order_id and versioned: each
micro-batch reads the latest committed version of the buckets it touches, keeps the
latest row per order_id (by loaded_at) of both, and appends the merged buckets as a new
committed version. A run merges all waiting deliveries at once, and rows are shuffled
once, by bucket. Nothing is rewritten in place, so a stop at any point leaves
the last committed state readable. The merge is idempotent (the latest loaded_at wins
whatever the arrival order), so replaying a delivery or resuming after a stop gives
the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from quarry.sources.schemas import SCHEMAS
from quarry.sources.versioned import new_version, read_latest, write_version
from quarry.streaming.common import read_deliveries, run_to_completion, touched_values

ORDER_COLUMNS = SCHEMAS["ticket_orders"].fieldNames()


def latest_per_key(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    """The row with the largest ``version`` per key; rows equal in key and version are
    identical, so any of them will do."""
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.groupBy(*keys).agg(F.max_by(row, F.col(version)).alias("_row")).select("_row.*")


def run_order_upsert(spark: SparkSession, source: str, out_dir: str, buckets: int = 64,
                     files_per_batch: int | None = None) -> DataFrame:
    """Maintain ``out_dir/target``: one row per order_id, its latest delivered version."""
    target_root = f"{out_dir}/target"
    target_schema = StructType([*SCHEMAS["ticket_orders"].fields, StructField("bucket", IntegerType(), True)])

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("bucket", F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int"))
        touched = touched_values(rows, "bucket")
        if not touched:
            return
        current = read_latest(spark, target_root, target_schema, per=["bucket"])
        if current is not None:
            rows = rows.unionByName(current.where(F.col("bucket").isin(touched)))
        merged = latest_per_key(rows.repartition("bucket"), ["bucket", "order_id"], "loaded_at")
        write_version(merged, target_root, new_version(), partition_by=["bucket"], clustered=True)

    run_to_completion(read_deliveries(spark, source, SCHEMAS["ticket_orders"], files_per_batch), handle,
                      f"{out_dir}/_checkpoint")
    table = read_latest(spark, target_root, target_schema, per=["bucket"])
    return (table if table is not None else spark.createDataFrame([], target_schema)).select(*ORDER_COLUMNS)
