"""Global shuffle of a corpus into shards of equal row counts.

Two passes, as for data larger than memory: rows are scattered by a seeded hash into buckets
that fit a task's memory, then each bucket is shuffled by Fisher-Yates and written. The
buckets follow each other, so a row's place in the whole order is known inside its bucket,
and shards are equal pieces of that order.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.text import read_corpus, text_of
from quarry.session import materialize, scratch_path

SHARDS = 16
SEED = 11
#: Text bytes that a bucket holds on average. A task keeps about four times as much in memory.
BUCKET_BYTES = 32 << 20


def shuffle_bucket(shards: int, rows: int, seed: int) -> Callable[[pa.Table], pa.Table]:
    """Shuffles the rows of one bucket and gives each its shard and its slot there."""

    def shuffled(table: pa.Table) -> pa.Table:
        # Rows arrive in any order; a fixed one first makes the shuffle repeatable.
        table = table.sort_by([("row_hash", "ascending")])
        bucket, start = table["bucket"][0].as_py(), table["start"][0].as_py()
        # Generator.permutation is a Fisher-Yates shuffle.
        order = np.random.Generator(np.random.PCG64([seed, bucket])).permutation(len(table))
        place = start + np.arange(len(table), dtype=np.int64)
        shard = place * shards // rows
        first = -(-shard * rows // shards)
        row = table["row"].combine_chunks().take(pa.array(order))
        return pa.table({"row": row, "shard": shard.astype(np.int32), "slot": place - first})

    return shuffled


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED, id_col: str = "doc_id",
                 text_col: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``docs`` in random order under ``path``, one ``shard=<n>`` folder per shard, and
    return the table read back, with ``shard`` and ``slot`` (0, 1, ... in each shard).

    Row counts of the shards differ by one at most. Every row is written once, repeated rows
    and null texts too. Columns of ``docs`` named shard or slot are replaced. An empty table
    writes no shard and returns no rows.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    row_hash = F.xxhash64(F.lit(seed), F.col(id_col), text_of(text_col))
    size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size[1] // bucket_bytes))
    bucket = F.pmod(row_hash, F.lit(buckets))
    counts = docs.select(bucket.alias("bucket")).groupBy("bucket").count()
    # One short row per bucket, so the window and the broadcast below stay small.
    starts = materialize(counts.select("bucket", (F.sum("count").over(Window.orderBy("bucket")) - F.col("count"))
                                       .alias("start")), "bucket-starts")
    packed = docs.select(F.struct("*").alias("row"), row_hash.alias("row_hash"), bucket.alias("bucket"))
    row_type = packed.schema["row"].dataType
    schema = T.StructType([T.StructField("row", row_type), T.StructField("shard", T.IntegerType()),
                           T.StructField("slot", T.LongType())])
    shuffled = (packed.join(F.broadcast(starts), "bucket").groupBy("bucket")
                .applyInArrow(shuffle_bucket(shards, size[0], seed), schema)
                .select("row.*", "shard", "slot"))
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    written = T.StructType([*docs.schema.fields, *schema.fields[2:], schema.fields[1]])
    return spark.read.schema(written).parquet(path)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document, read back from the written shards."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    placed = write_shards(docs, scratch_path(spark, "shards"))
    text = text_of("text")
    return placed.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
