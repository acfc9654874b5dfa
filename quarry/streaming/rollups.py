"""Per-day roll-ups kept current while rows stream in, late rows included.

Distinct counts cannot be merged from running totals, so each micro-batch first
reduces its rows to a compact partial (one row per day, segment and distinct key)
stored as a version of ``state/day=.../batch=...``; the day's result is then
recomputed from the latest partial of every batch of the days the batch touched and
appended as a new version of those days. A batch replayed after a restart writes a
newer version of its own partial, which replaces the old one for readers, so every
row counts exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators._util import safe_div
from quarry.sources.schemas import SCHEMAS
from quarry.sources.versioned import new_version, read_latest, write_version
from quarry.streaming.common import day_filter, read_deliveries, run_to_completion, touched_values


def incremental_day_rollup(spark: SparkSession, source: str, source_schema: StructType, out_dir: str,
                           day: str, partial: Callable[[DataFrame], DataFrame],
                           final: Callable[[DataFrame], DataFrame], files_per_batch: int | None = None) -> DataFrame:
    """Run a per-day roll-up over the deliveries in ``source``; returns the output table.

    ``partial`` reduces one batch (it must keep ``day``); ``final`` turns the partials
    of some days into those days' output rows. State and output are versioned tables:
    a batch run again after a restart adds a newer version of the same (day, batch)
    partial and of the same day rows, which is what readers then see.
    """
    state_root, output_root = f"{out_dir}/state", f"{out_dir}/output"
    holder: dict[str, StructType] = {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt = new_version()
        part = partial(batch).withColumn("batch", F.lit(batch_id).cast("bigint")).persist()
        if "state" not in holder:
            holder["state"] = part.schema
        days = touched_values(part, day)
        if days:
            write_version(part, state_root, attempt, partition_by=[day, "batch"])
            state = read_latest(spark, state_root, holder["state"], per=[day, "batch"]).where(day_filter(day, days))
            write_version(final(state), output_root, attempt, partition_by=[day])
        part.unpersist()

    run_to_completion(read_deliveries(spark, source, source_schema, files_per_batch), handle, f"{out_dir}/_checkpoint")
    out_schema = _output_schema(spark, final, partial, source_schema)
    result = read_latest(spark, output_root, out_schema, per=[day])
    return result if result is not None else spark.createDataFrame([], out_schema)


def _output_schema(spark: SparkSession, final, partial, source_schema: StructType) -> StructType:
    empty = spark.createDataFrame([], source_schema)
    part = partial(empty).withColumn("batch", F.lit(0).cast("bigint"))
    return final(part).schema


# ------------------------------------------------------------------ tickets

def ticket_partial(batch: DataFrame) -> DataFrame:
    return batch.groupBy("created_dt_msk", "currency_code", "user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("tickets_count").alias("tickets"),
        F.sum("revenue").alias("revenue"), F.count("revenue").alias("revenue_values"))


def ticket_final(state: DataFrame) -> DataFrame:
    per = state.groupBy("created_dt_msk", "currency_code").agg(
        F.sum("orders").alias("orders"), F.count_distinct("user_id").alias("buyers"),
        F.sum("tickets").alias("tickets"), F.sum("revenue").alias("revenue"),
        F.sum("revenue_values").alias("_values"))
    return per.select("currency_code", F.col("orders").cast("bigint"), F.col("buyers").cast("bigint"),
                      F.col("tickets").cast("bigint"),
                      F.when(F.col("_values") > 0, F.col("revenue")).alias("revenue"), "created_dt_msk")


def run_ticket_daily_totals(spark: SparkSession, source: str, out_dir: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Daily orders, distinct buyers, tickets and revenue per currency over streamed
    ticket orders; event time is the order's own date, so late rows update their day."""
    out = incremental_day_rollup(spark, source, SCHEMAS["ticket_orders"], out_dir, "created_dt_msk",
                                 ticket_partial, ticket_final, files_per_batch)
    return out.select("created_dt_msk", "currency_code", "orders", "buyers", "tickets", "revenue")


# ------------------------------------------------------------------ A/B test

def session_partial(batch: DataFrame) -> DataFrame:
    test = batch.where(F.col("test_group").isNotNull())
    return test.select("session_date", "test_group", "session_id", "user_id",
                       (F.col("page_counter") >= 4).alias("good")).distinct()


def session_final(state: DataFrame) -> DataFrame:
    per = state.groupBy("session_date", "test_group").agg(
        F.count_distinct("session_id").alias("sessions"), F.count_distinct("user_id").alias("users"),
        F.count_distinct(F.when(F.col("good"), F.col("session_id"))).alias("good_sessions"))
    return per.select("test_group", "sessions", "users", "good_sessions",
                      safe_div(F.col("good_sessions"), F.col("sessions")).alias("good_rate"), "session_date")


def run_ab_daily_monitor(spark: SparkSession, source: str, out_dir: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Per day and arm: distinct sessions, users and good sessions of streamed test
    sessions, current after every batch; repeated deliveries count once."""
    out = incremental_day_rollup(spark, source, SCHEMAS["app_sessions"], out_dir, "session_date",
                                 session_partial, session_final, files_per_batch)
    return out.select("session_date", "test_group", "sessions", "users", "good_sessions", "good_rate")


