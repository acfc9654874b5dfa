"""Ledger of a beauty salon: revenue and cost per service line, cost item and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators._util import safe_div
from quarry.sources.tables import read_table


def cost_structure(ledger: DataFrame) -> DataFrame:
    """Revenue, cost, profit and shares of the ledger's totals. Entries with the same
    entry_id count once; those without a service line or cost item form a row of their own."""
    entries = ledger.dropDuplicates(["entry_id"])

    def label(name: str):
        return F.nullif(F.trim(F.lower(name)), F.lit(""))

    values = {"service_line": label("service_line"), "cost_item": label("cost_item"),
              "month": F.date_format("entry_date", "yyyy-MM")}
    long = entries.select("revenue", "cost", F.explode(F.array(*[
        F.struct(F.lit(s).alias("section"), v.alias("value")) for s, v in values.items()])).alias("_s"))
    per = long.groupBy("_s.section", "_s.value").agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
                                                     F.coalesce(F.sum("cost"), F.lit(0.0)).alias("cost"))
    # Every section adds up to the ledger's totals.
    totals = per.groupBy("section").agg(F.sum("revenue").alias("_revenue"), F.sum("cost").alias("_cost"))
    return per.join(F.broadcast(totals), on="section").select(
        "section", "value", "revenue", "cost", (F.col("revenue") - F.col("cost")).alias("profit"),
        safe_div(F.col("revenue"), F.col("_revenue")).alias("revenue_share"),
        safe_div(F.col("cost"), F.col("_cost")).alias("cost_share"))


def salon_cost_structure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and cost shares per service line, cost item and month."""
    return cost_structure(read_table(spark, base_dir, "salon_ledger"))


# ------------------------------------- the same result in DuckDB SQL (used by the tests)

SALON_COST_STRUCTURE_SQL = """
WITH d AS (SELECT DISTINCT ON (entry_id) * FROM salon_ledger),
long AS (SELECT 'service_line' AS section, nullif(trim(lower(service_line)), '') AS value, revenue, cost FROM d
         UNION ALL SELECT 'cost_item', nullif(trim(lower(cost_item)), ''), revenue, cost FROM d
         UNION ALL SELECT 'month', strftime(entry_date, '%Y-%m'), revenue, cost FROM d),
g AS (SELECT section, value, coalesce(sum(revenue), 0) AS revenue, coalesce(sum(cost), 0) AS cost FROM long GROUP BY ALL),
t AS (SELECT sum(revenue) AS r, sum(cost) AS c FROM d)
SELECT section, value, revenue, cost, revenue - cost AS profit, CASE WHEN r <> 0 THEN revenue / r END AS revenue_share,
       CASE WHEN c <> 0 THEN cost / c END AS cost_share FROM g, t
"""
