"""Flats for sale: time on market, months of publication and removal, and towns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators._util import safe_div
from quarry.operators.quantiles import descending_rank, quantile_columns
from quarry.sources.tables import read_table

MEDIANS = {"days_exposition": "median_days", "price": "median_price", "area": "median_area", "rooms": "median_rooms"}


def market_sections(listings: DataFrame) -> DataFrame:
    """One row per section and value: listings, their share, medians and rank by listings."""
    days, first = F.col("days_exposition"), F.col("first_day_exposition")
    values = {
        "time_on_market": F.when(days.isNull(), "open").when(days <= 30, "up to 30").when(days <= 90, "31 to 90")
        .when(days <= 180, "91 to 180").otherwise("over 180"),
        "month_published": F.month(first).cast("string"),
        "month_removed": F.month(F.date_add(first, days)).cast("string"),
        "town": F.nullif(F.trim("town"), F.lit("")),
    }
    long = listings.select(*MEDIANS, F.explode(F.array(*[
        F.struct(F.lit(s).alias("section"), v.alias("value")) for s, v in values.items()])).alias("_s")).select(
        "_s.*", *MEDIANS).where(F.col("value").isNotNull())
    counts = long.groupBy("section", "value").agg(F.count(F.lit(1)).alias("listings"),
                                                  F.count("days_exposition").alias("_removed"))
    figures = long.select("section", F.col("value").alias("item"), F.explode(F.array(*[
        F.struct(F.lit(n).alias("figure"), F.col(c).cast("double").alias("x")) for c, n in MEDIANS.items()
    ])).alias("_f")).select("section", "item", "_f.*")
    medians = quantile_columns(figures, "x", {"median": 0.5}, ["section", "item", "figure"]).groupBy(
        "section", F.col("item").alias("value")).agg(*[F.max(F.when(F.col("figure") == n, F.col("median"))).alias(n) for n in MEDIANS.values()])
    totals = counts.groupBy("section").agg(F.sum("listings").alias("_total"))
    joined = counts.join(medians, on=["section", "value"], how="left").join(F.broadcast(totals), on="section")
    return descending_rank(joined, "listings", "section", "activity_rank").select(
        "section", "value", "listings", safe_div(F.col("listings"), F.col("_total")).alias("share"),
        safe_div(F.col("_removed"), F.col("listings")).alias("removed_share"), *MEDIANS.values(), "activity_rank")


def listing_days_on_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flats for sale by time on market, month and town."""
    return market_sections(read_table(spark, base_dir, "real_estate_listings"))


# ------------------------------------- the same result in DuckDB SQL (used by the tests)

LISTING_DAYS_ON_MARKET_SQL = """
WITH long AS (
  SELECT 'time_on_market' AS section, CASE WHEN days_exposition IS NULL THEN 'open' WHEN days_exposition <= 30 THEN 'up to 30'
    WHEN days_exposition <= 90 THEN '31 to 90' WHEN days_exposition <= 180 THEN '91 to 180' ELSE 'over 180' END AS value, *
  FROM real_estate_listings
  UNION ALL SELECT 'month_published', CAST(month(first_day_exposition) AS VARCHAR), * FROM real_estate_listings
  UNION ALL SELECT 'month_removed', CAST(month(first_day_exposition + days_exposition) AS VARCHAR), * FROM real_estate_listings
  UNION ALL SELECT 'town', nullif(trim(town), ''), * FROM real_estate_listings)
SELECT section, value, count(*) AS listings, count(*) / sum(count(*)) OVER (PARTITION BY section) AS share,
       count(days_exposition) / count(*) AS removed_share, quantile_cont(CAST(days_exposition AS DOUBLE), 0.5) AS median_days,
       quantile_cont(price, 0.5) AS median_price, quantile_cont(area, 0.5) AS median_area,
       quantile_cont(CAST(rooms AS DOUBLE), 0.5) AS median_rooms,
       rank() OVER (PARTITION BY section ORDER BY count(*) DESC) AS activity_rank
FROM long WHERE value IS NOT NULL GROUP BY section, value
"""
