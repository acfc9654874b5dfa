"""Online-game purchases: paying players per character race and the popularity of items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators._util import attach_one_row, safe_div
from quarry.operators.quantiles import descending_rank, quantile_columns
from quarry.sources.tables import read_table


def payer_share(rows: DataFrame) -> DataFrame:
    """Players, payers and spending per race, a missing race included. Purchases without a
    positive amount are counted as anomalous and left out of the spending figures."""
    # Quantiles skip null groups, so a missing race gets a key of its own.
    race = F.coalesce(F.concat(F.lit("="), F.col("race")), F.lit(""))
    data = rows.distinct().withColumn("_race", race)
    bought, sound = F.col("purchase_id").isNotNull(), F.col("purchase_id").isNotNull() & (F.col("amount") > 0)
    payer = F.when(F.col("payer") == 1, F.col("player_id"))
    per = data.groupBy("_race").agg(
        F.first("race").alias("race"), F.count_distinct("player_id").alias("players"),
        F.count_distinct(payer).alias("payers"), F.count_if(bought).alias("purchases"), F.count_if(sound).alias("_sound"),
        F.count_distinct(F.when(sound, F.col("player_id"))).alias("buyers"),
        F.avg(F.when(sound, F.col("amount"))).alias("mean_amount"))
    medians = quantile_columns(data.where(sound), "amount", {"median_amount": 0.5}, "_race")
    overall = rows.agg(safe_div(F.count_distinct(payer), F.count_distinct("player_id")).alias("overall_payer_share"))
    return attach_one_row(per.join(medians, on="_race", how="left"), overall).select(
        "race", "players", "payers", safe_div(F.col("payers"), F.col("players")).alias("payer_share"),
        "overall_payer_share", "purchases", (F.col("purchases") - F.col("_sound")).alias("anomalous_purchases"), "buyers",
        safe_div(F.col("_sound"), F.col("buyers")).alias("purchases_per_buyer"), "mean_amount", "median_amount")


def item_popularity(rows: DataFrame) -> DataFrame:
    """Purchases, buyers and spending per item, ranked by purchases."""
    data = rows.where(F.col("purchase_id").isNotNull() & (F.col("amount") > 0)).distinct()
    total = data.agg(F.count(F.lit(1)).alias("_purchases"), F.count_distinct("player_id").alias("_buyers"))
    items = data.where(F.col("item").isNotNull())
    per = items.groupBy("item").agg(F.count(F.lit(1)).alias("purchases"), F.count_distinct("player_id").alias("buyers"),
                                    F.sum("amount").alias("spent"))
    medians = quantile_columns(items, "amount", {"median_amount": 0.5}, "item")
    return descending_rank(attach_one_row(per.join(medians, on="item"), total), "purchases", name="popularity_rank").select(
        "item", "purchases", safe_div(F.col("purchases"), F.col("_purchases")).alias("purchase_share"), "buyers",
        safe_div(F.col("buyers"), F.col("_buyers")).alias("buyer_share"), "spent", "median_amount", "popularity_rank")


def payer_share_by_race(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of paying players and their spending per character race."""
    return payer_share(read_table(spark, base_dir, "game_purchases"))


def game_item_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which items players buy, by purchases, buyers and spending."""
    return item_popularity(read_table(spark, base_dir, "game_purchases"))


# ------------------------------------- the same results in DuckDB SQL (used by the tests)

PAYER_SHARE_BY_RACE_SQL = """
WITH d AS (SELECT DISTINCT *, purchase_id IS NOT NULL AND coalesce(amount > 0, false) AS sound FROM game_purchases),
g AS (SELECT race, count(DISTINCT player_id) AS players, count(DISTINCT player_id) FILTER (WHERE payer = 1) AS payers,
             count(purchase_id) AS purchases, count(*) FILTER (WHERE sound) AS s,
             count(DISTINCT player_id) FILTER (WHERE sound) AS buyers, avg(amount) FILTER (WHERE sound) AS mean_amount,
             quantile_cont(amount, 0.5) FILTER (WHERE sound) AS median_amount FROM d GROUP BY race)
SELECT race, players, payers, CASE WHEN players > 0 THEN payers / players END AS payer_share,
       (SELECT count(DISTINCT player_id) FILTER (WHERE payer = 1) / count(DISTINCT player_id) FROM d) AS overall_payer_share,
       purchases, purchases - s AS anomalous_purchases, buyers, CASE WHEN buyers > 0 THEN s / buyers END AS purchases_per_buyer,
       mean_amount, median_amount FROM g
"""

GAME_ITEM_POPULARITY_SQL = """
WITH d AS (SELECT DISTINCT * FROM game_purchases WHERE purchase_id IS NOT NULL AND amount > 0)
SELECT item, count(*) AS purchases, count(*) / (SELECT count(*) FROM d) AS purchase_share,
       count(DISTINCT player_id) AS buyers, count(DISTINCT player_id) / (SELECT count(DISTINCT player_id) FROM d) AS buyer_share,
       sum(amount) AS spent, quantile_cont(amount, 0.5) AS median_amount, rank() OVER (ORDER BY count(*) DESC) AS popularity_rank
FROM d WHERE item IS NOT NULL GROUP BY item
"""
