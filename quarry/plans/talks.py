"""Conference talks: popular topics and speakers, speakers per event and talk length."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators._util import safe_div
from quarry.operators.quantiles import descending_rank
from quarry.sources.tables import read_table


def topic_popularity(talks: DataFrame) -> DataFrame:
    """Talks, speakers, length and views per topic, event and speaker, and over all talks.
    A talk counts once under each of its tags; case and outer spaces of tags don't matter."""
    tags = F.array_distinct(F.transform("topic_tags", lambda t: F.trim(F.lower(t))))
    topics = F.transform(F.filter(tags, lambda t: t.isNotNull() & (t != "")),
                         lambda t: F.struct(F.lit("topic").alias("section"), t.alias("value")))

    def one(section: str, value):
        return F.struct(F.lit(section).alias("section"), value.cast("string").alias("value"))

    fixed = F.filter(F.array(one("event", F.col("event")), one("speaker", F.col("speaker"))),
                     lambda s: s["value"].isNotNull())
    sections = F.concat(F.array(one("all", F.lit(None))), fixed, F.coalesce(topics, F.array().cast(
        "array<struct<section:string,value:string>>")))
    long = talks.select("event", "speaker", "duration_s", "views", F.explode(sections).alias("_s")).select("*", "_s.*")
    pair = F.when(F.col("event").isNotNull() & F.col("speaker").isNotNull(), F.struct("event", "speaker"))
    per = long.groupBy("section", "value").agg(
        F.count(F.lit(1)).alias("talks"), F.count_distinct("speaker").alias("speakers"),
        safe_div(F.count_distinct(pair), F.count_distinct("event")).alias("speakers_per_event"),
        (F.avg("duration_s") / 60).alias("mean_minutes"), F.coalesce(F.sum("views"), F.lit(0)).alias("views"),
        F.avg("views").alias("mean_views"))
    return descending_rank(per, "views", "section", "popularity_rank").select(
        "section", "value", "talks", "speakers", "speakers_per_event", "mean_minutes", "views", "mean_views",
        "popularity_rank")


def talk_topic_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most popular talk topics, events and speakers."""
    return topic_popularity(read_table(spark, base_dir, "conference_talks"))


# ------------------------------------- the same result in DuckDB SQL (used by the tests)

TALK_TOPIC_POPULARITY_SQL = """
WITH n AS (SELECT *, row_number() OVER () AS r FROM conference_talks),
t AS (SELECT DISTINCT r, nullif(trim(lower(tag)), '') AS value FROM (SELECT r, unnest(topic_tags) AS tag FROM n)),
long AS (SELECT 'topic' AS section, t.value, n.* FROM t JOIN n USING (r) WHERE t.value IS NOT NULL
         UNION ALL SELECT 'event', event, * FROM n WHERE event IS NOT NULL
         UNION ALL SELECT 'speaker', speaker, * FROM n WHERE speaker IS NOT NULL
         UNION ALL SELECT 'all', NULL, * FROM n)
SELECT section, value, count(*) AS talks, count(DISTINCT speaker) AS speakers,
       CASE WHEN count(event) > 0 THEN count(DISTINCT (event, speaker)) FILTER (WHERE event IS NOT NULL AND speaker IS NOT NULL)
            / count(DISTINCT event) END AS speakers_per_event,
       avg(duration_s) / 60 AS mean_minutes, CAST(coalesce(sum(views), 0) AS BIGINT) AS views, avg(views) AS mean_views,
       rank() OVER (PARTITION BY section ORDER BY coalesce(sum(views), 0) DESC) AS popularity_rank
FROM long GROUP BY section, value
"""
