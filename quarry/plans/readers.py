"""Reader activity in two cities: one row per reader (first in export order), summary
statistics, kernel densities and a one-sided rank test between the cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.clean import dedup_keep_first
from quarry.operators.inference import kde_density, mann_whitney_u
from quarry.operators.quality import copy_count
from quarry.operators.quantiles import describe_numeric
from quarry.session import scratch_path
from quarry.sources.tables import read_table
from quarry.sources.versioned import read_output, write_table

# The two cities compared: is reading time in the first greater than in the second?
FIRST_CITY, SECOND_CITY = "Звонореченск", "Лесногорье"
ALPHA = 0.05


def _readers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "reader_hours")


def one_row_per_reader(activity: DataFrame) -> DataFrame:
    return dedup_keep_first(activity, ["puid"], ["rec_no"]).select("puid", "rec_no", "city", "hours")


def repeated_readers(activity: DataFrame) -> DataFrame:
    """Rows beyond the first per reader, before and after deduplication."""
    before = copy_count(activity, ["puid"]).select(F.col("copies").alias("repeated_before"))
    after = copy_count(one_row_per_reader(activity), ["puid"]).select(F.col("copies").alias("repeated_after"))
    return before.crossJoin(after)


def rank_test(readers: DataFrame) -> DataFrame:
    test = mann_whitney_u(readers, "city", "hours", FIRST_CITY, SECOND_CITY)
    return test.withColumn("reject", F.col("p_value") < ALPHA)


def reader_hours_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One activity row per reader: the first in export order."""
    return one_row_per_reader(_readers(spark, base_dir))


def reader_hours_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of reading hours per city, one row per reader."""
    return describe_numeric(reader_hours_dedup(spark, base_dir), "hours", "city")


def reader_hours_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of hours per city on 200 points clipped to 0-50 hours."""
    return kde_density(reader_hours_dedup(spark, base_dir), "hours", "city", points=200, clip=(0, 50))


def reader_hours_rank_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicate readers, then test whether the first city reads more."""
    return rank_test(reader_hours_dedup(spark, base_dir))


def reader_hours_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated reader ids before and after keeping one row per reader."""
    return repeated_readers(_readers(spark, base_dir))


def write_readers(spark: SparkSession, base_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Job: write one row per reader to ``out_dir/readers`` and the repeated reader ids before
    and after to ``out_dir/repeats``; return both written tables."""
    readers, repeats = reader_hours_dedup(spark, base_dir), reader_hours_repeats(spark, base_dir)
    write_table(readers, f"{out_dir}/readers")
    write_table(repeats, f"{out_dir}/repeats")
    return read_output(spark, f"{out_dir}/readers", readers), read_output(spark, f"{out_dir}/repeats", repeats)


def readers_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per reader as the reader job wrote it, in a new shared folder."""
    return write_readers(spark, base_dir, scratch_path(spark, "readers"))[0]


# ------------------------------------- the same results in DuckDB SQL (used by the tests)

READER_HOURS_DEDUP_SQL = """
SELECT puid, rec_no, city, hours FROM reader_hours QUALIFY row_number() OVER (PARTITION BY puid ORDER BY rec_no) = 1
"""

READER_HOURS_DESCRIBE_SQL = f"""
WITH d AS ({READER_HOURS_DEDUP_SQL.strip()})
SELECT city, count(*) AS n, avg(hours) AS mean, CASE WHEN count(*) > 1 THEN stddev_samp(hours) END AS std,
       min(hours) AS min, quantile_cont(hours, 0.25) AS q25, quantile_cont(hours, 0.5) AS median,
       quantile_cont(hours, 0.75) AS q75, max(hours) AS max
FROM d WHERE hours IS NOT NULL AND city IS NOT NULL GROUP BY city
"""

READER_HOURS_DENSITY_SQL = f"""
WITH d AS ({READER_HOURS_DEDUP_SQL.strip()}),
s AS (SELECT city, count(*) AS n, stddev_samp(hours) * pow(count(*), -0.2) AS h, min(hours) AS lo, max(hours) AS hi
      FROM d GROUP BY city HAVING count(*) >= 2 AND stddev_samp(hours) > 0),
g AS (SELECT city, n, h, CAST(p.point AS INTEGER) AS point,
             greatest(lo - 3 * h, 0) + (least(hi + 3 * h, 50) - greatest(lo - 3 * h, 0)) * p.point / 199 AS hours
      FROM s, range(200) p(point))
SELECT g.city, g.point, g.hours,
       sum(exp(-0.5 * ((g.hours - d.hours) / g.h) * ((g.hours - d.hours) / g.h)) / sqrt(2 * pi())) / (g.n * g.h)
         AS density
FROM g JOIN d ON g.city = d.city GROUP BY g.city, g.point, g.hours, g.n, g.h
"""

# Rank-sum statistic U of the rank test; z and p-values are checked against closed forms.
READER_HOURS_U_SQL = f"""
WITH d AS ({READER_HOURS_DEDUP_SQL.strip()}),
r AS (SELECT city, rank() OVER (ORDER BY hours) + (count(*) OVER (PARTITION BY hours) - 1) / 2.0 AS mid_rank
      FROM d WHERE city IN ('{FIRST_CITY}', '{SECOND_CITY}'))
SELECT count(*) FILTER (WHERE city = '{FIRST_CITY}') AS n1, count(*) FILTER (WHERE city = '{SECOND_CITY}') AS n2,
       sum(mid_rank) FILTER (WHERE city = '{FIRST_CITY}')
         - count(*) FILTER (WHERE city = '{FIRST_CITY}') * (count(*) FILTER (WHERE city = '{FIRST_CITY}') + 1) / 2.0
         AS u
FROM r
"""
