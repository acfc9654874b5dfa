"""Game catalogue: profile the raw export, clean it, impute regional sales, slice
2000-2013, band user and critic scores, rank platforms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.flags import score_band
from quarry.functions.parsing import coerce_numeric
from quarry.operators.aggregate import top_k
from quarry.operators.clean import impute_group_mean
from quarry.operators.quality import copy_count, distinct_values, null_profile, row_attrition, schema_profile
from quarry.operators.sampling import sample_rows
from quarry.session import materialize, scratch_path
from quarry.sources.schemas import SCHEMAS
from quarry.sources.tables import read_table
from quarry.sources.versioned import read_output, write_table

RAW_COLUMNS = SCHEMAS["games"].fieldNames()
# Score bands: high, medium, low, and no score.
USER_BANDS = [(8, 10, True, "высокая оценка"), (3, 8, False, "средняя оценка"), (0, 3, False, "низкая оценка")]
CRITIC_BANDS = [(80, 100, True, "высокая оценка"), (30, 80, False, "средняя оценка"), (0, 30, False, "низкая оценка")]
NO_SCORE = "нет оценки"
SLICE = (2000, 2013)


def _games(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "games")


# ---------------------------------------------------------------- transforms

def numeric(raw: DataFrame) -> DataFrame:
    """Text sales and user scores as numbers; non-numeric tokens become null."""
    return raw.withColumns({c: coerce_numeric(c) for c in ["eu_sales", "jp_sales", "user_score"]})


def with_year(df: DataFrame) -> DataFrame:
    return df.where(F.col("year_of_release").isNotNull()).withColumn(
        "year_of_release", F.col("year_of_release").cast("int"))


def impute_sales(df: DataFrame) -> DataFrame:
    return impute_group_mean(df, ["eu_sales", "jp_sales"], ["platform", "year_of_release"])


def complete(raw: DataFrame) -> DataFrame:
    """Typed rows with a year, imputed sales, and a name and genre."""
    imputed = impute_sales(with_year(numeric(raw)))
    return imputed.where(F.col("name").isNotNull() & F.col("genre").isNotNull())


def clean_games(raw: DataFrame) -> DataFrame:
    cased = complete(raw).withColumns({"name": F.lower("name"), "genre": F.lower("genre"),
                                       "rating": F.upper("rating")})
    return cased.select(*RAW_COLUMNS).distinct()


def in_slice(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("year_of_release").between(*SLICE))


def score_bands(clean: DataFrame) -> DataFrame:
    sliced = in_slice(clean)
    long = sliced.select(F.explode(F.array(
        F.struct(F.lit("user").alias("score_kind"),
                 score_band("user_score", USER_BANDS, NO_SCORE).alias("band")),
        F.struct(F.lit("critic").alias("score_kind"),
                 score_band("critic_score", CRITIC_BANDS, NO_SCORE).alias("band")),
    )).alias("_b")).select("_b.*")
    return long.groupBy("score_kind", "band").agg(F.count(F.lit(1)).alias("games"))


def top_platforms(clean: DataFrame, k: int = 7) -> DataFrame:
    per = in_slice(clean).groupBy("platform").agg(F.count(F.lit(1)).alias("games"))
    return top_k(per, [F.col("games").desc(), F.col("platform").asc()], k).select(
        F.col("rank").cast("int"), "platform", "games")


def attrition(raw: DataFrame) -> DataFrame:
    return row_attrition([("raw", raw), ("complete", complete(raw)), ("distinct", clean_games(raw))])


# ------------------------------------------------------------------- queries

def games_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean catalogue: typed, complete, imputed, case-normalised, distinct."""
    return clean_games(_games(spark, base_dir))


def games_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per raw column."""
    return null_profile(_games(spark, base_dir))


def games_distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct stored values, null included, of the categorical columns."""
    return distinct_values(_games(spark, base_dir), ["platform", "genre", "rating", "user_score"])


def games_copy_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-row repeats of the raw catalogue."""
    return copy_count(_games(spark, base_dir))


def games_row_attrition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows before and after each cleaning stage."""
    return attrition(_games(spark, base_dir))


def games_sales_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    """EU and Japan sales with gaps filled by the platform-and-year mean."""
    df = with_year(_games(spark, base_dir).withColumns(
        {c: coerce_numeric(c) for c in ["eu_sales", "jp_sales"]}))
    return impute_sales(df).select("platform", "year_of_release", "eu_sales", "jp_sales")


def games_score_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean 2000-2013 games per user-score and critic-score band."""
    return score_bands(games_clean(spark, base_dir))


def games_top_platforms(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven platforms with most clean 2000-2013 games."""
    return top_platforms(games_clean(spark, base_dir))


def games_schema_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name, type and non-null count of each raw column."""
    return schema_profile(_games(spark, base_dir))


def games_sample_rows(spark: SparkSession, base_dir: str, n: int = 5, seed: int = 20240101) -> DataFrame:
    """A repeatable uniform sample of raw rows for a quick look."""
    return sample_rows(_games(spark, base_dir), n, seed)


def games_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole catalogue job as one long table: (section, item, value). The clean
    catalogue is written once to the shared folder and the sections read it."""
    raw = _games(spark, base_dir)
    clean = materialize(clean_games(raw), "games-report-clean")
    parts = [
        attrition(raw).select(F.lit("row_attrition").alias("section"), F.col("stage").alias("item"),
                              F.col("rows").cast("double").alias("value")),
        null_profile(raw).select(F.lit("missing_share").alias("section"), F.col("column_name").alias("item"),
                                 F.col("share").alias("value")),
        score_bands(clean).select(F.concat_ws(":", F.lit("score_band"), "score_kind").alias("section"),
                                  F.col("band").alias("item"), F.col("games").cast("double").alias("value")),
        top_platforms(clean).select(F.lit("top_platform").alias("section"), F.col("platform").alias("item"),
                                    F.col("games").cast("double").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_clean_games(spark: SparkSession, base_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Job: read the raw catalogue (sales and user scores as text), write the clean
    catalogue and the per-stage row counts under ``out_dir``; return both written tables."""
    raw = _games(spark, base_dir)
    clean, stages = clean_games(raw), attrition(raw)
    write_table(clean, f"{out_dir}/games_clean")
    write_table(stages, f"{out_dir}/games_row_attrition")
    return read_output(spark, f"{out_dir}/games_clean", clean), read_output(spark, f"{out_dir}/games_row_attrition", stages)


def run_games_cleaning(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Run :func:`write_clean_games` and return the rows kept after each stage."""
    return write_clean_games(spark, base_dir, out_dir)[1]


def games_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean catalogue as the cleaning job wrote it, in a new shared folder."""
    return write_clean_games(spark, base_dir, scratch_path(spark, "games"))[0]


# ------------------------------------- the same results in DuckDB SQL (used by the tests)

_NUM = "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') " \
       "THEN CAST(trim({c}) AS DOUBLE) END"

_TYPED_SQL = f"""
SELECT name, platform, CAST(year_of_release AS INTEGER) AS year_of_release, genre, na_sales,
       {_NUM.format(c='eu_sales')} AS eu_sales, {_NUM.format(c='jp_sales')} AS jp_sales, other_sales,
       critic_score, {_NUM.format(c='user_score')} AS user_score, rating
FROM games WHERE year_of_release IS NOT NULL
"""

_IMPUTED_SQL = f"""
WITH typed AS ({_TYPED_SQL}),
m AS (SELECT platform, year_of_release, avg(eu_sales) AS meu, avg(jp_sales) AS mjp FROM typed GROUP BY ALL)
SELECT t.name, t.platform, t.year_of_release, t.genre, t.na_sales, coalesce(t.eu_sales, m.meu) AS eu_sales,
       coalesce(t.jp_sales, m.mjp) AS jp_sales, t.other_sales, t.critic_score, t.user_score, t.rating
FROM typed t LEFT JOIN m ON t.platform = m.platform AND t.year_of_release = m.year_of_release
"""

GAMES_CLEAN_SQL = f"""
WITH imp AS ({_IMPUTED_SQL})
SELECT DISTINCT lower(name) AS name, platform, year_of_release, lower(genre) AS genre, na_sales, eu_sales,
       jp_sales, other_sales, critic_score, user_score, upper(rating) AS rating
FROM imp WHERE name IS NOT NULL AND genre IS NOT NULL
"""

GAMES_SALES_IMPUTE_SQL = f"""
WITH imp AS ({_IMPUTED_SQL}) SELECT platform, year_of_release, eu_sales, jp_sales FROM imp
"""

GAMES_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS missing, "
    f"(count(*) - count({c})) / count(*) AS share FROM games" for c in RAW_COLUMNS)

GAMES_DISTINCT_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS rows FROM games GROUP BY {c}"
    for c in ["platform", "genre", "rating", "user_score"])

GAMES_COPY_COUNT_SQL = """
SELECT count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM games)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM games)) AS copies FROM games
"""

GAMES_ROW_ATTRITION_SQL = f"""
WITH s AS (
  SELECT 1 AS step, 'raw' AS stage, (SELECT count(*) FROM games) AS rows
  UNION ALL SELECT 2, 'complete', (SELECT count(*) FROM ({_IMPUTED_SQL}) WHERE name IS NOT NULL AND genre IS NOT NULL)
  UNION ALL SELECT 3, 'distinct', (SELECT count(*) FROM ({GAMES_CLEAN_SQL})))
SELECT CAST(step AS INTEGER) AS step, stage, rows,
       coalesce(lag(rows) OVER (ORDER BY step) - rows, 0) AS removed,
       coalesce(lag(rows) OVER (ORDER BY step) - rows, 0) / first(rows) OVER (ORDER BY step) AS removed_share
FROM s
"""

_BAND = """CASE WHEN {c} >= {h} AND {c} <= {t} THEN 'высокая оценка' WHEN {c} >= {m} AND {c} < {h} THEN 'средняя оценка'
          WHEN {c} >= 0 AND {c} < {m} THEN 'низкая оценка' ELSE 'нет оценки' END"""

GAMES_SCORE_BANDS_SQL = f"""
WITH c AS ({GAMES_CLEAN_SQL}), s AS (SELECT * FROM c WHERE year_of_release BETWEEN 2000 AND 2013)
SELECT 'user' AS score_kind, {_BAND.format(c='user_score', h=8, t=10, m=3)} AS band, count(*) AS games FROM s GROUP BY 2
UNION ALL
SELECT 'critic', {_BAND.format(c='critic_score', h=80, t=100, m=30)}, count(*) FROM s GROUP BY 2
"""

GAMES_TOP_PLATFORMS_SQL = f"""
WITH c AS ({GAMES_CLEAN_SQL})
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, platform) AS INTEGER) AS rank, platform, count(*) AS games
FROM c WHERE year_of_release BETWEEN 2000 AND 2013 GROUP BY platform ORDER BY games DESC, platform LIMIT 7
"""

GAMES_SCHEMA_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{f.name}' AS column_name, "
    f"'{f.dataType.simpleString()}' AS data_type, count({f.name}) AS non_null, count(*) AS rows FROM games"
    for i, f in enumerate(SCHEMAS["games"].fields))
