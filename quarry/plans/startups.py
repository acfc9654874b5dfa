"""Startup funding: load the source tables by name, split the pre-joined company and
round table, audit join keys, education coverage by company size, token-price sales,
category spread of funding and rounds by status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.flags import all_missing_flag, missing_flags, size_band
from quarry.operators._util import safe_div
from quarry.operators.aggregate import rank_rows, value_counts
from quarry.operators.clean import dedup_keep_first, fill_missing, sentinel_to_null, split_entity
from quarry.operators.joins import key_overlap, key_overlap_many, role_overlap, shared_values
from quarry.operators.quality import row_attrition
from quarry.operators.quantiles import exact_quantiles, group_median, iqr_fences, quantile_columns
from quarry.session import materialize, scratch_path
from quarry.sources.schemas import COMPANY_COLUMNS, ROUND_COLUMNS
from quarry.sources.tables import load_named_tables, read_table
from quarry.sources.versioned import read_output, write_table

# Tables the funding analysis asks for, in order; the last three may be absent.
STARTUP_TABLES = ["company_rounds", "acquisitions", "people", "education", "degrees", "fund", "investment"]
# Company size bands by staff count: micro (<= 5), small (15, 100], medium (100, 250].
SIZE_BANDS = [(None, 5, "micro enterprise"), (15, 100, "small enterprise"), (100, 250, "medium enterprise")]
FUNDING_PROBS = [0.25, 0.5, 0.75, 0.95, 0.99]


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


# ---------------------------------------------------------------- transforms

def companies(company_rounds: DataFrame) -> DataFrame:
    return split_entity(company_rounds, COMPANY_COLUMNS)


def rounds(company_rounds: DataFrame) -> DataFrame:
    return split_entity(company_rounds, ROUND_COLUMNS)


def funded(companies_df: DataFrame) -> DataFrame:
    """Companies that raised or invested in a round, or were acquired."""
    cond = ((F.col("funding_rounds") > 0) | (F.col("investment_rounds") > 0) | (F.col("status") == "acquired"))
    return companies_df.where(F.coalesce(cond, F.lit(False)))


def rounds_per_year(company_rounds: DataFrame, min_rounds: int = 50) -> DataFrame:
    data = company_rounds.where(F.col("funded_at").isNotNull()).withColumn("year", F.year("funded_at").cast("int"))
    counts = data.groupBy("year").agg(F.count("raised_amount").alias("rounds"))
    medians = quantile_columns(data, "raised_amount", {"median_raised": 0.5}, "year")
    return counts.where(F.col("rounds") > min_rounds).join(medians, on="year", how="left").select(
        "year", "rounds", "median_raised")


def first_row_per_name(people: DataFrame, education: DataFrame) -> DataFrame:
    """People left-joined to education; the first joined row per (first, last) name,
    in order of person id, then education id with nulls last. Namesakes merge."""
    edu = education.select(F.col("id").alias("edu_id"), "person_id", "instituition", "graduated_at")
    joined = people.join(edu, people["id"] == edu["person_id"], "left")
    return dedup_keep_first(joined, ["first_name", "last_name"], ["id", ("edu_id", True)])


def coverage_by_size(people: DataFrame, education: DataFrame) -> DataFrame:
    kept = first_row_per_name(people, education).withColumn(
        "no_education", (F.col("instituition").isNull() & F.col("graduated_at").isNull()).cast("int"))
    per_company = kept.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("staff"), F.avg("no_education").alias("part"))
    banded = per_company.withColumn("size_band", size_band("staff", SIZE_BANDS)).where(
        F.col("size_band").isNotNull())
    return banded.groupBy("size_band").agg(F.count(F.lit(1)).alias("companies"), F.avg("part").alias("mean_part"))


def coverage_share(people: DataFrame, education: DataFrame) -> DataFrame:
    kept = first_row_per_name(people, education)
    has = F.col("instituition").isNotNull() | F.col("graduated_at").isNotNull()
    counts = kept.agg(F.count(F.lit(1)).alias("persons"), F.count_if(has).alias("with_education"))
    return counts.withColumn("share", safe_div(F.col("with_education"), F.col("persons")))


def token_price_sales(base: DataFrame, acquisitions: DataFrame) -> DataFrame:
    acq = acquisitions.select(F.col("id").alias("acquisition_id"), "acquired_company_id", "price_amount",
                              "acquired_at")
    joined = base.join(acq, base["company_id"] == acq["acquired_company_id"], "inner")
    return joined.where(F.col("price_amount").isin(0, 1) & (F.col("funding_total") > 0)).select(
        "acquisition_id", "company_id", "name", "category_code", "status", "funding_total", "price_amount",
        "acquired_at")


def category_spread(base: DataFrame, min_companies: int = 1000) -> DataFrame:
    data = base.where(F.col("category_code").isNotNull() & F.col("funding_total").isNotNull())
    stats = data.groupBy("category_code").agg(F.count(F.lit(1)).alias("companies"),
                                              F.stddev_samp("funding_total").alias("std"))
    big = stats.where(F.col("companies") > min_companies)
    medians = quantile_columns(data.join(big.select("category_code"), on="category_code", how="left_semi"),
                               "funding_total", {"median": 0.5}, "category_code")
    joined = big.join(medians, on="category_code")
    return rank_rows(joined, [F.col("median").desc(), F.col("category_code").asc()], "rank_by_median").select(
        "category_code", "companies", "median", "std", F.col("rank_by_median").cast("int"))


def rounds_by_company_status(base: DataFrame) -> DataFrame:
    data = base.where(~F.col("funding_rounds").eqNullSafe(0) & F.col("status").isNotNull())
    return data.groupBy("status").agg(F.count(F.lit(1)).alias("companies"),
                                      F.avg("funding_rounds").alias("mean_rounds"))


def split_report(company_rounds: DataFrame) -> DataFrame:
    """Rows before and after dropping empty and repeated halves, for both tables."""
    comp = row_attrition([("rows", company_rounds),
                          ("company_half_present", company_rounds.where(~_all_null(COMPANY_COLUMNS))),
                          ("distinct_companies", companies(company_rounds))])
    rnd = row_attrition([("rows", company_rounds),
                         ("round_half_present", company_rounds.where(~_all_null(ROUND_COLUMNS))),
                         ("distinct_rounds", rounds(company_rounds))])
    return (comp.withColumn("table_name", F.lit("companies"))
            .unionByName(rnd.withColumn("table_name", F.lit("rounds"))))


def funding_outliers(base: DataFrame, k: float = 2.5) -> DataFrame:
    """Companies whose funding lies over ``k`` IQRs above the upper quartile of their category."""
    data = base.where(F.col("category_code").isNotNull() & (F.col("funding_total") > 0))
    quarts = quantile_columns(data, "funding_total", {"_q1": 0.25, "_median": 0.5, "_q3": 0.75}, "category_code")
    fences = quarts.withColumn("upper", F.col("_q3") + k * (F.col("_q3") - F.col("_q1")))
    return data.join(fences, on="category_code").where(F.col("funding_total") > F.col("upper")).select(
        "company_id", "name", "category_code", "funding_total", "upper",
        safe_div(F.col("funding_total"), F.col("_median")).alias("times_median"))


def company_roles(companies_df: DataFrame) -> DataFrame:
    """Companies that raised money, invested or were acquired, and how far these overlap."""
    return role_overlap(companies_df, "company_id", {
        "raised": F.col("funding_rounds") > 0, "invested": F.col("investment_rounds") > 0,
        "acquired": F.col("status") == "acquired"}, name="companies")


def _all_null(cols):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNull()
    return cond


# ------------------------------------------------------------------- queries

def startup_tables_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the funding tables by name; missing ones are reported, not fatal."""
    _, _, report = load_named_tables(spark, base_dir, STARTUP_TABLES)
    return report


def company_round_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct company half of the company-and-round table."""
    return companies(_read(spark, base_dir, "company_rounds"))


def funding_rounds_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct round half of the company-and-round table."""
    return rounds(_read(spark, base_dir, "company_rounds"))


def funded_company_base(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies with a funding or investment round, or acquired."""
    return funded(company_round_split(spark, base_dir))


def rounds_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounds and median amount raised per year, for years with more than 50 rounds."""
    return rounds_per_year(_read(spark, base_dir, "company_rounds"))


def education_coverage_by_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean share of staff without education data, by company size band."""
    return coverage_by_size(_read(spark, base_dir, "people"), _read(spark, base_dir, "education"))


def education_coverage_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of people (one row per name) with any education information."""
    return coverage_share(_read(spark, base_dir, "people"), _read(spark, base_dir, "education"))


def person_key_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct people ids, education person ids and their overlap."""
    o = key_overlap(_read(spark, base_dir, "people"), "id", _read(spark, base_dir, "education"), "person_id")
    return o.select(F.col("left_keys").alias("people_keys"), F.col("right_keys").alias("education_keys"), "both",
                    F.col("left_only").alias("people_only"), F.col("right_only").alias("education_only"),
                    F.col("left_share").alias("people_share"), F.col("right_share").alias("education_share"))


def acquired_company_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many acquired company ids appear among the companies."""
    o = key_overlap(_read(spark, base_dir, "acquisitions"), "acquired_company_id",
                    _read(spark, base_dir, "company_rounds"), "company_id")
    return o.select(F.col("left_keys").alias("acquired"), F.col("both").alias("found"),
                    F.col("left_share").alias("share_found"))


def token_price_acquisitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funded companies sold for 0 or 1 dollar."""
    return token_price_sales(funded_company_base(spark, base_dir), _read(spark, base_dir, "acquisitions"))


def token_sale_funding_fences(spark: SparkSession, base_dir: str) -> DataFrame:
    """2.5-IQR outlier fences of the funding of token-price sales."""
    sales = token_price_acquisitions(spark, base_dir)
    return iqr_fences(sales, "funding_total", k=2.5, extra_probs={"p0": 0.0, "p95": 0.95}).select(
        "n", "q1", "q3", "iqr", "lower", "upper", "p0", "p95", "pct_below_upper")


def category_funding_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and spread of funding per category with over 1,000 funded companies."""
    return category_spread(funded_company_base(spark, base_dir))


def rounds_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean funding rounds per company status, among companies with a round."""
    return rounds_by_company_status(funded_company_base(spark, base_dir))


def funding_rounds_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funded companies per number of funding rounds, and their share."""
    return value_counts(funded_company_base(spark, base_dir), "funding_rounds", name="companies")


def funding_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact percentiles of total funding over the funded companies."""
    return exact_quantiles(funded_company_base(spark, base_dir), "funding_total", FUNDING_PROBS)


def funding_outlier_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies whose total funding is an outlier within their own category."""
    return funding_outliers(funded_company_base(spark, base_dir))


def company_role_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overlap of the companies that raised, invested or were acquired."""
    # Repeated company rows don't change which roles a company has.
    return company_roles(_read(spark, base_dir, "company_rounds"))


def funding_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole funding job as one long table: (section, item, value). The funded
    company base is written once to the shared folder and the sections read it."""
    company_rounds = _read(spark, base_dir, "company_rounds")
    base = materialize(funded(companies(company_rounds)), "funding-report-base")
    people, education = _read(spark, base_dir, "people"), _read(spark, base_dir, "education")
    parts = [
        startup_tables_load(spark, base_dir).select(
            F.lit("table_rows").alias("section"), F.col("table_name").alias("item"),
            F.col("rows").cast("double").alias("value")),
        split_report(company_rounds).select(
            F.concat_ws(":", F.lit("split"), "table_name").alias("section"), F.col("stage").alias("item"),
            F.col("rows").cast("double").alias("value")),
        coverage_by_size(people, education).select(
            F.lit("no_education_share").alias("section"), F.col("size_band").alias("item"),
            F.col("mean_part").alias("value")),
        company_key_overlap(spark, base_dir).select(
            F.lit("company_key_overlap").alias("section"), F.col("tables").alias("item"),
            F.col("keys").cast("double").alias("value")),
        person_key_overlap(spark, base_dir).select(
            F.lit("person_key_overlap").alias("section"),
            F.stack(F.lit(3), *[x for c in ["both", "people_only", "education_only"]
                                for x in (F.lit(c), F.col(c).cast("double"))]).alias("item", "value")),
        token_price_sales(base, _read(spark, base_dir, "acquisitions")).groupBy("price_amount").agg(
            F.count(F.lit(1)).cast("double").alias("value")).select(
            F.lit("token_price_sales").alias("section"), F.col("price_amount").cast("string").alias("item"), "value"),
        category_spread(base).select(
            F.lit("category_median_funding").alias("section"), F.col("category_code").alias("item"),
            F.col("median").alias("value")),
        exact_quantiles(base, "funding_total", FUNDING_PROBS).select(
            F.lit("funding_quantile").alias("section"), F.col("p").cast("string").alias("item"), "value"),
        rounds_by_company_status(base).select(
            F.lit("mean_rounds").alias("section"), F.col("status").alias("item"),
            F.col("mean_rounds").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_company_round_split(spark: SparkSession, base_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Job: write the distinct company and round tables and the row counts before and
    after dropping empty and repeated halves; return the written companies and counts."""
    company_rounds = _read(spark, base_dir, "company_rounds")
    distinct_companies = companies(company_rounds)
    write_table(distinct_companies, f"{out_dir}/companies")
    write_table(rounds(company_rounds), f"{out_dir}/rounds")
    report = split_report(company_rounds)
    write_table(report, f"{out_dir}/split_report")
    return (read_output(spark, f"{out_dir}/companies", distinct_companies),
            read_output(spark, f"{out_dir}/split_report", report))


def run_company_round_split(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Run :func:`write_company_round_split` and return the row counts."""
    return write_company_round_split(spark, base_dir, out_dir)[1]


def companies_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct companies as the split job wrote them, in a new shared folder."""
    return write_company_round_split(spark, base_dir, scratch_path(spark, "company-round-split"))[0]


# ------------------------------------- the same results in DuckDB SQL (used by the tests)

_COMPANY = ", ".join(COMPANY_COLUMNS)
_ROUND = ", ".join(ROUND_COLUMNS)

COMPANY_ROUND_SPLIT_SQL = f"""
SELECT DISTINCT {_COMPANY} FROM company_rounds WHERE NOT ({" AND ".join(f"{c} IS NULL" for c in COMPANY_COLUMNS)})
"""

FUNDING_ROUNDS_EXTRACT_SQL = f"""
SELECT DISTINCT {_ROUND} FROM company_rounds WHERE NOT ({" AND ".join(f"{c} IS NULL" for c in ROUND_COLUMNS)})
"""

FUNDED_COMPANY_BASE_SQL = f"""
SELECT * FROM ({COMPANY_ROUND_SPLIT_SQL.strip()})
WHERE coalesce(funding_rounds > 0, false) OR coalesce(investment_rounds > 0, false) OR coalesce(status = 'acquired', false)
"""

ROUNDS_BY_YEAR_SQL = """
SELECT CAST(year(funded_at) AS INTEGER) AS year, count(raised_amount) AS rounds,
       quantile_cont(raised_amount, 0.5) AS median_raised
FROM company_rounds WHERE funded_at IS NOT NULL GROUP BY 1 HAVING count(raised_amount) > 50
"""

_FIRST_PER_NAME_SQL = """
SELECT * FROM (SELECT p.*, e.id AS edu_id, e.instituition, e.graduated_at FROM people p
               LEFT JOIN education e ON p.id = e.person_id)
QUALIFY row_number() OVER (PARTITION BY first_name, last_name ORDER BY id, edu_id NULLS LAST) = 1
"""

EDUCATION_COVERAGE_BY_SIZE_SQL = f"""
WITH k AS ({_FIRST_PER_NAME_SQL.strip()}),
c AS (SELECT company_id, count(*) AS staff,
             avg(CASE WHEN instituition IS NULL AND graduated_at IS NULL THEN 1 ELSE 0 END) AS part
      FROM k WHERE company_id IS NOT NULL GROUP BY company_id),
b AS (SELECT *, CASE WHEN staff <= 5 THEN 'micro enterprise' WHEN staff > 15 AND staff <= 100 THEN 'small enterprise'
                     WHEN staff > 100 AND staff <= 250 THEN 'medium enterprise' END AS size_band FROM c)
SELECT size_band, count(*) AS companies, avg(part) AS mean_part FROM b WHERE size_band IS NOT NULL GROUP BY size_band
"""

EDUCATION_COVERAGE_SHARE_SQL = f"""
WITH k AS ({_FIRST_PER_NAME_SQL.strip()})
SELECT count(*) AS persons, count(*) FILTER (WHERE instituition IS NOT NULL OR graduated_at IS NOT NULL)
         AS with_education,
       count(*) FILTER (WHERE instituition IS NOT NULL OR graduated_at IS NOT NULL) / count(*) AS share
FROM k
"""

PERSON_KEY_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT id AS k FROM people WHERE id IS NOT NULL),
b AS (SELECT DISTINCT person_id AS k FROM education WHERE person_id IS NOT NULL),
c AS (SELECT (SELECT count(*) FROM a) AS people_keys, (SELECT count(*) FROM b) AS education_keys,
             (SELECT count(*) FROM a JOIN b USING (k)) AS "both")
SELECT people_keys, education_keys, "both", people_keys - "both" AS people_only,
       education_keys - "both" AS education_only,
       CASE WHEN people_keys > 0 THEN "both" / people_keys END AS people_share,
       CASE WHEN education_keys > 0 THEN "both" / education_keys END AS education_share FROM c
"""

ACQUIRED_COMPANY_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT acquired_company_id AS k FROM acquisitions WHERE acquired_company_id IS NOT NULL),
c AS (SELECT DISTINCT company_id AS k FROM company_rounds WHERE company_id IS NOT NULL),
n AS (SELECT (SELECT count(*) FROM a) AS acquired, (SELECT count(*) FROM a JOIN c USING (k)) AS found)
SELECT acquired, found, CASE WHEN acquired > 0 THEN found / acquired END AS share_found FROM n
"""

TOKEN_PRICE_ACQUISITIONS_SQL = f"""
SELECT a.id AS acquisition_id, b.company_id, b.name, b.category_code, b.status, b.funding_total, a.price_amount,
       a.acquired_at
FROM ({FUNDED_COMPANY_BASE_SQL.strip()}) b JOIN acquisitions a ON b.company_id = a.acquired_company_id
WHERE a.price_amount IN (0, 1) AND b.funding_total > 0
"""

TOKEN_SALE_FUNDING_FENCES_SQL = f"""
WITH t AS ({TOKEN_PRICE_ACQUISITIONS_SQL.strip()}),
q AS (SELECT count(funding_total) AS n, min(funding_total) AS mn, quantile_cont(funding_total, 0.25) AS q1,
             quantile_cont(funding_total, 0.75) AS q3, quantile_cont(funding_total, 0.0) AS p0,
             quantile_cont(funding_total, 0.95) AS p95 FROM t),
f AS (SELECT *, q3 - q1 AS iqr, q3 + 2.5 * (q3 - q1) AS upper, greatest(q1 - 2.5 * (q3 - q1), mn) AS lower FROM q)
SELECT n, q1, q3, iqr, lower, upper, p0, p95,
       CASE WHEN n > 0 THEN 100.0 * (SELECT count(*) FROM t WHERE funding_total < f.upper) / n END AS pct_below_upper
FROM f
"""

CATEGORY_FUNDING_SPREAD_SQL = f"""
WITH b AS ({FUNDED_COMPANY_BASE_SQL.strip()}),
s AS (SELECT category_code, count(funding_total) AS companies, quantile_cont(funding_total, 0.5) AS median,
             stddev_samp(funding_total) AS std
      FROM b WHERE category_code IS NOT NULL AND funding_total IS NOT NULL GROUP BY category_code
      HAVING count(funding_total) > 1000)
SELECT category_code, companies, median, std,
       CAST(row_number() OVER (ORDER BY median DESC, category_code) AS INTEGER) AS rank_by_median FROM s
"""

ROUNDS_BY_STATUS_SQL = f"""
SELECT status, count(*) AS companies, avg(funding_rounds) AS mean_rounds
FROM ({FUNDED_COMPANY_BASE_SQL.strip()}) WHERE funding_rounds IS DISTINCT FROM 0 AND status IS NOT NULL GROUP BY status
"""

FUNDING_ROUNDS_MIX_SQL = f"""
SELECT funding_rounds, count(*) AS companies, count(*) / sum(count(*)) OVER () AS share
FROM ({FUNDED_COMPANY_BASE_SQL.strip()}) WHERE funding_rounds IS NOT NULL GROUP BY funding_rounds
"""

FUNDING_QUANTILES_SQL = " UNION ALL ".join(
    f"SELECT CAST({p} AS DOUBLE) AS p, quantile_cont(funding_total, {p}) AS value "
    f"FROM ({FUNDED_COMPANY_BASE_SQL.strip()}) WHERE funding_total IS NOT NULL" for p in FUNDING_PROBS)


def company_key_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assess company_id as the key joining companies, staff and acquisitions: distinct
    keys that all tables of each combination have and their share of the
    companies' keys, in one shuffle on the key."""
    return key_overlap_many({
        "companies": (_read(spark, base_dir, "company_rounds"), "company_id"),
        "people": (_read(spark, base_dir, "people"), "company_id"),
        "acquisitions": (_read(spark, base_dir, "acquisitions"), "acquired_company_id"),
    }, main="companies")


COMPANY_KEY_OVERLAP_SQL = """
WITH k AS (
  SELECT company_id AS k, 1 AS c, 0 AS p, 0 AS a FROM company_rounds WHERE company_id IS NOT NULL
  UNION ALL SELECT company_id, 0, 1, 0 FROM people WHERE company_id IS NOT NULL
  UNION ALL SELECT acquired_company_id, 0, 0, 1 FROM acquisitions WHERE acquired_company_id IS NOT NULL),
m AS (SELECT k, max(c) AS c, max(p) AS p, max(a) AS a FROM k GROUP BY k),
t AS (SELECT count(*) FILTER (WHERE c = 1) AS main FROM m),
s AS (SELECT * FROM (VALUES (0), (1)) x(c), (VALUES (0), (1)) y(p), (VALUES (0), (1)) z(a) WHERE c + p + a > 0)
SELECT concat_ws('+', CASE WHEN s.c = 1 THEN 'companies' END, CASE WHEN s.p = 1 THEN 'people' END,
                 CASE WHEN s.a = 1 THEN 'acquisitions' END) AS tables,
       count(m.k) AS keys, CASE WHEN any_value(t.main) > 0 THEN count(m.k) / any_value(t.main) END AS share_of_main
FROM s CROSS JOIN t LEFT JOIN m ON m.c >= s.c AND m.p >= s.p AND m.a >= s.a GROUP BY s.c, s.p, s.a
"""

FUNDING_OUTLIER_COMPANIES_SQL = f"""
WITH b AS (SELECT * FROM ({FUNDED_COMPANY_BASE_SQL.strip()}) WHERE category_code IS NOT NULL AND funding_total > 0),
q AS (SELECT category_code, quantile_cont(funding_total, 0.25) AS q1, quantile_cont(funding_total, 0.5) AS q2,
             quantile_cont(funding_total, 0.75) AS q3 FROM b GROUP BY category_code)
SELECT company_id, name, category_code, funding_total, q3 + 2.5 * (q3 - q1) AS upper, funding_total / q2 AS times_median
FROM b JOIN q USING (category_code) WHERE funding_total > q3 + 2.5 * (q3 - q1)
"""

COMPANY_ROLE_OVERLAP_SQL = """
WITH m AS (SELECT coalesce(bool_or(funding_rounds > 0), false) AS r, coalesce(bool_or(investment_rounds > 0), false) AS i,
                  coalesce(bool_or(status = 'acquired'), false) AS a
           FROM company_rounds WHERE company_id IS NOT NULL GROUP BY company_id),
n AS (SELECT 'raised' AS roles, count(*) FILTER (WHERE r) AS companies FROM m
      UNION ALL SELECT 'invested', count(*) FILTER (WHERE i) FROM m
      UNION ALL SELECT 'acquired', count(*) FILTER (WHERE a) FROM m
      UNION ALL SELECT 'raised+invested', count(*) FILTER (WHERE r AND i) FROM m
      UNION ALL SELECT 'raised+acquired', count(*) FILTER (WHERE r AND a) FROM m
      UNION ALL SELECT 'invested+acquired', count(*) FILTER (WHERE i AND a) FROM m
      UNION ALL SELECT 'raised+invested+acquired', count(*) FILTER (WHERE r AND i AND a) FROM m),
t AS (SELECT count(*) AS any_role FROM m WHERE r OR i OR a)
SELECT roles, companies, CASE WHEN any_role > 0 THEN companies / any_role END AS share FROM n, t
"""


def staff_table(people: DataFrame, education: DataFrame) -> DataFrame:
    """One row per staff name with its education, and a flag for each missing education field."""
    return first_row_per_name(people, education).withColumns(
        {**missing_flags({"instituition": "inst_isna", "graduated_at": "grad_isna"}),
         "not_education": all_missing_flag("instituition", "graduated_at")}).select(
        F.col("id").alias("person_id"), "first_name", "last_name", "company_id", "network_username",
        F.col("edu_id").alias("education_id"), "instituition", "graduated_at", "inst_isna", "grad_isna", "not_education")


def staff_education_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the staff table with education attached to the shared folder and return it."""
    return materialize(staff_table(_read(spark, base_dir, "people"), _read(spark, base_dir, "education")), "staff-education")


STAFF_EDUCATION_TABLE_SQL = """
SELECT p.id AS person_id, first_name, last_name, company_id, network_username, e.id AS education_id, instituition, graduated_at,
       instituition IS NULL AS inst_isna, graduated_at IS NULL AS grad_isna,
       CAST(instituition IS NULL AND graduated_at IS NULL AS INTEGER) AS not_education
FROM people p LEFT JOIN education e ON p.id = e.person_id
QUALIFY row_number() OVER (PARTITION BY first_name, last_name ORDER BY p.id, e.id NULLS LAST) = 1
"""

# Stands for a missing category while grouping, as missing group keys are otherwise left out.
NO_CATEGORY = "\0"


def price_by_rounds(acquisitions: DataFrame, company_rounds: DataFrame) -> DataFrame:
    """Median price, and price as a multiple of the money raised, of real purchases by category and by
    the number of funding rounds before the purchase. Prices of 0 and 1 dollar are tokens."""
    bought = acquisitions.where((F.col("price_amount") > 1) & F.col("acquired_at").isNotNull()).select(
        F.col("id").alias("purchase"), F.col("acquired_company_id").alias("company"), "price_amount", "acquired_at")
    earlier = bought.join(rounds(company_rounds), (F.col("company") == F.col("round_company_id"))
                          & (F.col("funded_at") < F.col("acquired_at"))).groupBy("purchase").agg(
        F.count(F.lit(1)).alias("rounds_before"), F.sum("raised_amount").alias("_raised"))
    category = companies(company_rounds).groupBy(F.col("company_id").alias("company")).agg(F.min("category_code").alias("category_code"))
    sold = bought.join(earlier, "purchase", "left").join(category, "company", "left").withColumn(
        "multiple", F.when(F.col("_raised") > 0, F.col("price_amount") / F.col("_raised")))
    sold = materialize(fill_missing(sold, {"rounds_before": 0, "category_code": NO_CATEGORY}), "priced-purchases")
    group = ["category_code", "rounds_before"]
    found = sold.groupBy(*group).agg(F.count(F.lit(1)).alias("purchases")).join(
        group_median(sold, "price_amount", group, "median_price"), group).join(
        group_median(sold, "multiple", group, "median_multiple"), group, "left")
    return sentinel_to_null(found, {"category_code": NO_CATEGORY})


def acquisition_price_by_rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """What buyers really paid for startups, by category and earlier funding rounds."""
    return price_by_rounds(_read(spark, base_dir, "acquisitions"), _read(spark, base_dir, "company_rounds"))


ACQUISITION_PRICE_BY_ROUNDS_SQL = f"""
WITH b AS (SELECT * FROM acquisitions WHERE price_amount > 1 AND acquired_at IS NOT NULL),
r AS ({FUNDING_ROUNDS_EXTRACT_SQL.strip()}),
e AS (SELECT b.id, count(*) AS n, sum(raised_amount) AS raised FROM b JOIN r ON r.round_company_id = b.acquired_company_id
      AND r.funded_at < b.acquired_at GROUP BY b.id),
c AS (SELECT company_id, min(category_code) AS category_code FROM company_rounds WHERE company_id IS NOT NULL GROUP BY company_id)
SELECT category_code, coalesce(n, 0) AS rounds_before, count(*) AS purchases, median(price_amount) AS median_price,
       median(CASE WHEN raised > 0 THEN price_amount / raised END) AS median_multiple
FROM b LEFT JOIN e USING (id) LEFT JOIN c ON c.company_id = b.acquired_company_id GROUP BY ALL
"""


def ultimate_owners(acquisitions: DataFrame) -> DataFrame:
    """The last owner of each acquired company, following owners that were acquired themselves.

    Every round doubles the way that each company has looked ahead, so chains of any length end
    after a few rounds. A round in which no way ends proves that the rest lead into circles: if a
    longer way did end, part of it would have ended now."""
    owners = acquisitions.where(F.col("acquired_company_id") != F.col("acquiring_company_id")).groupBy(
        F.col("acquired_company_id").alias("company_id")).agg(
        F.max_by("acquiring_company_id", F.struct("acquired_at", "id")).alias("direct_owner"))
    acquired = owners.select(F.col("company_id").alias("at"), F.lit(False).alias("ended"))
    state = owners.withColumn("at", F.col("direct_owner")).join(acquired, "at", "left").select(
        "company_id", "direct_owner", "at", F.lit(1).cast("bigint").alias("steps"), F.coalesce("ended", F.lit(True)).alias("ended"))
    state, before = materialize(state, "owners"), None
    while (open_ways := state.where(~F.col("ended")).count()) not in (0, before):
        ahead = state.select(F.col("company_id").alias("at"), F.col("at").alias("_at"), F.col("steps").alias("_steps"),
                             F.col("ended").alias("_ended"))
        moved = state.where(~F.col("ended")).join(ahead, "at").select(
            "company_id", "direct_owner", F.col("_at").alias("at"), (F.col("steps") + F.col("_steps")).alias("steps"),
            F.col("_ended").alias("ended"))
        state, before = materialize(state.where("ended").unionByName(moved), "owners"), open_ways
    found = state.select("company_id", "direct_owner", *[F.when(F.col("ended"), F.col(c)).alias(name)
                                                         for c, name in (("at", "ultimate_owner"), ("steps", "steps"))])
    owned = found.where(F.col("ultimate_owner").isNotNull()).groupBy("ultimate_owner").agg(F.count(F.lit(1)).alias("owned_companies"))
    return found.join(owned, "ultimate_owner", "left").select("company_id", "direct_owner", "ultimate_owner", "steps", "owned_companies")


def company_ultimate_owners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who owns each acquired company in the end."""
    return ultimate_owners(_read(spark, base_dir, "acquisitions"))


COMPANY_ULTIMATE_OWNERS_SQL = """
WITH RECURSIVE o AS (
  SELECT acquired_company_id AS c, acquiring_company_id AS d FROM acquisitions WHERE acquired_company_id != acquiring_company_id
  QUALIFY row_number() OVER (PARTITION BY acquired_company_id ORDER BY acquired_at DESC NULLS LAST, id DESC) = 1),
w AS (SELECT c, d AS owner, 1 AS steps FROM o
      UNION ALL SELECT w.c, o.d, steps + 1 FROM w JOIN o ON o.c = w.owner WHERE steps <= (SELECT count(*) FROM o)),
u AS (SELECT c, owner, steps FROM w WHERE owner NOT IN (SELECT c FROM o))
SELECT o.c AS company_id, o.d AS direct_owner, u.owner AS ultimate_owner, CAST(u.steps AS BIGINT) AS steps,
       CASE WHEN u.owner IS NOT NULL THEN count(*) OVER (PARTITION BY u.owner) END AS owned_companies
FROM o LEFT JOIN u USING (c)
"""

JOINED_TABLES = ["company_rounds", "acquisitions", "people", "education"]


def startup_join_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many values each pair of columns from two startup tables has in common."""
    return shared_values({name: _read(spark, base_dir, name) for name in JOINED_TABLES})
