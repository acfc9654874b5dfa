"""Food venues of one city: attach price texts, parse bills and cup prices, flag
round-the-clock venues, drop case-only repeats; then category and district mix,
chains, seats, ratings, bills and rating correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.flags import equals_flag
from quarry.functions.parsing import price_midpoint, replace_text, round_half_even
from quarry.operators._util import attach_one_row, safe_div
from quarry.operators.aggregate import histogram, pivot_wide, share_within_group, top_k, value_counts
from quarry.operators.clean import dedup_keep_first, fill_missing, surplus_rows
from quarry.operators.phik import phik_against, phik_matrix
from quarry.operators.quantiles import boxplot_stats, describe_numeric, group_median
from quarry.session import materialize, scratch_path
from quarry.sources.tables import read_table
from quarry.sources.versioned import read_output, write_table

# Price-text prefixes: average bill, and the price of one cup of cappuccino.
BILL_PREFIX = "Средний счёт"
CUP_PREFIX = "Цена одной чашки капучино"
# Opening hours of a venue open every day around the clock.
ROUND_THE_CLOCK = "ежедневно, круглосуточно"
# District names are shortened by replacing "administrative district" with its abbreviation.
DISTRICT_WORDS, DISTRICT_SHORT = "административный округ", "АО"
# Venue categories of the price matrix, by output column.
MATRIX_CATEGORIES = {
    "cafe": "кафе", "restaurant": "ресторан", "coffee_house": "кофейня", "bar": "бар,паб", "pizzeria": "пиццерия",
    "fast_food": "быстрое питание", "canteen": "столовая", "bakery": "булочная",
}
CLEAN_COLUMNS = ["id", "name", "category", "address", "district", "hours", "rating", "chain", "seats",
                 "price", "avg_bill", "middle_avg_bill", "middle_coffee_cup", "is_24_7"]


def _tables(spark: SparkSession, base_dir: str):
    return read_table(spark, base_dir, "venues"), read_table(spark, base_dir, "venue_prices")


# ---------------------------------------------------------------- transforms

def bill_figures(prices: DataFrame) -> DataFrame:
    return prices.withColumns({"middle_avg_bill": price_midpoint("avg_bill", BILL_PREFIX),
                               "middle_coffee_cup": price_midpoint("avg_bill", CUP_PREFIX)})


def case_keys(venues: DataFrame) -> DataFrame:
    return venues.withColumns({"_lname": F.lower("name"), "_laddr": F.lower("address")})


def clean_venues(venues: DataFrame, prices: DataFrame) -> DataFrame:
    kept = dedup_keep_first(case_keys(venues), ["_lname", "_laddr"], ["id"]).drop("_lname", "_laddr")
    joined = kept.join(bill_figures(prices), on="id", how="left")
    return joined.withColumn("is_24_7", equals_flag("hours", ROUND_THE_CLOCK)).select(*CLEAN_COLUMNS)


def case_duplicates(venues: DataFrame) -> DataFrame:
    return surplus_rows(venues, [F.lower("name"), F.lower("address")], "id", "kept_id").select(
        "id", "name", "address", "kept_id")


def with_seats_and_price(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("seats").isNotNull() & F.col("price").isNotNull())


def chain_share(clean: DataFrame) -> DataFrame:
    data = clean.where(F.col("category").isNotNull())
    shares = share_within_group(data, ["category"], "chain", name="venues")
    means = data.groupBy("category").agg(F.avg("chain").alias("mean_chain"))
    return shares.join(means, on="category").select("category", "chain", "venues", "share", "mean_chain")


def seats_by_category(clean: DataFrame, below: float = 300) -> DataFrame:
    small = clean.where(F.col("seats").isNotNull() & (F.col("seats") < below) & F.col("category").isNotNull())
    counts = small.groupBy("category").agg(F.count(F.lit(1)).alias("venues"))
    return counts.join(group_median(small, "seats", "category", name="median_seats"), on="category")


def district_rating(clean: DataFrame) -> DataFrame:
    data = with_seats_and_price(clean).withColumn(
        "district_short", replace_text("district", DISTRICT_WORDS, DISTRICT_SHORT))
    overall = data.agg(F.avg("rating").alias("overall_rating"))
    per = (data.where(F.col("district").isNotNull()).groupBy("district_short")
           .agg(F.count(F.lit(1)).alias("venues"), F.avg("rating").alias("mean_rating")))
    return attach_one_row(per, overall).withColumn("diff", F.col("mean_rating") - F.col("overall_rating"))


def round_the_clock_share(clean: DataFrame) -> DataFrame:
    per = clean.where(F.col("district").isNotNull()).groupBy("district").agg(
        F.count(F.lit(1)).alias("venues"), F.count_if(F.col("is_24_7") == 1).alias("round_the_clock"),
        F.avg("middle_avg_bill").alias("mean_bill"))
    return per.select("district", "venues", "round_the_clock",
                      safe_div(F.col("round_the_clock"), F.col("venues")).alias("share"), "mean_bill")


def top_names(clean: DataFrame, k: int = 15) -> DataFrame:
    per = clean.groupBy("name").agg(F.count(F.lit(1)).alias("venues"), F.avg("rating").alias("mean_rating"))
    top = top_k(per, [F.col("venues").desc(), F.col("name").asc()], k)
    mean = top.agg(F.avg("mean_rating").alias("top_mean"))
    return attach_one_row(top, mean).select(F.col("rank").cast("int"), "name", "venues", "mean_rating", "top_mean")


def top_name_categories(clean: DataFrame, k: int = 15) -> DataFrame:
    names = top_names(clean, k).select("name")
    rows = clean.join(F.broadcast(names), on="name", how="left_semi").where(F.col("category").isNotNull())
    return rows.groupBy("name", "category").agg(F.count(F.lit(1)).alias("venues"))


def rating_phik(clean: DataFrame) -> DataFrame:
    return phik_against(with_seats_and_price(clean), "rating",
                        ["category", "district", "chain", "seats", "price", "is_24_7"],
                        interval_cols=["rating", "seats"], bins=10)


def feature_phik_matrix(clean: DataFrame) -> DataFrame:
    """φK of every pair of venue features, to see which of them move together."""
    return phik_matrix(with_seats_and_price(clean), ["category", "district", "rating", "chain", "seats", "price", "is_24_7"],
                       interval_cols=["rating", "seats"], bins=10)


def niche_gaps(clean: DataFrame) -> DataFrame:
    """How strongly each category is present in each district, compared with the whole city. A
    ``saturation`` below 1 marks a gap; pairs without venues have 0."""
    pair = ["district", "category"]
    per = clean.groupBy(*pair).agg(F.count(F.lit(1)).alias("venues"), F.avg((F.col("chain") == 1).cast("int")).alias("chain_share"),
                                   F.avg("rating").alias("mean_rating"))
    per = materialize(per.join(group_median(clean, "middle_avg_bill", pair, name="bill"), pair, "left"), "venue-niches")
    # A few districts and categories: all their pairs are wanted.
    districts = per.groupBy("district").agg(F.sum("venues").alias("_in_district"))
    categories = per.groupBy("category").agg(F.sum("venues").alias("_in_category"))
    every = districts.crossJoin(categories).crossJoin(per.agg(F.sum("venues").alias("_all")))
    filled = fill_missing(every.join(per, pair, "left"), {"venues": 0})
    district_share, city_share = F.col("venues") / F.col("_in_district"), F.col("_in_category") / F.col("_all")
    return filled.select(*pair, "venues", district_share.alias("district_share"), city_share.alias("city_share"),
                         (district_share / city_share).alias("saturation"), "chain_share", "mean_rating",
                         round_half_even("bill").cast("bigint").alias("typical_bill"))


def coffee_price_matrix(clean: DataFrame) -> DataFrame:
    """Mean cappuccino price per district, a column per category; null without prices."""
    return pivot_wide(clean.where(F.col("district").isNotNull()), ["district"], "category", MATRIX_CATEGORIES,
                      "middle_coffee_cup", overall="all_venues")


def seat_values(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("seats").isNotNull())


# ------------------------------------------------------------------- queries

def venues_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean venue table with parsed bills, cup prices and the 24/7 flag."""
    return clean_venues(*_tables(spark, base_dir))


def venue_bill_midpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average-bill and cappuccino-price figures parsed from each price text."""
    _, prices = _tables(spark, base_dir)
    return bill_figures(prices).select("id", "avg_bill", "middle_avg_bill", "middle_coffee_cup")


def venue_case_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Venues repeating another's name and address apart from letter case."""
    venues, _ = _tables(spark, base_dir)
    return case_duplicates(venues)


def venue_category_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean venues per category and their share."""
    return value_counts(venues_clean(spark, base_dir), "category", name="venues")


def venue_chain_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of chain and independent venues within each category."""
    return chain_share(venues_clean(spark, base_dir))


def venue_seats_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median seats per category among venues with under 300 seats."""
    return seats_by_category(venues_clean(spark, base_dir))


def venue_seat_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """70-bin equal-width histogram of seat counts."""
    return histogram(seat_values(venues_clean(spark, base_dir)), "seats", 70, name="venues")


def venue_seat_boxplot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot figures of seat counts."""
    return boxplot_stats(seat_values(venues_clean(spark, base_dir)), "seats")


def venue_district_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating per district beside the overall mean."""
    return district_rating(venues_clean(spark, base_dir))


def venue_round_the_clock_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of round-the-clock venues and mean bill per district."""
    return round_the_clock_share(venues_clean(spark, base_dir))


def venue_top_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifteen most frequent names, their mean rating and the mean of those means."""
    return top_names(venues_clean(spark, base_dir))


def venue_top_name_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories of the venues carrying the fifteen most frequent names."""
    return top_name_categories(venues_clean(spark, base_dir))


def venue_rating_phik(spark: SparkSession, base_dir: str) -> DataFrame:
    """φK between rating and category, district, chain, seats, price level and 24/7 flag."""
    return rating_phik(venues_clean(spark, base_dir))


def venue_bill_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of the average bill per district."""
    return describe_numeric(venues_clean(spark, base_dir), "middle_avg_bill", "district")


def venue_coffee_price_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean cappuccino price per district and venue category."""
    return coffee_price_matrix(venues_clean(spark, base_dir))


def venue_market_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole venue job as one long table: (section, item, value). The clean table is
    written once to the shared folder and every section reads it."""
    clean = materialize(venues_clean(spark, base_dir), "venue-report-clean")
    parts = [
        value_counts(clean, "category", name="venues").select(
            F.lit("category_share").alias("section"), F.col("category").alias("item"), F.col("share").alias("value")),
        value_counts(clean, "district", name="venues").select(
            F.lit("district_share").alias("section"), F.col("district").alias("item"), F.col("share").alias("value")),
        chain_share(clean).where(F.col("chain") == 1).select(
            F.lit("chain_share").alias("section"), F.col("category").alias("item"), F.col("share").alias("value")),
        describe_numeric(clean, "middle_avg_bill", "district").select(
            F.lit("median_bill").alias("section"), F.col("district").alias("item"), F.col("median").alias("value")),
        round_the_clock_share(clean).select(F.lit("round_the_clock_share").alias("section"),
                                            F.col("district").alias("item"), F.col("share").alias("value")),
        district_rating(clean).select(F.lit("district_mean_rating").alias("section"),
                                      F.col("district_short").alias("item"), F.col("mean_rating").alias("value")),
        seats_by_category(clean).select(F.lit("median_seats").alias("section"), F.col("category").alias("item"),
                                        F.col("median_seats").alias("value")),
        top_names(clean).select(F.lit("top_name_venues").alias("section"), F.col("name").alias("item"),
                                F.col("venues").cast("double").alias("value")),
        rating_phik(clean).select(F.lit("rating_phik").alias("section"), F.col("other_column").alias("item"),
                                  F.col("phik").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_clean_venues(spark: SparkSession, base_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Job: read venues and prices with declared schemas, write the clean venue table
    and the number of case-only repeats dropped; return both written tables."""
    venues, prices = _tables(spark, base_dir)
    clean = clean_venues(venues, prices)
    write_table(clean, f"{out_dir}/venues_clean")
    dropped = case_duplicates(venues).agg(F.count(F.lit(1)).alias("case_repeats_dropped"))
    write_table(dropped, f"{out_dir}/venues_case_repeats")
    return read_output(spark, f"{out_dir}/venues_clean", clean), read_output(spark, f"{out_dir}/venues_case_repeats", dropped)


def run_venue_cleaning(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Run :func:`write_clean_venues` and return the number of repeats dropped."""
    return write_clean_venues(spark, base_dir, out_dir)[1]


def venues_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean venue table as the cleaning job wrote it, in a new shared folder."""
    return write_clean_venues(spark, base_dir, scratch_path(spark, "venues"))[0]


# ------------------------------------- the same results in DuckDB SQL (used by the tests)

def _mid(prefix: str) -> str:
    nums = "regexp_extract_all(regexp_replace(avg_bill, '\\s', '', 'g'), '[0-9]+')"
    return (f"CASE WHEN starts_with(avg_bill, '{prefix}') THEN CASE WHEN len({nums}) >= 2 "
            f"THEN (CAST({nums}[1] AS DOUBLE) + CAST({nums}[2] AS DOUBLE)) / 2 "
            f"WHEN len({nums}) = 1 THEN CAST({nums}[1] AS DOUBLE) END END")


VENUE_BILL_MIDPOINTS_SQL = f"""
SELECT id, avg_bill, {_mid(BILL_PREFIX)} AS middle_avg_bill, {_mid(CUP_PREFIX)} AS middle_coffee_cup
FROM venue_prices
"""

VENUES_CLEAN_SQL = f"""
WITH kept AS (SELECT * FROM venues v WHERE NOT EXISTS (
    SELECT 1 FROM venues w WHERE lower(w.name) = lower(v.name) AND lower(w.address) = lower(v.address)
      AND w.id < v.id)),
p AS ({VENUE_BILL_MIDPOINTS_SQL.strip()} ), pp AS (SELECT p.*, vp.price FROM p JOIN venue_prices vp USING (id))
SELECT k.id, k.name, k.category, k.address, k.district, k.hours, k.rating, k.chain, k.seats, pp.price, pp.avg_bill,
       pp.middle_avg_bill, pp.middle_coffee_cup,
       CAST(coalesce(k.hours = '{ROUND_THE_CLOCK}', false) AS INTEGER) AS is_24_7
FROM kept k LEFT JOIN pp ON k.id = pp.id
"""


def _on_clean(select: str) -> str:
    """A query over the clean venue table (named ``clean``); a leading comma continues the CTE list."""
    return f"WITH clean AS ({VENUES_CLEAN_SQL}){select.strip()}" if select.strip().startswith(",") \
        else f"WITH clean AS ({VENUES_CLEAN_SQL})\n{select.strip()}"


VENUE_CASE_DUPLICATES_SQL = """
WITH g AS (SELECT id, name, address, min(id) OVER (PARTITION BY lower(name), lower(address)) AS kept_id FROM venues)
SELECT id, name, address, kept_id FROM g WHERE id <> kept_id
"""

VENUE_CATEGORY_MIX_SQL = _on_clean("""
SELECT category, count(*) AS venues, count(*) / sum(count(*)) OVER () AS share
FROM clean WHERE category IS NOT NULL GROUP BY category""")

VENUE_CHAIN_SHARE_SQL = _on_clean("""
, c AS (SELECT category, chain, count(*) AS venues FROM clean WHERE category IS NOT NULL GROUP BY ALL),
m AS (SELECT category, avg(chain) AS mean_chain FROM clean WHERE category IS NOT NULL GROUP BY category)
SELECT c.category, c.chain, c.venues, c.venues / sum(c.venues) OVER (PARTITION BY c.category) AS share, m.mean_chain
FROM c JOIN m USING (category) QUALIFY c.chain IS NOT NULL""")

VENUE_SEATS_BY_CATEGORY_SQL = _on_clean("""
SELECT category, count(*) AS venues, quantile_cont(seats, 0.5) AS median_seats
FROM clean WHERE seats IS NOT NULL AND seats < 300 AND category IS NOT NULL GROUP BY category""")

VENUE_SEAT_BOXPLOT_SQL = _on_clean("""
, s AS (SELECT seats FROM clean WHERE seats IS NOT NULL),
q AS (SELECT count(*) AS n, quantile_cont(seats, 0.25) AS q1, quantile_cont(seats, 0.5) AS median,
             quantile_cont(seats, 0.75) AS q3 FROM s)
SELECT n, q1, median, q3,
       (SELECT min(seats) FROM s WHERE seats >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       (SELECT max(seats) FROM s WHERE seats <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       (SELECT count(*) FROM s WHERE seats < q1 - 1.5 * (q3 - q1) OR seats > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q""")

VENUE_DISTRICT_RATING_SQL = _on_clean("""
, d AS (SELECT *, replace(district, 'административный округ', 'АО') AS district_short FROM clean
        WHERE seats IS NOT NULL AND price IS NOT NULL),
o AS (SELECT avg(rating) AS overall_rating FROM d)
SELECT district_short, count(*) AS venues, avg(rating) AS mean_rating, any_value(o.overall_rating) AS overall_rating,
       avg(rating) - any_value(o.overall_rating) AS diff
FROM d, o WHERE district IS NOT NULL GROUP BY district_short""")

VENUE_ROUND_THE_CLOCK_SHARE_SQL = _on_clean("""
SELECT district, count(*) AS venues, count(*) FILTER (WHERE is_24_7 = 1) AS round_the_clock,
       count(*) FILTER (WHERE is_24_7 = 1) / count(*) AS share, avg(middle_avg_bill) AS mean_bill
FROM clean WHERE district IS NOT NULL GROUP BY district""")

VENUE_TOP_NAMES_SQL = _on_clean("""
, t AS (SELECT name, count(*) AS venues, avg(rating) AS mean_rating FROM clean GROUP BY name
        ORDER BY venues DESC, name LIMIT 15)
SELECT CAST(row_number() OVER (ORDER BY venues DESC, name) AS INTEGER) AS rank, name, venues, mean_rating,
       avg(mean_rating) OVER () AS top_mean FROM t""")

VENUE_TOP_NAME_CATEGORIES_SQL = _on_clean("""
, t AS (SELECT name FROM clean GROUP BY name ORDER BY count(*) DESC, name LIMIT 15)
SELECT name, category, count(*) AS venues FROM clean
WHERE name IN (SELECT name FROM t) AND category IS NOT NULL GROUP BY name, category""")

VENUE_BILL_BY_DISTRICT_SQL = _on_clean("""
SELECT district, count(*) AS n, avg(middle_avg_bill) AS mean,
       CASE WHEN count(*) > 1 THEN stddev_samp(middle_avg_bill) END AS std, min(middle_avg_bill) AS min,
       quantile_cont(middle_avg_bill, 0.25) AS q25, quantile_cont(middle_avg_bill, 0.5) AS median,
       quantile_cont(middle_avg_bill, 0.75) AS q75, max(middle_avg_bill) AS max
FROM clean WHERE middle_avg_bill IS NOT NULL AND district IS NOT NULL GROUP BY district""")

VENUE_COFFEE_PRICE_MATRIX_SQL = _on_clean(f"""
SELECT district, {", ".join(f"avg(middle_coffee_cup) FILTER (WHERE category = '{v}') AS {n}" for n, v in MATRIX_CATEGORIES.items())},
       avg(middle_coffee_cup) AS all_venues
FROM clean WHERE district IS NOT NULL GROUP BY district""")

VENUE_SEAT_HISTOGRAM_SQL = _on_clean("""
, s AS (SELECT CAST(seats AS DOUBLE) AS v FROM clean WHERE seats IS NOT NULL),
r AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 70 AS w FROM s),
k0 AS (SELECT v, lo, hi, w, CASE WHEN hi = lo THEN 0 ELSE least(greatest(floor((v - lo) / w), 0), 69) END AS k
       FROM s, r),
k1 AS (SELECT CASE WHEN hi = lo THEN k WHEN v < lo + k * w THEN k - 1 WHEN v >= lo + (k + 1) * w AND k < 69 THEN k + 1 ELSE k END AS k
       FROM k0),
c AS (SELECT k, count(*) AS venues FROM k1 GROUP BY k),
g AS (SELECT CAST(range AS INTEGER) AS k FROM range(70))
SELECT CAST(g.k + 1 AS INTEGER) AS bin, r.lo + g.k * r.w AS bin_lo, r.lo + (g.k + 1) * r.w AS bin_hi,
       coalesce(c.venues, 0) AS venues
FROM g CROSS JOIN r LEFT JOIN c ON c.k = g.k""")


def venue_phik_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full φK matrix of seven venue features."""
    return feature_phik_matrix(clean_venues(*_tables(spark, base_dir)))


def venue_niche_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories under-represented in a district, where a new venue would meet little competition."""
    return niche_gaps(clean_venues(*_tables(spark, base_dir)))


VENUE_NICHE_GAPS_SQL = f"""
WITH clean AS ({VENUES_CLEAN_SQL}),
p AS (SELECT d.district, c.category FROM (SELECT DISTINCT district FROM clean) d, (SELECT DISTINCT category FROM clean) c),
g AS (SELECT p.district, p.category, count(v.id) AS venues, avg(CASE WHEN v.chain = 1 THEN 1.0 WHEN v.id IS NOT NULL THEN 0 END) AS chain_share,
             avg(v.rating) AS mean_rating, CAST(round_even(median(v.middle_avg_bill), 0) AS BIGINT) AS typical_bill
      FROM p LEFT JOIN clean v ON v.district = p.district AND v.category = p.category GROUP BY p.district, p.category),
s AS (SELECT *, venues / sum(venues) OVER (PARTITION BY district) AS district_share,
             sum(venues) OVER (PARTITION BY category) / sum(venues) OVER () AS city_share FROM g)
SELECT district, category, venues, district_share, city_share, district_share / city_share AS saturation,
       chain_share, mean_rating, typical_bill FROM s
"""
