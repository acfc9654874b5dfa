"""Ticket sales: clean orders, seasonal mix, autumn KPIs, regional and partner leaders,
device rank tests, plus order-level audits (copies, gaps, conversion, trims).

The clean order table trims revenue per currency and ticket counts overall at strict
0.99 quantiles, removes repeated orders, attaches show data, converts tenge revenue to
roubles with the rate of the same day, and labels month and season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.calendar import SEASONS, day_type, season_of
from quarry.operators._util import attach_one_row, safe_div
from quarry.operators.aggregate import pivot_counts, rank_rows, segment_shares, share_of_total
from quarry.operators.clean import dedup_keep_first
from quarry.operators.inference import mann_whitney_u
from quarry.operators.joins import convert_currency, filter_to_span, join_left
from quarry.operators.quality import nested_copy_counts, attrition_of_counts
from quarry.operators.quantiles import (
    approx_quantiles, boxplot_stats, describe_numeric, descending_rank, quantile_columns,
)
from quarry.operators.windows import previous_value, time_bucket
from quarry.sources.schemas import SCHEMAS
from quarry.sources.tables import read_table
from quarry.sources.versioned import read_output, write_table
from quarry.session import materialize, scratch_path

ORDER_COLUMNS = SCHEMAS["ticket_orders"].fieldNames()
SHOW_COLUMNS = [c for c in SCHEMAS["shows"].fieldNames() if c != "event_id"]
# Columns that identify the same purchase delivered twice under different order ids.
ORDER_FACTS = ["user_id", "created_ts_msk", "event_id", "device_type_canonical", "revenue", "tickets_count"]
AUTUMN = SEASONS["autumn"]
SUMMER = SEASONS["summer"]


def _tables(spark: SparkSession, base_dir: str):
    return (read_table(spark, base_dir, "ticket_orders"), read_table(spark, base_dir, "shows"),
            read_table(spark, base_dir, "fx_rates"))


# ---------------------------------------------------------------- transforms

def trim_bounds(orders: DataFrame, q: float = 0.99) -> DataFrame:
    """Per currency: the revenue bound (q-quantile of its non-null revenue) and the
    ticket bound (q-quantile of tickets_count over the rows kept by the revenue trim).
    Both are written to the shared folder, the revenue bound first; one row per currency."""
    revenue_bound = materialize(
        quantile_columns(orders, "revenue", {"revenue_bound": q}, "currency_code"), "order-revenue-bounds")
    kept = orders.join(revenue_bound, on="currency_code").where(
        (F.col("revenue") >= 0) & (F.col("revenue") < F.col("revenue_bound")))
    tickets_bound = quantile_columns(kept, "tickets_count", {"tickets_bound": q})
    return materialize(revenue_bound.crossJoin(tickets_bound), "order-trim-bounds")


def trim_orders(orders: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Revenue outliers per currency (keep 0 <= revenue < q-quantile), then ticket
    outliers over the kept rows (keep tickets_count < q-quantile). Bounds are strict,
    so rows equal to a bound are dropped; null revenue is dropped. ``bounds`` are those of
    :func:`trim_bounds`, computed here when not given."""
    bounds = trim_bounds(orders) if bounds is None else bounds
    kept = orders.join(bounds, on="currency_code").where(
        (F.col("revenue") >= 0) & (F.col("revenue") < F.col("revenue_bound"))
        & (F.col("tickets_count") < F.col("tickets_bound")))
    return kept.select(*orders.columns)


def drop_repeated_orders(orders: DataFrame) -> DataFrame:
    """Drop orders repeated under a larger order_id.

    A row equal to a row with a smaller order_id in every column but order_id is a
    repeat; so is a row equal to one with a smaller order_id on the order facts. As
    the facts are a subset of the other columns, both rules together keep exactly the
    smallest order_id per facts key, and exact copies collapse to one.
    """
    return dedup_keep_first(orders, ORDER_FACTS, ["order_id"])


def with_revenue_rub(orders: DataFrame, rates: DataFrame) -> DataFrame:
    return convert_currency(orders, rates, amount="revenue", date="created_dt_msk",
                            currency="currency_code", base="rub", out="revenue_rub")


def clean_orders(orders: DataFrame, shows: DataFrame, rates: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """The clean order table, one row per kept order_id (see module docstring)."""
    kept = drop_repeated_orders(trim_orders(orders, bounds))
    enriched = kept.join(shows, on="event_id", how="left")
    converted = with_revenue_rub(enriched, rates)
    return converted.select(
        *ORDER_COLUMNS, *SHOW_COLUMNS, "revenue_rub",
        safe_div(F.col("revenue_rub"), F.col("tickets_count")).alias("one_ticket_revenue_rub"),
        F.month("created_dt_msk").cast("int").alias("month"),
        season_of("created_dt_msk").alias("season"))


def clean_order_stages(orders: DataFrame, bounds: DataFrame, clean: DataFrame) -> DataFrame:
    """Rows left after each stage; ``clean`` is the finished table, a row per kept order. The
    orders are read once: rows equal but for the id are counted together, with the trims that
    they pass."""
    joined = orders.join(bounds, on="currency_code", how="left")
    in_revenue = (F.col("revenue") >= 0) & (F.col("revenue") < F.col("revenue_bound"))
    in_tickets = in_revenue & (F.col("tickets_count") < F.col("tickets_bound"))
    alike = joined.groupBy(*[c for c in ORDER_COLUMNS if c != "order_id"]).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(in_revenue).alias("_revenue"), F.count_if(in_tickets).alias("_tickets"))
    counts = alike.agg(F.sum("_n"), F.sum("_revenue"), F.sum("_tickets"), F.count_if(F.col("_tickets") > 0)).toDF("a", "b", "c", "d")
    counts = counts.crossJoin(clean.agg(F.count(F.lit(1)).alias("e")))  # one row each
    stages = ["raw", "revenue_trimmed", "tickets_trimmed", "repeats_except_id_dropped", "repeats_on_facts_dropped"]
    rows = [x for k, (name, c) in enumerate(zip(stages, counts.columns), 1)
            for x in (F.lit(k), F.lit(name), F.coalesce(F.col(c), F.lit(0)))]
    return attrition_of_counts(counts.select(F.stack(F.lit(len(stages)), *rows).alias("step", "stage", "rows")))


def buyer_profiles(clean: DataFrame) -> DataFrame:
    """One row per buyer: span and number of orders, spending, and the most frequent device
    and show type (of equally frequent ones the first in code-point order)."""
    per = clean.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("tickets_count").alias("tickets"),
        F.sum("revenue_rub").alias("revenue_rub"), F.min("created_dt_msk").alias("first_order"),
        F.max("created_dt_msk").alias("last_order"), F.count_distinct("created_dt_msk").alias("active_days"),
        F.mode("device_type_canonical", True).alias("main_device"), F.mode("event_type_main", True).alias("main_show_type"))
    gap = safe_div(F.datediff("last_order", "first_order"), F.col("orders") - 1)
    return per.select("user_id", "orders", "tickets", "revenue_rub", "first_order", "last_order", "active_days",
                      gap.alias("mean_gap_days"), "main_device", "main_show_type")


def daily_kpis(clean: DataFrame, period) -> DataFrame:
    """Orders, distinct buyers, orders per buyer and mean rouble revenue per ticket."""
    return clean.groupBy(period).agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("users"),
        F.avg("one_ticket_revenue_rub").alias("avg_one_ticket")).select(
        period, "orders", "users", safe_div(F.col("orders"), F.col("users")).alias("orders_per_user"),
        "avg_one_ticket")


def autumn(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("season") == AUTUMN)


def region_shares(clean_autumn: DataFrame) -> DataFrame:
    per = (clean_autumn.where(F.col("region_name").isNotNull()).groupBy("region_name")
           .agg(F.count_distinct("event_id").alias("events"), F.count(F.lit(1)).alias("orders")))
    shared = share_of_total(per, {"event_share": "events", "order_share": "orders"})
    return rank_rows(shared, [F.col("orders").desc(), F.col("region_name").asc()], "rank_by_orders").select(
        "region_name", "events", "orders", "event_share", "order_share",
        F.col("rank_by_orders").cast("int"))


def partner_shares(clean_autumn: DataFrame) -> DataFrame:
    per = clean_autumn.groupBy("service_name").agg(
        F.count_distinct("event_id").alias("events"), F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("revenue_rub"), F.lit(0.0)).alias("revenue_rub"))
    shared = share_of_total(per, {"order_share": "orders", "revenue_share": "revenue_rub"})
    return rank_rows(shared, [F.col("revenue_rub").desc(), F.col("service_name").asc()], "rank_by_revenue").select(
        "service_name", "events", "orders", "revenue_rub", "order_share", "revenue_share",
        F.col("rank_by_revenue").cast("int"))


def device_orders_test(clean_autumn: DataFrame) -> DataFrame:
    per_user = clean_autumn.groupBy("user_id", "device_type_canonical").agg(
        F.count_distinct("order_id").alias("orders"))
    return mann_whitney_u(per_user, "device_type_canonical", "orders", "mobile", "desktop")


def device_gap_test(clean_autumn: DataFrame) -> DataFrame:
    return mann_whitney_u(clean_autumn, "device_type_canonical", "days_since_prev", "mobile", "desktop")


def order_gaps(orders: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Whole days since the same buyer's previous order (by created_ts_msk, order_id).

    Rows are windowed per buyer and hour, so a buyer with a tenth of all orders is split
    over many tasks; the previous order across an hour boundary comes from a per-hour
    summary."""
    distinct = orders.distinct()
    # Exact copies share every value, so the per-hour summary can read the raw rows.
    with_prev = previous_value(distinct, "user_id", ["created_ts_msk", "order_id"], "created_dt_msk",
                               time_bucket("created_ts_msk", bucket_seconds), out="_prev_dt",
                               summary_source=orders)
    gap = F.datediff(F.col("created_dt_msk"), F.col("_prev_dt")).cast("int")
    return with_prev.select(
        "order_id", "user_id", "created_ts_msk", gap.alias("gap_days"),
        F.col("days_since_prev").alias("source_gap"),
        F.coalesce(gap.cast("double") == F.col("days_since_prev"),
                   gap.isNull() & F.col("days_since_prev").isNull()).alias("matches"))


def season_shares(clean: DataFrame) -> DataFrame:
    shares = segment_shares(clean, ["season"], ["event_type_main", "device_type_canonical", "age_limit"],
                            name="orders")
    return shares.select("season", "segment", "value", "orders", "share")


def season_pivot(clean: DataFrame) -> DataFrame:
    return pivot_counts(clean.where(F.col("event_type_main").isNotNull()), ["event_type_main"], "season",
                        {"summer_orders": SUMMER, "autumn_orders": AUTUMN})


def price_season_change(clean: DataFrame) -> DataFrame:
    x = clean.where(F.col("event_type_main").isNotNull() & F.col("season").isin(SUMMER, AUTUMN))
    means = x.groupBy("event_type_main").agg(
        F.avg(F.when(F.col("season") == SUMMER, F.col("one_ticket_revenue_rub"))).alias("summer_mean"),
        F.avg(F.when(F.col("season") == AUTUMN, F.col("one_ticket_revenue_rub"))).alias("autumn_mean"))
    return means.withColumn(
        "change_pct", F.try_divide(F.col("autumn_mean") - F.col("summer_mean"), F.col("summer_mean")) * 100)


def value_describe(orders: DataFrame) -> DataFrame:
    long = orders.select("currency_code", F.explode(F.array(
        F.struct(F.lit("revenue").alias("measure"), F.col("revenue").cast("double").alias("x")),
        F.struct(F.lit("tickets_count").alias("measure"), F.col("tickets_count").cast("double").alias("x")),
    )).alias("_m")).select("currency_code", "_m.*")
    return describe_numeric(long, "x", ["currency_code", "measure"])


# ------------------------------------------------------------------- queries

def ticket_orders_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean order table: trimmed, deduplicated, with show data, rouble revenue and season."""
    return clean_orders(*_tables(spark, base_dir))


def season_segment_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each season's clean orders per show type, device type and age limit."""
    return season_shares(ticket_orders_clean(spark, base_dir))


def season_type_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean orders per show type, one column for summer and one for autumn."""
    return season_pivot(ticket_orders_clean(spark, base_dir))


def ticket_price_season_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summer-to-autumn percent change of mean rouble revenue per ticket, per show type."""
    return price_season_change(ticket_orders_clean(spark, base_dir))


def autumn_daily_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily autumn orders, buyers, orders per buyer and mean revenue per ticket."""
    return daily_kpis(autumn(ticket_orders_clean(spark, base_dir)), "created_dt_msk")


def autumn_day_type_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Autumn KPIs for weekdays against weekend days (buyers distinct over each type)."""
    clean = autumn(ticket_orders_clean(spark, base_dir)).withColumn("day_type", day_type("created_dt_msk"))
    return daily_kpis(clean, "day_type")


def autumn_region_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct shows and orders per region in autumn, their shares and rank."""
    return region_shares(autumn(ticket_orders_clean(spark, base_dir)))


def autumn_partner_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shows, orders and rouble revenue per ticket partner in autumn, shares and rank."""
    return partner_shares(autumn(ticket_orders_clean(spark, base_dir)))


def device_orders_rank_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank test: more autumn orders per buyer and device on mobile than on desktop?"""
    return device_orders_test(autumn(ticket_orders_clean(spark, base_dir)))


def device_gap_rank_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank test: longer gaps between autumn orders on mobile than on desktop?"""
    return device_gap_test(autumn(ticket_orders_clean(spark, base_dir)))


def order_revenue_boxplot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot figures of order revenue per currency."""
    return boxplot_stats(read_table(spark, base_dir, "ticket_orders"), "revenue", "currency_code")


def order_value_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of revenue and ticket count per currency, untrimmed."""
    return value_describe(read_table(spark, base_dir, "ticket_orders"))


def daily_buyers_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact orders and HyperLogLog++ distinct buyers per order day."""
    orders = read_table(spark, base_dir, "ticket_orders")
    per_day = orders.groupBy("created_dt_msk").agg(
        F.count(F.lit(1)).alias("orders"), F.approx_count_distinct("user_id", rsd).alias("_approx"))
    return per_day.select("created_dt_msk", "orders",
                          F.least(F.col("_approx"), F.col("orders")).cast("bigint").alias("buyers_approx"))


def revenue_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate revenue percentiles per currency, bounded memory per currency."""
    orders = read_table(spark, base_dir, "ticket_orders")
    return approx_quantiles(orders, "revenue", [0.01, 0.25, 0.5, 0.75, 0.99], "currency_code")


def rates_in_order_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exchange-rate rows dated within the first and last order date."""
    orders, _, rates = _tables(spark, base_dir)
    return filter_to_span(rates, "data", orders, "created_dt_msk")


def order_revenue_rub(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order's revenue in roubles at the tenge rate of the order date."""
    orders, _, rates = _tables(spark, base_dir)
    return with_revenue_rub(orders, rates).select("order_id", "created_dt_msk", "currency_code", "revenue",
                                                  "revenue_rub")


def order_revenue_trim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders left after the revenue and ticket-count outlier trims."""
    return trim_orders(read_table(spark, base_dir, "ticket_orders")).select(*ORDER_COLUMNS)


def order_copy_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated orders counted as whole-row copies, copies but for the id, and copies on
    the order facts."""
    orders = read_table(spark, base_dir, "ticket_orders")
    return nested_copy_counts(orders, {
        "exact_copies": ORDER_COLUMNS,
        "copies_except_id": [c for c in ORDER_COLUMNS if c != "order_id"],
        "copies_on_order_facts": ORDER_FACTS,
    })


def orders_with_shows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order with its show details; unknown shows give nulls and has_show false."""
    orders, shows, _ = _tables(spark, base_dir)
    return join_left(orders, shows, ["event_id"], flag="has_show").select(
        "order_id", "user_id", "created_dt_msk", "event_id", "service_name", "revenue", "event_type_main",
        "region_name", "city_name", "venue_id", "has_show")


def order_gap_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recomputed days since each buyer's previous order beside the delivered value."""
    return order_gaps(read_table(spark, base_dir, "ticket_orders"))


# ------------------------------------- the same results in DuckDB SQL (used by the tests)

CLEAN_TICKET_ORDERS_SQL = """
WITH rq AS (
  SELECT currency_code, quantile_cont(revenue, 0.99) AS q FROM ticket_orders
  WHERE revenue IS NOT NULL GROUP BY currency_code),
t1 AS (SELECT o.* FROM ticket_orders o JOIN rq ON o.currency_code = rq.currency_code
       WHERE o.revenue >= 0 AND o.revenue < rq.q),
tq AS (SELECT quantile_cont(tickets_count, 0.99) AS q FROM t1),
t2 AS (SELECT t1.* FROM t1, tq WHERE t1.tickets_count < tq.q),
d1 AS (SELECT DISTINCT * FROM t2 a WHERE NOT EXISTS (
         SELECT 1 FROM t2 b WHERE b.order_id < a.order_id
           AND b.user_id IS NOT DISTINCT FROM a.user_id AND b.created_dt_msk IS NOT DISTINCT FROM a.created_dt_msk
           AND b.created_ts_msk IS NOT DISTINCT FROM a.created_ts_msk AND b.event_id IS NOT DISTINCT FROM a.event_id
           AND b.cinema_circuit IS NOT DISTINCT FROM a.cinema_circuit AND b.age_limit IS NOT DISTINCT FROM a.age_limit
           AND b.currency_code IS NOT DISTINCT FROM a.currency_code
           AND b.device_type_canonical IS NOT DISTINCT FROM a.device_type_canonical
           AND b.revenue IS NOT DISTINCT FROM a.revenue AND b.service_name IS NOT DISTINCT FROM a.service_name
           AND b.tickets_count IS NOT DISTINCT FROM a.tickets_count AND b.total IS NOT DISTINCT FROM a.total
           AND b.days_since_prev IS NOT DISTINCT FROM a.days_since_prev
           AND b.loaded_at IS NOT DISTINCT FROM a.loaded_at)),
d2 AS (SELECT * FROM d1 a WHERE NOT EXISTS (
         SELECT 1 FROM d1 b WHERE b.order_id < a.order_id
           AND b.user_id IS NOT DISTINCT FROM a.user_id AND b.created_ts_msk IS NOT DISTINCT FROM a.created_ts_msk
           AND b.event_id IS NOT DISTINCT FROM a.event_id
           AND b.device_type_canonical IS NOT DISTINCT FROM a.device_type_canonical
           AND b.revenue IS NOT DISTINCT FROM a.revenue AND b.tickets_count IS NOT DISTINCT FROM a.tickets_count)),
conv AS (
  SELECT d2.*, s.event_name, s.event_type_description, s.event_type_main, s.organizers, s.region_name,
         s.city_name, s.venue_id, s.venue_name, s.venue_address, s.city_id,
         CASE WHEN d2.currency_code = 'rub' THEN d2.revenue ELSE d2.revenue * r.curs / r.nominal END AS revenue_rub
  FROM d2 LEFT JOIN shows s ON d2.event_id = s.event_id
  LEFT JOIN fx_rates r ON r.data = d2.created_dt_msk AND r.cdx = d2.currency_code)
SELECT *, CASE WHEN tickets_count = 0 THEN NULL ELSE revenue_rub / tickets_count END AS one_ticket_revenue_rub,
       CAST(month(created_dt_msk) AS INTEGER) AS month,
       CASE WHEN month(created_dt_msk) IN (12, 1, 2) THEN 'зима' WHEN month(created_dt_msk) IN (3, 4, 5) THEN 'весна'
            WHEN month(created_dt_msk) IN (6, 7, 8) THEN 'лето' ELSE 'осень' END AS season
FROM conv
"""


def _on_clean(select: str, ctes: str = "") -> str:
    """A query over the clean order table (named ``clean``) and optional further CTEs."""
    more = f",\n{ctes.strip()}" if ctes else ""
    return f"WITH clean AS ({CLEAN_TICKET_ORDERS_SQL}){more}\n{select.strip()}"


TICKET_ORDERS_CLEAN_SQL = CLEAN_TICKET_ORDERS_SQL

AUTUMN_DAILY_KPIS_SQL = _on_clean("""
SELECT created_dt_msk, count(*) AS orders, count(DISTINCT user_id) AS users,
       count(*) / count(DISTINCT user_id) AS orders_per_user, avg(one_ticket_revenue_rub) AS avg_one_ticket
FROM clean WHERE season = 'осень' GROUP BY created_dt_msk""")

AUTUMN_DAY_TYPE_KPIS_SQL = _on_clean("""
SELECT CASE WHEN isodow(created_dt_msk) <= 5 THEN 'будний' ELSE 'выходной' END AS day_type,
       count(*) AS orders, count(DISTINCT user_id) AS users,
       count(*) / count(DISTINCT user_id) AS orders_per_user, avg(one_ticket_revenue_rub) AS avg_one_ticket
FROM clean WHERE season = 'осень' GROUP BY 1""")

AUTUMN_REGION_SHARES_SQL = _on_clean(ctes="""
per AS (SELECT region_name, count(DISTINCT event_id) AS events, count(*) AS orders
        FROM clean WHERE season = 'осень' AND region_name IS NOT NULL GROUP BY region_name)""", select="""
SELECT region_name, events, orders, events / sum(events) OVER () AS event_share,
       orders / sum(orders) OVER () AS order_share,
       CAST(row_number() OVER (ORDER BY orders DESC, region_name ASC) AS INTEGER) AS rank_by_orders
FROM per""")

AUTUMN_PARTNER_SHARES_SQL = _on_clean(ctes="""
per AS (SELECT service_name, count(DISTINCT event_id) AS events, count(*) AS orders,
               coalesce(sum(revenue_rub), 0.0) AS revenue_rub
        FROM clean WHERE season = 'осень' GROUP BY service_name)""", select="""
SELECT service_name, events, orders, revenue_rub, orders / sum(orders) OVER () AS order_share,
       CASE WHEN sum(revenue_rub) OVER () = 0 THEN NULL ELSE revenue_rub / sum(revenue_rub) OVER () END
         AS revenue_share,
       CAST(row_number() OVER (ORDER BY revenue_rub DESC, service_name ASC) AS INTEGER) AS rank_by_revenue
FROM per""")

SEASON_SEGMENT_SHARE_SQL = _on_clean(ctes="""
long AS (
  SELECT season, 'event_type_main' AS segment, event_type_main AS value FROM clean
  UNION ALL SELECT season, 'device_type_canonical', device_type_canonical FROM clean
  UNION ALL SELECT season, 'age_limit', CAST(age_limit AS VARCHAR) FROM clean),
counts AS (SELECT season, segment, value, count(*) AS orders FROM long GROUP BY ALL)""", select="""
SELECT season, segment, value, orders, orders / sum(orders) OVER (PARTITION BY season, segment) AS share
FROM counts QUALIFY value IS NOT NULL""")

SEASON_TYPE_PIVOT_SQL = _on_clean("""
SELECT event_type_main, count(*) FILTER (WHERE season = 'лето') AS summer_orders,
       count(*) FILTER (WHERE season = 'осень') AS autumn_orders
FROM clean WHERE event_type_main IS NOT NULL GROUP BY event_type_main""")

TICKET_PRICE_SEASON_CHANGE_SQL = _on_clean(ctes="""
m AS (SELECT event_type_main,
               avg(one_ticket_revenue_rub) FILTER (WHERE season = 'лето') AS summer_mean,
               avg(one_ticket_revenue_rub) FILTER (WHERE season = 'осень') AS autumn_mean
        FROM clean WHERE event_type_main IS NOT NULL AND season IN ('лето', 'осень') GROUP BY event_type_main)""",
    select="""
SELECT event_type_main, summer_mean, autumn_mean,
       CASE WHEN summer_mean = 0 THEN NULL ELSE (autumn_mean - summer_mean) / summer_mean * 100 END AS change_pct
FROM m""")

ORDER_REVENUE_BOXPLOT_SQL = """
WITH q AS (SELECT currency_code, count(*) AS n, quantile_cont(revenue, 0.25) AS q1,
                  quantile_cont(revenue, 0.5) AS median, quantile_cont(revenue, 0.75) AS q3
           FROM ticket_orders WHERE revenue IS NOT NULL GROUP BY currency_code)
SELECT q.currency_code, q.n, q.q1, q.median, q.q3,
       min(o.revenue) FILTER (WHERE o.revenue >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(o.revenue) FILTER (WHERE o.revenue <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE o.revenue < q.q1 - 1.5 * (q.q3 - q.q1) OR o.revenue > q.q3 + 1.5 * (q.q3 - q.q1))
         AS outliers
FROM ticket_orders o JOIN q ON o.currency_code = q.currency_code WHERE o.revenue IS NOT NULL
GROUP BY q.currency_code, q.n, q.q1, q.median, q.q3
"""

ORDER_VALUE_DESCRIBE_SQL = """
WITH long AS (
  SELECT currency_code, 'revenue' AS measure, CAST(revenue AS DOUBLE) AS x FROM ticket_orders
  UNION ALL SELECT currency_code, 'tickets_count', CAST(tickets_count AS DOUBLE) FROM ticket_orders)
SELECT currency_code, measure, count(x) AS n, avg(x) AS mean,
       CASE WHEN count(x) > 1 THEN stddev_samp(x) END AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM long WHERE x IS NOT NULL AND currency_code IS NOT NULL GROUP BY currency_code, measure
"""

RATES_IN_ORDER_SPAN_SQL = """
SELECT r.* FROM fx_rates r, (SELECT min(created_dt_msk) AS lo, max(created_dt_msk) AS hi FROM ticket_orders) s
WHERE r.data BETWEEN s.lo AND s.hi
"""

ORDER_REVENUE_RUB_SQL = """
SELECT o.order_id, o.created_dt_msk, o.currency_code, o.revenue,
       CASE WHEN o.currency_code = 'rub' THEN o.revenue ELSE o.revenue * r.curs / r.nominal END AS revenue_rub
FROM ticket_orders o LEFT JOIN fx_rates r ON r.data = o.created_dt_msk AND r.cdx = o.currency_code
"""

ORDER_REVENUE_TRIM_SQL = """
WITH rq AS (SELECT currency_code, quantile_cont(revenue, 0.99) AS q FROM ticket_orders
            WHERE revenue IS NOT NULL GROUP BY currency_code),
t1 AS (SELECT o.* FROM ticket_orders o JOIN rq ON o.currency_code = rq.currency_code
       WHERE o.revenue >= 0 AND o.revenue < rq.q),
tq AS (SELECT quantile_cont(tickets_count, 0.99) AS q FROM t1)
SELECT t1.* FROM t1, tq WHERE t1.tickets_count < tq.q
"""

ORDER_COPY_COUNTS_SQL = """
SELECT (SELECT count(*) FROM ticket_orders) AS rows,
       (SELECT count(*) FROM ticket_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ticket_orders)) AS exact_copies,
       (SELECT count(*) FROM ticket_orders) - (SELECT count(*) FROM (SELECT DISTINCT user_id, created_dt_msk,
          created_ts_msk, event_id, cinema_circuit, age_limit, currency_code, device_type_canonical, revenue,
          service_name, tickets_count, total, days_since_prev, loaded_at FROM ticket_orders)) AS copies_except_id,
       (SELECT count(*) FROM ticket_orders) - (SELECT count(*) FROM (SELECT DISTINCT user_id, created_ts_msk, event_id,
          device_type_canonical, revenue, tickets_count FROM ticket_orders)) AS copies_on_order_facts
"""

ORDERS_WITH_SHOWS_SQL = """
SELECT o.order_id, o.user_id, o.created_dt_msk, o.event_id, o.service_name, o.revenue, s.event_type_main,
       s.region_name, s.city_name, s.venue_id, s.event_id IS NOT NULL AS has_show
FROM ticket_orders o LEFT JOIN shows s ON o.event_id = s.event_id
"""

ORDER_GAP_DAYS_SQL = """
WITH d AS (SELECT DISTINCT * FROM ticket_orders),
g AS (SELECT order_id, user_id, created_ts_msk, days_since_prev,
             CAST(created_dt_msk - lag(created_dt_msk) OVER (PARTITION BY user_id ORDER BY created_ts_msk, order_id)
                  AS INTEGER) AS gap_days
      FROM d)
SELECT order_id, user_id, created_ts_msk, gap_days, days_since_prev AS source_gap,
       coalesce(CAST(gap_days AS DOUBLE) = days_since_prev, gap_days IS NULL AND days_since_prev IS NULL) AS matches
FROM g
"""

DAILY_BUYERS_EXACT_SQL = """
SELECT created_dt_msk, count(*) AS orders, count(DISTINCT user_id) AS buyers
FROM ticket_orders GROUP BY created_dt_msk
"""


# ------------------------------------------------------------- jobs and report

def write_clean_orders(spark: SparkSession, base_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Job: read the three tables with declared schemas, write the clean table to
    ``out_dir/clean`` partitioned by created_dt_msk and the rows kept after each
    trimming and deduplication stage to ``out_dir/stages``; return both written tables.
    Each run adds a committed version and readers see the latest, so a rerun after a
    stop replaces the output and leaves no duplicates."""
    orders, shows, rates = _tables(spark, base_dir)
    bounds = trim_bounds(orders)
    table = clean_orders(orders, shows, rates, bounds)
    write_table(table, f"{out_dir}/clean", partition_by=["created_dt_msk"])
    clean = read_output(spark, f"{out_dir}/clean", table)
    stages = clean_order_stages(orders, bounds, clean)
    write_table(stages, f"{out_dir}/stages")
    return clean, read_output(spark, f"{out_dir}/stages", stages)


def run_ticket_orders_clean(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Run :func:`write_clean_orders` and return the rows kept after each stage."""
    return write_clean_orders(spark, base_dir, out_dir)[1]


def ticket_orders_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean order table as the cleaning job wrote it, in a new shared folder."""
    return write_clean_orders(spark, base_dir, scratch_path(spark, "ticket-orders"))[0]


def ticket_buyer_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one profile per ticket buyer to the shared folder and return the table."""
    return materialize(buyer_profiles(ticket_orders_clean(spark, base_dir)), "ticket-buyer-profiles")


TICKET_BUYER_PROFILES_SQL = _on_clean(ctes="""
dev AS (SELECT user_id, device_type_canonical AS v FROM clean WHERE device_type_canonical IS NOT NULL GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, device_type_canonical) = 1),
typ AS (SELECT user_id, event_type_main AS v FROM clean WHERE event_type_main IS NOT NULL GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, event_type_main) = 1),
g AS (SELECT user_id, count(*) AS orders, CAST(sum(tickets_count) AS BIGINT) AS tickets, sum(revenue_rub) AS revenue_rub,
             min(created_dt_msk) AS first_order, max(created_dt_msk) AS last_order,
             count(DISTINCT created_dt_msk) AS active_days FROM clean GROUP BY user_id)""", select="""
SELECT g.*, CASE WHEN orders > 1 THEN (last_order - first_order) / (orders - 1) END AS mean_gap_days,
       dev.v AS main_device, typ.v AS main_show_type
FROM g LEFT JOIN dev ON dev.user_id IS NOT DISTINCT FROM g.user_id LEFT JOIN typ ON typ.user_id IS NOT DISTINCT FROM g.user_id""")


def demand_shift(clean: DataFrame) -> DataFrame:
    """Summer and autumn orders, buyers and order shares of every show, organizer and venue.

    Orders are first counted per buyer, so distinct buyers need no pass of their own."""
    both = clean.where(F.col("season").isin(SUMMER, AUTUMN))
    levels = F.explode(F.array(*[
        F.struct(F.lit(level).alias("level"), F.col(value).cast("string").alias("value"), F.col(name).alias("name"))
        for level, value, name in (("show", "event_name", "event_name"), ("organizer", "organizers", "organizers"),
                                   ("venue", "venue_id", "venue_name"))]))
    buyers = both.select("season", "user_id", levels.alias("_l")).select("season", "user_id", "_l.*").where(
        F.col("value").isNotNull()).groupBy("level", "value", "season", "user_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.min("name").alias("name"))
    summer, autumn_rows = F.col("season") == SUMMER, F.col("season") == AUTUMN
    per = buyers.groupBy("level", "value").agg(
        F.min("name").alias("name"), *[F.coalesce(F.sum(F.when(cond, F.col("_orders"))), F.lit(0)).alias(f"{season}_orders")
                                       for season, cond in (("summer", summer), ("autumn", autumn_rows))],
        F.count_if(summer).alias("summer_buyers"), F.count_if(autumn_rows).alias("autumn_buyers"))
    totals = both.agg(F.count_if(summer).alias("_summer"), F.count_if(autumn_rows).alias("_autumn"))
    ranked = attach_one_row(descending_rank(per, "autumn_orders", by="level", name="autumn_rank"), totals)
    before, after = safe_div(F.col("summer_orders"), F.col("_summer")), safe_div(F.col("autumn_orders"), F.col("_autumn"))
    return ranked.select("level", "value", "name", "summer_orders", "autumn_orders", "summer_buyers", "autumn_buyers",
                         before.alias("summer_share"), after.alias("autumn_share"), (after - before).alias("share_change"), "autumn_rank")


def ticket_demand_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shows, organizers and venues that gained or lost ticket demand from summer to autumn."""
    return demand_shift(materialize(ticket_orders_clean(spark, base_dir), "demand-shift-orders"))


TICKET_DEMAND_SHIFT_SQL = _on_clean(ctes=f"""
b AS (SELECT * FROM clean WHERE season IN ('{SUMMER}', '{AUTUMN}')),
l AS (SELECT 'show' AS level, event_name AS value, event_name AS name, season, user_id FROM b
      UNION ALL SELECT 'organizer', organizers, organizers, season, user_id FROM b
      UNION ALL SELECT 'venue', CAST(venue_id AS VARCHAR), venue_name, season, user_id FROM b),
g AS (SELECT level, value, min(name) AS name, count(*) FILTER (WHERE season = '{SUMMER}') AS summer_orders,
             count(*) FILTER (WHERE season = '{AUTUMN}') AS autumn_orders,
             count(DISTINCT user_id) FILTER (WHERE season = '{SUMMER}') AS summer_buyers,
             count(DISTINCT user_id) FILTER (WHERE season = '{AUTUMN}') AS autumn_buyers FROM l WHERE value IS NOT NULL GROUP BY level, value),
t AS (SELECT nullif(count(*) FILTER (WHERE season = '{SUMMER}'), 0) AS s, nullif(count(*) FILTER (WHERE season = '{AUTUMN}'), 0) AS a FROM b)""",
select="""
SELECT g.*, summer_orders / s AS summer_share, autumn_orders / a AS autumn_share, autumn_orders / a - summer_orders / s AS share_change,
       rank() OVER (PARTITION BY level ORDER BY autumn_orders DESC) AS autumn_rank FROM g, t""")


def ticket_sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ticket-sales analysis as one long table: (section, item, value).

    The clean table feeds every section, so it is written once to the shared folder and
    every section reads that table.
    """
    clean = materialize(ticket_orders_clean(spark, base_dir), "ticket-sales-report-clean")
    fall = autumn(clean)

    def section(df: DataFrame, name: str, item, value: str) -> DataFrame:
        return df.select(F.lit(name).alias("section"), F.col(item).cast("string").alias("item"),
                         F.col(value).cast("double").alias("value"))

    by_type = daily_kpis(fall.withColumn("day_type", day_type("created_dt_msk")), "day_type")
    parts = [
        section(season_shares(clean).where(F.col("segment") == "event_type_main")
                .withColumn("item", F.concat_ws(":", "season", "value")), "season_type_share", "item", "share"),
        section(price_season_change(clean), "ticket_price_change_pct", "event_type_main", "change_pct"),
        section(daily_kpis(fall, "created_dt_msk"), "autumn_daily_orders", "created_dt_msk", "orders"),
        section(by_type, "autumn_orders_per_user", "day_type", "orders_per_user"),
        section(region_shares(fall).where(F.col("rank_by_orders") <= 5), "top_region_order_share", "region_name",
                "order_share"),
        section(partner_shares(fall).where(F.col("rank_by_revenue") <= 5), "top_partner_revenue_share",
                "service_name", "revenue_share"),
        section(device_orders_test(fall).withColumn("item", F.lit("orders_per_device")), "device_rank_test_p",
                "item", "p_value"),
        section(device_gap_test(fall).withColumn("item", F.lit("days_between_orders")), "device_rank_test_p",
                "item", "p_value"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
