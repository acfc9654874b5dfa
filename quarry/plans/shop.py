"""Order history of a shop or delivery service: monthly sales trend and customer base."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators._util import attach_one_row, safe_div
from quarry.operators.clean import fill_missing
from quarry.session import materialize
from quarry.sources.tables import read_table


def _by_month(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("o_orderdate").isNotNull()).withColumn(
        "month", F.trunc(F.col("o_orderdate").cast("date"), "month"))


def sales_trend(orders: DataFrame) -> DataFrame:
    """Orders and sales of every calendar month between the first and the last order, with
    the change from the month before. Months without orders sold 0."""
    sold = _by_month(orders).groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").alias("sales"),
        F.avg("o_totalprice").alias("mean_order"))
    calendar = sold.agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))).alias("month"))
    months = calendar.join(sold, on="month", how="left").select(
        "month", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("sales", F.lit(0.0)).alias("sales"), "mean_order")
    # One row per month.
    before = F.lag("sales").over(Window.orderBy("month"))
    return months.withColumn("_before", before).select(
        "month", "orders", "sales", "mean_order", (F.col("sales") - F.col("_before")).alias("change"),
        (100 * safe_div(F.col("sales") - F.col("_before"), F.col("_before"))).alias("change_pct"))


def customer_base(orders: DataFrame) -> DataFrame:
    """Active, new and retained customers per month, with orders and revenue per customer.

    Orders are first summed per customer and month, so the window over a customer's months
    holds one row per month however many orders the customer placed."""
    months = _by_month(orders).where(F.col("o_custkey").isNotNull()).groupBy("o_custkey", "month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").alias("revenue"))
    previous = F.lag("month").over(Window.partitionBy("o_custkey").orderBy("month"))
    per = months.withColumn("_previous", previous).groupBy("month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.count_if(F.col("_previous").isNull()).alias("new_customers"),
        F.count_if(F.col("_previous") == F.add_months("month", -1)).alias("retained_customers"),
        F.sum("orders").alias("orders"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    return per.withColumns({"orders_per_customer": safe_div(F.col("orders"), F.col("active_customers")),
                            "revenue_per_customer": safe_div(F.col("revenue"), F.col("active_customers"))})


def cohort_value(orders: DataFrame) -> DataFrame:
    """Cumulative revenue per customer for each cohort of customers who first ordered in the same
    month, for every month since."""
    months = _by_month(orders).where(F.col("o_custkey").isNotNull()).groupBy("o_custkey", "month").agg(
        F.sum("o_totalprice").alias("revenue"))
    placed = months.withColumn("cohort", F.min("month").over(Window.partitionBy("o_custkey")))
    per = placed.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue"))
    # One row per cohort and month from here on.
    per = materialize(per, "cohort-months")
    first = per.where("month = cohort").select("cohort", F.col("active_customers").alias("customers"))
    calendar = attach_one_row(first, per.agg(F.max("month").alias("_last"))).select(
        "cohort", "customers", F.explode(F.sequence("cohort", "_last", F.expr("interval 1 month"))).alias("month"))
    filled = fill_missing(calendar.join(per, ["cohort", "month"], "left"), {"active_customers": 0, "revenue": 0.0})
    so_far = F.sum("revenue").over(Window.partitionBy("cohort").orderBy("month"))
    return filled.select("cohort", F.months_between("month", "cohort").cast("int").alias("month_number"), "customers",
                         "active_customers", "revenue", (so_far / F.col("customers")).alias("value_per_customer"))


def delivery_cohort_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer lifetime value of a delivery service by monthly cohort."""
    return cohort_value(read_table(spark, base_dir, "orders"))


DELIVERY_COHORT_VALUE_SQL = """
WITH o AS (SELECT o_custkey AS c, CAST(date_trunc('month', o_orderdate) AS DATE) AS month, o_totalprice AS price
           FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
f AS (SELECT c, min(month) AS cohort FROM o GROUP BY c),
n AS (SELECT cohort, count(*) AS customers FROM f GROUP BY cohort),
k AS (SELECT cohort, customers, CAST(unnest(generate_series(cohort, (SELECT max(month) FROM o), INTERVAL 1 MONTH)) AS DATE) AS month FROM n),
r AS (SELECT cohort, month, count(DISTINCT c) AS active, sum(price) AS revenue FROM o JOIN f USING (c) GROUP BY cohort, month),
j AS (SELECT k.*, coalesce(r.active, 0) AS active_customers, coalesce(r.revenue, 0) AS revenue FROM k LEFT JOIN r USING (cohort, month))
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS month_number, customers, active_customers, revenue,
       sum(revenue) OVER (PARTITION BY cohort ORDER BY month) / customers AS value_per_customer FROM j
"""


def shop_sales_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales with the change from the month before."""
    return sales_trend(read_table(spark, base_dir, "orders"))


def delivery_customer_base(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly customer base: active, new and retained customers."""
    return customer_base(read_table(spark, base_dir, "orders"))


# ------------------------------------- the same results in DuckDB SQL (used by the tests)

SHOP_SALES_TREND_SQL = """
WITH o AS (SELECT CAST(date_trunc('month', o_orderdate) AS DATE) AS month, o_totalprice FROM orders
           WHERE o_orderdate IS NOT NULL),
c AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM o),
m AS (SELECT c.month, count(o.month) AS orders, coalesce(sum(o_totalprice), 0) AS sales, avg(o_totalprice) AS mean_order
      FROM c LEFT JOIN o ON o.month = c.month GROUP BY c.month),
p AS (SELECT *, lag(sales) OVER (ORDER BY month) AS before FROM m)
SELECT month, orders, sales, mean_order, sales - before AS change,
       CASE WHEN before <> 0 THEN 100 * (sales - before) / before END AS change_pct FROM p
"""

DELIVERY_CUSTOMER_BASE_SQL = """
WITH o AS (SELECT o_custkey AS k, CAST(date_trunc('month', o_orderdate) AS DATE) AS month, o_totalprice FROM orders
           WHERE o_orderdate IS NOT NULL AND o_custkey IS NOT NULL),
f AS (SELECT k, min(month) AS first_month FROM o GROUP BY k), d AS (SELECT DISTINCT k, month FROM o),
m AS (SELECT month, count(DISTINCT k) AS active_customers, count(*) AS orders, coalesce(sum(o_totalprice), 0) AS revenue
      FROM o GROUP BY month)
SELECT month, active_customers, (SELECT count(*) FROM f WHERE first_month = m.month) AS new_customers,
       (SELECT count(*) FROM d JOIN d e ON d.k = e.k AND e.month = d.month - INTERVAL 1 MONTH WHERE d.month = m.month)
         AS retained_customers,
       orders, revenue, orders / active_customers AS orders_per_customer, revenue / active_customers AS revenue_per_customer
FROM m
"""
