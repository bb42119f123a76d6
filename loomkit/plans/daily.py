"""Reports by day and hour over timed requests and order items.

``traffic_requests`` and ``order_items`` arrive late and with replayed copies:
rows that share a ``request_id`` or ``item_id`` are one event.  Days and hours
are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.operators import lookup_join, stage
from loomkit.plans.orders import PRODUCT_DIMENSION_SQL, product_dimension
from loomkit.plans.traffic import prefix_bucket
from loomkit.session import apply_recommended_conf, scratch_path
from loomkit.sinks import write_report
from loomkit.sources import read_line_table, read_table


def measured(requests: DataFrame) -> DataFrame:
    """Requests whose ``up`` and ``down`` were both measured."""
    return requests.where("up is not null and down is not null")


def hourly_totals(requests: DataFrame) -> DataFrame:
    """Traffic per phone and clock hour: ``phone, hour, requests, up, down, total``; each row counts."""
    hour = F.date_trunc("hour", F.col("ts").cast("timestamp")).alias("hour")
    return measured(requests).groupBy("phone", hour).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("up").alias("up"), F.sum("down").alias("down"),
        F.sum(F.col("up") + F.col("down")).alias("total"))


def busy_hours(requests: DataFrame) -> DataFrame:
    """Per day and phone bucket: active phones, requests, traffic, and the hour with the most traffic."""
    hourly = hourly_totals(requests.dropDuplicates(["request_id"]))
    hourly = stage(hourly.select(F.to_date("hour").alias("day"), prefix_bucket("phone").alias("bucket"), "phone",
                                 F.hour("hour").alias("hour"), "requests", "total"), "hourly_traffic")
    phones = hourly.groupBy("day", "bucket").agg(F.count_distinct("phone").alias("phones"))
    by_hour = hourly.groupBy("day", "bucket", "hour").agg(F.sum("requests").alias("requests"), F.sum("total").alias("total"))
    busiest = F.max(F.struct("total", (-F.col("hour")).alias("earliest")))
    report = by_hour.groupBy("day", "bucket").agg(
        F.sum("requests").alias("requests"), F.sum("total").alias("total"), busiest.alias("busiest"))
    return phones.join(report, ["day", "bucket"]).select(
        "day", "bucket", "phones", "requests", "total", (-F.col("busiest.earliest")).cast("int").alias("busy_hour"),
        F.col("busiest.total").alias("busy_total"))


def daily_sales(items: DataFrame) -> DataFrame:
    """Sales per day of order, and the part that arrived only after the day had ended; each row counts."""
    day = F.to_date(F.col("ordered_at").cast("timestamp"))
    late = F.to_date(F.col("arrived_at").cast("timestamp")) > day
    return items.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("items"), F.sum("amount_cents").alias("amount_cents"), F.count_if(late).alias("late_items"),
        F.sum(F.when(late, F.col("amount_cents")).otherwise(0)).alias("late_cents"))


def daily_orders(items: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per day: orders, items, sales, the running total, and the product with the greatest sales."""
    day = F.to_date(F.col("ordered_at").cast("timestamp")).alias("day")
    once = stage(items.dropDuplicates(["item_id"]).select(day, "order_id", "product_id", "amount_cents"), "order_items")
    totals = once.groupBy("day").agg(F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("items"),
                                     F.sum("amount_cents").alias("amount_cents"))
    products = once.groupBy("day", "product_id").agg(F.sum("amount_cents").alias("sales"))
    best = F.min(F.struct((-F.col("sales")).alias("sales"), "product_id"))  # equal sales: the smaller id
    top = products.groupBy("day").agg(best.alias("best")).select("day", F.col("best.product_id").alias("product_id"))
    named = stage(lookup_join(top, dimension, "product_id", broadcast="never"), "best_sellers")
    until_now = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # a row per day
    return totals.join(named, "day").select(
        "day", "orders", "items", "amount_cents", F.sum("amount_cents").over(until_now).alias("running_cents"),
        F.col("product_id").alias("top_product_id"), F.col("product_name").alias("top_product_name"))


# ---------------------------------------------------------------------------
# Queries over a folder of tables.

def busy_hour_report_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Traffic, phones and busiest hour per day and bucket, for planning capacity; writes the report."""
    apply_recommended_conf(spark)
    return write_report(busy_hours(read_table(spark, folder, "traffic_requests")), out_dir or scratch_path(spark, "busy_hours"))


def daily_order_report_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Orders, sales, running total and best-selling product per day; writes the report."""
    apply_recommended_conf(spark)
    dimension = product_dimension(read_line_table(spark, f"{folder.rstrip('/')}/product_lines.parquet"))
    report = daily_orders(read_table(spark, folder, "order_items"), dimension)
    return write_report(report, out_dir or scratch_path(spark, "daily_orders"))


# ---------------------------------------------------------------------------
# The same results in SQL, as an independent check.

_REQUESTS = "SELECT DISTINCT ON (request_id) * FROM traffic_requests WHERE up IS NOT NULL AND down IS NOT NULL"

HOURLY_TRAFFIC_SQL = f"""
SELECT phone, date_trunc('hour', ts) AS hour, count(*) AS requests, sum(up) AS up, sum(down) AS down, sum(up + down) AS total
FROM ({_REQUESTS}) GROUP BY ALL"""

BUSY_HOURS_SQL = f"""
WITH r AS (SELECT CAST(ts AS DATE) AS day, hour(ts) AS hour, phone, up + down AS total,
             CAST(CASE left(phone, 3) WHEN '136' THEN 1 WHEN '137' THEN 2 WHEN '138' THEN 3 WHEN '139' THEN 4 ELSE 0 END
                  AS INTEGER) AS bucket FROM ({_REQUESTS})),
h AS (SELECT day, bucket, hour, sum(total) AS total FROM r GROUP BY day, bucket, hour
      QUALIFY row_number() OVER (PARTITION BY day, bucket ORDER BY sum(total) DESC, hour) = 1)
SELECT r.day, r.bucket, count(DISTINCT phone) AS phones, count(*) AS requests, sum(r.total) AS total,
       any_value(h.hour) AS busy_hour, any_value(h.total) AS busy_total
FROM r JOIN h ON r.day = h.day AND r.bucket = h.bucket GROUP BY r.day, r.bucket"""

_ITEMS = "SELECT DISTINCT ON (item_id) *, CAST(ordered_at AS DATE) AS day FROM order_items"

DAILY_SALES_SQL = f"""
SELECT day, count(*) AS items, sum(amount_cents) AS amount_cents,
       count(*) FILTER (WHERE CAST(arrived_at AS DATE) > day) AS late_items,
       coalesce(sum(amount_cents) FILTER (WHERE CAST(arrived_at AS DATE) > day), 0) AS late_cents
FROM ({_ITEMS}) GROUP BY day"""

DAILY_ORDERS_SQL = f"""
WITH i AS ({_ITEMS}),
t AS (SELECT day, count(DISTINCT order_id) AS orders, count(*) AS items, sum(amount_cents) AS amount_cents FROM i GROUP BY day),
p AS (SELECT day, product_id FROM i GROUP BY day, product_id
      QUALIFY row_number() OVER (PARTITION BY day ORDER BY sum(amount_cents) DESC, product_id) = 1)
SELECT t.*, sum(t.amount_cents) OVER (ORDER BY t.day) AS running_cents, p.product_id AS top_product_id,
       d.product_name AS top_product_name
FROM t JOIN p USING (day) LEFT JOIN ({PRODUCT_DIMENSION_SQL}) d USING (product_id)"""
