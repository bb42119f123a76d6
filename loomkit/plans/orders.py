"""Order lines and the product dimension: validation, lookups and per-order maxima.

Order files are tab-separated ``order_id, product_id, amount``; product files
are ``product_id, product_name``.  Ids stay text, so ``2933`` and ``0002933``
are different products.  When the dimension lists an id more than once, the
line last in ``(file_path, line_no)`` order wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions import TAB, base_name, is_plain_decimal, split_fields
from loomkit.operators import (
    keep_where,
    last_per_key,
    lookup_join,
    pairs_within_group,
    rows_at_group_max,
    stage,
    with_seq_no,
)
from loomkit.session import apply_recommended_conf, scratch_path
from loomkit.sinks import new_generation, write_delimited
from loomkit.sources import read_line_table

ORDER_FILE_NAME = "order.txt"


def classify_order_lines(lines: DataFrame) -> DataFrame:
    """Every order line with its fields and ``reason`` (NULL when valid).

    Reasons, first failed check wins: ``blank``, ``too_few_fields`` (under 3
    fields after dropping trailing empty ones), ``bad_amount`` (the third field
    is not a plain decimal).
    """
    f = lines.select("file_path", "line_no", "line", split_fields("line", TAB).alias("_f"))
    parsed = f.select(
        "file_path", "line_no", "line",
        F.get("_f", 0).alias("order_id"), F.get("_f", 1).alias("product_id"), F.get("_f", 2).alias("amount"),
        F.size("_f").alias("_n"),
    )
    reason = (
        F.when(F.col("line") == "", "blank")
        .when(F.col("_n") < 3, "too_few_fields")
        .when(~is_plain_decimal("amount"), "bad_amount")
    )
    return parsed.withColumn("reason", reason)


def order_facts(lines: DataFrame) -> DataFrame:
    """Lines with at least three fields; the amount stays unparsed text."""
    return keep_where(classify_order_lines(lines), F.col("_n") >= 3,
                      ["file_path", "line_no", "order_id", "product_id", "amount"])


def valid_orders(lines: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Lines with three fields and a plain-decimal amount, the amount as a double."""
    c = classify_order_lines(lines) if classified is None else classified
    return keep_where(c, F.col("reason").isNull(),
                      ["file_path", "line_no", "order_id", "product_id", F.col("amount").try_cast("double").alias("amount")])


def invalid_orders(lines: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    c = classify_order_lines(lines) if classified is None else classified
    return keep_where(c, F.col("reason").isNotNull(), ["file_path", "line_no", "reason", "line"])


def product_lines(lines: DataFrame) -> DataFrame:
    """Dimension lines with at least two fields: ``file_path, line_no, product_id, product_name``."""
    f = lines.select("file_path", "line_no", split_fields("line", TAB).alias("_f"))
    return keep_where(f, F.size("_f") >= 2, [
        "file_path", "line_no", F.get("_f", 0).alias("product_id"), F.get("_f", 1).alias("product_name")
    ])


def product_dimension(lines: DataFrame) -> DataFrame:
    """One row per product id with the name of its last line."""
    return last_per_key(product_lines(lines), ["product_id"], ["file_path", "line_no"], ["product_name"])


def repeated_products(lines: DataFrame) -> DataFrame:
    """Ids listed on two or more dimension lines, with the winning name."""
    agg = product_lines(lines).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max_by("product_name", F.struct("file_path", "line_no")).alias("product_name"),
    )
    return agg.where(F.col("n_lines") >= 2)


def enrich(facts: DataFrame, dim: DataFrame, broadcast: str = "auto") -> DataFrame:
    """Every fact row exactly once, with ``product_name`` (NULL when unmatched)."""
    joined = lookup_join(facts, dim, "product_id", how="left", broadcast=broadcast)
    return joined.select("file_path", "line_no", "order_id", "product_id", "product_name", "amount")


def split_mixed_folder(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Facts and dimension from one folder: ``order.txt`` files are orders, all others products."""
    is_order = base_name("file_path") == ORDER_FILE_NAME
    return order_facts(lines.where(is_order)), product_dimension(lines.where(~is_order))


def unmatched(facts: DataFrame, dim: DataFrame) -> DataFrame:
    return lookup_join(facts, dim.select("product_id"), "product_id", how="left_anti").select(
        "file_path", "line_no", "order_id", "product_id"
    )


def max_lines(valid: DataFrame) -> DataFrame:
    """Per order id, every valid line at the order's greatest amount."""
    return rows_at_group_max(valid, ["order_id"], "amount")


def product_totals(valid: DataFrame, dim: DataFrame) -> DataFrame:
    """Per product id of valid lines: name, line count and summed amount (aggregate, then join)."""
    sums = valid.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_lines"), F.sum("amount").alias("amount_total"))
    return lookup_join(sums, dim, "product_id", how="left", broadcast="never").select(
        "product_id", "product_name", "n_lines", "amount_total"
    )


def order_rollup(valid: DataFrame) -> DataFrame:
    """Per order id: valid lines, summed amount and distinct products (partial aggregation first)."""
    return valid.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").alias("amount_total"),
        F.count_distinct("product_id").alias("products"),
    )


def bought_together(valid: DataFrame) -> DataFrame:
    """Every two products that share an order: ``a, b, orders_both, confidence_ab, confidence_ba, lift``.

    ``confidence_ab`` is the share of the orders with ``a`` that hold ``b`` too;
    ``lift`` compares ``orders_both`` with what chance would give.  An order with
    very many products is built by many tasks.
    """
    baskets = stage(valid.select("order_id", "product_id").distinct(), "baskets")
    total = baskets.select("order_id").distinct().count()
    counts = stage(baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")), "product_orders")
    pairs = pairs_within_group(baskets, group="order_id", member="product_id", is_set=True)
    pairs = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_both"))
    pairs = lookup_join(pairs, counts.toDF("a", "n_a"), "a", how="inner")
    pairs = lookup_join(pairs, counts.toDF("b", "n_b"), "b", how="inner")
    both = F.col("orders_both")
    return pairs.select("a", "b", "orders_both", (both / F.col("n_a")).alias("confidence_ab"),
                        (both / F.col("n_b")).alias("confidence_ba"),
                        (both * F.lit(float(total)) / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))


def write_enriched(enriched: DataFrame, out_dir: str) -> str:
    """Write ``order_id, product_name, amount`` lines, a missing name printed as ``null``."""
    gen = new_generation(out_dir)
    write_delimited(enriched, gen, ["order_id", "product_name", "amount"])
    return gen


def write_max_lines(valid: DataFrame, invalid: DataFrame, out_dir: str) -> tuple[str, DataFrame]:
    """Write the per-order maxima in order (order id, amount descending) and the invalid lines."""
    gen = new_generation(out_dir)
    invalid.write.parquet(f"{gen}/invalid")
    rows = stage(max_lines(valid), "order_max_lines")
    ordered = rows.orderBy("order_id", F.desc("amount"), "file_path", "line_no")
    write_delimited(ordered, f"{gen}/max_lines", ["order_id", "product_id", "amount"])
    return gen, rows


# ---------------------------------------------------------------------------
# Queries over a folder of tables.

def _orders(spark: SparkSession, folder: str) -> DataFrame:
    apply_recommended_conf(spark)
    return read_line_table(spark, f"{folder.rstrip('/')}/order_lines.parquet")


def _products(spark: SparkSession, folder: str) -> DataFrame:
    return read_line_table(spark, f"{folder.rstrip('/')}/product_lines.parquet")


def order_max_lines_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per order, every valid line at the order's largest amount; writes the lines in order and the rejects."""
    lines = _orders(spark, folder)
    _, rows = write_max_lines(valid_orders(lines), invalid_orders(lines), out_dir or scratch_path(spark, "order_max_lines"))
    return rows


def order_lines_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Valid order lines numbered by order id, then amount from largest to smallest."""
    valid = valid_orders(_orders(spark, folder))
    numbered = with_seq_no(valid, [F.asc("order_id"), F.desc("amount"), F.asc("file_path"), F.asc("line_no")])
    return numbered.select("seq_no", "file_path", "line_no", "order_id", "product_id", "amount")


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per order id: valid lines, summed amount and distinct products."""
    return order_rollup(valid_orders(_orders(spark, folder)))


def invalid_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines the order jobs cannot use, with the reason."""
    return invalid_orders(_orders(spark, folder))


def map_join_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every order line with its product name from a measured, broadcast product dimension; writes text lines."""
    enriched = stage(enrich(order_facts(_orders(spark, folder)), product_dimension(_products(spark, folder))), "map_join")
    write_enriched(enriched, out_dir or scratch_path(spark, "map_join"))
    return enriched


def reduce_join_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The same enriched lines from one folder mixing order and product files, joined by a shuffle."""
    mixed = _orders(spark, folder).unionByName(_products(spark, folder))
    facts, dim = split_mixed_folder(mixed)
    enriched = stage(enrich(facts, dim, broadcast="never"), "reduce_join")
    write_enriched(enriched, out_dir or scratch_path(spark, "reduce_join"))
    return enriched


def products_bought_together_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of products that share an order, with how often and how strongly they go together."""
    return bought_together(valid_orders(_orders(spark, folder)))


def unmatched_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose product id no dimension line has."""
    return unmatched(order_facts(_orders(spark, folder)), product_dimension(_products(spark, folder)))


def repeated_product_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids the dimension lists more than once, with the name that wins."""
    apply_recommended_conf(spark)
    return repeated_products(_products(spark, folder)).select("product_id", "n_lines", "product_name")


def product_amount_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per product id of valid lines: name, line count and summed amount."""
    return product_totals(valid_orders(_orders(spark, folder)), product_dimension(_products(spark, folder)))


def order_max_lines_with_names(spark: SparkSession, folder: str) -> DataFrame:
    """The per-order maximum lines with product names attached."""
    rows = max_lines(valid_orders(_orders(spark, folder)))
    return enrich(rows, product_dimension(_products(spark, folder)))


def product_dimension_table(spark: SparkSession, folder: str) -> DataFrame:
    """The clean product dimension: one row per id with the name of its last line."""
    apply_recommended_conf(spark)
    return product_dimension(_products(spark, folder))


# ---------------------------------------------------------------------------
# The same results in SQL over the raw line tables, as an independent check.

_SPLIT = """CASE WHEN line = '' THEN [''] WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(line, chr(9)), chr(9)) END"""

ORDER_CLASSIFIED_SQL = f"""
SELECT file_path, line_no, line, f[1] AS order_id, f[2] AS product_id, f[3] AS amount, len(f) AS n,
       CASE WHEN line = '' THEN 'blank' WHEN len(f) < 3 THEN 'too_few_fields'
            WHEN NOT regexp_full_match(f[3], '-?[0-9]+(\\.[0-9]+)?') THEN 'bad_amount' END AS reason
FROM (SELECT *, {_SPLIT} AS f FROM order_lines)"""

VALID_ORDERS_SQL = f"""
SELECT file_path, line_no, order_id, product_id, CAST(amount AS DOUBLE) AS amount
FROM ({ORDER_CLASSIFIED_SQL}) WHERE reason IS NULL"""

INVALID_ORDER_LINES_SQL = f"""SELECT file_path, line_no, reason, line FROM ({ORDER_CLASSIFIED_SQL}) WHERE reason IS NOT NULL"""

ORDER_FACTS_SQL = f"""SELECT file_path, line_no, order_id, product_id, amount FROM ({ORDER_CLASSIFIED_SQL}) WHERE n >= 3"""

PRODUCT_LINES_SQL = f"""
SELECT file_path, line_no, f[1] AS product_id, f[2] AS product_name
FROM (SELECT *, {_SPLIT} AS f FROM product_lines) WHERE len(f) >= 2"""

PRODUCT_DIMENSION_SQL = f"""
SELECT product_id, product_name FROM ({PRODUCT_LINES_SQL})
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY file_path DESC, line_no DESC) = 1"""

MAP_JOIN_SQL = f"""
SELECT o.file_path, o.line_no, o.order_id, o.product_id, d.product_name, o.amount
FROM ({ORDER_FACTS_SQL}) o LEFT JOIN ({PRODUCT_DIMENSION_SQL}) d USING (product_id)"""

UNMATCHED_ORDER_LINES_SQL = f"""
SELECT file_path, line_no, order_id, product_id FROM ({ORDER_FACTS_SQL}) o
WHERE NOT EXISTS (SELECT 1 FROM ({PRODUCT_DIMENSION_SQL}) d WHERE d.product_id = o.product_id)"""

REPEATED_PRODUCT_IDS_SQL = f"""
SELECT product_id, count(*) AS n_lines, arg_max(product_name, file_path || chr(0) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS product_name
FROM ({PRODUCT_LINES_SQL}) GROUP BY product_id HAVING count(*) >= 2"""

PRODUCT_AMOUNT_TOTALS_SQL = f"""
SELECT v.product_id, d.product_name, count(*) AS n_lines, sum(v.amount) AS amount_total
FROM ({VALID_ORDERS_SQL}) v LEFT JOIN ({PRODUCT_DIMENSION_SQL}) d USING (product_id)
GROUP BY v.product_id, d.product_name"""

ORDER_MAX_LINES_SQL = f"""
SELECT file_path, line_no, order_id, product_id, amount FROM ({VALID_ORDERS_SQL})
QUALIFY amount = max(amount) OVER (PARTITION BY order_id)"""

ORDER_MAX_LINES_WITH_NAMES_SQL = f"""
SELECT m.file_path, m.line_no, m.order_id, m.product_id, d.product_name, m.amount
FROM ({ORDER_MAX_LINES_SQL}) m LEFT JOIN ({PRODUCT_DIMENSION_SQL}) d USING (product_id)"""

ORDER_LINES_SORTED_SQL = f"""
SELECT row_number() OVER (ORDER BY order_id, amount DESC, file_path, line_no) AS seq_no,
       file_path, line_no, order_id, product_id, amount
FROM ({VALID_ORDERS_SQL})"""

ORDER_TOTALS_SQL = f"""
SELECT order_id, count(*) AS lines, sum(amount) AS amount_total, count(DISTINCT product_id) AS products
FROM ({VALID_ORDERS_SQL}) GROUP BY order_id"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, product_id FROM ({VALID_ORDERS_SQL})),
c AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS orders_both
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT a, b, orders_both, orders_both / ca.n AS confidence_ab, orders_both / cb.n AS confidence_ba,
       orders_both * (SELECT count(DISTINCT order_id) FROM b) / (ca.n * cb.n) AS lift
FROM p JOIN c ca ON ca.product_id = a JOIN c cb ON cb.product_id = b"""
