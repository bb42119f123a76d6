"""Mobile traffic log: parse, total per phone, file by prefix bucket, sort and rank.

The log is tab-separated with seven or eight fields per request; ``up`` and
``down`` are the third and second fields *from the end*, so rows with and
without a host parse alike.  Every job reads the line table
``traffic_lines`` (``file_path, line_no, line``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions import TAB, field_from_end, is_digits, split_fields
from loomkit.operators import keep_where, lookup_join, top_n_ranked, with_seq_no
from loomkit.session import apply_recommended_conf, scratch_path
from loomkit.sinks import new_generation, write_delimited
from loomkit.sources import read_line_table

# Phone prefixes and the bucket each one is filed under; anything else is bucket 0.
PREFIX_BUCKETS = {"136": 1, "137": 2, "138": 3, "139": 4}
MIN_FIELDS = 7


def prefix_bucket(key, buckets: dict[str, int] = PREFIX_BUCKETS, default: int = 0) -> Column:
    """Bucket of a key by its first three characters; short or NULL keys get ``default``."""
    key = F.col(key) if isinstance(key, str) else key
    expr = None
    for prefix, bucket in buckets.items():
        cond = key.startswith(prefix)
        expr = F.when(cond, F.lit(bucket)) if expr is None else expr.when(cond, F.lit(bucket))
    return expr.otherwise(F.lit(default)).cast("int")


def classify_traffic_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and ``reason`` (NULL for a valid line).

    The first failed check is the reason: ``blank``, ``too_few_fields``,
    ``no_phone``, ``bad_up``, ``bad_down``.
    """
    fields = lines.select("file_path", "line_no", "line", split_fields("line", TAB).alias("_f"))
    n = F.size("_f")
    parsed = fields.select(
        "file_path", "line_no", "line",
        F.get("_f", 1).alias("phone"),
        field_from_end("_f", 3).alias("_up"),
        field_from_end("_f", 2).alias("_down"),
        field_from_end("_f", 1).alias("status"),
        n.alias("_n"),
    )
    reason = (
        F.when(F.col("line") == "", "blank")
        .when(F.col("_n") < MIN_FIELDS, "too_few_fields")
        .when(F.col("phone") == "", "no_phone")
        .when(~is_digits("_up"), "bad_up")
        .when(~is_digits("_down"), "bad_down")
    )
    return parsed.withColumn("reason", reason)


def parse_traffic(lines: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Valid requests: ``file_path, line_no, phone, up, down, status``."""
    c = classify_traffic_lines(lines) if classified is None else classified
    return keep_where(c, F.col("reason").isNull(), [
        "file_path", "line_no", "phone",
        F.col("_up").try_cast("bigint").alias("up"),
        F.col("_down").try_cast("bigint").alias("down"),
        "status",
    ])


def invalid_traffic(lines: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Lines the report cannot use: ``file_path, line_no, reason, line``."""
    c = classify_traffic_lines(lines) if classified is None else classified
    return keep_where(c, F.col("reason").isNotNull(), ["file_path", "line_no", "reason", "line"])


def phone_totals(requests: DataFrame) -> DataFrame:
    """Per phone: ``phone, bucket, up, down, total, lines`` (partial aggregation first)."""
    sums = requests.groupBy("phone").agg(
        F.sum("up").alias("up"), F.sum("down").alias("down"), F.count(F.lit(1)).alias("lines")
    )
    return sums.select(
        "phone", prefix_bucket("phone").alias("bucket"), "up", "down",
        (F.col("up") + F.col("down")).alias("total"), "lines",
    )


def write_traffic_report(lines: DataFrame, out_dir: str) -> str:
    """Run the traffic report and write it; returns the generation folder.

    Writes ``invalid/`` (lines set aside with file, line number and reason)
    and ``totals/bucket=N/``: tab-separated ``phone, up, down, total`` lines,
    range-partitioned so that each bucket's files are sorted by phone.
    """
    gen = new_generation(out_dir)
    invalid_traffic(lines).write.parquet(f"{gen}/invalid")
    totals = phone_totals(parse_traffic(lines))
    ordered = totals.repartitionByRange("bucket", "phone").sortWithinPartitions("bucket", "phone")
    write_delimited(ordered, f"{gen}/totals", ["phone", "up", "down", "total"], partition_by=["bucket"])
    return gen


def read_traffic_totals(spark: SparkSession, gen: str) -> DataFrame:
    """Read the written totals back: ``phone, bucket, up, down, total``."""
    raw = spark.read.option("lineSep", "\n").text(f"{gen}/totals")
    if "bucket" not in raw.columns:  # no valid line, so no bucket has a folder
        raw = raw.withColumn("bucket", F.lit(None))
    f = F.split("value", "\t", -1)
    return raw.select(
        F.get(f, 0).alias("phone"),
        F.col("bucket").cast("int").alias("bucket"),
        F.get(f, 1).cast("bigint").alias("up"),
        F.get(f, 2).cast("bigint").alias("down"),
        F.get(f, 3).cast("bigint").alias("total"),
    )


def sorted_totals(totals: DataFrame, descending: bool) -> DataFrame:
    """Totals in global order of ``total`` (ties by phone) with a gap-free ``seq_no``."""
    by_total = F.desc("total") if descending else F.asc("total")
    numbered = with_seq_no(totals.select("phone", "up", "down", "total"), [by_total, F.asc("phone")])
    return numbered.select("seq_no", "phone", "up", "down", "total")


def write_sorted_totals(totals: DataFrame, out_dir: str, descending: bool) -> str:
    """Write the sorted totals as tab-separated ``seq_no, phone, up, down, total`` lines."""
    gen = new_generation(out_dir)
    ordered = sorted_totals(totals, descending).repartitionByRange("seq_no").sortWithinPartitions("seq_no")
    write_delimited(ordered, gen, ["seq_no", "phone", "up", "down", "total"])
    return gen


def read_sorted_totals(spark: SparkSession, gen: str) -> DataFrame:
    f = F.split("value", "\t", -1)
    raw = spark.read.option("lineSep", "\n").text(gen)
    return raw.select(
        F.get(f, 0).cast("bigint").alias("seq_no"),
        F.get(f, 1).alias("phone"),
        F.get(f, 2).cast("bigint").alias("up"),
        F.get(f, 3).cast("bigint").alias("down"),
        F.get(f, 4).cast("bigint").alias("total"),
    )


def heaviest_per_bucket(totals: DataFrame) -> DataFrame:
    """Per bucket, every phone holding the bucket's greatest total."""
    maxima = totals.groupBy("bucket").agg(F.max("total").alias("total"))
    # One row per bucket and there are at most len(PREFIX_BUCKETS) + 1 buckets.
    return lookup_join(totals, maxima, ["bucket", "total"], how="left_semi", broadcast="bounded").select("bucket", "phone", "total")


def bucket_summary(totals: DataFrame) -> DataFrame:
    """Per bucket: distinct phones, valid lines and traffic sums."""
    return totals.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("phones"),
        F.sum("lines").alias("lines"),
        F.sum("up").alias("up"),
        F.sum("down").alias("down"),
        F.sum("total").alias("total"),
    )


def status_summary(requests: DataFrame) -> DataFrame:
    """Per status code of valid requests: lines and traffic sums."""
    return requests.groupBy("status").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("up").alias("up"), F.sum("down").alias("down"),
        (F.sum("up") + F.sum("down")).alias("total"),
    )


def approx_distinct_phones(requests: DataFrame, log_size: int = 16) -> DataFrame:
    """Per bucket, a HyperLogLog estimate of the distinct phones.

    A sketch has ``2^log_size`` registers whatever the data size; 2^16 give a
    relative standard error near 0.4%.
    """
    return requests.groupBy(prefix_bucket("phone").alias("bucket")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("phone", log_size)).cast("bigint").alias("approx_phones")
    )


def approx_total_quantiles(totals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per bucket, approximate p50/p90/p99 of per-phone totals (rank error <= n/accuracy)."""
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    agg = totals.groupBy("bucket").agg(F.count(F.lit(1)).alias("n_phones"), q.alias("_q"))
    return agg.select(
        "bucket", "n_phones",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


# ---------------------------------------------------------------------------
# Queries over a folder of tables.

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    apply_recommended_conf(spark)
    return read_line_table(spark, f"{folder.rstrip('/')}/traffic_lines.parquet")


def _report(spark: SparkSession, folder: str, out_dir: str | None = None) -> str:
    return write_traffic_report(_lines(spark, folder), out_dir or scratch_path(spark, "traffic_report"))


def parse_traffic_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid requests of the traffic log as typed rows, measures taken from the end of each line."""
    return parse_traffic(_lines(spark, folder))


def invalid_traffic_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic lines the report cannot use, each with the first failed check as its reason."""
    return invalid_traffic(_lines(spark, folder))


def traffic_report_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per-phone up, down and total bytes with their prefix bucket, written per bucket and read back."""
    return read_traffic_totals(spark, _report(spark, folder, out_dir)).select("phone", "bucket", "up", "down", "total")


def traffic_ascending_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The written per-phone totals read back and numbered from the smallest total to the largest."""
    totals = read_traffic_totals(spark, _report(spark, folder))
    return read_sorted_totals(spark, write_sorted_totals(totals, out_dir or scratch_path(spark, "traffic_ascending"), False))


def traffic_descending_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The written per-phone totals read back and numbered from the largest total to the smallest."""
    totals = read_traffic_totals(spark, _report(spark, folder))
    return read_sorted_totals(spark, write_sorted_totals(totals, out_dir or scratch_path(spark, "traffic_descending"), True))


def top_traffic_phones(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty phones with the largest total traffic, ties broken by phone."""
    totals = phone_totals(parse_traffic(_lines(spark, folder)))
    top = top_n_ranked(totals, [F.desc("total"), F.asc("phone")], 20)
    return top.select(F.col("rank_no").cast("int"), "phone", "up", "down", "total")


def heaviest_phone_per_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Per prefix bucket, every phone holding the bucket's largest total."""
    return heaviest_per_bucket(phone_totals(parse_traffic(_lines(spark, folder))))


def bucket_traffic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per prefix bucket: distinct phones, valid lines and traffic sums."""
    return bucket_summary(phone_totals(parse_traffic(_lines(spark, folder))))


def traffic_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per status code of valid requests: lines and traffic sums."""
    return status_summary(parse_traffic(_lines(spark, folder)))


def approx_distinct_phones_per_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Per prefix bucket, a HyperLogLog++ estimate of its distinct phones."""
    return approx_distinct_phones(parse_traffic(_lines(spark, folder)))


def approx_total_quantiles_per_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Per prefix bucket, approximate median, 90th and 99th percentile of per-phone totals."""
    return approx_total_quantiles(phone_totals(parse_traffic(_lines(spark, folder))))


# ---------------------------------------------------------------------------
# The same results in SQL over the raw line table, as an independent check.

_SPLIT_SQL = """
  CASE WHEN line = '' THEN ['']
       WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
       ELSE string_split(rtrim(line, chr(9)), chr(9)) END"""

TRAFFIC_CLASSIFIED_SQL = f"""
WITH s AS (SELECT file_path, line_no, line, {_SPLIT_SQL} AS f FROM traffic_lines),
p AS (
  SELECT file_path, line_no, line, len(f) AS n,
         CASE WHEN len(f) >= 2 THEN f[2] END AS phone,
         CASE WHEN len(f) >= 3 THEN f[len(f) - 2] END AS up_s,
         CASE WHEN len(f) >= 2 THEN f[len(f) - 1] END AS down_s,
         CASE WHEN len(f) >= 1 THEN f[len(f)] END AS status
  FROM s)
SELECT *, CASE WHEN line = '' THEN 'blank'
               WHEN n < 7 THEN 'too_few_fields'
               WHEN phone = '' THEN 'no_phone'
               WHEN NOT regexp_full_match(up_s, '[0-9]{{1,18}}') THEN 'bad_up'
               WHEN NOT regexp_full_match(down_s, '[0-9]{{1,18}}') THEN 'bad_down' END AS reason
FROM p"""

PARSED_TRAFFIC_SQL = f"""
SELECT file_path, line_no, phone, CAST(up_s AS BIGINT) AS up, CAST(down_s AS BIGINT) AS down, status
FROM ({TRAFFIC_CLASSIFIED_SQL}) WHERE reason IS NULL"""

INVALID_TRAFFIC_SQL = f"""
SELECT file_path, line_no, reason, line FROM ({TRAFFIC_CLASSIFIED_SQL}) WHERE reason IS NOT NULL"""

_BUCKET_SQL = """CAST(CASE WHEN starts_with(phone, '136') THEN 1 WHEN starts_with(phone, '137') THEN 2
                  WHEN starts_with(phone, '138') THEN 3 WHEN starts_with(phone, '139') THEN 4 ELSE 0 END AS INTEGER)"""

PHONE_TOTALS_SQL = f"""
SELECT phone, {_BUCKET_SQL} AS bucket, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
       CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM ({PARSED_TRAFFIC_SQL}) GROUP BY phone"""

TRAFFIC_ASCENDING_SQL = f"""
SELECT row_number() OVER (ORDER BY total, phone) AS seq_no, phone, up, down, total FROM ({PHONE_TOTALS_SQL})"""

TRAFFIC_DESCENDING_SQL = f"""
SELECT row_number() OVER (ORDER BY total DESC, phone) AS seq_no, phone, up, down, total FROM ({PHONE_TOTALS_SQL})"""

TOP_TRAFFIC_PHONES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, phone) AS INTEGER) AS rank_no, phone, up, down, total
FROM ({PHONE_TOTALS_SQL}) ORDER BY total DESC, phone LIMIT 20"""

HEAVIEST_PHONE_PER_BUCKET_SQL = f"""
SELECT bucket, phone, total FROM ({PHONE_TOTALS_SQL})
QUALIFY total = max(total) OVER (PARTITION BY bucket)"""

BUCKET_TRAFFIC_SUMMARY_SQL = f"""
SELECT {_BUCKET_SQL} AS bucket, count(DISTINCT phone) AS phones, count(*) AS lines,
       CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down, CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM ({PARSED_TRAFFIC_SQL}) GROUP BY 1"""

TRAFFIC_STATUS_SUMMARY_SQL = f"""
SELECT status, count(*) AS lines, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
       CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM ({PARSED_TRAFFIC_SQL}) GROUP BY status"""
