"""Request-log routing by a literal, case-sensitive substring.

Every line goes to exactly one route: the needle's name when it contains the
needle, ``other`` otherwise.  Nothing is dropped, trimmed or deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.session import apply_recommended_conf, scratch_path
from loomkit.sinks import new_generation
from loomkit.sources import read_line_table

NEEDLE = "xupt"
OTHER = "other"


def route_by_substring(line, needle: str = NEEDLE, other: str = OTHER) -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return F.when(line.contains(needle), F.lit(needle)).otherwise(F.lit(other))


def route_lines(lines: DataFrame, needle: str = NEEDLE) -> DataFrame:
    return lines.select("file_path", "line_no", route_by_substring("line", needle).alias("route"), "line")


def write_routes(routed: DataFrame, out_dir: str, line_sep: str = "\r\n") -> str:
    """One pass, one folder per route (``route=<name>``), lines ending in CRLF, UTF-8."""
    gen = new_generation(out_dir)
    routed.select("line", "route").write.partitionBy("route").option("lineSep", line_sep).text(gen)
    return gen


def route_counts(routed: DataFrame) -> DataFrame:
    return routed.groupBy("route").agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("line").alias("distinct_lines"))


def routes_per_file(routed: DataFrame) -> DataFrame:
    """Per input file and route, how many lines went there."""
    return routed.groupBy("file_path", "route").agg(F.count(F.lit(1)).alias("lines"))


# ---------------------------------------------------------------------------
# Queries over a folder of tables.

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    apply_recommended_conf(spark)
    return read_line_table(spark, f"{folder.rstrip('/')}/url_lines.parquet")


def url_routing_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every request-log line with its route, written in one pass to one CRLF folder per route."""
    routed = route_lines(_lines(spark, folder))
    write_routes(routed, out_dir or scratch_path(spark, "url_routes"))
    return routed


def url_routes_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per input file and route, the line count."""
    return routes_per_file(route_lines(_lines(spark, folder)))


def url_route_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per route: lines and distinct lines."""
    return route_counts(route_lines(_lines(spark, folder)))


# ---------------------------------------------------------------------------
# The same results in SQL, as an independent check.

URL_ROUTING_SQL = """
SELECT file_path, line_no, CASE WHEN contains(line, 'xupt') THEN 'xupt' ELSE 'other' END AS route, line FROM url_lines"""

URL_ROUTE_COUNTS_SQL = f"""
SELECT route, count(*) AS lines, count(DISTINCT line) AS distinct_lines FROM ({URL_ROUTING_SQL}) GROUP BY route"""

URL_ROUTES_PER_FILE_SQL = f"""SELECT file_path, route, count(*) AS lines FROM ({URL_ROUTING_SQL}) GROUP BY file_path, route"""
