"""Service membership from heartbeats.

A member's distinct beats, ordered by time, form sessions: a new session
starts when the gap to the previous beat exceeds the timeout (a gap of exactly
the timeout keeps the session).  A session is live from its first beat until
its last beat plus the timeout.  Sessions are Spark session windows, merged on
the map side before the shuffle.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.operators import with_running_sums
from loomkit.session import apply_recommended_conf
from loomkit.sources import read_table

TIMEOUT = "6 seconds"
TIMEOUT_US = 6_000_000
WEEK_START = datetime(2026, 3, 2, tzinfo=timezone.utc)
WEEK_MINUTES = 7 * 24 * 60
LIVE_AT = datetime(2026, 3, 5, 12, 0, tzinfo=timezone.utc)


def sessions(beats: DataFrame, timeout: str = TIMEOUT, per_key: bool = False) -> DataFrame:
    """``member, start_ts, end_ts, info, beats`` per live session.

    ``info`` is that of the session's earliest beat with a non-NULL info.
    Identical beats count once.

    By default the beats are placed in one global ``(member, ts)`` order; the
    gap to the previous beat comes from an equi-join on ``(member, place - 1)``,
    a running count of session starts numbers the sessions, and each session
    is one group of a partial aggregation, so a member with a huge share of
    the beats is spread over many tasks.  ``per_key=True`` uses Spark's session
    windows grouped by member instead, which is cheaper when every member's
    beats are few, as when a stream recomputes a few members.
    """
    distinct = beats.select("member", "info", F.col("ts").cast("timestamp").alias("ts")).dropDuplicates(["member", "ts"])
    first_info = F.min(F.when(F.col("info").isNotNull(), F.struct("ts", "info")))
    if per_key:
        grouped = distinct.groupBy("member", F.session_window("ts", timeout).alias("w")).agg(
            first_info["info"].alias("info"), F.count(F.lit(1)).alias("beats")
        )
        return grouped.select(
            "member", F.col("w.start").alias("start_ts"), F.col("w.end").alias("end_ts"), "info", "beats"
        )
    order = [F.asc("member"), F.asc("ts")]
    placed = with_running_sums(distinct, order, {"_pos": F.lit(1)})
    prev = placed.select("member", (F.col("_pos") + 1).alias("_pos"), F.col("ts").alias("_prev"))
    gap = F.col("ts") > F.col("_prev") + F.expr(f"INTERVAL {timeout}")
    flagged = placed.join(prev, ["member", "_pos"], "left").withColumn(
        "_start", F.when(F.col("_prev").isNull() | gap, 1).otherwise(0)
    )
    numbered = with_running_sums(flagged.drop("_prev"), [F.asc("_pos")], {"_session": "_start"})
    grouped = numbered.groupBy("member", "_session").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("_last"),
        first_info["info"].alias("info"), F.count(F.lit(1)).alias("beats"),
    )
    return grouped.select(
        "member", "start_ts", (F.col("_last") + F.expr(f"INTERVAL {timeout}")).alias("end_ts"), "info", "beats"
    )


def joined_sessions(parts: DataFrame, timeout_us: int = TIMEOUT_US) -> DataFrame:
    """Sessions from parts that don't overlap, such as those of single days: ``member, start_ts, end_ts, info, beats``.

    ``parts`` has ``member, start_us, last_us, info_us, info, beats``; parts no further apart than the timeout are one.
    """
    by_time = Window.partitionBy("member").orderBy("start_us")
    opens = F.coalesce((F.col("start_us") - F.lag("last_us").over(by_time) > timeout_us).cast("int"), F.lit(1))
    numbered = parts.withColumn("_opens", opens).withColumn("_session", F.sum("_opens").over(by_time))
    grouped = numbered.groupBy("member", "_session").agg(
        F.min("start_us").alias("start_us"), F.max("last_us").alias("last_us"),
        F.min_by("info", "info_us").alias("info"), F.sum("beats").alias("beats"))
    return grouped.select("member", F.timestamp_micros("start_us").alias("start_ts"),
                          F.timestamp_micros(F.col("last_us") + timeout_us).alias("end_ts"), "info", "beats")


def live_at(sess: DataFrame, at: datetime) -> DataFrame:
    """Members with a session holding ``at``: ``member, info, start_ts``."""
    t = F.lit(at).cast("timestamp")
    return sess.where((F.col("start_ts") <= t) & (t < F.col("end_ts"))).select("member", "info", "start_ts")


def _ceil_minute_index(ts, start: datetime) -> F.Column:
    micros = F.unix_micros(ts) - F.lit(int(start.timestamp() * 1_000_000))
    return F.ceil(micros / F.lit(60_000_000)).cast("bigint")


def live_counts(sess: DataFrame, start: datetime = WEEK_START, minutes: int = WEEK_MINUTES) -> DataFrame:
    """Live members at every minute boundary ``start + i`` minutes, ``i < minutes``.

    A sweep: each session adds +1 at the first boundary at or after its start
    and -1 at the first boundary at or after its end; the running sum over the
    fixed grid of boundaries is the live count.  The shuffle carries at most
    one row per boundary after partial aggregation, and the running sum runs
    over the grid alone (``minutes`` rows), whatever the number of sessions.
    """
    starts = sess.select(F.greatest(_ceil_minute_index("start_ts", start), F.lit(0)).alias("i"), F.lit(1).alias("d"))
    ends = sess.select(F.greatest(_ceil_minute_index("end_ts", start), F.lit(0)).alias("i"), F.lit(-1).alias("d"))
    deltas = starts.unionByName(ends).where(F.col("i") < minutes).groupBy("i").agg(F.sum("d").alias("d"))
    spark = sess.sparkSession
    grid = spark.range(minutes).withColumnRenamed("id", "i")
    swept = grid.join(deltas, "i", "left").fillna(0, ["d"])
    running = Window.orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    return swept.select(
        (F.lit(start).cast("timestamp") + F.make_dt_interval(mins=F.col("i").cast("int"))).alias("minute_ts"),
        F.sum("d").over(running).cast("bigint").alias("live"),
    )


def uptime(sess: DataFrame) -> DataFrame:
    """Per member: session count, total live seconds and first start."""
    seconds = (F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(1_000_000.0)
    return sess.groupBy("member").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum(seconds).alias("live_seconds"), F.min("start_ts").alias("first_seen")
    )


# ---------------------------------------------------------------------------
# Queries over a folder of tables.

def _sessions(spark: SparkSession, folder: str) -> DataFrame:
    apply_recommended_conf(spark)
    return sessions(read_table(spark, folder, "heartbeats"))


def service_membership_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Live sessions of every member from its heartbeats."""
    return _sessions(spark, folder)


def members_live_at(spark: SparkSession, folder: str, at: datetime = LIVE_AT) -> DataFrame:
    """Members live at ``at``, with their address and session start."""
    return live_at(_sessions(spark, folder), at)


def live_member_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Live members at every minute boundary of the observed week."""
    return live_counts(_sessions(spark, folder))


def member_uptime(spark: SparkSession, folder: str) -> DataFrame:
    """Per member: sessions, total live seconds and first start."""
    return uptime(_sessions(spark, folder))


# ---------------------------------------------------------------------------
# The same results in SQL (gaps and a running sum), as an independent check.

SESSIONS_SQL = """
WITH b AS (SELECT member, ts, min(info) AS info FROM heartbeats GROUP BY member, ts),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY member ORDER BY ts) IS NULL
                       OR ts - lag(ts) OVER (PARTITION BY member ORDER BY ts) > INTERVAL 6 SECOND THEN 1 ELSE 0 END AS new_s
      FROM b),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY member ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT member, min(ts) AS start_ts, max(ts) + INTERVAL 6 SECOND AS end_ts,
       arg_min(info, ts) FILTER (WHERE info IS NOT NULL) AS info, count(*) AS beats
FROM s GROUP BY member, sid"""

MEMBERS_LIVE_AT_SQL = f"""
SELECT member, info, start_ts FROM ({SESSIONS_SQL})
WHERE start_ts <= TIMESTAMPTZ '2026-03-05 12:00:00+00' AND TIMESTAMPTZ '2026-03-05 12:00:00+00' < end_ts"""

LIVE_MEMBER_COUNTS_SQL = f"""
WITH m AS (SELECT TIMESTAMPTZ '2026-03-02 00:00:00+00' + i * INTERVAL 1 MINUTE AS minute_ts FROM range(10080) t(i))
SELECT m.minute_ts, count(s.member) AS live FROM m LEFT JOIN ({SESSIONS_SQL}) s
  ON s.start_ts <= m.minute_ts AND m.minute_ts < s.end_ts
GROUP BY m.minute_ts"""

MEMBER_UPTIME_SQL = f"""
SELECT member, count(*) AS sessions, sum(epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS live_seconds, min(start_ts) AS first_seen
FROM ({SESSIONS_SQL}) GROUP BY member"""
