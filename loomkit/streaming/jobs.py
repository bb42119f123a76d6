"""Structured Streaming jobs over folders that receive new files.

Every job takes a streaming DataFrame (see ``file_stream``), an output folder
and a checkpoint folder, and returns the started ``StreamingQuery``.  Progress
(the files already read) lives in the checkpoint, and every sink is either
Spark's exactly-once file sink or a publisher that writes one committed
version per batch id, so a stop and restart neither loses nor repeats input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loomkit.operators import lookup_join
from loomkit.plans import cells, daily, membership, nodes, orders, text, traffic, urls
from loomkit.streaming import changes
from loomkit.streaming.publish import FoldedLog, read_folded, sum_by

LINE_SCHEMA = "file_path string, line_no bigint, line string"
CELL_SCHEMA = "row_key string, family string, qualifier string, ts bigint, seq bigint, op string, value string"
NODE_SCHEMA = "path string, ts timestamp, seq bigint, op string, data string"
HEARTBEAT_SCHEMA = "member string, info string, ts timestamp"
REQUEST_SCHEMA = "request_id bigint, phone string, ts timestamp, up bigint, down bigint, status string"
ITEM_SCHEMA = ("item_id bigint, order_id string, product_id string, amount_cents bigint, ordered_at timestamp, "
               "arrived_at timestamp")


def file_stream(spark: SparkSession, path: str, schema: str = LINE_SCHEMA,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of a folder as a stream, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _start(stream: DataFrame, sink, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).queryName(name)
    writer = sink(writer)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _foreach(publisher):
    return lambda w: w.foreachBatch(publisher)


# --- token counts -----------------------------------------------------------

WORD_COUNT_FOLD = sum_by(["word"], ["n"])
TERM_DOC_FOLD = sum_by(["term", "doc"], ["tf"])
TRAFFIC_FOLD = sum_by(["phone", "bucket"], ["up", "down", "total"])


def word_count_stream(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                      compact_every: int = 10) -> StreamingQuery:
    """Keep ``word, n`` current: each batch commits its own counts, read as sums per word."""
    publisher = FoldedLog(out_dir, text.word_count, WORD_COUNT_FOLD, compact_every=compact_every)
    return _start(lines, _foreach(publisher), checkpoint, available_now, "word_count_stream")


def inverted_index_stream(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                          compact_every: int = 10) -> StreamingQuery:
    """Keep ``term, doc, tf`` current; a document split over batches has its counts summed."""
    publisher = FoldedLog(out_dir, text.term_doc_counts, TERM_DOC_FOLD, compact_every=compact_every)
    return _start(lines, _foreach(publisher), checkpoint, available_now, "inverted_index_stream")


# --- traffic totals ---------------------------------------------------------

def _traffic_partial(batch: DataFrame) -> DataFrame:
    return traffic.phone_totals(traffic.parse_traffic(batch)).select("phone", "bucket", "up", "down", "total")


def traffic_totals_stream(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                          compact_every: int = 10) -> StreamingQuery:
    """Keep per-phone totals current; rejected lines go to ``invalid/`` per batch."""
    publisher = FoldedLog(
        out_dir, _traffic_partial, TRAFFIC_FOLD, compact_every=compact_every,
        side_outputs={"invalid": traffic.invalid_traffic},
    )
    return _start(lines, _foreach(publisher), checkpoint, available_now, "traffic_totals_stream")


# --- late and replayed events -----------------------------------------------
# Spark's state store remembers the ids seen, without a time limit: no row is too late, and no copy counts.

HOURLY_TRAFFIC_FOLD = sum_by(["phone", "hour"], ["requests", "up", "down", "total"])
DAILY_SALES_FOLD = sum_by(["day"], ["items", "amount_cents", "late_items", "late_cents"])


def hourly_traffic_stream(requests: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                          compact_every: int = 10) -> StreamingQuery:
    """Keep traffic per phone and hour current; late requests correct their own hour, copies count once.

    Requests without measures go to ``unmeasured/`` per batch.
    """
    publisher = FoldedLog(out_dir, daily.hourly_totals, HOURLY_TRAFFIC_FOLD, compact_every=compact_every,
                          side_outputs={"unmeasured": lambda rows: rows.where("up is null or down is null")})
    return _start(requests.dropDuplicates(["request_id"]), _foreach(publisher), checkpoint, available_now, "hourly_traffic_stream")


def late_orders_stream(items: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                       compact_every: int = 10) -> StreamingQuery:
    """Keep sales per day current, with the part that arrived after the day had ended; copies count once."""
    publisher = FoldedLog(out_dir, daily.daily_sales, DAILY_SALES_FOLD, compact_every=compact_every)
    return _start(items.dropDuplicates(["item_id"]), _foreach(publisher), checkpoint, available_now, "late_orders_stream")


# --- appends ----------------------------------------------------------------

def url_routing_stream(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each batch's lines to ``route=<name>`` folders through the file sink."""
    routed = urls.route_lines(lines)

    def sink(writer):
        return writer.format("parquet").option("path", out_dir).partitionBy("route").outputMode("append")

    return _start(routed, sink, checkpoint, available_now, "url_routing_stream")


def order_enrichment_stream(order_lines: DataFrame, dim: DataFrame, out_dir: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Append enriched order lines; the product dimension is a fixed, size-checked table."""
    enriched = lookup_join(orders.order_facts(order_lines), dim, "product_id", how="left", broadcast="auto")
    enriched = enriched.select("file_path", "line_no", "order_id", "product_id", "product_name", "amount")

    def sink(writer):
        return writer.format("parquet").option("path", out_dir).outputMode("append")

    return _start(enriched, sink, checkpoint, available_now, "order_enrichment_stream")


# --- cell log ---------------------------------------------------------------

def cell_upsert_stream(updates: DataFrame, base_log: str, out_dir: str, checkpoint: str,
                       available_now: bool = True, compact_every: int = 10) -> StreamingQuery:
    """Merge puts into the cell log: each batch commits its own rows, and readers resolve them
    against the newest compaction of the log (never written over ``base_log``)."""
    publisher = FoldedLog(out_dir, _log_rows, cells.resolve, base=base_log, compact_every=compact_every)
    return _start(updates, _foreach(publisher), checkpoint, available_now, "cell_upsert_stream")


def _log_rows(batch: DataFrame) -> DataFrame:
    return batch.select(*cells.LOG_COLUMNS)


def current_table(spark: SparkSession, out_dir: str, fold) -> DataFrame:
    """The current table of a folded-log stream job (pass the job's fold, such as ``WORD_COUNT_FOLD``)."""
    return read_folded(spark, out_dir, fold)


def appended_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows committed so far by a file-sink job (read through the sink's own log)."""
    return spark.read.parquet(out_dir)


def current_cell_log(spark: SparkSession, out_dir: str, base_log: str) -> DataFrame:
    """The merged cell log of ``cell_upsert_stream`` so far."""
    return read_folded(spark, out_dir, cells.resolve, base=base_log).select(*cells.LOG_COLUMNS)


# --- results that late rows change ------------------------------------------

def _appended(out_dir: str):
    return lambda writer: writer.format("parquet").option("path", out_dir).outputMode("append")


def node_value_watch_stream(log: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Every set or delete with old and new data; a late mutation corrects itself and the next one of its path."""
    return _start(changes.value_changes(log), _appended(out_dir), checkpoint, available_now, "node_value_watch_stream")


def current_value_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows of ``node_value_watch_stream`` as they stand: ``seq, path, ts, op, old_data, new_data``."""
    rows = changes.newest_rows(spark.read.parquet(out_dir), ["seq"])
    return rows.select("seq", "path", F.timestamp_micros("ts_us").alias("ts"), "op", "old_data", "new_data")


def node_children_watch_stream(log: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """After every create or delete, the parent's children; a late event corrects the lists that it belongs in."""
    found = changes.children_changes(log, nodes.parent_of("path"))
    return _start(found, _appended(out_dir), checkpoint, available_now, "node_children_watch_stream")


def current_child_lists(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows of ``node_children_watch_stream`` as they stand: ``seq, parent, ts, op, children``."""
    rows = changes.newest_rows(spark.read.parquet(out_dir), ["seq"])
    return rows.select("seq", "parent", F.timestamp_micros("ts_us").alias("ts"), "op", "children")


def membership_stream(beats: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Live sessions per member; a late beat extends, opens or joins sessions of its own day."""
    found = changes.session_changes(beats, membership.TIMEOUT_US)
    return _start(found, _appended(out_dir), checkpoint, available_now, "membership_stream")


def current_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sessions of ``membership_stream`` as they stand: ``member, start_ts, end_ts, info, beats``."""
    rows = changes.newest_rows(spark.read.parquet(out_dir), ["member", "day", "start_us"])
    return membership.joined_sessions(rows.where("not gone"))


def membership_sessions_watermarked(beats: DataFrame, out_dir: str, checkpoint: str, lateness: str = "1 hour",
                                    timeout: str = membership.TIMEOUT, available_now: bool = True) -> StreamingQuery:
    """Closed sessions appended once the watermark passes them; beats later than ``lateness`` are dropped.

    The bounded-state alternative to ``membership_stream``: state holds only
    open sessions and recent beats, replayed copies are dropped within the
    watermark, and each session is written once, when it can no longer grow.
    """
    timed = beats.select("member", "info", F.col("ts").cast("timestamp").alias("ts")).withWatermark("ts", lateness)
    distinct = timed.dropDuplicatesWithinWatermark(["member", "ts"])
    first_info = F.min(F.when(F.col("info").isNotNull(), F.struct("ts", "info")))
    sessions = distinct.groupBy("member", F.session_window("ts", timeout).alias("w")).agg(
        first_info["info"].alias("info"), F.count(F.lit(1)).alias("beats")
    ).select("member", F.col("w.start").alias("start_ts"), F.col("w.end").alias("end_ts"), "info", "beats")

    def sink(writer):
        return writer.format("parquet").option("path", out_dir).outputMode("append")

    return _start(sessions, sink, checkpoint, available_now, "membership_sessions_watermarked")
