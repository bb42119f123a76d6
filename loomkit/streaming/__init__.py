"""Structured Streaming jobs and their per-batch publishers."""

from loomkit.streaming.jobs import (
    DAILY_SALES_FOLD,
    HOURLY_TRAFFIC_FOLD,
    ITEM_SCHEMA,
    REQUEST_SCHEMA,
    hourly_traffic_stream,
    late_orders_stream,
    CELL_SCHEMA,
    TERM_DOC_FOLD,
    TRAFFIC_FOLD,
    WORD_COUNT_FOLD,
    HEARTBEAT_SCHEMA,
    LINE_SCHEMA,
    NODE_SCHEMA,
    appended_table,
    cell_upsert_stream,
    current_cell_log,
    current_table,
    file_stream,
    inverted_index_stream,
    current_child_lists,
    current_sessions,
    current_value_changes,
    membership_sessions_watermarked,
    membership_stream,
    node_children_watch_stream,
    node_value_watch_stream,
    order_enrichment_stream,
    traffic_totals_stream,
    url_routing_stream,
    word_count_stream,
)
from loomkit.streaming.publish import FoldedLog, read_folded, read_segments, sum_by

__all__ = [
    "DAILY_SALES_FOLD",
    "HOURLY_TRAFFIC_FOLD",
    "ITEM_SCHEMA",
    "REQUEST_SCHEMA",
    "hourly_traffic_stream",
    "late_orders_stream",
    "TERM_DOC_FOLD",
    "TRAFFIC_FOLD",
    "WORD_COUNT_FOLD",
    "CELL_SCHEMA",
    "HEARTBEAT_SCHEMA",
    "FoldedLog",
    "LINE_SCHEMA",
    "NODE_SCHEMA",
    "appended_table",
    "cell_upsert_stream",
    "current_cell_log",
    "current_table",
    "file_stream",
    "inverted_index_stream",
    "current_child_lists",
    "current_sessions",
    "current_value_changes",
    "membership_sessions_watermarked",
    "membership_stream",
    "node_children_watch_stream",
    "node_value_watch_stream",
    "order_enrichment_stream",
    "read_folded",
    "read_segments",
    "sum_by",
    "traffic_totals_stream",
    "url_routing_stream",
    "word_count_stream",
]
