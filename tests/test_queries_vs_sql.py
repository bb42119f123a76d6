"""Every query that has a SQL statement gives the same rows as DuckDB, on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from loomkit.plans import cells, daily, files, friends, membership, nodes, orders, text, traffic, urls
from tests.oracle import assert_same, duck

PAIRS = {
    "parse_traffic_lines": (traffic.parse_traffic_lines, traffic.PARSED_TRAFFIC_SQL),
    "invalid_traffic_lines": (traffic.invalid_traffic_lines, traffic.INVALID_TRAFFIC_SQL),
    "traffic_report_job": (traffic.traffic_report_job, traffic.PHONE_TOTALS_SQL),
    "traffic_ascending_job": (traffic.traffic_ascending_job, traffic.TRAFFIC_ASCENDING_SQL),
    "traffic_descending_job": (traffic.traffic_descending_job, traffic.TRAFFIC_DESCENDING_SQL),
    "top_traffic_phones": (traffic.top_traffic_phones, traffic.TOP_TRAFFIC_PHONES_SQL),
    "heaviest_phone_per_bucket": (traffic.heaviest_phone_per_bucket, traffic.HEAVIEST_PHONE_PER_BUCKET_SQL),
    "bucket_traffic_summary": (traffic.bucket_traffic_summary, traffic.BUCKET_TRAFFIC_SUMMARY_SQL),
    "order_max_lines_job": (orders.order_max_lines_job, orders.ORDER_MAX_LINES_SQL),
    "order_lines_sorted": (orders.order_lines_sorted, orders.ORDER_LINES_SORTED_SQL),
    "invalid_order_lines": (orders.invalid_order_lines, orders.INVALID_ORDER_LINES_SQL),
    "map_join_job": (orders.map_join_job, orders.MAP_JOIN_SQL),
    "reduce_join_job": (orders.reduce_join_job, orders.MAP_JOIN_SQL),
    "unmatched_order_lines": (orders.unmatched_order_lines, orders.UNMATCHED_ORDER_LINES_SQL),
    "repeated_product_ids": (orders.repeated_product_ids, orders.REPEATED_PRODUCT_IDS_SQL),
    "product_amount_totals": (orders.product_amount_totals, orders.PRODUCT_AMOUNT_TOTALS_SQL),
    "order_max_lines_with_names": (orders.order_max_lines_with_names, orders.ORDER_MAX_LINES_WITH_NAMES_SQL),
    "product_dimension": (orders.product_dimension_table, orders.PRODUCT_DIMENSION_SQL),
    "word_count_job": (text.word_count_job, text.WORD_COUNT_SQL),
    "term_doc_counts": (text.term_doc_counts_table, text.TERM_DOC_COUNTS_SQL),
    "inverted_index_job": (text.inverted_index_job, text.INVERTED_INDEX_SQL),
    "document_frequency": (text.document_frequency_table, text.DOCUMENT_FREQUENCY_SQL),
    "top_terms_per_document": (text.top_terms_per_document, text.TOP_TERMS_PER_DOCUMENT_SQL),
    "common_friends_job": (friends.common_friends_job, friends.COMMON_FRIENDS_SQL),
    "friend_edges": (friends.friend_edges_table, friends.FRIEND_EDGES_SQL),
    "reverse_adjacency": (friends.reverse_adjacency_table, friends.REVERSE_ADJACENCY_SQL),
    "common_friend_counts": (friends.common_friend_counts_table, friends.COMMON_FRIEND_COUNTS_SQL),
    "mutual_friend_pairs": (friends.mutual_friend_pairs, friends.MUTUAL_FRIEND_PAIRS_SQL),
    "friend_suggestions": (friends.friend_suggestions, friends.FRIEND_SUGGESTIONS_SQL),
    "most_listed_users": (friends.most_listed_users, friends.MOST_LISTED_USERS_SQL),
    "file_manifest": (files.file_manifest, files.FILE_MANIFEST_SQL),
    "slice_files": (files.slice_files, files.SLICE_FILES_SQL),
    "small_files_pack_job": (files.small_files_pack_job, files.SMALL_FILES_PACK_SQL),
    "url_routing_job": (urls.url_routing_job, urls.URL_ROUTING_SQL),
    "url_route_counts": (urls.url_route_counts, urls.URL_ROUTE_COUNTS_SQL),
    "cells_scan": (cells.cells_scan, cells.CELLS_SCAN_SQL),
    "cells_scan_as_of": (cells.cells_scan_as_of, cells.CELLS_SCAN_AS_OF_SQL),
    "cells_row_view": (cells.cells_row_view, cells.CELLS_ROW_VIEW_SQL),
    "cells_get": (cells.cells_get, cells.CELLS_GET_SQL),
    "cell_upsert_job": (cells.cell_upsert_job, cells.CELL_UPSERT_SQL),
    "cells_delete_job": (cells.cells_delete_job, cells.CELLS_DELETE_SQL),
    "cells_retain_versions": (cells.cells_retain_versions, cells.CELLS_RETAIN_VERSIONS_SQL),
    "member_sessions": (membership.service_membership_sessions, membership.SESSIONS_SQL),
    "members_live_at": (membership.members_live_at, membership.MEMBERS_LIVE_AT_SQL),
    "live_member_counts": (membership.live_member_counts, membership.LIVE_MEMBER_COUNTS_SQL),
    "member_uptime": (membership.member_uptime, membership.MEMBER_UPTIME_SQL),
    "node_value_changes": (nodes.node_value_changes, nodes.NODE_VALUE_WATCH_SQL),
    "first_node_change": (nodes.first_node_change, nodes.FIRST_NODE_CHANGE_SQL),
    "node_child_list_changes": (nodes.node_child_list_changes, nodes.NODE_CHILDREN_WATCH_SQL),
    "first_children_change": (nodes.first_children_change, nodes.FIRST_CHILDREN_CHANGE_SQL),
    "node_snapshot": (nodes.node_snapshot, nodes.NODE_SNAPSHOT_SQL),
    "node_lifetimes": (nodes.node_lifetimes, nodes.NODE_LIFETIMES_SQL),
    "traffic_status_summary": (traffic.traffic_status_summary, traffic.TRAFFIC_STATUS_SUMMARY_SQL),
    "order_totals": (orders.order_totals, orders.ORDER_TOTALS_SQL),
    "inverted_index_top_docs": (text.inverted_index_top_docs, text.INVERTED_INDEX_TOP_DOCS_SQL),
    "duplicate_small_files": (files.duplicate_small_files, files.DUPLICATE_SMALL_FILES_SQL),
    "cell_version_counts": (cells.cell_version_counts, cells.CELL_VERSION_COUNTS_SQL),
    "url_routes_per_file": (urls.url_routes_per_file, urls.URL_ROUTES_PER_FILE_SQL),
    "cell_changes_job": (cells.cell_changes_job, cells.CELL_CHANGES_SQL),
    "ranked_index_job": (text.ranked_index_job, text.RANKED_INDEX_SQL),
    "products_bought_together_job": (orders.products_bought_together_job, orders.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "busy_hour_report_job": (daily.busy_hour_report_job, daily.BUSY_HOURS_SQL),
    "daily_order_report_job": (daily.daily_order_report_job, daily.DAILY_ORDERS_SQL),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_dir):
    return {f: duck(os.path.join(data_dir, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, data_dir, connections, name, folder):
    query, sql = PAIRS[name]
    assert_same(query(spark, os.path.join(data_dir, folder)), connections[folder], sql) >= 0
