"""All file programs in one run, from an input folder to an output folder.

Each kind of input is a sub-folder of text files (``small_files``: of any files) and is
read once, however many programs use it.  Each program writes below a folder of its own
name; the sorted traffic reports start from the lines that the traffic report wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loomkit.operators import stage
from loomkit.plans import files, friends, orders, text, traffic, urls
from loomkit.session import apply_recommended_conf
from loomkit.sources import read_text_files, read_whole_files

LINE_INPUTS = ("traffic_lines", "order_lines", "product_lines", "friend_lines", "corpus_lines", "url_lines")


def _written_lines(spark: SparkSession, folder: str, line_sep: str = "\n") -> int:
    return spark.read.option("lineSep", line_sep).text(folder).count()


def run_all(spark: SparkSession, in_dir: str, out_dir: str) -> DataFrame:
    """Run every file program and report ``job, rows_in, rows_out``.

    ``rows_in`` counts input lines (files for ``small_files_pack_job``), blank and
    invalid ones too; ``rows_out`` counts the records of the output as read back,
    without lines set aside.  Every run is a new generation of each output folder
    (see ``loomkit.sinks``), and the report is of the newest.
    """
    apply_recommended_conf(spark)
    lines = {name: read_text_files(spark, f"{in_dir.rstrip('/')}/{name}") for name in LINE_INPUTS}
    size = {name: held.count() for name, held in lines.items()}
    small = stage(read_whole_files(spark, f"{in_dir.rstrip('/')}/small_files").select("file_path", "content"), "small_files")
    corpus, sold, products = lines["corpus_lines"], lines["order_lines"], lines["product_lines"]
    report = []

    def add(job: str, rows_in: int, write: Callable[[str], str], count: Callable[[str], int]) -> str:
        written = write(f"{out_dir.rstrip('/')}/{job}")
        report.append((job, rows_in, count(written)))
        return written

    def text_rows(folder: str) -> int:
        return _written_lines(spark, folder)

    add("word_count_job", size["corpus_lines"], lambda to: text.write_word_count(text.word_count(corpus), to), text_rows)
    index = text.inverted_index(text.term_doc_counts(corpus))
    add("inverted_index_job", size["corpus_lines"], lambda to: text.write_inverted_index(index, to), text_rows)

    by_phone = add("traffic_report_job", size["traffic_lines"], lambda to: traffic.write_traffic_report(lines["traffic_lines"], to),
                   lambda folder: traffic.read_traffic_totals(spark, folder).count())
    totals, phones = traffic.read_traffic_totals(spark, by_phone), report[-1][2]
    for job, descending in (("traffic_ascending_job", False), ("traffic_descending_job", True)):
        add(job, phones, lambda to: traffic.write_sorted_totals(totals, to, descending), text_rows)

    add("order_max_lines_job", size["order_lines"],
        lambda to: orders.write_max_lines(orders.valid_orders(sold), orders.invalid_orders(sold), to)[0],
        lambda folder: text_rows(f"{folder}/max_lines"))
    both = size["order_lines"] + size["product_lines"]
    enriched = orders.enrich(orders.order_facts(sold), orders.product_dimension(products))
    add("map_join_job", both, lambda to: orders.write_enriched(enriched, to), text_rows)
    facts, dimension = orders.split_mixed_folder(sold.unionByName(products))
    shuffled = orders.enrich(facts, dimension, broadcast="never")
    add("reduce_join_job", both, lambda to: orders.write_enriched(shuffled, to), text_rows)

    common = friends.common_friends(friends.friend_edges(lines["friend_lines"]))
    add("common_friends_job", size["friend_lines"], lambda to: friends.write_common_friends(common, to), text_rows)
    add("small_files_pack_job", small.count(), lambda to: files.pack(small, to), lambda folder: files.unpack(spark, folder).count())
    add("url_routing_job", size["url_lines"], lambda to: urls.write_routes(urls.route_lines(lines["url_lines"]), to),
        lambda folder: _written_lines(spark, folder, "\r\n"))
    return spark.createDataFrame(report, "job string, rows_in bigint, rows_out bigint")
