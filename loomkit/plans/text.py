"""Corpus jobs: token counts, per-document counts, inverted index, frequent tokens.

A token is what lies between single spaces or tabs; trailing separators are
dropped, an empty line is one empty token, and nothing is trimmed, folded or
normalized.  A document is the base name of a line's file path.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions import SPACE_OR_TAB, base_name, split_fields
from loomkit.operators import lookup_join, rows_at_group_max, stage
from loomkit.session import apply_recommended_conf, scratch_path
from loomkit.sinks import new_generation, write_delimited, write_report
from loomkit.sources import read_line_table


def tokens(lines: DataFrame, with_doc: bool = True) -> DataFrame:
    """One row per token occurrence: ``doc, token`` (or ``token`` alone)."""
    cols = [base_name("file_path").alias("doc")] if with_doc else []
    return lines.select(*cols, F.explode(split_fields("line", SPACE_OR_TAB)).alias("token"))


def word_count(lines: DataFrame) -> DataFrame:
    """``word, n``: occurrences of each token (combined on the map side before the shuffle)."""
    return tokens(lines, with_doc=False).groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n"))


def term_doc_counts(lines: DataFrame) -> DataFrame:
    """``term, doc, tf``: occurrences of each token in each document."""
    return tokens(lines).groupBy(F.col("token").alias("term"), "doc").agg(F.count(F.lit(1)).alias("tf"))


def inverted_index(tdc: DataFrame) -> DataFrame:
    """Per term, the ``(doc, tf)`` postings sorted by document."""
    postings = F.sort_array(F.collect_list(F.struct("doc", "tf")))
    return tdc.groupBy("term").agg(postings.alias("postings"))


def document_frequency(tdc: DataFrame) -> DataFrame:
    """``term, df, cf``: documents holding each term and its total occurrences."""
    return tdc.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("cf"))


def top_terms(tdc: DataFrame) -> DataFrame:
    """Per document, every term at the document's greatest count."""
    return rows_at_group_max(tdc, ["doc"], "tf").select("doc", "term", "tf")


def top_documents(tdc: DataFrame) -> DataFrame:
    """Per term, every document at the term's greatest count (an aggregate joined back, so a
    term found in nearly every document is not sorted inside one task)."""
    return rows_at_group_max(tdc, ["term"], "tf").select("term", "doc", "tf")


def ranked_index(lines: DataFrame) -> DataFrame:
    """Every term of every document with its weight: ``term, doc, tf, df, weight, unit_weight``.

    ``weight`` is ``tf * ln(documents / df)``; ``unit_weight`` is scaled so that a
    document's squares add up to 1, which makes the product of two documents
    their cosine similarity.  It is 0 where all weights are.
    """
    tdc = stage(term_doc_counts(lines), "term_doc_counts")
    total = lines.select(base_name("file_path")).distinct().count()
    df = tdc.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weighted = lookup_join(tdc, df, "term").withColumn("weight", F.col("tf") * F.ln(F.lit(total) / F.col("df")))
    weighted = stage(weighted, "weights")
    norms = weighted.groupBy("doc").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    unit = F.when(F.col("norm") > 0, F.col("weight") / F.col("norm")).otherwise(F.lit(0.0))
    return lookup_join(weighted, norms, "doc").select("term", "doc", "tf", "df", "weight", unit.alias("unit_weight"))


def approx_top_tokens(lines: DataFrame, support: float = 0.001, error: float = 0.00025) -> DataFrame:
    """Tokens with count >= ``support * N`` (none under ``(support - error) * N``), in bounded memory."""
    top, tracked = math.ceil(1 / (support - error)), min(1_000_000, math.ceil(8 / error))
    found = tokens(lines, with_doc=False).agg(
        F.expr(f"approx_top_k(token, {top}, {tracked})").alias("found"), F.count("token").alias("total"))
    items = found.select("total", F.inline("found"))
    enough = F.col("count") >= F.lit(support - error) * F.col("total")
    return items.where(enough).select(F.col("item").alias("word"), F.col("count").alias("approx_n"))


def write_word_count(counts: DataFrame, out_dir: str) -> str:
    gen = new_generation(out_dir)
    write_delimited(counts, gen, ["word", "n"])
    return gen


def read_word_count(spark: SparkSession, gen: str) -> DataFrame:
    f = F.split("value", "\t", -1)
    raw = spark.read.option("lineSep", "\n").text(gen)
    return raw.select(F.get(f, 0).alias("word"), F.get(f, 1).cast("bigint").alias("n"))


def write_inverted_index(index: DataFrame, out_dir: str) -> str:
    """One line per term: the term, then each posting as document, tab, count."""
    gen = new_generation(out_dir)
    flat = F.array_join(F.transform("postings", lambda p: F.concat_ws("\t", p["doc"], p["tf"].cast("string"))), "\t")
    write_delimited(index, gen, ["term", flat])
    return gen


# ---------------------------------------------------------------------------
# Queries over a folder of tables.

def _corpus(spark: SparkSession, folder: str) -> DataFrame:
    apply_recommended_conf(spark)
    return read_line_table(spark, f"{folder.rstrip('/')}/corpus_lines.parquet")


def word_count_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Occurrences of every token over the corpus; writes word, count lines and reads them back."""
    gen = write_word_count(word_count(_corpus(spark, folder)), out_dir or scratch_path(spark, "word_count"))
    return read_word_count(spark, gen)


def ranked_index_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The weighted index of the corpus for ranked search; writes it and reads it back."""
    return write_report(ranked_index(_corpus(spark, folder)), out_dir or scratch_path(spark, "ranked_index"))


def term_doc_counts_table(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every token in every document."""
    return term_doc_counts(_corpus(spark, folder))


def inverted_index_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per token, the documents holding it with their counts; writes one text line per token."""
    index = stage(inverted_index(term_doc_counts(_corpus(spark, folder))), "inverted_index")
    write_inverted_index(index, out_dir or scratch_path(spark, "inverted_index"))
    return index


def document_frequency_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per token, in how many documents it occurs and how often overall."""
    return document_frequency(term_doc_counts(_corpus(spark, folder)))


def top_terms_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the token or tokens it uses most often."""
    return top_terms(term_doc_counts(_corpus(spark, folder)))


def inverted_index_top_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Per token, the document or documents that use it most often."""
    return top_documents(term_doc_counts(_corpus(spark, folder)))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent tokens and approximate counts from bounded-memory summaries."""
    return approx_top_tokens(_corpus(spark, folder))


# ---------------------------------------------------------------------------
# The same results in SQL over the raw line table, as an independent check.

TOKENS_SQL = """
SELECT regexp_extract(file_path, '[^/]*$') AS doc, unnest(
  CASE WHEN line = '' THEN ['']
       WHEN regexp_replace(line, '[ \t]+$', '') = '' THEN []::VARCHAR[]
       ELSE regexp_split_to_array(regexp_replace(line, '[ \t]+$', ''), '[ \t]') END) AS token
FROM corpus_lines"""

WORD_COUNT_SQL = f"SELECT token AS word, count(*) AS n FROM ({TOKENS_SQL}) GROUP BY token"

TERM_DOC_COUNTS_SQL = f"SELECT token AS term, doc, count(*) AS tf FROM ({TOKENS_SQL}) GROUP BY token, doc"

INVERTED_INDEX_SQL = f"""
SELECT term, list({{'doc': doc, 'tf': tf}} ORDER BY doc) AS postings FROM ({TERM_DOC_COUNTS_SQL}) GROUP BY term"""

DOCUMENT_FREQUENCY_SQL = f"SELECT term, count(*) AS df, sum(tf)::BIGINT AS cf FROM ({TERM_DOC_COUNTS_SQL}) GROUP BY term"

TOP_TERMS_PER_DOCUMENT_SQL = f"""
SELECT doc, term, tf FROM ({TERM_DOC_COUNTS_SQL}) QUALIFY tf = max(tf) OVER (PARTITION BY doc)"""

INVERTED_INDEX_TOP_DOCS_SQL = f"""
SELECT term, doc, tf FROM ({TERM_DOC_COUNTS_SQL}) QUALIFY tf = max(tf) OVER (PARTITION BY term)"""

RANKED_INDEX_SQL = f"""
WITH t AS ({TERM_DOC_COUNTS_SQL}),
n AS (SELECT count(DISTINCT string_split(file_path, '/')[-1]) AS n FROM corpus_lines),
w AS (SELECT term, doc, tf, count(*) OVER (PARTITION BY term) AS df FROM t),
x AS (SELECT *, tf * ln(n / df) AS weight FROM w, n)
SELECT term, doc, tf, df, weight,
       coalesce(weight / nullif(sqrt(sum(weight * weight) OVER (PARTITION BY doc)), 0), 0) AS unit_weight FROM x"""
