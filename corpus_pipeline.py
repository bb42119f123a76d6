"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept and returns those it
keeps, with the columns of ``documents``; the last one returns their token ids in
packed sequences.  Between stages the documents are a Parquet table in the
cluster's shared checkpoint folder, so a lost executor costs the current stage
some tasks and nothing before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loomkit.llm import decontamination, language_id, near_duplicates, packing, tokens, toxicity
from loomkit.operators import stage


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts in no language that the labelled ones are in."""
    return language_id.keep_known_languages(docs, language_id.train(docs))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that score as toxic by the threshold of their language."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_per_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(docs, tokens.tokenizer_definition(path))


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near_duplicates", one_per_group),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name)
    return docs
