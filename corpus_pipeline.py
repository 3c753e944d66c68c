"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and returns the documents that it
keeps; the last returns the packed sequences. ``run`` applies them to the table ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm.decontamination import without_benchmark
from eventide.llm.languages import written_in_known_language
from eventide.llm.near_duplicates import without_duplicates
from eventide.llm.packing import pack_documents
from eventide.llm.quality import good_documents
from eventide.llm.tables import stored, table
from eventide.llm.tokens import default_tokenizer


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, and those that resemble none of the corpus's languages."""
    return written_in_known_language(docs)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on ``labels`` rates low."""
    return good_documents(docs, table(spark, data_dir, "labels"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return without_duplicates(docs)


def no_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``, edited ones included."""
    return without_benchmark(docs, table(spark, data_dir, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    return pack_documents(docs, default_tokenizer(), end_id=1)


STAGES = [
    ("languages", known_languages),
    ("quality", good_quality),
    ("near-duplicates", one_of_each_group),
    ("decontamination", no_test_items),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written before the next one starts."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
