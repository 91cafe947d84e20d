"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which
is written as Parquet and read again as the next stage's ``docs``; a run that
stops can be taken up from the last written stage.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import contamination, exact_copies, languages, packing, simhash
from kestrel.llm.tables import read_table, written


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts in no language that the labelled ones teach; fill in missing labels."""
    found = languages.predict(docs, languages.fit(docs)).where(~F.col("rejected"))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each text."""
    return exact_copies.without_copies(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.without_near_copies(docs)


def free_of_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return contamination.without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of what is left, packed into sequences."""
    return packing.pack_texts(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", distinct_texts),
    ("near deduplication", distinct_contents),
    ("benchmark decontamination", free_of_benchmark),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
