"""The text corpus pipeline: clean, deduplicate, mix and pack documents for training.

Each stage is a function (spark, docs, tables_dir) -> DataFrame over all documents that the stage
before it kept. All but the last return the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ticketflow.llm import line_dedup, mixing, packing, quality_rules, simhash_dedup
from ticketflow.llm.common import written
from ticketflow.session import table


def clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that fail the quality rules, and documents that are rejected."""
    return quality_rules.keep_clean(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete later copies of line runs that repeat across the corpus."""
    return line_dedup.keep_first_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash_dedup.keep_one_per_group(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources until the sources have their target weights."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the token ids of the mixture into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", clean),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the documents table; each result is written and read again for the next."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
