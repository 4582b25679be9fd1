"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, tables folder) and returns a DataFrame. All but the
last return documents with their columns as they were; each stage's result is
written and read again as the next one's input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidewatch.llm import exact_dedup, near_dedup, packing, quality_rules, secret_scan
from tidewatch.llm.staging import documents, staged


def drop_poor_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that no quality rule rejects."""
    return quality_rules.passing(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each text."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.without_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the text by a mark; all documents stay."""
    return secret_scan.redacted(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences."""
    return packing.packed(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality_rules", drop_poor_texts),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
