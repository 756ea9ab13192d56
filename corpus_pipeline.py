"""Turn raw documents into packed training sequences: filter, remove copies, mix sources, pack.

``STAGES`` are applied in turn. Each takes (spark, docs, base_dir) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from entree.llm.line_dedup import keep_own_lines
from entree.llm.ngram_join import one_of_each_group
from entree.llm.packing import pack_documents
from entree.llm.quality_rules import keep_good_documents
from entree.llm.shared import written
from entree.llm.source_mix import mixed_documents


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Only documents that pass the quality rules."""
    return keep_good_documents(docs)


def without_shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the lines that others hold as well."""
    return keep_own_lines(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each_group(docs).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in the amounts that the source weights ask for."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Places of all pieces in sequences of 4096 tokens."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id=2)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_shared_lines),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, base_dir))
    return docs
