"""Prepare a corpus for language-model training, from raw documents to token ids.

Each stage takes ``(spark, docs, root)``, works on all rows that the one before it kept,
and returns a DataFrame, which is stored before the next stage reads it. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.byte_bpe import encode_texts, read_ranks
from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.jobs import read
from riskloom.llm.line_dedup import drop_repeated_lines
from riskloom.llm.near_duplicates import drop_near_duplicates
from riskloom.llm.toxicity import drop_toxic
from riskloom.session import checkpoint_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    return drop_toxic(docs, read(spark, root, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without lines that repeat earlier text."""
    return drop_repeated_lines(docs).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, read(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document that is left, and a digest of the text that they decode to."""
    return encode_texts(docs, read_ranks(), decode=True).select(
        "doc_id", "tokens", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored below the checkpoint folder."""
    docs = read(spark, root, "documents")
    out = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
