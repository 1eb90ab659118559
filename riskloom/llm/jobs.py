"""Corpus jobs: each reads its tables below ``root`` and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.byte_bpe import read_ranks, token_report
from riskloom.llm.decontamination import find_benchmark_passages
from riskloom.llm.license_scan import license_report
from riskloom.llm.line_dedup import drop_repeated_lines
from riskloom.llm.near_duplicates import near_duplicate_classes
from riskloom.llm.passage_dedup import drop_repeated_passages
from riskloom.llm.quality import quality_scores
from riskloom.llm.secret_scan import secret_report
from riskloom.llm.sharding import shard_report
from riskloom.llm.toxicity import toxicity_scores
from riskloom.llm.vector_search import exact_top_k, quantised
from riskloom.session import checkpoint_dir
from riskloom.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table; also names the folder for checkpoints where the session has none."""
    checkpoint_dir(spark)
    return spark.read.parquet(table_path(root, name))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Documents without lines that repeat an earlier window of three lines."""
    return drop_repeated_lines(read(spark, root, "documents").select("doc_id", "text"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates of every document, and the number of distinct texts it is similar to."""
    return near_duplicate_classes(read(spark, root, "documents")).select(
        "doc_id", F.col("class_key").alias("class_id"), F.col("links").alias("n_links"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds a passage of."""
    return find_benchmark_passages(read(spark, root, "documents"), read(spark, root, "benchmark")).drop(
        "text_hash").withColumnRenamed("key", "doc_id")


def passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Documents without passages that an earlier document already has."""
    return drop_repeated_passages(read(spark, root, "documents").select("doc_id", "text"))


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity_scores(read(spark, root, "documents"), read(spark, root, "labels"))


def tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document, by the ranks in ``TOKENIZER_DIR``."""
    return token_report(read(spark, root, "documents"), read_ranks())


def quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality."""
    return quality_scores(read(spark, root, "documents"), read(spark, root, "labels"))


def vector_top_k(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return exact_top_k(quantised(read(spark, root, "embeddings")), F.col("vec_id") % 20 == 0)


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document."""
    return secret_report(read(spark, root, "documents"))


def shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of near equal bytes."""
    return shard_report(read(spark, root, "documents"))


def licenses(spark: SparkSession, root: str) -> DataFrame:
    """License names, notices and texts in every document."""
    return license_report(read(spark, root, "documents"))
