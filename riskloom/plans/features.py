"""Text-feature jobs over the content table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.text import case_query_text
from riskloom.operators import features
from riskloom.operators.retrieval import postings_of
from riskloom.plans.search_index import post_vectors
from riskloom.sources.ingest import load_content


def combined_text(spark: SparkSession, root: str) -> DataFrame:
    return features.combined_texts(load_content(spark, root))


def case_query_text_job(spark: SparkSession, root: str) -> DataFrame:
    return load_content(spark, root).select("content_id", case_query_text().alias("query"))


def term_counts(spark: SparkSession, root: str) -> DataFrame:
    return features.term_counts(load_content(spark, root))


def _counts_and_n(spark, root):
    content = load_content(spark, root)
    return features.term_uses(content), content.count()


def fit_vocabulary(spark: SparkSession, root: str, max_features: int = 6000) -> DataFrame:
    counts, n = _counts_and_n(spark, root)
    return features.fit_vocabulary(counts, n, max_features=max_features)


def idf_weights(spark: SparkSession, root: str) -> DataFrame:
    counts, n = _counts_and_n(spark, root)
    return features.idf_weights(counts, n)


def tfidf_vectors(spark: SparkSession, root: str) -> DataFrame:
    content = load_content(spark, root)
    vocab, _ = features.fitted_vocabulary(features.term_uses(content), content)
    return postings_of(post_vectors(content, vocab))
