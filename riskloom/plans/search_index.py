"""The stored search index: a frozen vocabulary and segments of post vectors.

An index is fitted once. Later posts are added as a new segment under the same vocabulary
and IDF, and a list of the posts that they replace masks those in earlier segments. Nothing
that was written is changed, and a manifest that names all segments puts an update into
use as its last step: an update that stops leaves the index as it was. Once an index has
``MOST_SEGMENTS``, the next update writes all current vectors into one.

Segments hold how often each term occurs, in a few bits, and not its weight, which takes
eight bytes. Weights follow from the counts and the frozen IDF when the index is read.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import features
from riskloom.operators.model import TextModel, term_arrays
from riskloom.sources.versions import new_version, publish, published, published_note

MOST_SEGMENTS = 16
#: Names what segments hold; an index with other columns is not found, and so made anew.
LAYOUT = "counts"


@dataclass
class StoredIndex:
    """``vocab``: term, term_id, doc_freq, term_count, idf. ``vectors``: content_id, ingested_at, terms, weights, segment."""

    vocab: DataFrame
    vectors: DataFrame
    n_docs: int


def counted_posts(content: DataFrame, text: TextModel) -> DataFrame:
    """content_id, ingested_at, the known ``terms`` of each content row and their ``counts``.

    Each row is made from its own post alone, without a join, a shuffle or a sort.
    """
    if not text.terms:
        none = F.array().cast("array<int>")
        return content.select("content_id", "ingested_at", none.alias("terms"), none.alias("counts"))
    vectors = text.count(term_arrays(content)).select("content_id", "ingested_at", F.unwrap_udt("_tf").alias("v"))
    return vectors.select("content_id", "ingested_at", F.col("v.indices").alias("terms"), F.col("v.values").cast("array<int>").alias("counts"))


def weighed(counted: DataFrame, text: TextModel) -> DataFrame:
    """``counted`` with unit-length TF-IDF ``weights`` instead of ``counts``."""
    # Spark folds this text into one constant array. The capped vocabulary bounds it.
    idf = F.split(F.lit(",".join(map(repr, text.idf or [0.0]))), ",").cast("array<double>")
    raw = F.zip_with("terms", "counts", lambda term, n: n * F.get(idf, term))
    unit = F.aggregate(raw, F.lit(0.0), lambda total, x: total + x * x, lambda total: F.transform(raw, lambda x: x / F.sqrt(total)))
    return counted.withColumn("weights", unit).drop("counts")


def post_vectors(content: DataFrame, vocab: DataFrame) -> DataFrame:
    """The vector of every content row; posts without known terms have an empty one."""
    text = TextModel.from_vocab(vocab)
    return weighed(counted_posts(content, text), text)


def create_index(content: DataFrame, path: str, max_features: int = 6000) -> None:
    """Fit the vocabulary on ``content`` and store how often each post has its terms."""
    spark, folder = content.sparkSession, new_version(path)
    vocab, n_docs = features.fitted_vocabulary(features.term_uses(content), content, max_features=max_features)
    vocab.coalesce(1).write.parquet(f"{folder}/vocabulary")
    counted_posts(content, TextModel.from_vocab(vocab)).write.parquet(f"{folder}/vectors")
    publish(spark, path, folder, json.dumps({"vocabulary": f"{folder}/vocabulary", "n_docs": n_docs, "segments": [folder]}))


def current_rows(spark: SparkSession, segments: list[str]) -> DataFrame:
    """What ``segments`` hold of each post's current version, with the number of its ``segment``."""
    rows = [spark.read.parquet(f"{s}/vectors").withColumn("segment", F.lit(i)) for i, s in enumerate(segments)]
    vectors = reduce(DataFrame.unionByName, rows)
    if len(segments) > 1:
        replaced = spark.read.parquet(*[f"{s}/replaced" for s in segments[1:]])
        vectors = vectors.join(replaced, ["content_id", "segment"], "left_anti")
    return vectors


def open_index(spark: SparkSession, path: str) -> StoredIndex:
    """The index as its newest manifest describes it."""
    manifest = json.loads(published_note(spark, path))
    vocab = spark.read.parquet(manifest["vocabulary"])
    return StoredIndex(vocab, weighed(current_rows(spark, manifest["segments"]), TextModel.from_vocab(vocab)), manifest["n_docs"])


def update_index(content: DataFrame, path: str) -> None:
    """Add the posts of ``content`` that are new and replace those that have another version there.

    Updating to the same content again changes nothing.
    """
    spark = content.sparkSession
    manifest, index = json.loads(published_note(spark, path)), open_index(spark, path)
    version = ["content_id", "ingested_at"]
    fresh = content.join(index.vectors.select(*version), version, "left_anti")
    folder = new_version(path)
    counted_posts(fresh, TextModel.from_vocab(index.vocab)).write.parquet(f"{folder}/vectors")
    added = spark.read.parquet(f"{folder}/vectors")
    if added.isEmpty():
        return
    index.vectors.select("content_id", "segment").join(added.select("content_id"), "content_id", "left_semi").write.parquet(f"{folder}/replaced")
    segments = [*manifest["segments"], folder]
    publish(spark, path, folder, json.dumps(manifest | {"segments": segments}))
    if len(segments) > MOST_SEGMENTS:
        merged = new_version(path)
        current_rows(spark, segments).drop("segment").write.parquet(f"{merged}/vectors")
        publish(spark, path, merged, json.dumps(manifest | {"segments": [merged]}))


def index_path(path: str, about: str) -> str:
    """The folder below ``path`` of the index that was fitted on the content ``about`` names."""
    return f"{path}/{LAYOUT}-{about.replace(':', '_')}"


def index_for(content: DataFrame, path: str, about: str) -> StoredIndex:
    """The stored index below ``path`` that was fitted on the content ``about`` names; it is created if missing."""
    own = index_path(path, about)
    if published(content.sparkSession, own) is None:
        create_index(content, own)
    return open_index(content.sparkSession, own)
