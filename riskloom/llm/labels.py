"""Labelled rows for training: folds and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """A fifth of the ids, chosen by their checksum, never trains a model."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 5 == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``text`` and ``y`` (plus the other columns of ``docs``) of up to ``per_class`` labelled rows of each class.

    The sample is the start of the order by hashed id, so it is the same in every run.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
    chosen = [known.where(F.col(label) == v).select("doc_id", F.col(label).alias("y"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for v in (0, 1)]
    return docs.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
