"""Doubtful labels and retraining on reviewed ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.operators.model import stratified_folds
from riskloom.sources.ingest import load_content


def test_folds_of_each_label_are_even(spark):
    rows = spark.range(5003).select(F.col("id").cast("string").alias("content_id"),
                                    F.when(F.col("id") % 7 == 0, "spam").otherwise("safe").alias("manual_label"))
    dealt = stratified_folds(rows)
    assert dealt.count() == 5003
    sizes = dealt.groupBy("manual_label").pivot("fold", list(range(5))).count().collect()
    assert len(sizes) == 2 and all(max(r[1:]) - min(r[1:]) <= 1 for r in sizes)
    assert sorted(dealt.collect()) == sorted(stratified_folds(rows.repartition(9)).collect())
