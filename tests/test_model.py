"""Split quotas, report arithmetic, the training optimum and model round trips."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import model as m
from riskloom.sources.ingest import load_content

from conftest import data_dir

CLASS_SIZES = {"counterfeit": 153, "financial_scam": 202, "health_misinformation": 76, "safe": 552, "spam": 217}
HOLDOUT = {"counterfeit": 38, "financial_scam": 51, "health_misinformation": 19, "safe": 138, "spam": 54}
# Published holdout confusion matrix (rows actual, columns predicted, labels in sorted order).
MATRIX = [[33, 0, 0, 5, 0], [0, 51, 0, 0, 0], [0, 0, 19, 0, 0], [1, 2, 1, 129, 5], [2, 0, 1, 5, 46]]
REPORT = {
    "counterfeit": (0.917, 0.868, 0.892, 38), "financial_scam": (0.962, 1.0, 0.981, 51),
    "health_misinformation": (0.905, 1.0, 0.95, 19), "safe": (0.928, 0.935, 0.931, 138),
    "spam": (0.902, 0.852, 0.876, 54), "accuracy": (0.927, 0.927, 0.927, 300),
    "macro avg": (0.923, 0.931, 0.926, 300), "weighted avg": (0.926, 0.927, 0.926, 300),
}


def test_holdout_quotas_follow_largest_remainder(spark):
    counts = spark.createDataFrame(list(CLASS_SIZES.items()), "manual_label string, n long")
    got = {r.manual_label: r.quota for r in m.holdout_quotas(counts, 0.25).collect()}
    assert got == HOLDOUT


def test_report_from_the_published_matrix(spark):
    labels = sorted(CLASS_SIZES)
    rows = [(a, p, MATRIX[i][j]) for i, a in enumerate(labels) for j, p in enumerate(labels)]
    confusion = spark.createDataFrame(rows, "actual string, predicted string, n long")
    got = {r.label: (r.precision, r.recall, r.f1, r.support) for r in m.classification_report(confusion).collect()}
    assert got == REPORT


def test_split_sizes_and_partitioning_independence(spark):
    content = load_content(spark, data_dir("sf0.001")).persist()
    a = m.stratified_split(content.repartition(1), buckets=8)
    b = m.stratified_split(content.repartition(13), buckets=8)
    assert sorted(a.collect()) == sorted(b.collect())
    per_class = a.groupBy("manual_label").agg(F.count(F.lit(1)).alias("n"),
                                             F.count_if(F.col("split") == "holdout").alias("h")).collect()
    total = sum(r.n for r in per_class)
    assert sum(r.h for r in per_class) == int(np.ceil(0.25 * total))


def test_single_row_class_is_an_error(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "y")], "content_id string, manual_label string")
    with pytest.raises(ValueError):
        m.stratified_split(df).collect()
