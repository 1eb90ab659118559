"""Stored builds and tables stay whole when the job that replaces them stops."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from riskloom.sources.predictions import merge_predictions
from riskloom.sources.versions import store, stored


def test_a_stopped_replacement_leaves_the_earlier_table(spark, tmp_path):
    path = str(tmp_path / "table")
    assert stored(spark, path) is None
    store(spark.range(3), path)
    with pytest.raises(Exception, match="stopped"):
        store(stored(spark, path).select(F.raise_error(F.lit("stopped")).cast("long").alias("id")), path)
    assert stored(spark, path).count() == 3
    store(stored(spark, path).union(spark.range(1)), path)
    assert stored(spark, path).count() == 4


def test_a_changed_reviewer_label_reaches_the_predictions(spark):
    columns = ("content_id string, manual_label string, risk_label string, risk_score double, recommended_action string,"
               " model_version string, scored_at timestamp")
    score = [("c1", "safe", "spam", 0.9, "send_to_manual_review", "v1", None)]
    content = spark.createDataFrame([("c1", "spam")], "content_id string, manual_label string")
    for existing in (None, spark.createDataFrame(score, columns)):
        got = merge_predictions(existing, spark.createDataFrame(score, columns), content).collect()
        assert [r["manual_label"] for r in got] == ["spam"]
