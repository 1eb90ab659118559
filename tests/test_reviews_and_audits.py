"""Reviewers' decisions, image files, score thresholds and search sessions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from riskloom.operators.monitoring import threshold_tradeoff
from riskloom.sources.ingest import parse_post_time
from riskloom.sources.media import audit_images
from riskloom.sources.versions import stored

DAY = dt.datetime(2026, 9, 1)


def test_post_times_end_with_their_text(spark):
    texts = ["2026-09-01 10:00:00", "2026-09-01T10:00:00.5", "2026-09-01 10:00:00\n", "2026-02-30 10:00:00"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_post_time(F.col("t"))).collect()
    assert [r[0] is not None for r in got] == [True, True, False, False]


def test_each_problem_of_image_files_is_found(spark, tmp_path):
    """Files are built here; the length of one is changed in the listing, as after a cut-off copy."""
    jpeg = bytes.fromhex("FFD8FF") + b"rest"
    for name, data in {"sound": jpeg, "unused": jpeg, "text": b"not an image", "short": jpeg}.items():
        (tmp_path / f"{name}.jpg").write_bytes(data)
    root = f"file:{tmp_path}/"
    files = spark.read.format("binaryFile").load(str(tmp_path)).select("path", "length", "content")
    files = files.withColumn("length", F.when(F.col("path").endswith("short.jpg"), 99).otherwise(F.col("length")))
    # Spark's file source leaves out empty files; stored listings have them.
    files = files.union(spark.createDataFrame([(f"{root}empty.jpg", 0, b"")], files.schema))
    paths = ["sound.jpg", "./sound.jpg", "text.jpg", "short.jpg", "empty.jpg", "gone.jpg", "./gone.jpg", None]
    content = spark.createDataFrame([(p,) for p in paths], "image_path string")
    got = sorted((r.path.rsplit("/", 1)[1], r.problem, r.posts) for r in audit_images(content, files, root).collect())
    assert got == [("empty.jpg", "empty", 1), ("gone.jpg", "missing", 2), ("short.jpg", "wrong_length", 1),
                   ("text.jpg", "not_jpeg", 1), ("unused.jpg", "unused", 0)]


def test_scores_fall_on_the_right_side_of_thresholds(spark):
    scores = [0.35, 0.3499, 0.29, 0.57, 1.0, 0.0, 0.07]
    rows = spark.createDataFrame([("spam", "spam" if s > 0.3 else "safe", s) for s in scores],
                                 "risk_label string, manual_label string, risk_score double")
    got = {(r.label, r.threshold): r for r in threshold_tradeoff(rows).collect()}
    assert len(got) == 202
    for t in range(101):
        flagged = [s for s in scores if s >= t / 100]
        r = got["spam", t]
        assert (r.flagged, r.correct) == (len(flagged), sum(s > 0.3 for s in flagged))
        assert r.precision == r.correct / r.flagged and r.recall == r.correct / 4
    assert got["safe", 0].precision is None and got["safe", 0].recall == 0
