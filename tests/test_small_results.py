"""Jobs' results on a few rows made up for the test, with the expected values written out."""

from __future__ import annotations

import pytest

from riskloom.operators.model import classification_report, confusion_matrix
from riskloom.plans.retrieval import label_hit_rate, sample_queries_of
from riskloom.sources.media import attach_media, list_media_folder


def test_confusion_matrix_lists_every_pair_of_classes(spark):
    scored = spark.createDataFrame([("safe", "safe"), ("safe", "spam"), ("safe", "safe"), ("spam", "spam")],
                                   "manual_label string, risk_label string")
    table = confusion_matrix(scored, ["safe", "spam", "counterfeit"])
    assert {(r["actual"], r["predicted"]): r["n"] for r in table.collect()} == {
        ("safe", "safe"): 2, ("safe", "spam"): 1, ("safe", "counterfeit"): 0,
        ("spam", "safe"): 0, ("spam", "spam"): 1, ("spam", "counterfeit"): 0,
        ("counterfeit", "safe"): 0, ("counterfeit", "spam"): 0, ("counterfeit", "counterfeit"): 0}
    assert classification_report(table).count() > 0


def test_hit_rate_counts_queries_with_a_neighbour_of_their_label(spark):
    content = spark.createDataFrame([("a", "safe"), ("b", "safe"), ("c", "spam"), ("d", "spam")],
                                    "content_id string, manual_label string")
    neighbours = spark.createDataFrame([("a", "c"), ("a", "b"), ("c", "a")], "query_id string, content_id string")
    rate = lambda ids: tuple(label_hit_rate(neighbours, content, content.where(ids).select("content_id"), "rate").first())
    assert rate("content_id in ('a', 'c', 'd')") == (3, pytest.approx(1 / 3))  # a hits; c has another label; d has none
    assert rate("false") == (0, 0.0)


def test_sampled_queries_do_not_depend_on_partitions(spark):
    content = spark.range(50).selectExpr("concat('c', id) as content_id")
    draw = lambda rows, n, seed=42: sorted(r[0] for r in sample_queries_of(rows, n, seed).collect())
    assert len(set(draw(content, 20))) == 20
    assert draw(content, 20) == draw(content.repartition(7), 20) != draw(content, 20, seed=1)
    assert len(draw(content, 120)) == 50


def test_image_files_of_a_folder_are_found(spark, tmp_path):
    (tmp_path / "images").mkdir()
    for name, size in (("c1.jpg", 5), ("c2.jpg", 0), ("notes.txt", 9)):
        (tmp_path / "images" / name).write_bytes(b"x" * size)
    files = list_media_folder(spark, str(tmp_path))  # leaves out the empty file
    stored = spark.createDataFrame([(f"file:{tmp_path}/images/c2.jpg", 0)], "path string, length long")
    posts = spark.createDataFrame([("c1", "./images/c1.jpg"), ("c2", "images/c2.jpg"), ("c3", "images/c3.jpg"), ("c4", None)],
                                  "content_id string, image_path string")
    found = lambda listing: {r["content_id"]: (r["image_exists"], r["file_length"])
                             for r in attach_media(posts, listing, f"file:{tmp_path}/").collect()}
    assert found(files) == {"c1": (True, 5), "c2": (False, None), "c3": (False, None), "c4": (False, None)}
    assert found(files.union(stored))["c2"] == (True, 0)
