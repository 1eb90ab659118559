"""Themes of high-risk posts against a NumPy computation of every centre."""

from __future__ import annotations

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from riskloom.operators.themes import themes_of
from riskloom.plans.retrieval import load_index
from riskloom.plans.themes import find_risk_themes
from riskloom.sources.versions import stored

from conftest import data_dir


def test_each_post_is_in_its_nearest_theme(spark, tmp_path):
    root = data_dir("sf0.001")
    rows = find_risk_themes(spark, root, out_dir=str(tmp_path)).collect()
    index = load_index(spark, root)
    risky = index.snapshot.joined.where("risk_label is null or risk_label != 'safe'")
    vectors = {r.content_id: r for r in index.stored.vectors.where(F.size("terms") > 0).join(risky, "content_id", "left_semi").collect()}
    assert {r.content_id for r in rows} == set(vectors) and len(rows) == len(vectors)

    dense = np.zeros((len(rows), index.vocab.count()))
    for i, r in enumerate(rows):
        dense[i, vectors[r.content_id].terms] = vectors[r.content_id].weights
    theme = np.array([r.theme for r in rows])
    assert set(theme) == set(range(20))
    centres = np.array([dense[theme == t].mean(0) for t in range(20)])
    near = dense @ (centres / np.linalg.norm(centres, axis=1, keepdims=True)).T
    own = near[np.arange(len(rows)), theme]
    assert np.allclose(own, [r.similarity for r in rows])
    assert np.mean(near.max(1) <= own + 1e-6) >= 0.99 and own.mean() >= 0.5

    about, daily = (stored(spark, f"{tmp_path}/{t}") for t in ("themes", "daily"))
    assert {r.theme: r.posts for r in about.collect()} == {t: int((theme == t).sum()) for t in range(20)}
    assert all(len(r.terms) == 10 for r in about.collect())
    assert {r.theme: r.posts for r in daily.groupBy("theme").agg(F.sum("posts").alias("posts")).collect()} == \
        {t: int((theme == t).sum()) for t in range(20)}


def test_few_different_vectors_and_none(spark):
    rows = spark.createDataFrame([(str(i), Vectors.sparse(3, [i % 3], [1.0])) for i in range(12)], ["content_id", "features"])
    found = {int(r.content_id): r.theme for r in themes_of(rows).collect()}
    assert len(found) == 12 and all(found[i] == found[i % 3] for i in found) and len(set(found.values())) == 3
    assert themes_of(rows.where("false")).count() == 0
