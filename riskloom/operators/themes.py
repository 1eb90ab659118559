"""Group posts into themes by the direction of their text vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.retrieval import postings_of

#: Fits with other seeds, made only while a theme has no posts.
MOST_FITS = 5


def themes_of(posts: DataFrame, themes: int = 20, seed: int = 7, rounds: int = 100) -> DataFrame:
    """``content_id`` and ``theme`` of every post, from its unit-length vector in ``features``.

    All posts form the themes (k-means by cosine). There are fewer themes if there are
    fewer different vectors. No posts give no rows.
    """
    rows = posts.select("content_id", "features").persist()
    if rows.isEmpty():
        return rows.select("content_id", F.lit(0).alias("theme"))
    models = []
    for attempt in range(MOST_FITS):
        fit = KMeans(k=themes, seed=seed + attempt, maxIter=rounds, tol=1e-9, distanceMeasure="cosine", predictionCol="theme")
        model = fit.fit(rows)
        used = model.transform(rows).select("theme").distinct().count()
        models.append((used, -attempt, model))
        if used == themes or rows.select("features").distinct().count() < themes:
            break
    found = max(models, key=lambda m: m[:2])[2].transform(rows).select("content_id", "theme").checkpoint()
    rows.unpersist()
    return found


def theme_centres(members: DataFrame, vectors: DataFrame) -> DataFrame:
    """``theme``, ``term_id`` and ``centre``: the mean vector of each theme's posts, scaled to length 1."""
    sums = postings_of(vectors).join(members, "content_id").groupBy("theme", "term_id").agg(F.sum("weight").alias("total"))
    length = F.sqrt(F.sum(F.col("total") * F.col("total")).over(Window.partitionBy("theme")))
    return sums.select("theme", "term_id", (F.col("total") / length).alias("centre"))


def theme_similarity(members: DataFrame, vectors: DataFrame, centres: DataFrame) -> DataFrame:
    """``members`` with the cosine of each post's vector and its own theme's centre.

    There is one centre value per theme and term of the capped vocabulary, so that table is small at any scale.
    """
    near = postings_of(vectors).join(members, "content_id").join(F.broadcast(centres), ["theme", "term_id"])
    return near.groupBy("content_id", "theme").agg(F.sum(F.col("weight") * F.col("centre")).alias("similarity"))


def leading_terms(centres: DataFrame, vocab: DataFrame, most: int = 10) -> DataFrame:
    """``theme`` and its ``terms`` of the greatest weight, greatest first."""
    place = F.row_number().over(Window.partitionBy("theme").orderBy(F.desc("centre"), "term_id"))
    top = centres.withColumn("place", place).where(F.col("place") <= most).join(vocab.select("term_id", "term"), "term_id")
    return top.groupBy("theme").agg(F.array_sort(F.collect_list(F.struct("place", "term"))).term.alias("terms"))
