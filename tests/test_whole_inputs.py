"""Jobs see all of their input: folders of files, early timestamps, and every row of a ranking."""

from __future__ import annotations

from conftest import data_dir
from pyspark.sql import functions as F

from riskloom.operators.ranking import global_rank
from riskloom.operators.retrieval import padding_lists, smallest_eligible


def test_half_open_windows_reach_early_and_late_posts(spark):
    posts = spark.sql("""select * from values ('a', timestamp'1969-06-01', 'spam'), ('b', timestamp'2026-09-01', 'spam'),
                         ('c', timestamp'2300-01-01', 'spam') as t(content_id, timestamp, risk_label)""")
    specs = spark.createDataFrame([(1, 9, None, None, 0), (2, 9, None, 1_000, None), (3, 9, "spam", None, None)],
                                  "qid long, want int, label string, lo long, hi long")
    got = smallest_eligible(specs, padding_lists(posts, 9)).collect()
    assert sorted(map(tuple, got)) == [(1, "a"), (2, "b"), (2, "c"), (3, "a"), (3, "b"), (3, "c")]


def test_ranks_do_not_depend_on_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(400_000).select("id", F.pmod(F.xxhash64("id"), F.lit(1000)).alias("score"))
        ranked = global_rank(rows, [F.col("score").desc(), F.col("id").asc()])
        assert tuple(ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()) == (400_000, 1, 400_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_reading_labels_does_not_shuffle_texts(spark):
    from riskloom.sources.ingest import load_content

    labels = load_content(spark, data_dir("sf0.001")).select("content_id", "manual_label")
    plan = labels._jdf.queryExecution().optimizedPlan().toString().splitlines()
    grouped = [line for line in plan if "Aggregate" in line]
    assert grouped and not any("post_text" in line for line in grouped)
