"""Streaming results do not depend on batch cuts or restarts; CSV exports round-trip."""

from __future__ import annotations

import datetime
import os
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.schemas import POSTS
from riskloom.sources import sinks
from riskloom.sources.tables import scan_table

from conftest import data_dir


def _split_posts(spark, folder: str, parts: int) -> None:
    posts = scan_table(spark, data_dir("sf0.001"), "posts").withColumn(
        "_part", F.pmod(F.xxhash64("content_id", "ingested_at"), F.lit(parts)))
    for p in range(parts):
        posts.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite") \
            .parquet(os.path.join(folder, f"in{p}"))
        for f in os.listdir(os.path.join(folder, f"in{p}")):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, f"in{p}", f), os.path.join(folder, f"posts-{p}.parquet"))


@pytest.fixture
def moving_post(spark, tmp_path):
    """Two made-up deliveries of one post, the second of which moves it to the next day, and another post."""
    one = scan_table(spark, data_dir("sf0.001"), "posts").where(
        "post_text is not null and ocr_text is not null and image_type is not null and category is not null"
        " and views is not null and reports is not null and manual_label is not null").limit(1).drop("content_id", "timestamp", "ingested_at")
    folder = tmp_path / "posts.parquet"
    for n, rows in enumerate(["('c1', '2026-09-01 10:00:00', timestamp'2026-09-01 10:01:00'), ('c2', '2026-09-01 11:00:00', timestamp'2026-09-01 11:01:00')",
                              "('c1', '2026-09-02 10:00:00', timestamp'2026-09-02 10:01:00')"]):
        times = spark.sql(f"select * from values {rows} as t(content_id, timestamp, ingested_at)")
        one.crossJoin(times).select(POSTS.names).coalesce(1).write.mode("append").parquet(str(folder))
        time.sleep(0.05 if n else 1.1)  # files are read in the order of their times
    return str(tmp_path)


def test_csv_export_round_trips_awkward_text(spark, tmp_path):
    # Made-up values holding separators, quotes, line breaks and edge spaces.
    rows = [("a", 'comma, "quoted"\nsecond line', 0.5), ("b", "  padded  ", None), ("c", "café ✓", 1.0)]
    df = spark.createDataFrame(rows, "id string, text string, score double")
    path = str(tmp_path / "csv")
    sinks.export_csv(df, path)
    back = sinks.read_csv_export(spark, path, df.schema).collect()
    assert sorted(back) == sorted(df.collect())
