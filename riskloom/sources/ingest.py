"""Ingest raw posts into the clean content table.

A posts row is valid when every required column is non-null and its post
time parses as ``YYYY-MM-DD HH:MM:SS`` (``T`` allowed, optional fraction).
The content table keeps, per content_id, the valid row with the latest
``ingested_at``; invalid rows never replace valid ones and go to a
quarantine output with the reason they failed.

The one shuffle is the ``max_by`` aggregate on content_id. It combines
partially before the exchange, so a post with many versions, or a hot
author, cannot pin one reducer, and its output stays hash-partitioned by
content_id, which the feature and join jobs downstream reuse. Each column is
an aggregate of its own, so a job that reads two columns sorts and shuffles
only these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.schemas import CONTENT_COLUMNS, REQUIRED_POST_COLUMNS
from riskloom.sources.tables import scan_table

# Accepted post-time text: date, space or T, time, optional fraction.
POST_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?\z"


def parse_post_time(text: Column) -> Column:
    """Parse a post time to a UTC timestamp cut to the second; null when the
    text is malformed or names an impossible date."""
    whole_seconds = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8))
    return F.when(
        text.rlike(POST_TIME_PATTERN),
        F.try_to_timestamp(whole_seconds, F.lit("yyyy-MM-dd HH:mm:ss")),
    )


def clean_label(label: Column) -> Column:
    return F.lower(F.trim(label))


def validated_posts(posts: DataFrame) -> DataFrame:
    """Raw rows plus ``parsed_ts`` and ``reject_reason`` (null when valid)."""
    present = [c for c in REQUIRED_POST_COLUMNS if c in posts.columns]
    missing = [c for c in REQUIRED_POST_COLUMNS if c not in posts.columns]
    df = posts.withColumn("parsed_ts", parse_post_time(F.col("timestamp")))
    null_reasons = [F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in present]
    missing_reasons = [F.lit(f"missing column {c}") for c in missing]
    bad_time = F.when(F.col("timestamp").isNotNull() & F.col("parsed_ts").isNull(),
                      F.lit("unparseable timestamp"))
    reasons = F.concat_ws("; ", *missing_reasons, *null_reasons, bad_time)
    return df.withColumn("reject_reason", F.when(reasons != "", reasons))


def clean_posts(posts: DataFrame) -> DataFrame:
    """The content table: latest valid version of each post."""
    valid = validated_posts(posts).where(F.col("reject_reason").isNull())
    cleaned = (
        valid.withColumn("timestamp", F.col("parsed_ts"))
        .withColumn("source_label", clean_label(F.col("source_label")))
        .withColumn("manual_label", clean_label(F.col("manual_label")))
    )
    payload = [c for c in CONTENT_COLUMNS if c != "content_id"]
    return cleaned.groupBy("content_id").agg(*[F.max_by(F.col(c), F.col("ingested_at")).alias(c) for c in payload])


def quarantined_posts(posts: DataFrame) -> DataFrame:
    """Invalid raw rows with the reason they failed."""
    return (
        validated_posts(posts)
        .where(F.col("reject_reason").isNotNull())
        .drop("parsed_ts")
    )


def load_content(spark: SparkSession, root: str) -> DataFrame:
    """Content derived on the fly from the raw posts below ``root``."""
    return clean_posts(scan_table(spark, root, "posts"))


def ingest_posts(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Validate raw posts, publish the content table and the quarantine.

    Both outputs are replaced as a whole, so a rerun after a stop writes the
    same tables. Returns the published content table.
    """
    posts = scan_table(spark, root, "posts")
    quarantined_posts(posts).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    clean_posts(posts).write.mode("overwrite").parquet(f"{out_dir}/content")
    return spark.read.parquet(f"{out_dir}/content").select(*CONTENT_COLUMNS)


# DuckDB statement of the content table, over a view named posts.
CONTENT_SQL = r"""
SELECT content_id, user_id, post_text, ocr_text, image_path, image_type,
       image_text_density, visual_risk_signal, ts AS timestamp, category, views,
       likes, shares, reports, lower(trim(source_label)) AS source_label,
       lower(trim(manual_label)) AS manual_label, review_status, ingested_at
FROM (
  SELECT *, CASE WHEN regexp_matches(timestamp, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$')
                 THEN try_strptime(substr(timestamp, 1, 10) || ' ' || substr(timestamp, 12, 8),
                                   '%Y-%m-%d %H:%M:%S') END AS ts
  FROM posts
) p
WHERE content_id IS NOT NULL AND user_id IS NOT NULL AND post_text IS NOT NULL
  AND ocr_text IS NOT NULL AND image_type IS NOT NULL AND image_text_density IS NOT NULL
  AND visual_risk_signal IS NOT NULL AND timestamp IS NOT NULL AND category IS NOT NULL
  AND views IS NOT NULL AND likes IS NOT NULL AND shares IS NOT NULL AND reports IS NOT NULL
  AND source_label IS NOT NULL AND manual_label IS NOT NULL AND review_status IS NOT NULL
  AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY ingested_at DESC) = 1
"""
