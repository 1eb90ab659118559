"""Attach predictions to posts and resolve requested ids.

``joined`` is the input of every read job. Content and predictions both
come out of aggregates keyed by content_id, so they are already
hash-partitioned on the join key and the left join adds no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.ingest import CONTENT_SQL, load_content
from riskloom.sources.predictions import PREDICTIONS_SQL, load_predictions
from riskloom.sources.tables import scan_table


def joined_content(content: DataFrame, predictions: DataFrame) -> DataFrame:
    """Content rows plus their current risk_label, risk_score and action (null when unscored)."""
    preds = predictions.select("content_id", "risk_label", "risk_score", "recommended_action")
    return content.join(preds, "content_id", "left")


@dataclass
class Snapshot:
    """One consistent view of content, predictions and their join."""

    content: DataFrame
    predictions: DataFrame
    joined: DataFrame


def load_snapshot(spark: SparkSession, root: str) -> Snapshot:
    content = load_content(spark, root)
    predictions = load_predictions(spark, root, content)
    return Snapshot(content, predictions, joined_content(content, predictions))


def load_joined(spark: SparkSession, root: str) -> DataFrame:
    return load_snapshot(spark, root).joined


LOOKUP_COLUMNS = [
    "content_id", "post_text", "ocr_text", "image_type", "timestamp", "category",
    "reports", "manual_label", "risk_label", "risk_score", "recommended_action",
]


def lookup_content(joined: DataFrame, requests: DataFrame) -> DataFrame:
    """The joined row of every request whose content_id names a post exactly."""
    wanted = requests.select("request_id", "content_id").where(F.col("content_id").isNotNull())
    return wanted.join(joined.select(*LOOKUP_COLUMNS), "content_id", "inner").select(
        "request_id", *LOOKUP_COLUMNS
    )


def unknown_content_ids(content: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests whose content_id is null or names no post; compared exactly."""
    ids = content.select("content_id")
    return requests.select("request_id", "content_id").join(ids, "content_id", "left_anti").select(
        "request_id", "content_id"
    )


def lookup_requested(spark: SparkSession, root: str) -> DataFrame:
    return lookup_content(load_joined(spark, root), scan_table(spark, root, "moderation_requests"))


def unknown_requested(spark: SparkSession, root: str) -> DataFrame:
    return unknown_content_ids(load_content(spark, root), scan_table(spark, root, "moderation_requests"))


# DuckDB common table expressions for content, predictions and joined over the raw views.
JOINED_CTE = f"""
content AS ({CONTENT_SQL}),
predictions AS ({PREDICTIONS_SQL}),
joined AS (
  SELECT c.*, p.risk_label, p.risk_score, p.recommended_action
  FROM content c LEFT JOIN predictions p ON c.content_id = p.content_id
)
"""

JOINED_SQL = f"WITH {JOINED_CTE} SELECT * FROM joined"

LOOKUP_CONTENT_SQL = f"""WITH {JOINED_CTE}
SELECT r.request_id, j.content_id, j.post_text, j.ocr_text, j.image_type, j.timestamp,
       j.category, j.reports, j.manual_label, j.risk_label, j.risk_score, j.recommended_action
FROM moderation_requests r JOIN joined j ON r.content_id = j.content_id"""

UNKNOWN_CONTENT_IDS_SQL = f"""WITH {JOINED_CTE}
SELECT r.request_id, r.content_id FROM moderation_requests r
WHERE r.content_id IS NULL OR r.content_id NOT IN (SELECT content_id FROM content)"""
