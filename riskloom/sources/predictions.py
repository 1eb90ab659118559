"""Merge the score log into one current prediction per post.

Each post keeps its latest usable score: the newest ``scored_at``, then the
higher score, then the smaller label. The choice is a ``min_by`` aggregate
over a composite key, so it combines partially before the shuffle and a
post scored many times costs no more than one scored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.rules import route_action
from riskloom.schemas import PREDICTION_COLUMNS
from riskloom.sources.ingest import load_content
from riskloom.sources.tables import scan_table
from riskloom.sources.versions import store, stored


def latest_scores(score_log: DataFrame) -> DataFrame:
    """The current score of every post in the log: content_id, risk_label, risk_score, model_version, scored_at."""
    usable = score_log.where(F.col("risk_label").isNotNull() & F.col("risk_score").isNotNull())
    order_key = F.struct(
        (-F.unix_micros(F.col("scored_at"))).alias("newest"),
        (-F.col("risk_score")).alias("highest"),
        F.col("risk_label").alias("label"),
    )
    latest = usable.groupBy("content_id").agg(
        F.min_by(F.struct("risk_label", "risk_score", "model_version", "scored_at"), order_key)
        .alias("s")
    )
    return latest.select("content_id", "s.*")


def current_predictions(score_log: DataFrame, content: DataFrame) -> DataFrame:
    """One prediction per scored content row, with its routed action."""
    joined = latest_scores(score_log).join(content.select("content_id", "manual_label"), "content_id", "inner")
    return joined.withColumn("recommended_action", route_action(F.col("risk_label"), F.col("risk_score"))).select(*PREDICTION_COLUMNS)


def load_predictions(spark: SparkSession, root: str, content: DataFrame | None = None) -> DataFrame:
    if content is None:
        content = load_content(spark, root)
    return current_predictions(scan_table(spark, root, "score_log"), content)


def merge_predictions(existing: DataFrame | None, incoming: DataFrame, content: DataFrame) -> DataFrame:
    """Upsert by content_id: a post's newer score replaces its older one.

    Rows are ranked by the same key as the score log (newest, highest,
    smallest label), so merging the same input twice changes nothing. The
    reviewers' label is always the one that ``content`` has now.
    """
    rows = incoming.select(*PREDICTION_COLUMNS)
    if existing is not None:
        rows = existing.select(*PREDICTION_COLUMNS).unionByName(rows)
    order_key = F.struct(
        (-F.unix_micros(F.col("scored_at"))).alias("newest"),
        (-F.col("risk_score")).alias("highest"),
        F.col("risk_label").alias("label"),
    )
    payload = [c for c in PREDICTION_COLUMNS if c not in ("content_id", "manual_label")]
    best = rows.groupBy("content_id").agg(F.min_by(F.struct(*payload), order_key).alias("p"))
    return best.join(content.select("content_id", "manual_label"), "content_id") \
        .select("content_id", "manual_label", *[F.col(f"p.{c}").alias(c) for c in payload])


def upsert_predictions(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Merge the score log into the stored predictions table and return it.

    The merged table is a new version, so a stop leaves the earlier one in use.
    """
    target = f"{out_dir}/predictions"
    content = load_content(spark, root)
    merged = merge_predictions(stored(spark, target), load_predictions(spark, root, content), content)
    return store(merged, target).select(*PREDICTION_COLUMNS)


# DuckDB statement of the predictions table, over views named content and score_log.
PREDICTIONS_SQL = r"""
SELECT s.content_id, c.manual_label, s.risk_label, s.risk_score,
       CASE WHEN s.risk_label = 'safe' AND s.risk_score < 0.45 THEN 'allow'
            WHEN s.risk_score >= 0.75 THEN 'send_to_manual_review'
            WHEN s.risk_label IN ('financial_scam', 'health_misinformation', 'counterfeit')
                 THEN 'manual_review_queue'
            ELSE 'monitor_or_rate_limit' END AS recommended_action,
       s.model_version, s.scored_at
FROM (
  SELECT * FROM score_log
  WHERE risk_label IS NOT NULL AND risk_score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY content_id
                             ORDER BY scored_at DESC, risk_score DESC, risk_label ASC) = 1
) s JOIN content c ON c.content_id = s.content_id
"""
