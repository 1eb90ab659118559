"""Read jobs over one table folder: each takes (spark, root) and returns a DataFrame.

``root`` is the folder holding the raw tables (one Parquet dataset each).
These jobs derive content, predictions and joined on the fly from the raw
posts and score log, so they always reflect the given tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import joins, metrics, monitoring, quality, ranking
from riskloom.sources.ingest import load_content
from riskloom.sources.predictions import load_predictions
from riskloom.sources.tables import scan_table
from riskloom.functions.rules import route_action as _route
from pyspark.sql import functions as F


def _joined(spark: SparkSession, root: str) -> DataFrame:
    return joins.load_joined(spark, root)


def content(spark: SparkSession, root: str) -> DataFrame:
    return load_content(spark, root)


def predictions(spark: SparkSession, root: str) -> DataFrame:
    return load_predictions(spark, root)


def joined_content(spark: SparkSession, root: str) -> DataFrame:
    return _joined(spark, root)


def overview_kpis(spark, root):
    return metrics.overview_kpis(_joined(spark, root))


def risk_distribution(spark, root):
    return metrics.risk_distribution(_joined(spark, root))


def image_type_mix(spark, root):
    return metrics.image_type_mix(load_content(spark, root))


def daily_high_risk(spark, root):
    return metrics.daily_high_risk(_joined(spark, root))


def top_risk_label(spark, root):
    return metrics.top_risk_label(_joined(spark, root))


def distinct_labels(spark, root):
    return metrics.distinct_labels(_joined(spark, root))


def monitoring_kpis(spark, root):
    return metrics.monitoring_kpis(_joined(spark, root))


def confusion_crosstab(spark, root):
    return metrics.confusion_crosstab(_joined(spark, root))


def insight_metrics(spark, root):
    return metrics.insight_metrics(_joined(spark, root))


def review_queue(spark, root):
    return ranking.review_queue_rows(_joined(spark, root))


def riskiest_case(spark, root, n: int = 1):
    return ranking.riskiest_case(_joined(spark, root), n)


def disagreement_samples(spark, root, n: int = 50):
    return ranking.disagreement_samples(_joined(spark, root), n)


def top_image_types(spark, root, n: int = 8):
    return ranking.top_image_types(load_content(spark, root), n)


def recent_trend(spark, root, days: int = 30):
    return ranking.recent_trend(_joined(spark, root), days)


def text_preview(spark, root):
    return ranking.text_preview(load_content(spark, root))


def filter_label(spark, root, risk_label: str | None = "spam"):
    return ranking.filter_label(_joined(spark, root), risk_label)


def filter_time_range(spark, root, date_from: str | None = "2026-09-10", date_to: str | None = "2026-09-20"):
    return ranking.filter_time_range(_joined(spark, root), date_from, date_to)


def filter_high_risk(spark, root):
    return ranking.filter_high_risk(_joined(spark, root))


def lookup_content(spark, root):
    return joins.lookup_requested(spark, root)


def unknown_content_ids(spark, root):
    return joins.unknown_requested(spark, root)


def route_action(spark, root):
    """Stored routing of every current prediction."""
    preds = load_predictions(spark, root)
    return preds.select("content_id", "risk_label", "risk_score",
                        _route(F.col("risk_label"), F.col("risk_score")).alias("recommended_action"))


def invalid_rows(spark, root):
    return quality.invalid_rows(quality.load_raw_posts(spark, root))


def duplicate_ids(spark, root):
    return quality.duplicate_ids(quality.load_raw_posts(spark, root))


def label_distribution(spark, root):
    return quality.label_distribution(quality.load_raw_posts(spark, root))


def quality_profile(spark, root):
    return quality.quality_profile(quality.load_raw_posts(spark, root))


def user_risk_profile(spark, root):
    """Per author posting and risk profile, to surface repeat offenders."""
    return monitoring.user_risk_profile(_joined(spark, root))


def label_drift(spark, root):
    """Predicted against reviewer label mix per scored day and model version."""
    return monitoring.label_drift(scan_table(spark, root, "score_log"), load_content(spark, root))


def threshold_tradeoff(spark, root):
    """Precision and coverage of each predicted label by score threshold, to choose routing thresholds."""
    return monitoring.threshold_tradeoff(load_predictions(spark, root))
