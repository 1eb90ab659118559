"""Jobs that publish tables: ingestion, prediction upserts, media checks, exports and dashboards.

Every output is replaced as a whole, so rerunning a job after a stop
yields the same tables. Dashboards first store one snapshot of the joined
view and compute every panel from that stored snapshot, so the panels agree
with each other even while the raw tables keep changing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.text import combined_text, humanize, preview
from riskloom.operators import metrics, ranking, reposts
from riskloom.operators.joins import load_joined, load_snapshot
from riskloom.plans.outputs import output_dir
from riskloom.sources import ingest, media, predictions, reviews, sinks
from riskloom.sources.tables import scan_table
from riskloom.sources.versions import store
from riskloom.operators.joins import JOINED_CTE
from riskloom.operators.features import TERMS_CTE

PREVIEW_ACRONYMS = ("ID", "OCR", "RAG")


def ingest_posts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw posts and publish the content table and its quarantine."""
    return ingest.ingest_posts(spark, root, out_dir or output_dir(spark, "ingest_posts", root))


def upsert_predictions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge the score log into the stored predictions table by content_id."""
    return predictions.upsert_predictions(spark, root, out_dir or output_dir(spark, "upsert_predictions", root))


def attach_media(spark: SparkSession, root: str, media_root: str = media.DEFAULT_MEDIA_ROOT) -> DataFrame:
    """Flag posts whose image file is missing, against the stored image-file listing."""
    files = scan_table(spark, root, "media_files").select("path", "length")
    return media.attach_media(ingest.load_content(spark, root), files, media_root)


def audit_stored_images(spark: SparkSession, root: str, media_root: str = media.DEFAULT_MEDIA_ROOT) -> DataFrame:
    """Image files that are missing, unused, empty or damaged."""
    return media.audit_images(ingest.load_content(spark, root), scan_table(spark, root, "media_files"), media_root)


def apply_label_reviews(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge reviewers' later decisions into the stored table of current labels."""
    return reviews.merge_reviews(scan_table(spark, root, "label_reviews"), ingest.load_content(spark, root),
                                 out_dir or output_dir(spark, "apply_label_reviews", root))


def repost_campaigns(spark: SparkSession, root: str, least: float = reposts.LEAST, out_dir: str | None = None) -> DataFrame:
    """Groups of posts that spread nearly the same text; stores the campaign of each post."""
    snapshot = load_snapshot(spark, root)
    members = store(reposts.campaign_members(snapshot.content, least), f"{out_dir or output_dir(spark, 'repost_campaigns', root)}/members")
    return reposts.campaigns(members, snapshot.joined)


def export_feature_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the feature table with predictions as CSV and return the rows read back from it."""
    out = out_dir or output_dir(spark, "export_feature_csv", root)
    joined = load_joined(spark, root)
    rows = joined.select("content_id", combined_text().alias("combined_text"), "manual_label", "risk_label", "risk_score",
                         "recommended_action")
    sinks.export_csv(rows, f"{out}/features_csv")
    return sinks.read_csv_export(spark, f"{out}/features_csv", rows.schema)


def _snapshot(spark: SparkSession, root: str, out: str) -> DataFrame:
    load_joined(spark, root).write.mode("overwrite").parquet(f"{out}/joined_snapshot")
    return spark.read.parquet(f"{out}/joined_snapshot")


def overview_dashboard(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store every overview panel from one joined snapshot; return the KPI row."""
    out = out_dir or output_dir(spark, "overview_dashboard", root)
    joined = _snapshot(spark, root, out)
    panels = {
        "risk_distribution": metrics.risk_distribution(joined),
        "image_type_mix": metrics.image_type_mix(joined),
        "daily_high_risk": metrics.daily_high_risk(joined),
        "top_image_types": ranking.top_image_types(joined),
        "recent_trend": ranking.recent_trend(joined),
        "overview_kpis": metrics.overview_kpis(joined),
    }
    for name, panel in panels.items():
        panel.write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/overview_kpis")


def monitoring_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store the crosstab and disagreement sample from one joined snapshot; return the KPI row."""
    out = out_dir or output_dir(spark, "monitoring_report", root)
    joined = _snapshot(spark, root, out)
    metrics.confusion_crosstab(joined).write.mode("overwrite").parquet(f"{out}/confusion_crosstab")
    ranking.disagreement_samples(joined).write.mode("overwrite").parquet(f"{out}/disagreement_samples")
    metrics.monitoring_kpis(joined).write.mode("overwrite").parquet(f"{out}/monitoring_kpis")
    return spark.read.parquet(f"{out}/monitoring_kpis")


def review_queue_rows(joined: DataFrame) -> DataFrame:
    queue = ranking.review_queue(joined)
    return queue.select(
        "rank", "content_id",
        humanize(F.col("risk_label"), PREVIEW_ACRONYMS).alias("risk_label"),
        humanize(F.col("recommended_action"), PREVIEW_ACRONYMS).alias("recommended_action"),
        humanize(F.col("review_status"), PREVIEW_ACRONYMS).alias("review_status"),
        "risk_score",
        preview(F.col("post_text")).alias("post_text_preview"),
        preview(F.col("ocr_text")).alias("ocr_text_preview"),
    )


def review_queue_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the ranked review queue with readable labels and short texts as CSV, in rank order."""
    out = out_dir or output_dir(spark, "review_queue_export", root)
    rows = review_queue_rows(load_snapshot(spark, root).joined)
    rows.write.mode("overwrite").parquet(f"{out}/review_queue")
    stored = spark.read.parquet(f"{out}/review_queue")
    sinks.export_csv(stored.orderBy("rank"), f"{out}/review_queue_csv")
    return stored


# ---------------------------------------------------------------- DuckDB statements of the expected results


INGEST_POSTS_SQL = f"WITH {JOINED_CTE} SELECT * FROM content"

UPSERT_PREDICTIONS_SQL = f"WITH {JOINED_CTE} SELECT * FROM predictions"

ROUTE_ACTION_SQL = f"""WITH {JOINED_CTE}
SELECT content_id, risk_label, risk_score, recommended_action FROM predictions"""

ATTACH_MEDIA_SQL = f"WITH {JOINED_CTE} " + media.ATTACH_MEDIA_SQL_TEMPLATE.format(root=media.DEFAULT_MEDIA_ROOT)

AUDIT_STORED_IMAGES_SQL = f"WITH {JOINED_CTE} " + media.AUDIT_IMAGES_SQL_TEMPLATE.format(root=media.DEFAULT_MEDIA_ROOT)

EXPORT_FEATURE_CSV_SQL = f"""WITH {TERMS_CTE}
SELECT j.content_id, t.combined_text, j.manual_label, j.risk_label, j.risk_score, j.recommended_action
FROM joined j JOIN ctext t ON t.content_id = j.content_id"""


def _humanize_sql(expr: str, acronyms=PREVIEW_ACRONYMS) -> str:
    acr = ", ".join(f"'{a}'" for a in acronyms)
    return ("array_to_string(list_transform(string_split(trim(regexp_replace(replace(" + expr +
            ", '_', ' '), '\\s+', ' ', 'g')), ' '), lambda w: CASE WHEN upper(w) IN (" + acr +
            ") THEN upper(w) ELSE upper(w[1:1]) || lower(w[2:]) END), ' ')")


def _preview_sql(expr: str) -> str:
    return f"CASE WHEN length({expr}) > 48 THEN substring({expr}, 1, 45) || '...' ELSE {expr} END"


REVIEW_QUEUE_EXPORT_SQL = f"""WITH {JOINED_CTE}
SELECT row_number() OVER (ORDER BY risk_label ASC NULLS LAST, risk_score DESC NULLS LAST, content_id) AS rank,
       content_id, {_humanize_sql('risk_label')} AS risk_label,
       {_humanize_sql('recommended_action')} AS recommended_action,
       {_humanize_sql('review_status')} AS review_status, risk_score,
       {_preview_sql('post_text')} AS post_text_preview, {_preview_sql('ocr_text')} AS ocr_text_preview
FROM joined"""
