"""Explicit schemas of the raw tables and of the tables the jobs publish.

Reading with a declared schema keeps a job from silently accepting a file
whose columns drifted; a missing column reads as nulls and is caught by the
quality checks instead of by a type error deep in a plan.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


POSTS = _struct(
    ("content_id", StringType()),
    ("user_id", StringType()),
    ("post_text", StringType()),
    ("ocr_text", StringType()),
    ("image_path", StringType()),
    ("image_type", StringType()),
    ("image_text_density", LongType()),
    ("visual_risk_signal", StringType()),
    ("timestamp", StringType()),
    ("category", StringType()),
    ("views", LongType()),
    ("likes", LongType()),
    ("shares", LongType()),
    ("reports", LongType()),
    ("source_label", StringType()),
    ("manual_label", StringType()),
    ("review_status", StringType()),
    ("ingested_at", TimestampType()),
)

SCORE_LOG = _struct(
    ("content_id", StringType()),
    ("model_version", StringType()),
    ("risk_label", StringType()),
    ("risk_score", DoubleType()),
    ("scored_at", TimestampType()),
)

MEDIA_FILES = _struct(
    ("path", StringType()),
    ("modification_time", TimestampType()),
    ("length", LongType()),
    ("content", BinaryType()),
)

SEARCH_REQUESTS = _struct(
    ("query_id", LongType()),
    ("query", StringType()),
    ("top_k", IntegerType()),
    ("risk_label", StringType()),
    ("date_from", StringType()),
    ("date_to", StringType()),
    ("requested_at", TimestampType()),
)

MODERATION_REQUESTS = _struct(
    ("request_id", LongType()),
    ("content_id", StringType()),
    ("queue", StringType()),
    ("requested_at", TimestampType()),
)

SEARCH_ANALYSTS = _struct(
    ("query_id", LongType()),
    ("analyst_id", StringType()),
)

LABEL_REVIEWS = _struct(
    ("review_id", LongType()),
    ("content_id", StringType()),
    ("label", StringType()),
    ("reviewed_at", TimestampType()),
)

POLICIES = _struct(
    ("policy_id", StringType()),
    ("position", IntegerType()),
    ("label", StringType()),
    ("title", StringType()),
    ("policy_text", StringType()),
)

LEXICON = _struct(
    ("label", StringType()),
    ("keywords", ArrayType(StringType())),
)

INSIGHT_QUESTIONS = _struct(
    ("question_id", LongType()),
    ("question", StringType()),
    ("asked_at", TimestampType()),
)

RAW = {
    "posts": POSTS,
    "score_log": SCORE_LOG,
    "media_files": MEDIA_FILES,
    "search_requests": SEARCH_REQUESTS,
    "search_analysts": SEARCH_ANALYSTS,
    "moderation_requests": MODERATION_REQUESTS,
    "label_reviews": LABEL_REVIEWS,
    "policies": POLICIES,
    "lexicon": LEXICON,
    "insight_questions": INSIGHT_QUESTIONS,
}

# Columns a post must carry, non-null, to be ingested; image_path may be null.
REQUIRED_POST_COLUMNS = [
    "content_id", "user_id", "post_text", "ocr_text", "image_type",
    "image_text_density", "visual_risk_signal", "timestamp", "category",
    "views", "likes", "shares", "reports", "source_label", "manual_label",
    "review_status",
]

# Column order of the published content table.
CONTENT_COLUMNS = POSTS.names

PREDICTION_COLUMNS = [
    "content_id", "manual_label", "risk_label", "risk_score",
    "recommended_action", "model_version", "scored_at",
]
