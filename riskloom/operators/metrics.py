"""Corpus and monitoring metrics over the joined snapshot.

All are single hash aggregates that Spark splits into partial and final
stages, so a label or day holding a third of the posts is combined on the
map side before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.rules import is_high_risk
from riskloom.operators.joins import JOINED_CTE

def _high():
    return is_high_risk(F.col("risk_label"))


def overview_kpis(joined: DataFrame) -> DataFrame:
    """Volume, high-risk share (unscored counts as high risk), mean reports, label and image-type variety."""
    return joined.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.when(_high(), 1.0).otherwise(0.0)).alias("high_risk_rate"),
        F.avg("reports").alias("average_reports"),
        F.count_distinct("risk_label").alias("risk_labels"),
        F.count_distinct("image_type").alias("image_types"),
    )


def risk_distribution(joined: DataFrame) -> DataFrame:
    """Posts per non-null predicted label."""
    return (joined.where(F.col("risk_label").isNotNull())
            .groupBy("risk_label").agg(F.count(F.lit(1)).alias("n")))


def image_type_mix(content: DataFrame) -> DataFrame:
    """Posts per non-null image type, scored or not."""
    return (content.where(F.col("image_type").isNotNull())
            .groupBy("image_type").agg(F.count(F.lit(1)).alias("n")))


def daily_high_risk(joined: DataFrame) -> DataFrame:
    """High-risk posts per UTC day with at least one post; all-safe days show 0."""
    return joined.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.count_if(_high()).cast("bigint").alias("high_risk_volume")
    )


def _top_risk_label_col() -> F.Column:
    risky = F.when(F.col("risk_label").isNotNull() & (F.col("risk_label") != "safe"), F.col("risk_label"))
    return F.coalesce(F.mode(risky, deterministic=True), F.lit("safe"))


def top_risk_label(joined: DataFrame) -> DataFrame:
    """Most frequent non-safe predicted label (ties to the smallest), or safe when none."""
    return joined.agg(_top_risk_label_col().alias("top_risk_label"))


def distinct_labels(joined: DataFrame) -> DataFrame:
    return joined.select("risk_label").where(F.col("risk_label").isNotNull()).distinct()


def monitoring_kpis(joined: DataFrame, low_below: float = 0.60) -> DataFrame:
    """Agreement share with reviewers, disagreement count (unscored disagrees), low-confidence count."""
    agree = F.col("manual_label").eqNullSafe(F.col("risk_label")) & F.col("risk_label").isNotNull()
    return joined.agg(
        F.avg(F.when(agree, 1.0).otherwise(0.0)).alias("agreement"),
        F.count_if(~agree).cast("bigint").alias("disagreements"),
        F.count_if(F.col("risk_score") < low_below).cast("bigint").alias("low_confidence"),
    )


def confusion_crosstab(joined: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Reviewer label by predicted label counts as a wide table, zero-filled.

    The predicted labels become columns, in order of their names; Spark limits how many
    there may be (``spark.sql.pivotMaxValues``).
    """
    scored = joined.where(F.col("manual_label").isNotNull() & F.col("risk_label").isNotNull())
    wide = scored.groupBy("manual_label").pivot("risk_label", labels).agg(F.count(F.lit(1)))
    labels = labels or wide.columns[1:]
    return wide.select("manual_label", *[F.coalesce(F.col(f"`{l}`"), F.lit(0)).cast("bigint").alias(l)
                                         for l in labels])


def insight_metrics(joined: DataFrame) -> DataFrame:
    """Rows, high-risk rate (4 places), top risky label, mean reports (3 places), latest UTC day."""
    return joined.agg(
        F.count(F.lit(1)).alias("rows"),
        F.round(F.avg(F.when(_high(), 1.0).otherwise(0.0)), 4).alias("high_risk_rate"),
        _top_risk_label_col().alias("top_risk_label"),
        F.round(F.avg("reports"), 3).alias("average_reports"),
        F.max(F.to_date("timestamp")).alias("latest_day"),
    )


# DuckDB statements of the expected results over the raw views.
_TOP_RISK_SQL = """coalesce((SELECT risk_label FROM joined
   WHERE risk_label IS NOT NULL AND risk_label <> 'safe'
   GROUP BY risk_label ORDER BY count(*) DESC, risk_label LIMIT 1), 'safe')"""

OVERVIEW_KPIS_SQL = f"""WITH {JOINED_CTE}
SELECT count(*) AS rows,
       avg(CASE WHEN risk_label IS NOT DISTINCT FROM 'safe' THEN 0.0 ELSE 1.0 END) AS high_risk_rate,
       avg(reports) AS average_reports, count(DISTINCT risk_label) AS risk_labels,
       count(DISTINCT image_type) AS image_types
FROM joined"""

RISK_DISTRIBUTION_SQL = f"""WITH {JOINED_CTE}
SELECT risk_label, count(*) AS n FROM joined WHERE risk_label IS NOT NULL GROUP BY risk_label"""

IMAGE_TYPE_MIX_SQL = f"""WITH {JOINED_CTE}
SELECT image_type, count(*) AS n FROM content WHERE image_type IS NOT NULL GROUP BY image_type"""

DAILY_HIGH_RISK_SQL = f"""WITH {JOINED_CTE}
SELECT CAST(timestamp AS DATE) AS date,
       CAST(sum(CASE WHEN risk_label IS NOT DISTINCT FROM 'safe' THEN 0 ELSE 1 END) AS BIGINT)
         AS high_risk_volume
FROM joined GROUP BY 1"""

TOP_RISK_LABEL_SQL = f"""WITH {JOINED_CTE} SELECT {_TOP_RISK_SQL} AS top_risk_label"""

DISTINCT_LABELS_SQL = f"""WITH {JOINED_CTE}
SELECT DISTINCT risk_label FROM joined WHERE risk_label IS NOT NULL"""

MONITORING_KPIS_SQL = f"""WITH {JOINED_CTE}
SELECT avg(CASE WHEN manual_label = risk_label THEN 1.0 ELSE 0.0 END) AS agreement,
       CAST(sum(CASE WHEN manual_label = risk_label THEN 0 ELSE 1 END) AS BIGINT) AS disagreements,
       CAST(count(*) FILTER (WHERE risk_score < 0.60) AS BIGINT) AS low_confidence
FROM joined"""

CONFUSION_CROSSTAB_SQL = f"""WITH {JOINED_CTE}
SELECT manual_label,
       CAST(count(*) FILTER (WHERE risk_label = 'counterfeit') AS BIGINT) AS counterfeit,
       CAST(count(*) FILTER (WHERE risk_label = 'financial_scam') AS BIGINT) AS financial_scam,
       CAST(count(*) FILTER (WHERE risk_label = 'health_misinformation') AS BIGINT)
         AS health_misinformation,
       CAST(count(*) FILTER (WHERE risk_label = 'safe') AS BIGINT) AS safe,
       CAST(count(*) FILTER (WHERE risk_label = 'spam') AS BIGINT) AS spam
FROM joined WHERE manual_label IS NOT NULL AND risk_label IS NOT NULL GROUP BY manual_label"""

INSIGHT_METRICS_SQL = f"""WITH {JOINED_CTE}
SELECT count(*) AS rows,
       round(avg(CASE WHEN risk_label IS NOT DISTINCT FROM 'safe' THEN 0.0 ELSE 1.0 END), 4)
         AS high_risk_rate,
       {_TOP_RISK_SQL} AS top_risk_label,
       round(avg(reports), 3) AS average_reports,
       max(CAST(timestamp AS DATE)) AS latest_day
FROM joined"""
