"""Monitoring of authors and models: repeat offenders and label drift.

``user_risk_profile`` finds authors who keep posting risky content.
``label_drift`` shows, per day and model version, how the predicted label
mix moves against the reviewer label mix, so diverging model versions show
up before their agreement numbers fall.

Both are single aggregates. Grouping by author combines partially before
the exchange, so an author with a third of all posts still sends one
partial row per input partition. The drift aggregate groups the score log
by (day, model version, label), a small key space whatever the log size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.joins import JOINED_CTE


def _high_risk() -> F.Column:
    """Not predicted safe; an unscored post counts as high risk."""
    return ~F.col("risk_label").eqNullSafe(F.lit("safe"))


def user_risk_profile(joined: DataFrame) -> DataFrame:
    """Per author: posts, high-risk posts and share, mean reports and the latest high-risk post.

    The latest high-risk post is the one with the newest post time, ties to the
    larger content_id; both latest columns are null for authors without one.
    """
    high = _high_risk()
    latest_key = F.when(high, F.struct(F.col("timestamp").alias("t"), F.col("content_id").alias("c")))
    per_user = joined.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(high).alias("high_risk_posts"),
        F.avg("reports").alias("mean_reports"),
        F.max(latest_key).alias("latest"),
    )
    return per_user.select(
        "user_id",
        F.col("posts").cast("bigint").alias("posts"),
        F.col("high_risk_posts").cast("bigint").alias("high_risk_posts"),
        F.round(F.col("high_risk_posts") / F.col("posts"), 4).alias("high_risk_share"),
        F.round("mean_reports", 3).alias("mean_reports"),
        F.col("latest.c").alias("latest_high_risk_id"),
        F.col("latest.t").alias("latest_high_risk_at"),
    )


def label_drift(score_log: DataFrame, content: DataFrame) -> DataFrame:
    """Per scored day, model version and label: predicted and reviewer counts and shares.

    Every usable score row (label and score set, naming a content row) counts
    once, exact repeats included only once; it adds one to its predicted label
    and one to the reviewer label of its post. Shares divide by the day and
    version's scored rows, and ``share_gap`` is predicted minus reviewer share.
    """
    usable = score_log.where(F.col("risk_label").isNotNull() & F.col("risk_score").isNotNull()) \
        .select("content_id", "model_version", "risk_label", "risk_score", "scored_at").dropDuplicates()
    rows = usable.join(content.select("content_id", "manual_label"), "content_id")
    sides = F.array(
        F.struct(F.col("risk_label").alias("label"), F.lit(1).alias("p"), F.lit(0).alias("r")),
        F.struct(F.col("manual_label").alias("label"), F.lit(0).alias("p"), F.lit(1).alias("r")),
    )
    counted = rows.select(F.to_date("scored_at").alias("day"), "model_version", F.explode(sides).alias("s")) \
        .groupBy("day", "model_version", F.col("s.label").alias("label")) \
        .agg(F.sum("s.p").cast("bigint").alias("predicted"), F.sum("s.r").cast("bigint").alias("reviewed"))
    # The window runs over the aggregate: days x versions x labels rows.
    scored = F.sum("predicted").over(Window.partitionBy("day", "model_version"))
    return counted.select(
        "day", "model_version", "label", "predicted", "reviewed",
        F.round(F.col("predicted") / scored, 4).alias("predicted_share"),
        F.round(F.col("reviewed") / scored, 4).alias("reviewer_share"),
        F.round((F.col("predicted") - F.col("reviewed")) / scored, 4).alias("share_gap"),
    )


def threshold_tradeoff(predictions: DataFrame) -> DataFrame:
    """Per label and score threshold (0 to 100 percent): how many posts are flagged, and how many rightly.

    ``precision`` is the share of flagged posts that reviewers gave the label, ``recall``
    the share of the label's posts that are flagged; both are null without such posts.
    Posts are counted once, by the highest threshold that their score reaches; the rest are
    running totals over one row per label and threshold.
    """
    near = F.floor(F.col("risk_score") * 100)
    # Products can fall just short of a whole percent; the thresholds themselves decide.
    reached = F.when((near + 1) / 100 <= F.col("risk_score"), near + 1).when(near / 100 > F.col("risk_score"), near - 1).otherwise(near)
    scored = predictions.where("risk_score >= 0").groupBy(F.col("risk_label").alias("label"), F.least(reached, F.lit(100)).alias("threshold")) \
        .agg(F.count("*").alias("flagged"), F.count_if(F.col("manual_label") == F.col("risk_label")).alias("correct"))
    actual = predictions.groupBy(F.col("manual_label").alias("label")).agg(F.count("*").alias("n"))
    labels = predictions.select(F.explode(F.array("risk_label", "manual_label")).alias("label")).where("label is not null").distinct()
    grid = labels.withColumn("threshold", F.explode(F.sequence(F.lit(0), F.lit(100))))
    above = Window.partitionBy("label").orderBy(F.desc("threshold"))
    counts = grid.join(scored, ["label", "threshold"], "left").select(
        "label", "threshold", *[F.coalesce(F.sum(c).over(above), F.lit(0)).alias(c) for c in ("flagged", "correct")])
    return counts.join(actual, "label", "left").select(
        "label", "threshold", "flagged", "correct", F.try_divide("correct", "flagged").alias("precision"),
        F.try_divide("correct", "n").alias("recall"))


THRESHOLD_TRADEOFF_SQL = f"""WITH {JOINED_CTE},
labels AS (SELECT risk_label AS label FROM predictions UNION SELECT manual_label FROM predictions)
SELECT l.label, CAST(t.range AS INTEGER) AS threshold, count(p.content_id) AS flagged,
       count(*) FILTER (p.manual_label = l.label) AS correct,
       CASE WHEN count(p.content_id) > 0 THEN count(*) FILTER (p.manual_label = l.label) / count(p.content_id) END AS precision,
       count(*) FILTER (p.manual_label = l.label) / nullif((SELECT count(*) FROM predictions q WHERE q.manual_label = l.label), 0) AS recall
FROM labels l CROSS JOIN range(101) t
LEFT JOIN predictions p ON p.risk_label = l.label AND p.risk_score >= t.range / 100
GROUP BY l.label, t.range"""


# DuckDB statements of the expected results over the raw views.
USER_RISK_PROFILE_SQL = f"""WITH {JOINED_CTE}
SELECT user_id, CAST(count(*) AS BIGINT) AS posts,
       CAST(count(*) FILTER (WHERE risk_label IS DISTINCT FROM 'safe') AS BIGINT) AS high_risk_posts,
       round(count(*) FILTER (WHERE risk_label IS DISTINCT FROM 'safe') / count(*), 4) AS high_risk_share,
       round(avg(reports), 3) AS mean_reports,
       arg_max(content_id, (timestamp, content_id))
         FILTER (WHERE risk_label IS DISTINCT FROM 'safe') AS latest_high_risk_id,
       max(timestamp) FILTER (WHERE risk_label IS DISTINCT FROM 'safe') AS latest_high_risk_at
FROM joined GROUP BY user_id"""

LABEL_DRIFT_SQL = f"""WITH {JOINED_CTE},
usable AS (
  SELECT DISTINCT s.content_id, s.model_version, s.risk_label, s.risk_score, s.scored_at
  FROM score_log s WHERE s.risk_label IS NOT NULL AND s.risk_score IS NOT NULL
),
sides AS (
  SELECT CAST(u.scored_at AS DATE) AS day, u.model_version, u.risk_label AS label, 1 AS p, 0 AS r
  FROM usable u JOIN content c ON c.content_id = u.content_id
  UNION ALL
  SELECT CAST(u.scored_at AS DATE), u.model_version, c.manual_label, 0, 1
  FROM usable u JOIN content c ON c.content_id = u.content_id
),
counted AS (
  SELECT day, model_version, label, CAST(sum(p) AS BIGINT) AS predicted, CAST(sum(r) AS BIGINT) AS reviewed
  FROM sides GROUP BY day, model_version, label
)
SELECT day, model_version, label, predicted, reviewed,
       round(predicted / sum(predicted) OVER (PARTITION BY day, model_version), 4) AS predicted_share,
       round(reviewed / sum(predicted) OVER (PARTITION BY day, model_version), 4) AS reviewer_share,
       round((predicted - reviewed) / sum(predicted) OVER (PARTITION BY day, model_version), 4) AS share_gap
FROM counted"""
