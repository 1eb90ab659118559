"""Ordered views, top-k reports and row filters over the joined snapshot.

Small top-k reports use ``orderBy().limit()``, which Spark plans as a
per-partition top-k followed by a merge of k rows per partition. The review
queue ranks every post, so it needs global row numbers: rows are range-
partitioned on the sort key, numbered inside each partition, and shifted by
the sizes of the partitions before them. No step brings the whole queue
into one task.
"""

from __future__ import annotations

import datetime as _dt
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.rules import is_high_risk
from riskloom.functions.text import preview
from riskloom.operators.joins import JOINED_CTE
from riskloom.session import checkpoint_dir
from riskloom.operators.metrics import daily_high_risk, image_type_mix


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n in ``order`` without a single-partition window.

    ``order`` must be a total order (end it with a unique key).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("_part", F.spark_partition_id())
    schema = T.StructType(ranged.schema.fields + [T.StructField("_local_rank", T.LongType(), False)])

    def _number_batches(batches):
        # Number the rows of one partition from 1, in the order they arrive.
        seen = 0
        for batch in batches:
            n = batch.num_rows
            idx = pa.array(range(seen + 1, seen + n + 1), type=pa.int64())
            seen += n
            yield pa.RecordBatch.from_arrays(batch.columns + [idx], schema=batch.schema.append(
                pa.field("_local_rank", pa.int64(), False)))

    # Stored once: range boundaries are sampled anew each time that a plan runs, and sizes
    # and ranks must come from the same ones.
    checkpoint_dir(spark)
    local = ranged.mapInArrow(_number_batches, schema).checkpoint()
    # One row per partition: a table bounded by the partition count.
    sizes = local.groupBy("_part").agg(F.max("_local_rank").alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    ranked = local.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(rank_col, F.col("_local_rank") + F.coalesce(F.col("_offset"), F.lit(0))) \
        .drop("_part", "_local_rank", "_offset")


def _small_rank(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Top ``n`` rows by ``order`` with rank 1..n; ``n`` bounds the window input."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def review_order() -> list[Column]:
    """Label alphabetically (nulls last), score descending (nulls last), then id."""
    return [F.col("risk_label").asc_nulls_last(), F.col("risk_score").desc_nulls_last(),
            F.col("content_id").asc()]


def review_queue(joined: DataFrame) -> DataFrame:
    """Every post ranked by label (alphabetical, nulls last), score descending, then id."""
    texts = joined.select("content_id", "review_status", "post_text", "ocr_text")
    return review_queue_rows(joined).join(texts, "content_id")


def review_queue_rows(joined: DataFrame) -> DataFrame:
    """The queue without its texts."""
    columns = ["content_id", "risk_label", "risk_score", "recommended_action", "reports"]
    return global_rank(joined.select(*columns), review_order()).select("rank", *columns)


def riskiest_case(joined: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` highest-scoring non-safe predictions, ties to the smaller id."""
    risky = joined.where(F.col("risk_label").isNotNull() & (F.col("risk_label") != "safe"))
    order = [F.col("risk_score").desc_nulls_last(), F.col("content_id").asc()]
    return _small_rank(risky.select("content_id", "risk_label", "risk_score", "post_text"), order, n) \
        .select("rank", "content_id", "risk_label", "risk_score", "post_text")


def disagreement_samples(joined: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` posts by id whose reviewer and predicted labels differ."""
    differ = ~F.col("manual_label").eqNullSafe(F.col("risk_label")) | F.col("risk_label").isNull()
    cols = ["content_id", "post_text", "ocr_text", "manual_label", "risk_label", "risk_score",
            "review_status"]
    ranked = _small_rank(joined.where(differ).select(*cols), [F.col("content_id").asc()], n)
    return ranked.select("rank", *cols)


def top_image_types(content: DataFrame, n: int = 8) -> DataFrame:
    mix = image_type_mix(content)
    order = [F.col("n").desc(), F.col("image_type").asc()]
    return _small_rank(mix, order, n).select("rank", "image_type", "n")


def recent_trend(joined: DataFrame, days: int = 30) -> DataFrame:
    """Rows of the daily high-risk series for the latest ``days`` observed days."""
    return daily_high_risk(joined).orderBy(F.col("date").desc()).limit(days)


def text_preview(content: DataFrame, width: int = 48, keep: int = 45) -> DataFrame:
    return content.select(
        "content_id",
        preview(F.col("post_text"), width, keep).alias("post_text_preview"),
        preview(F.col("ocr_text"), width, keep).alias("ocr_text_preview"),
    )


def filter_label(joined: DataFrame, risk_label: str | None = "spam") -> DataFrame:
    """Posts predicted exactly ``risk_label``; a null or empty label keeps all."""
    rows = joined
    if risk_label:
        rows = rows.where(F.col("risk_label") == F.lit(risk_label))
    return rows.select("content_id", "risk_label", "risk_score")


_DATE_RE = re.compile(r"^\d{4}-\d{2}-\d{2}$")
_TIME_RE = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def parse_bound(text: str | None, upper: bool) -> _dt.datetime | None:
    """A bound given as a date or a full ``YYYY-MM-DD HH:MM:SS`` time (UTC).

    Returned as an exclusive upper or inclusive lower instant: a date means
    its midnight, and a full upper time is widened by one second because post
    times are whole seconds.
    """
    if text is None:
        return None
    if _DATE_RE.match(text):
        return _dt.datetime.strptime(text, "%Y-%m-%d")
    if _TIME_RE.match(text):
        t = _dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        return t + _dt.timedelta(seconds=1) if upper else t
    raise ValueError(f"invalid time bound: {text!r}")


def filter_time_range(joined: DataFrame, date_from: str | None = "2026-09-10",
                      date_to: str | None = "2026-09-20") -> DataFrame:
    """Posts with lo <= timestamp and, for the upper bound, <= a full time or
    before the midnight that starts a date-only bound."""
    lo = parse_bound(date_from, upper=False)
    hi = parse_bound(date_to, upper=True)
    rows = joined
    if lo is not None:
        rows = rows.where(F.col("timestamp") >= F.lit(lo.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp"))
    if hi is not None:
        rows = rows.where(F.col("timestamp") < F.lit(hi.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp"))
    return rows.select("content_id", "timestamp")


def filter_high_risk(joined: DataFrame) -> DataFrame:
    """Posts not predicted exactly safe; unscored posts are kept."""
    return joined.where(is_high_risk(F.col("risk_label"))).select("content_id", "risk_label", "risk_score")


# DuckDB statements of the expected results over the raw views.
REVIEW_QUEUE_SQL = f"""WITH {JOINED_CTE}
SELECT row_number() OVER (ORDER BY risk_label ASC NULLS LAST, risk_score DESC NULLS LAST,
                          content_id ASC) AS rank,
       content_id, risk_label, risk_score, recommended_action, reports
FROM joined"""

RISKIEST_CASE_SQL = f"""WITH {JOINED_CTE}
SELECT row_number() OVER (ORDER BY risk_score DESC NULLS LAST, content_id) AS rank,
       content_id, risk_label, risk_score, post_text
FROM joined WHERE risk_label IS NOT NULL AND risk_label <> 'safe'
ORDER BY risk_score DESC NULLS LAST, content_id LIMIT 1"""

DISAGREEMENT_SAMPLES_SQL = f"""WITH {JOINED_CTE}
SELECT row_number() OVER (ORDER BY content_id) AS rank, content_id, post_text, ocr_text,
       manual_label, risk_label, risk_score, review_status
FROM joined WHERE risk_label IS NULL OR manual_label IS DISTINCT FROM risk_label
ORDER BY content_id LIMIT 50"""

TOP_IMAGE_TYPES_SQL = f"""WITH {JOINED_CTE}
SELECT row_number() OVER (ORDER BY n DESC, image_type) AS rank, image_type, n FROM (
  SELECT image_type, count(*) AS n FROM content WHERE image_type IS NOT NULL GROUP BY image_type
) ORDER BY n DESC, image_type LIMIT 8"""

RECENT_TREND_SQL = f"""WITH {JOINED_CTE}
SELECT * FROM (
  SELECT CAST(timestamp AS DATE) AS date,
         CAST(sum(CASE WHEN risk_label IS NOT DISTINCT FROM 'safe' THEN 0 ELSE 1 END) AS BIGINT)
           AS high_risk_volume
  FROM joined GROUP BY 1
) ORDER BY date DESC LIMIT 30"""

TEXT_PREVIEW_SQL = f"""WITH {JOINED_CTE}
SELECT content_id,
       CASE WHEN length(post_text) > 48 THEN substring(post_text, 1, 45) || '...' ELSE post_text END
         AS post_text_preview,
       CASE WHEN length(ocr_text) > 48 THEN substring(ocr_text, 1, 45) || '...' ELSE ocr_text END
         AS ocr_text_preview
FROM content"""

FILTER_LABEL_SQL = f"""WITH {JOINED_CTE}
SELECT content_id, risk_label, risk_score FROM joined WHERE risk_label = 'spam'"""

FILTER_TIME_RANGE_SQL = f"""WITH {JOINED_CTE}
SELECT content_id, timestamp FROM joined
WHERE timestamp >= TIMESTAMP '2026-09-10 00:00:00' AND timestamp < TIMESTAMP '2026-09-20 00:00:00'"""

FILTER_HIGH_RISK_SQL = f"""WITH {JOINED_CTE}
SELECT content_id, risk_label, risk_score FROM joined
WHERE risk_label IS DISTINCT FROM 'safe'"""
