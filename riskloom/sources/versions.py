"""Outputs that are replaced as a whole: each version is a folder of its own.

A version counts once it is published, which adds one line to the log beside it. A job
that stops before that leaves the earlier version in use and whole. Older versions stay
until the owner of the folder removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "number long, folder string, about string"


def read_if_exists(spark: SparkSession, path: str, schema=None, kind: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None where nothing was written yet."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.format(kind).load(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def fingerprint(rows: DataFrame) -> str:
    """Order-independent digest of a table: its row count and the sum of its row hashes."""
    row_hash = F.xxhash64(*[F.col(c) for c in rows.columns])
    r = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(row_hash.cast("decimal(38,0)")).alias("h")).first()
    return f"{r['n']}:{r['h']}"


def new_version(path: str) -> str:
    return f"{path.rstrip('/')}/version-{uuid.uuid4().hex}"


def _newest(spark: SparkSession, path: str, about: str | None = None):
    log = read_if_exists(spark, f"{path.rstrip('/')}/published", _LOG, "json")
    if log is None:
        return None
    if about is not None:
        log = log.where(F.col("about") == about)
    return log.orderBy(F.desc("number"), "folder").first()


def published(spark: SparkSession, path: str, about: str | None = None) -> str | None:
    """Folder of the newest published version below ``path``, of those noted as ``about`` if given."""
    row = _newest(spark, path, about)
    return row and f"{path.rstrip('/')}/{row['folder']}"


def published_note(spark: SparkSession, path: str) -> str | None:
    """What the newest version was published as."""
    row = _newest(spark, path)
    return row and row["about"]


def publish(spark: SparkSession, path: str, folder: str, about: str = "") -> None:
    """Put the finished ``folder`` into use."""
    last = _newest(spark, path)
    entry = [((last["number"] if last else 0) + 1, folder.rsplit("/", 1)[1], about)]
    spark.createDataFrame(entry, _LOG).coalesce(1).write.mode("append").json(f"{path.rstrip('/')}/published")


def stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of the table at ``path``."""
    folder = published(spark, path)
    return folder and spark.read.parquet(folder)


def store(rows: DataFrame, path: str, about: str = "") -> DataFrame:
    """Replace the table at ``path`` by ``rows``, which may be computed from its current version."""
    folder = new_version(path)
    rows.write.parquet(folder)
    publish(rows.sparkSession, path, folder, about)
    return rows.sparkSession.read.parquet(folder)
