"""Session helpers shared by every job.

All post, score and request times are UTC, so jobs pin the session time
zone to UTC before they parse or format a timestamp.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Interpret and format every timestamp in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder in which jobs cut lineage and store outputs.

    It is the one that ``spark.checkpoint.dir`` names. Where that is unset, jobs use a
    folder below the session's warehouse, which executors share as well.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None)
                                 or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints")
    return context.getCheckpointDir()


def build_session(app_name: str = "riskloom", master: str | None = None,
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """A session configured the way the jobs expect (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


# Frames kept cached per purpose; holding new frames for a purpose releases
# the earlier ones, so a long-lived session keeps one set per purpose.
_HELD: dict[str, list] = {}


def hold(purpose: str, *frames) -> None:
    """Cache ``frames`` (memory, spilling to disk) until the next hold for ``purpose``.

    Losing a cached block on a failed executor only means recomputing it.
    """
    for old in _HELD.pop(purpose, []):
        old.unpersist()
    for f in frames:
        f.persist()
    _HELD[purpose] = list(frames)
