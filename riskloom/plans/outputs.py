"""Where jobs store their outputs when the caller names no folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from riskloom.session import checkpoint_dir


def output_dir(spark: SparkSession, job: str, root: str) -> str:
    """``<spark.checkpoint.dir>/riskloom/<job>/<input key>``: the shared folder the
    cluster names, one folder per job and input table folder (stream checkpoints
    and build markers must never be shared between inputs)."""
    key = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_dir(spark).rstrip('/')}/riskloom/{job}/{key}"
