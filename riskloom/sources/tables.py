"""Reading the stored tables.

Each raw table is one Parquet dataset below a table root. Reads declare the
schema so Parquet column pruning and filter pushdown apply and a drifted
file cannot change a job's types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskloom import schemas
from riskloom.session import use_utc


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one whole raw table with its declared schema."""
    use_utc(spark)
    return spark.read.schema(schemas.RAW[name]).parquet(table_path(root, name))


def scan_table_as_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with the schema stored in its files (for quality checks
    that must see which columns are really present)."""
    use_utc(spark)
    return spark.read.parquet(table_path(root, name))
