"""CSV exports for review tools outside Spark.

CSV is written UTF-8 with a header; values are quoted and quotes doubled,
so values holding commas, quotes or line breaks survive a multi-line read.
Each export replaces its folder as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    # Keep leading and trailing white space of texts exactly.
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path)
