"""Resolve post images against stored image files.

Image files are listed with Spark's ``binaryFile`` source (or read from a
stored listing with the same columns). Only path and length are selected,
so the file bytes are never read; the content table is joined to the
listing on the normalised path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_MEDIA_ROOT = "file:/mnt/media/"


def list_media_folder(spark: SparkSession, folder: str, pattern: str = "*.jpg") -> DataFrame:
    """(path, length) of every file below ``folder`` that is not empty; the bytes stay unread.

    Spark's file sources leave out files without content, so an image whose file is empty
    counts as missing here. A stored listing with such files reports them with length 0.
    """
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true").load(folder).select("path", "length"))


def media_path(image_path, media_root: str = DEFAULT_MEDIA_ROOT):
    """Stored file path of an image: the media root, then image_path without one leading './'."""
    return F.concat(F.lit(media_root), F.regexp_replace(image_path, r"^\./", ""))


def attach_media(content: DataFrame, files: DataFrame, media_root: str = DEFAULT_MEDIA_ROOT) -> DataFrame:
    """content_id, image_path, image_exists, file_length for every content row."""
    listing = files.select(F.col("path").alias("_path"), F.col("length").alias("file_length"))
    posts = content.select("content_id", "image_path", media_path(F.col("image_path"), media_root).alias("_path"))
    joined = posts.join(listing, "_path", "left")
    return joined.select("content_id", "image_path", F.col("file_length").isNotNull().alias("image_exists"),
                         "file_length")


JPEG_START = bytes.fromhex("FFD8FF")


def audit_images(content: DataFrame, files: DataFrame, media_root: str = DEFAULT_MEDIA_ROOT) -> DataFrame:
    """One row per ``path`` and ``problem`` of the image files that ``content`` expects or ``files`` has.

    missing: expected but not there. unused: there but not expected. empty: no bytes.
    not_jpeg: bytes that don't begin like a JPEG image. wrong_length: ``length`` is not the
    number of bytes. ``posts`` counts the posts that expect the file.

    ``files`` has path, length and content, as Spark's ``binaryFile`` source gives them.
    The bytes are judged where they are read; only the findings are shuffled.
    """
    size = F.octet_length("content")
    seen = files.select("path", F.array_compact(F.array(
        F.when(size == 0, F.lit("empty")),
        F.when((size > 0) & (F.substring("content", 1, 3) != F.lit(JPEG_START)), F.lit("not_jpeg")),
        F.when(F.col("length") != size, F.lit("wrong_length")))).alias("found"))
    expected = content.where("image_path is not null").groupBy(media_path(F.col("image_path"), media_root).alias("path")) \
        .agg(F.count("*").alias("posts"))
    both = expected.join(seen, "path", "full")
    problems = F.when(F.col("found").isNull(), F.array(F.lit("missing"))).when(
        F.col("posts").isNull(), F.array_append("found", "unused")).otherwise(F.col("found"))
    return both.select("path", F.explode(problems).alias("problem"), F.coalesce("posts", F.lit(0)).alias("posts"))


AUDIT_IMAGES_SQL_TEMPLATE = """
SELECT path, problem, posts FROM (
  SELECT coalesce(e.path, m.path) AS path, coalesce(e.posts, 0) AS posts,
         unnest([CASE WHEN m.path IS NULL THEN 'missing' END, CASE WHEN e.path IS NULL THEN 'unused' END,
                 CASE WHEN octet_length(m.content) = 0 THEN 'empty' END,
                 CASE WHEN octet_length(m.content) > 0 AND hex(m.content) NOT LIKE 'FFD8FF%' THEN 'not_jpeg' END,
                 CASE WHEN m.length <> octet_length(m.content) THEN 'wrong_length' END]) AS problem
  FROM (SELECT '{root}' || regexp_replace(image_path, '^\\./', '') AS path, count(*) AS posts
        FROM content WHERE image_path IS NOT NULL GROUP BY 1) e
  FULL JOIN media_files m ON m.path = e.path)
WHERE problem IS NOT NULL"""

ATTACH_MEDIA_SQL_TEMPLATE = """
SELECT c.content_id, c.image_path, m.path IS NOT NULL AS image_exists, m.length AS file_length
FROM content c LEFT JOIN media_files m
  ON m.path = '{root}' || regexp_replace(c.image_path, '^\\./', '')"""
