"""Follow what high-risk posts are about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.rules import is_high_risk
from riskloom.operators.model import TextModel, term_arrays
from riskloom.operators.themes import leading_terms, theme_centres, theme_similarity, themes_of
from riskloom.plans.outputs import output_dir
from riskloom.plans.retrieval import load_index
from riskloom.sources.versions import store


def find_risk_themes(spark: SparkSession, root: str, themes: int = 20, seed: int = 7, out_dir: str | None = None) -> DataFrame:
    """The theme of every high-risk post and how well it fits; stores each theme's terms and daily volume.

    Posts without a known term have no theme.
    """
    out = out_dir or output_dir(spark, "find_risk_themes", root)
    index = load_index(spark, root)
    risky = index.snapshot.joined.where(is_high_risk(F.col("risk_label"))).select("content_id", "timestamp")
    vectors = index.stored.vectors.where(F.size("terms") > 0).join(risky, "content_id", "left_semi")
    texts = index.snapshot.content.join(vectors, "content_id", "left_semi")
    members = themes_of(TextModel.from_vocab(index.vocab).vectorize(term_arrays(texts)), themes, seed)

    centres = theme_centres(members, vectors).checkpoint()
    placed = store(theme_similarity(members, vectors, centres), f"{out}/posts")
    sizes = placed.groupBy("theme").agg(F.count("*").alias("posts"))
    store(sizes.join(leading_terms(centres, index.vocab), "theme"), f"{out}/themes")
    store(placed.join(risky, "content_id").groupBy("theme", F.to_date("timestamp").alias("date")).agg(F.count("*").alias("posts")),
          f"{out}/daily")
    return placed
