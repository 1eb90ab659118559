"""Cosine top-k retrieval over TF-IDF vectors.

Similarity is the dot product of unit-length vectors. The exact search meets every post in
blocks (``riskloom.operators.scan``). The approximate one lets the rarest terms of a query
propose posts there, which skips most blocks of posts, and scores only those by all terms.

Posts sharing no term with a query still fill its result with similarity 0, lowest ids
first. The approximate search takes them from per-bucket lists of the smallest ids (by
label and by day, hour, minute and second of post time), so a request with a time window
reads a bounded number of rows per window piece instead of pairing it with every post.

Ties: rows rank by similarity rounded to 9 places, then content_id, which makes the order
independent of floating-point summation order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.text import format_time
from riskloom.operators.scan import block_top_k

ALL_LABELS = "\u0000*"
#: Posts per wanted hit that an approximate search scores by all terms.
PROPOSED = 10
#: The least similarity of a post that shares a term with a query.
SHARED = 1e-8
# Aligned bucket sizes in seconds, coarse to fine; each divides the one before.
_LEVELS = (86400 * 16384, 86400 * 1024, 86400 * 32, 86400, 3600, 60, 1)
# Bounds that close a half-open window: all timestamps, years 1 to 9999.
_OPEN_LO, _OPEN_HI = -62_135_596_800, 253_402_300_800


def default_k(top_k: Column, default: int = 5) -> Column:
    return F.when(top_k.isNull() | (top_k == 0), F.lit(default)).otherwise(top_k)


# ---------------------------------------------------------------- padding


def padding_lists(candidates: DataFrame, k_max: int) -> DataFrame:
    """Per (label key, level, bucket) the ``k_max`` smallest content_ids.

    Level 0 is the whole corpus; the other levels are aligned time buckets
    of that many seconds. Every post is listed under its own label and under
    the any-label key.
    """
    secs = F.unix_seconds(F.col("timestamp"))
    levels = [_piece(F.lit(0), F.lit(0))]
    levels += [_piece(F.lit(L), F.floor(secs / L) * L) for L in _LEVELS]
    keys = F.array_compact(F.array(F.col("risk_label"), F.lit(ALL_LABELS)))
    rows = candidates.select(
        "content_id",
        F.explode(keys).alias("label_key"),
        F.explode(F.array(*levels)).alias("lb"),
    ).select("content_id", "label_key", "lb.level", "lb.bucket")
    w = Window.partitionBy("label_key", "level", "bucket").orderBy("content_id")
    return rows.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= k_max)


def _piece(level: Column, bucket: Column) -> Column:
    return F.struct(level.cast("int").alias("level"), bucket.cast("long").alias("bucket")) \
        .cast("struct<level:int,bucket:bigint>")


def _seq(a: Column, b: Column, step: int) -> Column:
    empty = F.array().cast("array<long>")
    return F.when(a < b, F.sequence(a, b - F.lit(step), F.lit(step).cast("long"))).otherwise(empty)


def _tag(arr: Column, level: int) -> Column:
    return F.transform(arr, lambda x: _piece(F.lit(level), x))


def window_pieces(lo: Column, hi: Column) -> Column:
    """Aligned buckets that exactly tile [lo, hi) (epoch seconds), coarse first."""
    parts = []
    prev = None
    for L in _LEVELS:
        a = (F.floor((lo + F.lit(L - 1)) / L) * L).cast("long") if L > 1 else lo
        b = (F.floor(hi / L) * L).cast("long") if L > 1 else hi
        if prev is None:
            arr = _seq(a, b, L)
        else:
            pa, pb = prev
            arr = F.when(pa < pb, F.concat(_seq(a, pa, L), _seq(pb, b, L))).otherwise(_seq(a, b, L))
        parts.append(_tag(arr, L))
        prev = (a, b)
    return F.concat(*parts)


def smallest_eligible(specs: DataFrame, lists: DataFrame) -> DataFrame:
    """(qid, content_id) for the smallest eligible ids of each query spec.

    ``specs``: qid, want (ids needed), label (null for any), lo, hi (epoch
    seconds, null when open). A window is cut into at most a few hundred
    aligned buckets whatever its length.
    """
    s = specs
    label_key = F.coalesce(F.col("label"), F.lit(ALL_LABELS))
    open_window = F.col("lo").isNull() & F.col("hi").isNull()
    lo = F.greatest(F.coalesce(F.col("lo"), F.lit(_OPEN_LO).cast("long")), F.lit(_OPEN_LO).cast("long"))
    hi = F.least(F.coalesce(F.col("hi"), F.lit(_OPEN_HI).cast("long")), F.lit(_OPEN_HI).cast("long"))
    whole = F.array(_piece(F.lit(0), F.lit(0)))
    pieces = F.when(open_window, whole).otherwise(window_pieces(lo, hi))
    exploded = s.select("qid", "want", label_key.alias("label_key"), F.explode(pieces).alias("p")) \
        .select("qid", "want", "label_key", "p.level", "p.bucket")
    hits = exploded.join(lists, ["label_key", "level", "bucket"]).where(F.col("pos") <= F.col("want"))
    w = Window.partitionBy("qid").orderBy("content_id")
    return hits.select("qid", "want", "content_id") \
        .withColumn("r", F.row_number().over(w)).where(F.col("r") <= F.col("want")) \
        .select("qid", "content_id")


# ---------------------------------------------------------------- search


_SPEC = ["qid", "k", "label", "lo", "hi", "exclude"]


def packed(postings: DataFrame, key: str = "content_id") -> DataFrame:
    """One row per vector: ``key``, ``terms`` in order, ``weights``."""
    rows = postings.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("term_id", "weight"))).alias("v"))
    return rows.select(key, F.col("v.term_id").alias("terms"), F.col("v.weight").alias("weights"))


def as_vectors(rows: DataFrame) -> DataFrame:
    """Packed vectors (content_id, terms, weights) of rows that may be postings instead."""
    return rows.select("content_id", "terms", "weights") if "terms" in rows.columns else packed(rows)


def postings_of(vectors: DataFrame) -> DataFrame:
    """content_id, term_id, weight of packed vectors."""
    pairs = F.explode(F.arrays_zip("terms", "weights"))
    return vectors.select("content_id", pairs.alias("p")).select(
        "content_id", F.col("p.terms").alias("term_id"), F.col("p.weights").alias("weight"))


def top_k_search(query_vecs: DataFrame, specs: DataFrame, vectors: DataFrame, candidates: DataFrame,
                 least: float = 0.0) -> DataFrame:
    """Exact top-k per query: qid, rank, content_id, similarity (rounded to 4 places).

    query_vecs: qid, term_id, weight. specs: qid, k, label (exact filter or null), lo, hi
    (epoch seconds: inclusive lower, exclusive upper, null when open), exclude (content_id
    never returned, or null). vectors: content_id, terms, weights. candidates: content_id,
    risk_label, timestamp of every searchable post; those without a vector have similarity 0.
    Hits below the similarity ``least`` are left out.
    """
    specs = specs.select(*_SPEC).where(F.col("k") > 0)
    queries = specs.join(packed(query_vecs, "qid"), "qid", "left")
    posts = candidates.select("content_id", "risk_label", F.unix_seconds("timestamp").alias("t"))
    return _rank(block_top_k(queries, posts, asked_terms(vectors, query_vecs), specs.count(), vectors.count(), least), specs)


def asked_terms(vectors: DataFrame, query_vecs: DataFrame) -> DataFrame:
    """``vectors`` without the terms that no query has: they add nothing to any similarity.

    The capped vocabulary bounds the list of terms, which is sent to every task.
    """
    asked = {r[0] for r in query_vecs.select("term_id").distinct().collect()}
    # Spark folds this text into one constant array with a flag for each term.
    flags = F.split(F.lit(",".join("01"[t in asked] for t in range(max(asked, default=0) + 1))), ",").cast("array<boolean>")

    def is_asked(term: Column) -> Column:
        return F.coalesce(F.get(flags, term), F.lit(False))

    # Weights first: in a lambda, Spark takes "terms" for a new column of that name in the same select.
    weights = F.filter("weights", lambda _, i: is_asked(F.get("terms", i)))
    return vectors.select("content_id", "terms", weights.alias("weights")).withColumn("terms", F.filter("terms", is_asked))


def approximate_top_k(query_vecs: DataFrame, specs: DataFrame, vectors: DataFrame, candidates: DataFrame,
                      cover: float) -> DataFrame:
    """Like ``top_k_search``, but may miss posts; similarities stay exact.

    The leading terms of a query, which make up the share ``cover`` of it, propose posts.
    The best ``PROPOSED`` times k of them are scored by all terms. ``vectors`` may be postings.
    """
    specs, vectors = specs.select(*_SPEC).where(F.col("k") > 0), as_vectors(vectors)
    extra = F.when(F.col("exclude").isNotNull(), 1).otherwise(0)
    k_max = int(specs.agg(F.max(F.col("k") + extra)).first()[0] or 1)
    query_vecs = query_vecs.select("qid", "term_id", "weight")
    wide = specs.withColumn("k", F.col("k") * PROPOSED)
    proposed = top_k_search(leading_terms(query_vecs, cover), wide, vectors, candidates, SHARED).select("qid", "content_id")

    want = specs.select("qid", (F.col("k") + extra).alias("want"), "label", "lo", "hi")
    pads = smallest_eligible(want, padding_lists(candidates.select("content_id", "risk_label", "timestamp"), k_max))
    pads = pads.join(specs.select("qid", "exclude"), "qid") \
        .where(F.col("exclude").isNull() | (F.col("content_id") != F.col("exclude"))).select("qid", "content_id")
    return _rank(exact_scores(proposed.unionByName(pads).distinct(), query_vecs, vectors), specs)


def leading_terms(query_vecs: DataFrame, cover: float) -> DataFrame:
    """The heaviest terms of each query that make up the share ``cover`` of its squared length.

    These are its rarest terms, so the long posting lists of common words are not read.
    """
    heavier = Window.partitionBy("qid").orderBy(F.desc("weight"), "term_id").rowsBetween(Window.unboundedPreceding, -1)
    return (query_vecs.withColumn("heavier", F.coalesce(F.sum(F.col("weight") * F.col("weight")).over(heavier), F.lit(0.0)))
            .where(F.col("heavier") < cover).drop("heavier"))


def exact_scores(pairs: DataFrame, query_vecs: DataFrame, vectors: DataFrame) -> DataFrame:
    """The similarity of each pair of ``qid`` and ``content_id`` over all terms, 0 without a shared one.

    A pair is one row with both vectors, so no table of pairs and terms is made.
    """
    queries = packed(query_vecs, "qid").withColumnsRenamed({"terms": "asked", "weights": "shares"})
    rows = pairs.join(asked_terms(vectors, query_vecs), "content_id", "left").join(queries, "qid", "left")
    products = F.zip_with("asked", "shares", lambda term, share: share * F.coalesce(
        F.get("weights", F.array_position("terms", term).cast("int") - 1), F.lit(0.0)))
    total = F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
    return rows.select("qid", "content_id", F.coalesce(total, F.lit(0.0)).alias("similarity"))


def _rank(merged: DataFrame, specs: DataFrame) -> DataFrame:
    order = Window.partitionBy("qid").orderBy(F.round("similarity", 9).desc(), F.col("content_id").asc())
    ranked = merged.withColumn("rank", F.row_number().over(order)).join(specs.select("qid", "k"), "qid")
    return ranked.where(F.col("rank") <= F.col("k")).select(
        "qid", F.col("rank").cast("int").alias("rank"), "content_id", F.round("similarity", 4).alias("similarity"))


HIT_COLUMNS = ["post_text", "ocr_text", "image_type", "visual_risk_signal", "risk_label", "risk_score",
               "timestamp", "category"]


def with_hit_columns(hits: DataFrame, joined: DataFrame, columns=HIT_COLUMNS) -> DataFrame:
    """Attach post columns to ranked hits; post time is formatted as text."""
    cols = [format_time(F.col(c)).alias(c) if c == "timestamp" else F.col(c) for c in columns]
    return hits.join(joined.select("content_id", *cols), "content_id")
