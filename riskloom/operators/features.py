"""TF-IDF features: term counts, vocabulary, IDF and unit-length postings.

Layout and shuffles. A post is one row, so its terms are counted within the
row, in sorted runs: no table of all (content_id, term) pairs is hashed,
sorted or spilled. Only the vocabulary fit shuffles by term, after a map-side
partial aggregate, which absorbs terms that occur in every post. The fitted
vocabulary is capped (``max_features``), which is the size bound that lets it
be sent to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.text import combined_text, run_lengths, run_starts, tokens, unigrams_and_bigrams
from riskloom.operators.joins import JOINED_CTE


def text_terms(df: DataFrame, key: str, text: Column) -> DataFrame:
    """(key, term, tf) for every unigram and bigram of ``text``; texts without tokens give no rows.

    Tokens are projected once before the explode: the n-gram expression reads
    them four times, and inside a generator Spark would re-run the regular
    expression for each reference.
    """
    toks = df.select(F.col(key), tokens(text).alias("_toks"))
    exploded = toks.select(F.col(key), F.explode(unigrams_and_bigrams(F.col("_toks"))).alias("term"))
    return exploded.groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))


def combined_texts(content: DataFrame) -> DataFrame:
    return content.select("content_id", combined_text().alias("combined_text"))


def term_counts(content: DataFrame) -> DataFrame:
    """(content_id, term, tf) over each post's indexed text; ``content`` has a row per post."""
    # Each step is a column of its own, because the next one reads it several times.
    runs = content.select("content_id", tokens(combined_text()).alias("_toks")) \
        .select("content_id", F.sort_array(unigrams_and_bigrams(F.col("_toks"))).alias("_terms")) \
        .select("content_id", "_terms", run_starts(F.col("_terms")).alias("_starts"))
    counted = runs.select("content_id", F.explode(run_lengths(F.col("_terms"), F.col("_starts"))).alias("_run"))
    return counted.select("content_id", F.col("_run.term").alias("term"), F.col("_run.tf").alias("tf"))


def term_uses(content: DataFrame) -> DataFrame:
    """(term, posts, tf): each term of a post once with ``posts`` 1, and each use of it with ``tf`` 1.

    These rows give the same ``document_stats`` as ``term_counts``, without sorting the terms of a post.
    """
    terms = content.select(tokens(combined_text()).alias("_toks")).select(unigrams_and_bigrams(F.col("_toks")).alias("_all"))
    both = terms.select("_all", F.array_distinct("_all").alias("_own")).select(F.posexplode(F.array("_all", "_own")).alias("posts", "_terms"))
    return both.select(F.explode("_terms").alias("term"), F.col("posts").cast("bigint"), (1 - F.col("posts")).cast("bigint").alias("tf"))


def document_stats(counts: DataFrame, min_df: int = 2) -> DataFrame:
    """Per term: posts containing it and total occurrences, for terms in ``min_df``+ posts.

    ``counts`` has a row for each post and term, or those of ``term_uses``.
    """
    posts = F.sum("posts") if "posts" in counts.columns else F.count(F.lit(1))
    stats = counts.groupBy("term").agg(posts.alias("doc_freq"), F.sum("tf").cast("bigint").alias("term_count"))
    return stats.where(F.col("doc_freq") >= min_df)


def _idf(doc_freq: Column, n_docs: int) -> Column:
    return F.log((F.lit(1.0) + F.lit(n_docs)) / (F.lit(1.0) + doc_freq)) + F.lit(1.0)


def idf_weights(counts: DataFrame, n_docs: int, min_df: int = 2) -> DataFrame:
    """Smoothed IDF of every term in ``min_df``+ posts, without a vocabulary cap."""
    stats = document_stats(counts, min_df)
    return stats.select("term", "doc_freq", _idf(F.col("doc_freq"), n_docs).alias("idf"))


def fit_vocabulary(counts: DataFrame, n_docs: int, min_df: int = 2,
                   max_features: int | None = 6000) -> DataFrame:
    """Keep terms in ``min_df``+ posts, then the ``max_features`` most frequent
    (ties to the smaller term); ids follow code-point order from 0."""
    stats = document_stats(counts, min_df)
    if max_features is not None:
        stats = stats.orderBy(F.col("term_count").desc(), F.col("term").asc()).limit(max_features)
    # The window runs over the capped vocabulary only.
    numbered = stats.withColumn("term_id", (F.row_number().over(Window.orderBy("term")) - 1).cast("int"))
    return numbered.select("term", "term_id", "doc_freq", "term_count",
                           _idf(F.col("doc_freq"), n_docs).alias("idf"))


def fitted_vocabulary(counts: DataFrame, content: DataFrame, min_df: int = 2,
                      max_features: int = 6000) -> tuple[DataFrame, int]:
    """Fit the capped vocabulary in one job and hold it as a small local table.

    The cap bounds what reaches the driver; later plans then read the
    vocabulary as a leaf instead of re-counting every term of the corpus.
    Returns the vocabulary and the document count.
    """
    stats = document_stats(counts, min_df) \
        .orderBy(F.col("term_count").desc(), F.col("term").asc()).limit(max_features)
    docs = content.agg(F.count(F.lit(1)).alias("n_docs"))
    # One row of document count beside at most max_features vocabulary rows.
    rows = docs.join(stats, how="left").collect()
    n_docs = int(rows[0]["n_docs"]) if rows else 0
    kept = sorted((r["term"], int(r["doc_freq"]), int(r["term_count"])) for r in rows if r["term"] is not None)
    spark = content.sparkSession
    local = spark.createDataFrame(
        [(t, i, df, tc) for i, (t, df, tc) in enumerate(kept)],
        "term string, term_id int, doc_freq bigint, term_count bigint")
    return local.withColumn("idf", _idf(F.col("doc_freq"), n_docs)), n_docs


def weigh_terms(counts: DataFrame, vocab: DataFrame, key: str) -> DataFrame:
    """L2-normalised tf * idf postings (key, term_id, weight) under a fitted vocabulary."""
    v = F.broadcast(vocab.select("term", "term_id", "idf"))
    raw = counts.join(v, "term").select(key, "term_id", (F.col("tf") * F.col("idf")).alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return raw.select(key, "term_id", (F.col("raw") / norm).alias("weight")).where(F.col("weight") != 0)


def text_vectors(df: DataFrame, key: str, text: Column, vocab: DataFrame) -> DataFrame:
    """Vectorise free text (queries, case texts) like a post under a frozen vocabulary."""
    return weigh_terms(text_terms(df, key, text), vocab, key)


# DuckDB statements of the expected results over the raw views.
TERMS_CTE = f"""{JOINED_CTE},
ctext AS (
  SELECT content_id, coalesce(post_text, '') || chr(10) || 'OCR: ' || coalesce(ocr_text, '')
         || chr(10) || 'Category: ' || coalesce(category, '') || chr(10) || 'Image type: '
         || coalesce(image_type, '') || chr(10) || 'Visual signal: '
         || coalesce(visual_risk_signal, '') AS combined_text
  FROM content
),
toks AS (
  SELECT content_id, regexp_extract_all(lower(combined_text), '[\\p{{L}}\\p{{N}}_]{{2,}}') AS t
  FROM ctext
),
terms AS (
  SELECT content_id, unnest(t || list_transform(range(1, len(t)),
                                                lambda i: t[i] || ' ' || t[i + 1])) AS term
  FROM toks
),
term_counts AS (
  SELECT content_id, term, count(*) AS tf FROM terms GROUP BY content_id, term
),
ndocs AS (SELECT count(*) AS n FROM content),
stats AS (
  SELECT term, count(*) AS doc_freq, CAST(sum(tf) AS BIGINT) AS term_count
  FROM term_counts GROUP BY term HAVING count(*) >= 2
),
vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id, doc_freq,
         term_count, ln((1 + (SELECT n FROM ndocs)) / (1 + doc_freq)) + 1 AS idf
  FROM (SELECT * FROM stats ORDER BY term_count DESC, term LIMIT 6000)
),
raw AS (
  SELECT c.content_id, v.term_id, c.tf * v.idf AS raw
  FROM term_counts c JOIN vocab v ON c.term = v.term
),
postings AS (
  SELECT content_id, term_id, raw / sqrt(sum(raw * raw) OVER (PARTITION BY content_id)) AS weight
  FROM raw
)"""

COMBINED_TEXT_SQL = f"WITH {TERMS_CTE} SELECT content_id, combined_text FROM ctext"

TERM_COUNTS_SQL = f"WITH {TERMS_CTE} SELECT content_id, term, tf FROM term_counts"

FIT_VOCABULARY_SQL = f"WITH {TERMS_CTE} SELECT term, term_id, doc_freq, term_count, idf FROM vocab"

IDF_WEIGHTS_SQL = f"""WITH {TERMS_CTE}
SELECT term, doc_freq, ln((1 + (SELECT n FROM ndocs)) / (1 + doc_freq)) + 1 AS idf FROM stats"""

TFIDF_VECTORS_SQL = f"WITH {TERMS_CTE} SELECT content_id, term_id, weight FROM postings"

CASE_QUERY_TEXT_SQL = f"""WITH {JOINED_CTE}
SELECT content_id, concat_ws(chr(10), post_text, ocr_text, image_type, visual_risk_signal) AS query
FROM content"""
