"""Text column expressions: indexed text, case queries, tokens, display forms.

Everything here is a built-in Spark expression, so it runs in the JVM and,
apart from the array lambdas, inside generated code. Texts are always
processed whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token: a maximal run of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Prefixes of the indexed text fields, in order after the post text.
INDEXED_FIELDS = (
    ("ocr_text", "OCR: "),
    ("category", "Category: "),
    ("image_type", "Image type: "),
    ("visual_risk_signal", "Visual signal: "),
)


def combined_text(df_cols=None) -> Column:
    """Post text, then one prefixed line per image-derived field; null fields read as empty."""
    parts = [F.coalesce(F.col("post_text"), F.lit(""))]
    for name, prefix in INDEXED_FIELDS:
        parts += [F.lit("\n" + prefix), F.coalesce(F.col(name), F.lit(""))]
    return F.concat(*parts)


def case_query_text() -> Column:
    """Search text of a case: post text, OCR text, image type and visual signal,
    one per line; null fields are skipped, empty strings kept."""
    return F.concat_ws("\n", F.col("post_text"), F.col("ocr_text"), F.col("image_type"),
                       F.col("visual_risk_signal"))


def tokens(text: Column) -> Column:
    """Lower-cased tokens of a text, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def unigrams_and_bigrams(toks: Column) -> Column:
    """All unigrams followed by all bigrams (consecutive token pairs joined by a space)."""
    rest = F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0)))
    pairs = F.zip_with(toks, rest, lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(toks, F.filter(pairs, lambda p: p.isNotNull()))


def run_starts(values: Column) -> Column:
    """Positions, from 0, at which a run of equal values starts in an array."""
    places = F.transform(values, lambda _, i: i)
    return F.filter(places, lambda i: (i == 0) | (F.get(values, i - 1) != F.get(values, i)))


def run_lengths(terms: Column, starts: Column) -> Column:
    """``term`` and ``tf`` of each run of equal terms; ``starts`` is the outcome of ``run_starts``."""
    return F.transform(starts, lambda start, j: F.struct(
        F.get(terms, start).alias("term"),
        (F.coalesce(F.get(starts, j + 1), F.size(terms)) - start).cast("bigint").alias("tf")))


def humanize(value: Column, acronyms: tuple[str, ...] = ()) -> Column:
    """Readable form of a code: underscores become spaces, white space
    collapses and each word is capitalised; listed acronyms stay upper case.
    Nulls stay null."""
    spaced = F.trim(F.regexp_replace(F.translate(value, "_", " "), r"\s+", " "))
    words = F.split(spaced, " ")
    acr = F.array(*[F.lit(a) for a in acronyms]) if acronyms else None

    def cap(w: Column) -> Column:
        titled = F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))
        if acr is None:
            return titled
        return F.when(F.array_contains(acr, F.upper(w)), F.upper(w)).otherwise(titled)

    return F.when(value.isNotNull(), F.array_join(F.transform(words, cap), " "))


def preview(value: Column, width: int = 48, keep: int = 45) -> Column:
    """Cut values longer than ``width`` characters to ``keep`` plus '...'."""
    return F.when(F.char_length(value) > width,
                  F.concat(F.substring(value, 1, keep), F.lit("..."))).otherwise(value)


def format_time(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
