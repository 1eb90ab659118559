"""Judge the quality of documents by two views that teach each other.

One classifier sees the text's characters and words, the other only what a crawler knows
of the page: its language, size, stored size and layout. Each labels documents that it is
sure of for the other, over a few rounds. Calibrated scores of both give the result.

Every text is measured once. Each round then scores all unlabelled documents from their
measures, and only the surest ones reach the driver, where the classifiers are fitted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.labels import held_out, training_sample
from riskloom.llm.logistic import fit, probability
from riskloom.llm.words import code_points, word_hashes

#: Labelled documents of each class that the model learns from.
PER_CLASS = 4000
#: Rounds of teaching, and how many of the surest unlabelled documents of each class each view passes on.
ROUNDS, SURE, PER_ROUND = 4, 0.95, 500
BLOCK = 4000
CONTENT, PAGE = slice(0, 8), slice(8, 20)
LANGUAGES = 6


def views(text: str, lang: str | None) -> list[float]:
    """Features of the text's content, then those of the page."""
    codes = code_points(text)
    n, words = max(1, len(codes)), word_hashes(text)
    count = max(1, len(words))
    ascii_count = np.bincount(codes[codes < 128], minlength=128)
    symbols = ascii_count[list(b"#$%&*|<>{}[]\\^~=+@_")].sum()
    content = [symbols / n, ascii_count[65:91].sum() / n, ascii_count[48:58].sum() / n, ascii_count[list(b".,;:!?")].sum() / n,
               len(np.unique(words)) / count ** 0.8, float((words[1:] == words[:-1]).sum()) / count,
               n / count / 10, float(ascii_count[ord("|")] > 0)]
    raw, lines = text.encode("utf-8", "replace"), 1 + int(ascii_count[10])
    blocks = [raw[at:at + BLOCK] for at in range(0, max(1, len(raw)), BLOCK)]
    page = [np.log1p(n), np.log1p(lines), np.log1p(n / lines), len(raw) / n, len(zlib.compress(raw, 1)) / (len(raw) + 20),
            np.log1p(n) * sum(len(zlib.compress(b, 1)) for b in blocks) / (len(raw) + 20 * len(blocks))]
    language = [0.0] * LANGUAGES
    if lang:
        language[zlib.crc32(lang.encode()) % LANGUAGES] = 1.0
    return [*content, *page, *language]


@dataclass
class Model:
    """Scaling of the features, a classifier per view, and the weights that combine them."""

    centre: np.ndarray
    scale: np.ndarray
    content: np.ndarray
    page: np.ndarray
    combined: np.ndarray

    def scores(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of good quality by content, by page and by both."""
        x = (x - self.centre) / self.scale
        each = probability(x[:, CONTENT], self.content), probability(x[:, PAGE], self.page)
        return *each, probability(log_odds(*each), self.combined)


def log_odds(*views_p: np.ndarray) -> np.ndarray:
    p = np.clip(np.column_stack(views_p), 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def surest(pool: DataFrame, odds: Column, doubt: Column, n: int) -> list[tuple]:
    """``doc_id`` and measures of the ``n`` documents with the highest log ``odds``, if sure enough and not in ``doubt``."""
    rows = pool.select("doc_id", "x", odds.alias("odds")).where((F.col("odds") >= float(np.log(SURE / (1 - SURE)))) & ~doubt)
    return [(r["doc_id"], *r["x"]) for r in rows.orderBy(F.desc("odds"), "doc_id", "x").limit(n).collect()]


def co_train(x: np.ndarray, y: np.ndarray, pool: DataFrame, centre: np.ndarray, scale: np.ndarray, rounds: int = ROUNDS) -> Model:
    """Learn from labelled rows ``x``, ``y`` and from all unlabelled ones in ``pool``.

    Half of the labelled rows only calibrate the combination.
    """
    x = (x - centre) / scale
    teach = np.arange(len(x)) % 2 == 0
    taught = {v: (x[teach], y[teach]) for v in (0, 1)}
    chosen: set[tuple] = set()
    for round_number in range(rounds + 1):
        models = [fit(taught[v][0][:, view], taught[v][1]) for v, view in enumerate((CONTENT, PAGE))]
        if round_number == rounds:
            break
        odds = []
        for v, view in enumerate((CONTENT, PAGE)):
            weights = models[v][:-1] / scale[view]
            terms = [F.lit(float(w)) * F.col("x")[i] for i, w in zip(range(view.start, view.stop), weights)]
            odds.append(sum(terms, F.lit(float(models[v][-1] - weights @ centre[view]))))
        for v in (0, 1):
            for label, sign in ((1, 1), (0, -1)):
                # A view passes on no more than it has learned from, and nothing that the other one would rather call the opposite.
                most = min(PER_ROUND, int((taught[v][1] == label).sum()))
                found = surest(pool, odds[v] * sign, odds[1 - v] * sign < 0, most + len(chosen))
                sure = [r for r in found if r not in chosen][:most]
                if sure:
                    chosen.update(sure)
                    other = taught[1 - v]
                    rows = (np.array([r[1:] for r in sure]) - centre) / scale
                    taught[1 - v] = (np.concatenate([other[0], rows]), np.append(other[1], np.full(len(sure), float(label))))
    each = [probability(x[~teach][:, view], models[v]) for v, view in enumerate((CONTENT, PAGE))]
    return Model(centre, scale, *models, fit(log_odds(*each), y[~teach], penalty=0.1))


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the features ``x`` of each row."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [views(t, lang) for t, lang in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.record_batch([batch.column(0), pa.array(x, pa.list_(pa.float64()))], ["doc_id", "x"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")), "lang").mapInArrow(measure, "doc_id long, x array<double>")


def train(rows: DataFrame, labels: DataFrame, per_class: int = PER_CLASS, rounds: int = ROUNDS) -> Model | None:
    """Learn from measured rows; none if labels of both classes are missing. Held-out ids take no part."""
    known = sorted(training_sample(rows, labels, "quality", per_class).collect(), key=lambda r: (r["doc_id"], r["x"]))
    y = np.array([float(r["y"]) for r in known])
    if len({*y[::2]}) < 2 or len({*y[1::2]}) < 2:
        return None
    size = range(PAGE.stop)
    about = rows.agg(*[F.avg(F.col("x")[i]) for i in size], *[F.stddev_pop(F.col("x")[i]) for i in size]).first()
    pool = rows.where(~held_out(F.col("doc_id"))).join(labels.select("doc_id"), "doc_id", "left_anti").checkpoint()
    return co_train(np.array([r["x"] for r in known]), y, pool, np.array(about[:PAGE.stop]), np.array(about[PAGE.stop:]) + 1e-6, rounds)


def quality_scores(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS, rounds: int = ROUNDS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better), ``predicted``, and both views' scores.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id`` and ``quality``.
    Null texts count as empty. Repeated rows are each scored; other columns are ignored.
    Without labels of both classes all scores are 0.5.
    """
    rows = measured(docs).checkpoint()
    model = train(rows, labels, per_class, rounds)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column(1).to_pylist()).reshape(-1, PAGE.stop)
            each = model.scores(x) if model else [np.full(len(x), 0.5)] * 3
            yield pa.record_batch([batch.column(0), *map(pa.array, each)], ["doc_id", "content_score", "page_score", "score"])

    return (rows.mapInArrow(score, "doc_id long, content_score double, page_score double, score double")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted"), "content_score", "page_score"))
