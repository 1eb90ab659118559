"""Score texts for toxicity with a weighted grammar over clauses.

Five small transducers read a clause word by word: insults and threats give it weight,
a target (someone addressed) raises it, negation and reported speech lower it. Composed,
they are one machine whose state holds what each has seen. Starts of insulting words are
learned from labelled texts in any language; function words are fixed.
"""

from __future__ import annotations

import itertools
import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.labels import held_out, training_sample
from riskloom.llm.logistic import fit, probability
from riskloom.llm.rows import KEY, keyed

#: Labelled texts of each class that the model learns from.
PER_CLASS = 4000
#: Lengths of the word starts that are tried as insults.
STARTS = range(4, 11)

WORDS = {
    "insult": {"idiot", "moron", "stupid", "scum", "worthless", "pathetic", "imbecile", "vermin"},
    "threat": {"kill", "hurt", "destroy", "strangle", "stab", "burn", "beat"},
    "target": {"you", "your", "yours", "u", "they", "them", "he", "she", "tu", "vous", "du", "dich", "ihr", "usted"},
    "negation": {"not", "never", "no", "isn", "aren", "don", "won", "nicht", "kein", "pas", "jamais", "nunca"},
    "report": {"said", "says", "called", "wrote", "claimed", "quoted", "reported", "sagte", "dijo"},
}
#: Each transducer: its states, and the state after a symbol (others leave it, or age it).
TARGET = {(0, "target"): 1}
REPORT = {(0, "report"): 1}
NEGATION = {(s, "negation"): 3 for s in range(4)} | {(s, x): s - 1 for s in (1, 2, 3) for x in ("other", "target", "report")}
#: Weight of a threat, and factors of the states when an insult or threat is read or the clause ends.
THREAT, TARGETED, NEGATED, REPORTED = 2.0, 1.5, 0.3, 0.5


def compose() -> dict[tuple[tuple[int, int, int], str], tuple[int, int, int]]:
    """The product machine: one state per combination, one move per symbol."""
    states = itertools.product((0, 1), range(4), (0, 1))
    return {((t, n, r), x): (TARGET.get((t, x), t), NEGATION.get((n, x), n), REPORT.get((r, x), r))
            for t, n, r in states for x in (*WORDS, "other")}


MOVES = compose()
_KIND = {w: kind for kind in ("target", "negation", "report") for w in WORDS[kind]}


def clause_score(symbols: list[tuple[str, float]]) -> float:
    """Total weight of a clause's insults and threats after all factors."""
    state, total = (0, 0, 0), 0.0
    for symbol, weight in symbols:
        total += weight * (NEGATED if state[1] else 1.0)
        state = MOVES[state, symbol]
    if not (state[0] or any(s == "insult" for s, _ in symbols)):
        return 0.0  # a threat needs someone it is aimed at
    return total * (TARGETED if state[0] else 1.0) * (REPORTED if state[2] else 1.0)


def automaton(weights: dict[str, float]) -> ahocorasick.Automaton:
    """Finds the starts of all insults and threats in one pass."""
    found = ahocorasick.Automaton()
    for start, weight in weights.items():
        found.add_word(start, (len(start), "insult", weight))
    for word in WORDS["threat"]:
        if word not in weights:
            found.add_word(word, (len(word), "threat", THREAT))
    found.make_automaton()
    return found


def features(text: str, triggers: ahocorasick.Automaton) -> tuple[float, float, float]:
    """Of the matched clauses: the total, the highest score and the number, the first and last damped."""
    text = text.lower()
    hits: dict[int, tuple[str, float]] = {}
    for end, (length, kind, weight) in triggers.iter(text):
        start = end - length + 1
        if (start == 0 or not text[start - 1].isalnum()) and weight >= hits.get(start, ("", 0.0))[1]:
            hits[start] = (kind, weight)
    if not hits:
        return 0.0, 0.0, 0.0
    breaks = [0, *(m.end() for m in re.finditer(r"[.!?;\n]", text)), len(text) + 1]
    clauses = sorted({bisect_right(breaks, h) - 1 for h in hits})
    scores = []
    for c in clauses:
        words = re.compile(r"\w+").finditer(text, breaks[c], min(breaks[c + 1], len(text)))
        scores.append(clause_score([hits.get(m.start()) or (_KIND.get(m.group(), "other"), 0.0) for m in words]))
    return math.log1p(sum(scores)), max(scores), math.log1p(sum(s > 0 for s in scores))


def toxic_probability(x: np.ndarray, model: np.ndarray) -> np.ndarray:
    """A text without a matched clause is never more likely toxic than not."""
    p = probability(x, model)
    return np.where(x.any(1), p, np.minimum(p, 0.49))


def word_starts(sample: DataFrame) -> DataFrame:
    """``start``, and the number of toxic and of other texts that have a word with it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for text, y in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = set(re.findall(r"[^\W\d_]{4,}", text.lower()))
                seen[y].update({w[:n] for w in words for n in STARTS if n <= len(w)})
            starts = list(seen[0].keys() | seen[1].keys())
            yield pa.record_batch([pa.array(starts, pa.string()), *(pa.array([seen[y][s] for s in starts], pa.int64()) for y in (1, 0))],
                                  ["start", "toxic", "clean"])

    return (sample.select("text", F.col("y").cast("int")).mapInArrow(count, "start string, toxic long, clean long")
            .groupBy("start").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def insult_weights(counted: list[tuple[str, int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Weights of word starts, by how much more often toxic texts have them.

    A longer start replaces a shorter one that it always goes with; otherwise the shorter
    one speaks for all its continuations.
    """
    counts = {s: (p, n) for s, p, n in counted}
    kept: dict[str, float] = {}
    longer: dict[str, int] = {}
    for s, (p, _) in counts.items():
        longer[s[:-1]] = max(longer.get(s[:-1], 0), p)
    for s, (p, n) in sorted(counts.items(), key=lambda c: (len(c[0]), c[0])):
        if longer.get(s, 0) >= 0.98 * p or any(s[:i] in kept for i in range(STARTS[0], len(s))):
            continue
        kept[s] = min(4.0, math.log((p + 0.5) / (toxic + 1) / ((n + 0.5) / (clean + 1))))
    return {s: kept.get(s, 2.0) for s in WORDS["insult"] if not any(s[:i] in kept for i in range(4, len(s)))} | kept


def train(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> tuple[dict[str, float], np.ndarray]:
    """Insult weights and the coefficients that turn clause features into a probability.

    Learns from up to ``per_class`` labelled texts of each class; held-out ids take no part.
    """
    sample = training_sample(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), labels, "toxic",
                             per_class).select("text", "y").distinct().checkpoint()
    sizes = {r["y"]: r["count"] for r in sample.groupBy("y").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    least = max(2, 0.02 * toxic)
    telling = word_starts(sample).where((F.col("toxic") >= least) & (
        (F.col("toxic") + 0.5) / (toxic + 1) > 20 * (F.col("clean") + 0.5) / (clean + 1)))
    weights = insult_weights([tuple(r) for r in telling.orderBy(F.desc("toxic"), "start").collect()],
                             toxic, clean)
    rows = scored(sample.select(F.lit(0).cast("long"), F.col("y").cast("long"), "text"), weights, None).collect()
    if not toxic or not clean:
        return weights, np.array([1.0, 1.0, 0.5, -3.0])
    return weights, fit(np.array([r["features"] for r in rows]), np.array([float(r["text_hash"]) for r in rows]))


def scored(rows: DataFrame, weights: dict[str, float], model: np.ndarray | None) -> DataFrame:
    """The two leading columns of ``rows`` with the clause ``features`` and the ``score`` of its third."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triggers = automaton(weights)
        for batch in batches:
            x = np.array([features(t, triggers) for t in batch.column(2).to_pylist()]).reshape(-1, 3)
            p = np.zeros(len(x)) if model is None else toxic_probability(x, model)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(x.tolist(), pa.list_(pa.float64())), pa.array(p)],
                                  [*KEY, "features", "score"])

    return rows.mapInArrow(score, "key long, text_hash long, features array<double>, score double")


def toxicity_scores(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5) of every row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic``. Null and empty texts get the score of a text
    without any match. Repeated rows are each scored; other columns are ignored. Without
    labels of both classes, fixed words and coefficients are used.
    """
    weights, model = train(docs, labels, per_class)
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.lit(0).cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return scored(rows, weights, model).select(
        F.col("key").alias("doc_id"), held_out(F.col("key")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """``docs`` without the rows that are more likely toxic than not; columns stay as they are."""
    weights, model = train(docs, labels, per_class)
    triggers: list[ahocorasick.Automaton] = []

    @F.pandas_udf("boolean")
    def clean(text):
        if not triggers:
            triggers.append(automaton(weights))
        return text.map(lambda t: bool(toxic_probability(np.array([features(t or "", triggers[0])]), model)[0] < 0.5)).astype(bool)

    return keyed(docs).where(clean("row.text")).select("row.*")
