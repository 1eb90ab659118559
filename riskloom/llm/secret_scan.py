"""Find credentials in texts: known forms by pattern, unknown ones by windowed entropy."""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
#: How many different characters a random string of each class draws from.
CLASSES = {"digits": 10, "hex": 16, "one case and digits": 36, "letters": 52, "letters and digits": 62, "base64": 64}
#: Share of random windows whose entropy is high enough to be found.
FOUND = 0.99
#: Strings that look random but are public: UUIDs, digests named as such, paths, joined words, and placeholders.
ALLOWED = [
    re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"),
    re.compile(r"(?i)sha(1|256|384|512)-.*"),
    re.compile(r"/?([A-Za-z]+[/_-])+[A-Za-z]*[0-9]{0,4}"),
    re.compile(r"[A-Z]?[a-z]{2,}([A-Z][a-z]{2,})*"),
    re.compile(r"(?i).*(example|placeholder|changeme|abcdefgh|12345678).*"),
]
_PLOGP = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


@functools.cache
def least_bits(kind: str) -> float:
    """The entropy in bits per character that a share of ``FOUND`` of random windows of a class reaches."""
    drawn = np.random.default_rng(1).integers(0, CLASSES[kind], (20_000, WINDOW))
    alike = (drawn[:, :, None] == drawn[:, None, :]).sum(2)
    return float(np.quantile(math.log2(WINDOW) - np.log2(alike).mean(1), 1 - FOUND, method="lower")) - 1e-9


def character_class(text: str) -> str | None:
    """The narrowest class that holds the string; words of one case without digits have none."""
    one_case = text in (text.lower(), text.upper())
    if one_case and not any(c.isdigit() for c in text):
        return None
    if text.isdigit():
        return "digits"
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", text):
        return "hex"
    if text.isalpha():
        return "letters"
    if not text.isalnum():
        return "base64"
    return "one case and digits" if one_case else "letters and digits"


def random_stretch(text: str, least: float) -> tuple[int, int] | None:
    """From the first to the last window whose entropy reaches ``least``.

    One character enters and one leaves per step, so only two counts change.
    """
    counts: dict[str, int] = {}
    total, found = 0.0, None
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += _PLOGP[n + 1] - _PLOGP[n]
        if i >= WINDOW - 1:
            if math.log2(WINDOW) - total / WINDOW >= least:
                found = (found[0] if found else i - WINDOW + 1, i + 1)
            old = text[i - WINDOW + 1]
            n = counts[old]
            counts[old] = n - 1
            total += _PLOGP[n - 1] - _PLOGP[n]
    return found


def spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every secret in a text, by start and then kind."""
    out = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m.group(2)) >= 6]
    out += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m.group()) >= 20]
    out += [(*m.span(), "hex") for m in HEX.finditer(text)]
    known = sorted((a, b) for a, b, _ in out)
    for m in CANDIDATE.finditer(text):
        kind = character_class(m.group())
        if kind is None or any(p.fullmatch(m.group()) for p in ALLOWED):
            continue
        if any(a < m.end() and m.start() < b for a, b in known):
            continue
        if found := random_stretch(m.group(), least_bits(kind)):
            out.append((m.start() + found[0], m.start() + found[1], "entropy"))
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets`` (start, stop, kind; code points, end exclusive) of every row.

    Kinds: ``assign`` (a named password or key), ``access`` (cloud access key ids),
    ``hex`` (long lower-case hex strings) and ``entropy``: other long strings with a
    window of 20 characters that is too evenly mixed for its character class. Public
    random-looking strings (UUIDs, named digests, paths, placeholders) and strings that
    overlap a known form give no entropy span. Null and empty texts have no secrets;
    repeated rows are each reported; other columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("kind", pa.string())]))
        for batch in batches:
            found = [[{"start": a, "stop": b, "kind": k} for a, b, k in spans(t)] for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, kind)], ["doc_id", "secrets"])

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(scan, "doc_id long, secrets array<struct<start:int,stop:int,kind:string>>"))


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts by kind, all spans as text, and a digest of the pattern spans."""
    listed = lambda s: F.concat_ws(",", F.transform(s, lambda x: F.concat_ws(":", x.kind, x.start, x.stop)))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda x: x.kind != "entropy")
    return find_secrets(docs).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"), count("entropy"))
