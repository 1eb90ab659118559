"""Encode texts as byte-level BPE tokens and decode them, encoding each distinct word once.

Documents are dealt into parts. Each part sends its distinct words (pre-tokens) to
buckets by hash; a bucket encodes every word that it gets once, whichever parts sent
it. The token ids return to the parts, which put them in the places of the words.
"""

from __future__ import annotations

import base64
import functools
import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.words import code_points, span_hashes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Bytes of text in a part, which one task holds.
PART_BYTES = 24_000_000
_OTHER, _SPACE, _LETTER, _NUMBER = range(4)


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """The tokens and their ids from a rank file, by default the multilingual one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.cache
def _kinds() -> np.ndarray:
    """The class of each code point."""
    every = "".join(map(chr, [*range(0xD800), *[0] * 0x800, *range(0xE000, 0x110000)]))
    kinds = np.full(0x110000, _OTHER, np.uint8)
    for kind, pattern in ((_SPACE, r"\s+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        for m in regex.finditer(pattern, every):
            kinds[m.start():m.end()] = kind
    return kinds


def pre_tokens(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Edges and hashes of the matches of ``PATTERN``, found from changes of the character class."""
    codes = code_points(text)
    if not len(codes):
        return np.zeros(1, np.int64), np.empty(0, np.uint64)
    kind = _kinds()[codes]
    start = np.concatenate([[True], kind[1:] != kind[:-1]])
    # The last white space before a word leaves its run; a plain space joins the word.
    after = np.flatnonzero(start[1:] & (kind[:-1] == _SPACE)) + 1
    start[after - 1] = True
    start[after] = codes[after - 1] != ord(" ")
    for at in np.flatnonzero((codes[:-1] == ord("'")) & start[:-1] & (kind[1:] == _LETTER)).tolist():
        size = 2 if text[at + 1] in "stmd" else 3 if text[at + 1:at + 3] in ("re", "ve", "ll") else 0
        if size:
            start[at + 1] = False
            start[at + size:at + size + 1] = True
    edges = np.append(np.flatnonzero(start), len(codes))
    return edges, span_hashes(codes.astype(np.uint64), edges[:-1], edges[1:])


def packed(values: np.ndarray | bytes) -> bytes:
    """Compressed, because words and ids in hash order make up a good part of what is shuffled."""
    return zstandard.compress(bytes(values), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.int32)


def distinct_words(parts: DataFrame, buckets: int) -> DataFrame:
    """One row per part and bucket: its distinct words in order of their hashes, joined, and their lengths; both packed."""
    def collect(table: pa.Table) -> pa.Table:
        found: dict[int, str] = {}
        for text in table.column("text").to_pylist():
            edges, hashes = pre_tokens(text)
            for h, at in zip(*(x.tolist() for x in np.unique(hashes, return_index=True))):
                if h not in found:
                    found[h] = text[edges[at]:edges[at + 1]]
        hashes = np.array(sorted(found), np.uint64)
        words = [found[h] for h in hashes.tolist()]
        sizes = np.array([len(w) for w in words], np.int32)
        bucket = (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        names, starts, counts = np.unique(bucket.astype(np.int32), return_index=True, return_counts=True)
        return pa.table({"part": pa.array([table.column("part")[0].as_py()] * len(names), pa.int32()), "bucket": names,
                         "words": [packed("".join(words[a:a + n]).encode()) for a, n in zip(starts, counts)],
                         "sizes": [packed(sizes[a:a + n]) for a, n in zip(starts, counts)]},
                        schema=pa.schema([("part", pa.int32()), ("bucket", pa.int32()), ("words", pa.binary()), ("sizes", pa.binary())]))

    return parts.groupBy("part").applyInArrow(collect, "part int, bucket int, words binary, sizes binary")


def encode_words(words: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The token ids of all words of each row in their order, and how many each word has."""
    shared = words.sparkSession.sparkContext.broadcast(ranks)

    def encode(table: pa.Table) -> pa.Table:
        encoder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        known: dict[str, list[int]] = {}
        ids, counts = [], []
        for joined, sizes in zip(table.column("words").to_pylist(), table.column("sizes").to_pylist()):
            joined, at, row = zstandard.decompress(joined).decode(), 0, []
            for size in unpacked(sizes).tolist():
                word = joined[at:at + size]
                at += size
                if word not in known:
                    known[word] = encoder.encode_ordinary(word)
                row.append(known[word])
            ids.append(packed(np.array([i for w in row for i in w], np.int32)))
            counts.append(packed(np.array([len(w) for w in row], np.int32)))
        return pa.table({"part": table.column("part"), "bucket": table.column("bucket"),
                         "ids": pa.array(ids, pa.binary()), "counts": pa.array(counts, pa.binary())})

    return words.groupBy("bucket").applyInArrow(encode, "part int, bucket int, ids binary, counts binary")


def token_table(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes of each token id."""
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def joined_bytes(tokens: bytes, table: list[bytes]) -> bytes:
    return b"".join([table[i] for i in np.frombuffer(tokens, "<u4").tolist()])


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], part_bytes: int = PART_BYTES, decode: bool = False) -> DataFrame:
    """``doc_id`` and ``tokens`` of every row: token ids as unsigned 32-bit little-endian integers.

    The result equals encoding each whole text at once, without special tokens. Null and
    empty texts have no tokens; repeated rows are each encoded; other columns are ignored.
    With ``decode``, ``decoded`` has the bytes that the ids stand for.
    """
    table = docs.sparkSession.sparkContext.broadcast(token_table(ranks)) if decode else None
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / part_bytes))
    parts = rows.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int").alias("part"), "doc_id", "text")

    def assemble(texts: pa.Table, encoded: pa.Table) -> pa.Table:
        found = [pre_tokens(t)[1] for t in texts.column("text").to_pylist()]
        encoded = encoded.sort_by("bucket")
        ids, counts = (np.concatenate([np.empty(0, np.int32), *map(unpacked, encoded.column(c).to_pylist())]) for c in ("ids", "counts"))
        distinct = np.unique(np.concatenate([np.unique(h) for h in found])) if found else np.empty(0, np.uint64)
        begin = np.cumsum(counts) - counts
        tokens = []
        for hashes in found:
            w = np.searchsorted(distinct, hashes)
            n = counts[w]
            places = np.arange(n.sum()) + np.repeat(begin[w] - (np.cumsum(n) - n), n)
            tokens.append(ids[places].astype("<u4").tobytes())
        out = {"doc_id": texts.column("doc_id"), "tokens": pa.array(tokens, pa.binary())}
        if table:
            out["decoded"] = pa.array([joined_bytes(t, table.value) for t in tokens], pa.binary())
        return pa.table(out)

    encoded = encode_words(distinct_words(parts, max(1, count // 2)), ranks)
    return (parts.groupBy("part").cogroup(encoded.groupBy("part"))
            .applyInArrow(assemble, "doc_id long, tokens binary" + ", decoded binary" * decode))


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that ``tokens`` stand for. Null tokens give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(token_table(ranks))
    names = encoded.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t is None else joined_bytes(t, shared.value)
                     for t in batch.column(names.index("tokens")).to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())], [*names, "decoded"])

    return encoded.mapInArrow(decode, encoded.withColumn("decoded", F.lit(b"")).schema)


def token_report(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token count of each document, and digests of its token ids and of the text they decode to."""
    return encode_texts(docs, ranks, decode=True).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
