"""Row identity shared by the corpus operators.

A document is named by its id. A row without an id is named by the hash of its
text. Rows that repeat both id and text are one document delivered more than
once, and get the same decision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["key", "text_hash"]


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack each row into ``row`` and name it by ``key`` and ``text_hash``.

    Packing keeps any column of the caller apart from the operators' own.
    """
    text_hash = F.xxhash64(F.col(text_col))
    return docs.select(F.struct("*").alias("row"),
                       F.coalesce(F.col(id_col).cast("long"), text_hash).alias("key"),
                       text_hash.alias("text_hash"))


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``key``, ``text_hash`` and the whole text (null as empty) of each row."""
    return keyed(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id").select(
        *KEY, F.coalesce("row.text", F.lit("")).alias("text"))


def unpacked(frame: DataFrame, row_columns: list[str], **added: Column) -> DataFrame:
    """The caller's columns again, with ``added`` replacing or following them."""
    kept = [added.pop(c).alias(c) if c in added else F.col("row").getField(c).alias(c) for c in row_columns]
    return frame.select(*kept, *[v.alias(k) for k, v in added.items()])


def sorted_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each value of the first column, which sorts the stream."""
    held: list[pa.RecordBatch] = []
    last = None

    def whole() -> pa.RecordBatch:
        return held[0] if len(held) == 1 else pa.Table.from_batches(held).combine_chunks().to_batches()[0]

    for batch in batches:
        values = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(values)) + 1), len(values)] if len(values) else []
        for start, stop in zip(cuts, cuts[1:]):
            if held and values[start] != last:
                yield whole()
                held = []
            last = values[start]
            held.append(batch.slice(start, stop - start))
    if held:
        yield whole()
