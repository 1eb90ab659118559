"""Remove lines that repeat earlier text, judged by windows of three lines."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.repeats import LINES, covered_segments, later_occurrences, runs, segments, without
from riskloom.llm.rows import KEY, keyed, unpacked

WINDOW = 3


def drop_repeated_lines(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """Rows of ``docs`` with repeated lines cut from ``text``, and the cuts in ``removed_lines``.

    Overlapping windows of ``width`` lines are hashed. Where a window occurs in an
    earlier document (by id), or earlier in the same one, its lines go; overlapping
    windows merge into one span. ``removed_lines`` has the spans as offsets in the
    original text, end exclusive.

    Blank lines don't count as lines. Texts with fewer lines than a window, null and
    empty texts stay as they are. Rows without an id rank by the hash of their text;
    rows that repeat an id never cut each other. Other columns pass through; a column
    named ``removed_lines`` is replaced.
    """
    @F.pandas_udf("text string, removed array<struct<start:int,stop:int>>")
    def cut(text: pd.Series, covered: pd.Series) -> pd.DataFrame:
        out = []
        for t, ranges in zip(text, covered):
            if t is None or ranges is None or not len(ranges):
                out.append((t, []))
                continue
            lines = segments(t, LINES)
            spans = [(lines[a][0], lines[b][1]) for a, b in runs(covered_segments(ranges, len(lines)))]
            out.append((without(t, spans), [{"start": a, "stop": b} for a, b in spans]))
        return pd.DataFrame(out, columns=["text", "removed"])

    done = (keyed(docs).join(later_occurrences(docs, LINES, width), KEY, "left")
            .withColumn("cut", cut(F.col("row.text"), F.col("covered"))))
    return unpacked(done, docs.columns, text=F.col("cut.text"), removed_lines=F.col("cut.removed"))
