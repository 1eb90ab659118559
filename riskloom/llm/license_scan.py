"""Find license names, notices and texts in documents by votes on diagonals.

Every template and every document is read as rolling runs of words, each hashed. A run that
both have votes for a diagonal: the distance between its place in the document and its
place in the template. A template that a document quotes puts all its votes on one
diagonal; words that were added or left out move later votes to a neighbouring one, so
neighbours are merged. What is left is verified by the share of the template that voted.

Templates of fewer than four words are matched by pairs of words, others by four words,
because single pairs of a long text occur everywhere. Only built-in functions are used, and
only votes are shuffled, not words or texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.rows import KEY, texts

LETTERS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LONG = 4
#: Share of a passage that must be found, and by how many words parts of it may be displaced.
LEAST, DISPLACED = 0.7, 8
#: Characters of all templates together; their runs of words go to every task.
MOST_TEMPLATES = 1_000_000


@dataclass(frozen=True)
class Template:
    """A ``name`` or ``notice`` counts where it stands word for word, a ``text`` where most of it is found."""

    label: str
    text: str
    kind: str


NAMES = [
    Template("gpl", "gnu general public license", "name"),
    Template("apache", "apache license", "name"),
    Template("cc-by", "cc by", "name"),
    Template("mit", "mit license", "name"),
]

#: Standard notices, and the opening or the grant of common license texts.
PASSAGES = [
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0", "notice"),
    Template("gpl-2.0", "licensed under the GNU General Public License, version 2", "notice"),
    Template("gpl-3.0", "licensed under the GNU General Public License, version 3", "notice"),
    Template("cc-by-4.0", "licensed under CC BY 4.0", "notice"),
    Template("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License", "notice"),
    Template("cc-by-nc-4.0", "licensed under CC BY-NC 4.0", "notice"),
    Template("cc-by-sa-4.0", "licensed under CC BY-SA 4.0", "notice"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files (the \"Software\"), to deal in the Software without restriction", "text"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
             "provided that the following conditions are met", "text"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
             "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies", "text"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "General Public License as published by the Free Software Foundation", "text"),
    Template("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "text"),
    Template("unlicense", "This is free and unencumbered software released into the public domain", "text"),
]


def words(text: Column) -> Column:
    """Runs of digits, lower-cased letters and characters beyond ASCII."""
    return F.array_remove(F.split(F.lower(text), LETTERS), "")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often it is used."""
    return F.transform(F.array(value), use)[0]


def beside(items: Column, step: int, join: Callable[[Column, Column], Column]) -> Column:
    """Join each item with the one ``step`` places on, which is null at the end."""
    return F.zip_with(items, F.slice(items, step + 1, F.greatest(F.size(items) - step, F.lit(0))), join)


def word_runs(rows: DataFrame) -> DataFrame:
    """The columns of ``rows`` but ``words``, with ``place`` and the hashes ``two`` and ``four`` of the words from there on."""
    def both(a: Column, b: Column) -> Column:
        return F.when(b.isNotNull(), F.xxhash64(a, b))

    kept = [c for c in rows.columns if c != "words"]
    pairs = once(F.col("words"), lambda w: beside(w, 1, both))
    runs = once(pairs, lambda p: beside(p, 2, lambda a, b: F.struct(a.alias("two"), both(a, b).alias("four"))))
    return rows.select(*kept, F.posexplode(runs).alias("place", "run")).select(*kept, "place", "run.two", "run.four")


def template_places(spark: SparkSession, templates: list[Template]) -> tuple[DataFrame, DataFrame]:
    """For each hash of two words and of four: the templates and places that have it."""
    if sum(len(t.text) for t in templates) > MOST_TEMPLATES:
        raise ValueError(f"templates have more than {MOST_TEMPLATES} characters; search for them in several calls")
    rows = spark.createDataFrame([(i, t.label, t.kind, t.text) for i, t in enumerate(templates)],
                                 "template int, label string, kind string, text string")
    rows = rows.withColumn("words", words(F.col("text"))).withColumn("size", F.size("words"))
    found = word_runs(rows.drop("text"))
    out = []
    for run, length, fits in (("two", 2, F.col("size") < LONG), ("four", LONG, F.col("size") >= LONG)):
        about = F.struct("template", "label", "kind", "size", F.lit(length).alias("length"), F.col("place").alias("at"))
        out.append(found.where(fits & F.col(run).isNotNull()).groupBy(run).agg(F.collect_list(about).alias(f"{run}_places")))
    return out[0], out[1]


def license_spans(docs: DataFrame, templates: list[Template] | None = None, least: float = LEAST,
                  displaced: int = DISPLACED) -> DataFrame:
    """Every place where a document (``key``, ``text_hash``) has a template.

    Returns ``label``, ``kind``, the words ``start`` and ``stop`` (exclusive), and
    ``share``, the part of the template's runs of words that was found. Names and notices
    are found only as a whole; texts from a share of ``least`` on, with parts of them moved
    by up to ``displaced`` words. Null and empty texts have no spans. Repeated rows count
    once, rows without an id are named by their text, and other columns are ignored.
    Templates have two words or more and ``MOST_TEMPLATES`` characters in all, which bounds
    what is broadcast; more raise an error.
    """
    pairs, fours = template_places(docs.sparkSession, NAMES + PASSAGES if templates is None else templates)
    none = F.array().cast(pairs.schema["two_places"].dataType)
    runs = word_runs(texts(docs).select(*KEY, words(F.col("text")).alias("words")))
    votes = (runs.join(F.broadcast(pairs), "two", "left").join(F.broadcast(fours), "four", "left")
             .where("two_places is not null or four_places is not null")
             .select(*KEY, "place", F.explode(F.concat(F.coalesce("two_places", none), F.coalesce("four_places", none))).alias("t"))
             .select(*KEY, "place", "t.*"))
    about = [*KEY, "template", "label", "kind", "size", "length"]
    diagonals = votes.groupBy(*about, (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.min("place").alias("first"), F.max("place").alias("last"), F.collect_set("at").alias("found"))
    order = Window.partitionBy(*KEY, "template").orderBy("diagonal")
    apart = (F.col("kind") != "text") | (F.col("diagonal") - F.lag("diagonal").over(order) > displaced)
    merged = (diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("span", F.sum("apart").over(order))
              .groupBy(*about, "span").agg(F.min("first").alias("start"), (F.max("last") + F.col("length")).alias("stop"),
                                           F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("n")))
    share = F.col("n") / (F.col("size") - F.col("length") + 1)
    return (merged.withColumn("share", share).where(F.col("share") >= F.when(F.col("kind") == "text", least).otherwise(1.0))
            .select(*KEY, "label", "kind", "start", "stop", "share"))


def license_report(docs: DataFrame) -> DataFrame:
    """The licenses that each document names or quotes.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` of license
    names that stand word for word; ``labels`` of these and of quoted notices and texts;
    ``score``, the largest share of a template that was found, 0 without any.
    """
    start, label = (F.when(F.col("kind") == "name", F.col(c)) for c in ("start", "label"))
    spans = license_spans(docs).groupBy(*KEY).agg(
        F.count(start).alias("n_base"), F.min(start).cast("long").alias("first_word"), F.max(start).cast("long").alias("last_word"),
        F.collect_set(label).alias("base_labels"), F.collect_set("label").alias("labels"), F.max("share").alias("score"))
    sizes = texts(docs.select("doc_id", "text")).select(*KEY, F.size(words(F.col("text"))).cast("long").alias("n_words"))
    listed = [F.array_join(F.array_sort(F.coalesce(c, F.array().cast("array<string>"))), ",").alias(c) for c in ("base_labels", "labels")]
    return sizes.join(spans, KEY, "left").select(
        F.col("key").alias("doc_id"), "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        *listed, F.coalesce("score", F.lit(0.0)).alias("score"))
