"""Find license phrases and notices by voting along diagonals.

Every pair of neighbouring words of a text is joined to the places where a
template has the same pair.  Pairs of one copy lie on one diagonal (place in
the text minus place in the template), so counting votes per diagonal finds
copies without comparing texts; neighbouring diagonals are merged where a copy
has words added or left out.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm.common import bind


class Template(NamedTuple):
    """A text to look for; `least` is the share of its word pairs that a copy must hold."""

    label: str
    text: str
    least: float = 0.8


# Short names that count only where all words stand consecutively.
PHRASES = (
    Template("gpl", "gnu general public license", 1.0),
    Template("apache", "apache license", 1.0),
    Template("cc-by", "cc by", 1.0),
    Template("mit", "mit license", 1.0),
)

# Opening sentences of common notices; copies may differ in a few words.
NOTICES = (
    Template("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("apache-notice", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    Template("bsd-notice", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("gpl-notice", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    Template("cc-notice", "this work is licensed under a creative commons attribution"),
    Template("rights-reserved", "all rights reserved", 1.0),
)

NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# How far a copy's diagonal may shift from one part to the next.
SHIFT = 3
# Marks the entry that carries a text's word count.
CLOSING = -1


def license_words(text: Column) -> Column:
    """Runs of ASCII letters (lower-cased), digits and non-ASCII characters."""
    # The two characters whose lower case holds an ASCII letter are not letters A-Z.
    text = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")), F.lit("İ"), F.lit("ı"))
    return F.filter(F.split(F.lower(text), NOT_IN_WORDS), lambda w: w != "")


def _pairs(words: Column) -> Column:
    return F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1))
    )


def template_pairs(docs: DataFrame, templates: tuple[Template, ...]) -> DataFrame:
    """One row per word pair of each template; as small as the template list."""
    rows = [(i, t.label, t.text, t.least) for i, t in enumerate(templates)]
    table = docs.sparkSession.createDataFrame(rows, "template int, label string, body string, least double")
    return table.select(
        "template", "label", "least", F.size(_pairs(license_words(F.col("body")))).alias("n_pairs"), F.posexplode(_pairs(license_words(F.col("body")))).alias("at", "pair")
    )


def scan_licenses(
    docs: DataFrame, phrases: tuple[Template, ...] = PHRASES, notices: tuple[Template, ...] = NOTICES, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document with the license phrases and notices that it holds.

    `n_base` counts the places of `phrases`, `first_word` and `last_word` are
    the smallest and largest of their starts (null without one).  `labels`
    also has those of `notices`.  `score` is the largest share of a template
    found, 0 without any.  Null and empty texts have no words and no labels;
    repeated rows get a result each; other columns are ignored.
    """
    table = template_pairs(docs, phrases + notices)
    closing = docs.sparkSession.createDataFrame([(CLOSING, "", 0.0, 0, 0, 0)], "template int, label string, least double, n_pairs int, at int, pair long")
    paired = bind(
        license_words(F.col(text)),
        lambda words: F.concat(
            F.transform(_pairs(words), lambda h, i: F.struct(i.alias("place"), h.alias("pair"), F.lit(False).alias("closing"))),
            F.array(F.struct(F.size(words).alias("place"), F.lit(0).cast("long").alias("pair"), F.lit(True).alias("closing"))),
        ),
    )
    entries = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), paired.alias("pairs")).select(
        "row", "doc_id", F.inline("pairs")
    )
    table = table.withColumn("closing", F.lit(False)).unionByName(closing.withColumn("closing", F.lit(True)))
    votes = (
        entries.join(F.broadcast(table), ["pair", "closing"])
        .groupBy("row", "doc_id", "template", "label", "least", "n_pairs", (F.col("place") - F.col("at")).alias("diagonal"))
        .agg(F.count(F.lit(1)).alias("votes"), F.min("place").alias("first"), F.max("place").alias("last"))
    )
    # A text's own matches of one template; as many as the text has room for.
    # In order of diagonals, a template's repeated words, whose votes lie far off, do not part a copy.
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    exact = F.col("least") >= 1.0
    apart = (
        exact
        | (F.col("diagonal") - F.lag("diagonal").over(along) > SHIFT)
        | (F.greatest("first", F.lag("first").over(along)) - F.least("last", F.lag("last").over(along)) > F.col("n_pairs"))
    )
    spans = (
        votes.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("starts").over(along))
        .groupBy("row", "doc_id", "template", "label", "least", "n_pairs", "span")
        .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"), F.min("diagonal").alias("diagonal"))
        # A span is a copy when it holds enough of the template and is not much longer than it.
        .withColumn("share", F.least(F.col("votes") / F.greatest("n_pairs", F.lit(1)), F.lit(1.0)))
        .withColumn("copy", (F.col("template") >= 0) & (F.col("share") >= F.col("least")) & (F.col("last") - F.col("first") < 1.5 * F.col("n_pairs")))
    )
    base = F.col("copy") & (F.col("template") < len(phrases))
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    return (
        spans.groupBy("row", "doc_id")
        .agg(
            F.max(F.when(F.col("template") == CLOSING, F.col("diagonal"))).cast("long").alias("n_words"),
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("diagonal"))).cast("long").alias("first_word"),
            F.max(F.when(base, F.col("diagonal"))).cast("long").alias("last_word"),
            joined(F.collect_set(F.when(base, F.col("label")))).alias("base_labels"),
            joined(F.collect_set(F.when(F.col("copy"), F.col("label")))).alias("labels"),
            F.coalesce(F.max(F.when(F.col("copy"), F.col("share"))), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )
