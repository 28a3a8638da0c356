"""Finding license notices in text by an exact set-similarity join.

Text is compared in overlapping blocks of words with the templates of known
notices.  A block matches if it holds at least ``threshold`` of a template's
distinct words.  Template words are ordered by how rare they are in the corpus:
a match must hold one of a template's first few (the prefix filter), enough known
words at all (length), and enough of those that follow the first shared one
(position).  What is left is compared in full, so no match is missed.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What stands between words: ASCII characters other than digits and letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that name a license wherever their words follow each other.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Wording of common notices, with the label each stands for.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "Licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
]

# Words from one block's start to the next; blocks are twice as long, so that a
# notice of up to this many words lies whole in one of them.
BLOCK_STEP = 20


def words_of(text: Column) -> Column:
    """Words in order, lower-cased; an empty array for null text."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN), lambda w: w != "")


def template_words(text: str) -> list[str]:
    return sorted({w for w in re.split(_BETWEEN, text.lower()) if w})


def _fuller(text: str, least: int, other: str, threshold: float) -> list[tuple]:
    """How to tell notices of the template ``other`` that hold ``least`` words of ``text`` and more, by each word that ``text`` lacks."""
    own, words = set(template_words(text)), list(dict.fromkeys(w for w in re.split(_BETWEEN, other.lower()) if w))
    if len(own & set(words)) < least:
        return []
    return [(w, words[:i], words[i + 1:], words, math.ceil(threshold * len(words) - 1e-9)) for i, w in enumerate(words) if w not in own]


def _taken(around: Column, fuller: Column) -> Column:
    """The places in ``around`` of the words that notices of ``fuller`` hold: those next to each of its telling words."""
    def words_at(at: Column) -> Column:
        def before(w: Column) -> Column:
            back = F.array_position(F.reverse(F.slice(around, F.lit(1), at)), w)
            return F.when(back > 0, at - back)

        def after(w: Column) -> Column:
            on = F.array_position(F.slice(around, at + 2, F.size(around)), w)
            return F.when(on > 0, at + on)

        places = F.concat(F.transform(fuller["before"], lambda w: F.coalesce(before(w), after(w))),
                          F.transform(fuller["after"], lambda w: F.coalesce(after(w), before(w))))
        near = F.filter(places, lambda i: F.abs(i - at) < 2 * BLOCK_STEP)
        return F.when(F.size(near) + 1 >= fuller["least"], near).otherwise(F.array().cast("array<bigint>"))

    tells = F.filter(F.sequence(F.lit(0), F.size(around) - 1), lambda i: F.get(around, i) == fuller["word"])
    return F.flatten(F.transform(tells, words_at))


def _stands_alone(words: Column) -> Column:
    """Whether a block holds enough of a template's ``words`` that are not those of a notice that fits better."""
    closer = F.exists("closer", lambda other: (F.size(F.array_except(words, other)) == 0)
                      & (F.size(F.array_intersect(other, F.col("known"))) == F.size(words)))
    fuller = F.filter("fuller", lambda other: F.size(F.array_except(words, other["words"])) == 0)
    taken = F.flatten(F.transform(fuller, lambda other: _taken(F.col("around"), other)))
    first = F.least(F.col("start"), F.lit(BLOCK_STEP))
    places = F.filter(F.sequence(first, F.least(first + 2 * BLOCK_STEP, F.size("around")) - 1), lambda i: ~F.array_contains(taken, i.cast("bigint")))
    free = F.array_intersect(words, F.transform(places, lambda i: F.get(F.col("around"), i)))
    return ~closer & F.when(F.col("around").isNull() | (F.size(fuller) == 0), True).otherwise(F.size(free) >= F.col("least"))


def _phrase_starts(words: Column, phrase: str) -> Column:
    """Word numbers (from 0) at which a phrase stands."""
    parts = phrase.split()

    def stands(i: Column) -> Column:
        same = [F.get(words, i + k) == part for k, part in enumerate(parts)]
        return F.coalesce(F.reduce(F.array(*same), F.lit(True), lambda a, b: a & b), F.lit(False))

    return F.when(F.array_contains(words, parts[0]) & F.array_contains(words, parts[-1]),
                  F.filter(F.sequence(F.lit(0), F.size(words)), stands)).otherwise(F.array().cast("array<int>"))


def word_order(documents: DataFrame, templates: list[tuple[str, str]]) -> dict[str, int]:
    """The rank of each template word, rarest first, by the number of documents that hold it."""
    known = sorted({w for _, text in templates for w in template_words(text)})
    held = documents.select(F.explode(F.array_intersect(words_of(F.col("text")), F.lit(known))).alias("word"))
    counts = {r["word"]: r["n"] for r in held.groupBy("word").agg(F.count("*").alias("n")).collect()}  # known words only
    return {w: i for i, w in enumerate(sorted(known, key=lambda w: (counts.get(w, 0), w)))}


def scan_licenses(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES,
                  threshold: float = 0.8) -> DataFrame:
    """Find license phrases and notices in each row's ``text``.

    Returns ``doc_id``, ``n_words``, ``places`` (word numbers at which phrases
    stand, ascending), ``phrase_labels``, ``notices`` (for each template that a
    block matches: its label, the largest share of its words in a block, the word
    number of the first such block, the words found, and whether it is ``alone`` in a
    block: more than part of a notice that fits the same words of the text better).  A null or empty text has no words and
    finds nothing.  Rows that share a ``doc_id`` share their notices.
    """
    order = word_order(documents, templates)
    ranked = sorted(order, key=order.get)
    rows, telling = [], set()  # one row for each word of a template's prefix
    for number, (label, text) in enumerate(templates):
        template = sorted(template_words(text), key=order.get)
        least = math.ceil(threshold * len(template) - 1e-9)
        lead = template[: len(template) - least + 1]
        others = [t for _, t in templates if t != text]
        fuller = [f for other in others for f in _fuller(text, least, other, threshold)]
        closer = [w for w in map(template_words, others) if len(w) < len(template)]
        telling |= {f[0] for f in fuller}
        rows += [(word, number, label, template, lead, least, fuller, closer) for word in lead]
    prefixes = documents.sparkSession.createDataFrame(
        rows, "word STRING, template INT, label STRING, template_words ARRAY<STRING>, lead ARRAY<STRING>, least INT, "
        "fuller ARRAY<STRUCT<word: STRING, before: ARRAY<STRING>, after: ARRAY<STRING>, words: ARRAY<STRING>, least: INT>>, "
        "closer ARRAY<ARRAY<STRING>>")
    leads, shortest = sorted({r[0] for r in rows}), min(r[5] for r in rows)

    texts = documents.select("doc_id", words_of(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(0), F.size("words") - 1, F.lit(BLOCK_STEP))
    # The words around a block serve to tell notices apart, in texts that may hold a fuller one.
    told = F.arrays_overlap("words", F.lit(sorted(telling))) if telling else F.lit(False)
    blocks = texts.where(F.arrays_overlap("words", F.lit(leads))).withColumn("told", told).select("doc_id", F.explode(F.transform(
        starts, lambda at: F.struct(
            at.alias("start"), F.array_intersect(F.lit(ranked), F.slice("words", at + 1, 2 * BLOCK_STEP)).alias("known"),
            F.when(F.col("told"), F.slice("words", F.greatest(at - BLOCK_STEP, F.lit(0)) + 1, 4 * BLOCK_STEP)).alias("around"),
        ))).alias("block")).select("doc_id", "block.*")
    known = F.col("known")
    shared = F.size(F.array_intersect("template_words", known))
    notices = (
        blocks.where(F.size(known) >= shortest)
        .withColumn("word", F.explode(F.array_intersect(known, F.lit(leads))))
        .join(F.broadcast(prefixes), "word")  # as many rows as the templates have words
        .where(F.col("word") == F.get(F.array_intersect("lead", known), F.lit(0)))  # each pair once, at its first shared word
        .where(F.size(known) - F.array_position(known, F.col("word")) + 1 >= F.col("least"))
        .where(shared >= F.col("least"))
        .groupBy("doc_id", "template", "label")
        .agg(F.max(shared / F.size("template_words")).alias("share"), F.min("start").alias("start"),
             F.max_by(F.array_intersect("template_words", known), shared).alias("words"),
             F.max(_stands_alone(F.array_intersect("template_words", known))).alias("alone"))
        .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("label", "share", "start", "words", "alone"))).alias("notices"))
    )
    places = [(label, _phrase_starts(F.col("words"), phrase)) for phrase, label in phrases.items()]
    found = texts.select(
        "doc_id", F.size("words").cast("bigint").alias("n_words"),
        F.array_sort(F.flatten(F.array(*[p for _, p in places]))).alias("places"),
        F.array_compact(F.array(*[F.when(F.size(p) > 0, label) for label, p in places])).alias("phrase_labels"))
    return found.join(notices, "doc_id", "left").withColumn("notices", F.coalesce("notices", F.array()))


def notice_labels(notices: Column) -> Column:
    """The labels of ``notices`` but for those that are only ever part of a notice that fits better."""
    return F.array_distinct(F.transform(F.filter(notices, lambda n: n["alone"]), lambda n: n["label"]))
