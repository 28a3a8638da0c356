"""Grouping rare spellings with the frequent words they differ from by one character.

The words are put in a trie from their first character on and in another from their
last, and the nodes of both are numbered.  Leaving out a word's character at one
place, or inserting one, leaves the node of what stands before and the node of what
stands after.  Two words that are alike but for one character share such a pair of
numbers, so plain joins on pairs of integers find all of them and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.llm.runs import runs
from spotwatt.llm.storage import staged, text_bytes, text_slices

LEAST_LETTERS = 7
LEAST_COUNT = 2
# A word is taken for another's correct form if it occurs this many times as often.
TIMES_AS_FREQUENT = 10

_NODES = "word STRING, nodes ARRAY<BIGINT>, part INT, kept INT"


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each batch of text holds each word, with A-Z in lower case."""
    for batch in text_slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        small = np.where((data >= 0x41) & (data <= 0x5A), data + np.uint8(0x20), data)
        inside = ((small >= 0x61) & (small <= 0x7A)) | (data == 0xC3)  # C3 leads the letters from À to ÿ
        inside[1:] |= data[:-1] == 0xC3
        counts = pc.value_counts(runs(small, offsets, inside)[0])
        yield pa.record_batch([counts.field("values").cast(pa.string()), counts.field("counts")], ["word", "n"])


def count_words(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Words of all texts and how often they occur (``word``, ``n``).

    A word is a longest run of the letters A-Z, a-z and of the characters from À to ÿ;
    only A-Z are lower-cased.  Shorter and rarer words are left out.
    """
    found = documents.select("text").where("text IS NOT NULL").mapInArrow(_words, "word STRING, n BIGINT")
    counted = found.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= least_count)


def _trie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the trie nodes on each word's path; a task's words come in order.

    A node's number is the place of the character that opens it in the text of all
    words, so words that begin alike share numbers as far as they do.  ``kept`` is how
    many nodes a word shares with the task's first one.
    """
    part = TaskContext.get().partitionId()
    base, before, first = (part + 1) << 40, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        words = batch.column("word").to_pylist()
        # The last word before comes again, with the numbers it has.
        known = [before[0], *words] if before else words
        text = np.frombuffer("".join(known).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, known), np.int64, len(known))
        starts = np.cumsum(lengths) - lengths
        numbers = np.arange(len(text)) + base
        if before:
            numbers[: lengths[0]] = before[1]
        # Words that share their first ``depth`` characters with the one before.
        at, depth = np.arange(1, len(known)), 0
        while len(at):
            at = at[np.minimum(lengths[at], lengths[at - 1]) > depth]
            at = at[text[starts[at] + depth] == text[starts[at - 1] + depth]]
            gaps = np.append(True, np.diff(at) > 1)[: len(at)]
            opener = (at[gaps] - 1)[np.cumsum(gaps) - 1]
            numbers[starts[at] + depth] = numbers[starts[opener] + depth]
            depth += 1
        base += len(text)
        before = known[-1], numbers[starts[-1]:].copy()
        first = numbers[: lengths[0]].copy() if first is None else first
        skipped = len(known) - len(words)
        own = starts[skipped:]
        kept = [int((first[:n] == numbers[s: s + min(n, len(first))]).sum()) for s, n in zip(own, lengths[skipped:])]
        offsets = np.append(own, len(text)) - own[0]
        lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(numbers[own[0]:]))
        yield pa.record_batch([batch.column("word"), lists, pa.array(np.full(len(words), part, np.int32)),
                               pa.array(kept, pa.int32())], ["word", "nodes", "part", "kept"])


def number_nodes(words: DataFrame) -> DataFrame:
    """The numbers of the trie nodes on the path of each distinct ``word``: ``word`` and ``nodes``, one for each character.

    Every task numbers a range of the words in order.  A node whose words lie in
    several ranges gets the number it has in the first; for that, each range's first
    and last words come to the driver.
    """
    tries = staged(words.select("word").repartitionByRange("word").sortWithinPartitions("word").mapInArrow(_trie, _NODES), "trie")
    ends = tries.groupBy("part").agg(F.min("word").alias("first"), F.max(F.struct("word", "nodes", "kept")).alias("last"))
    taken, path, last = [], [], ""
    for row in sorted(ends.collect(), key=lambda r: r["part"]):
        shared = next((i for i, (a, b) in enumerate(zip(last, row["first"])) if a != b), min(len(last), len(row["first"])))
        if shared:
            taken.append((row["part"], path[:shared]))
        kept = min(shared, row["last"]["kept"])
        last, path = row["last"]["word"], path[:kept] + row["last"]["nodes"][kept:]
    earlier = words.sparkSession.createDataFrame(taken, "part INT, earlier ARRAY<BIGINT>")
    shared = F.least(F.size("earlier"), F.col("kept"))
    nodes = F.when(F.col("earlier").isNull(), F.col("nodes")).otherwise(F.concat(
        F.slice("earlier", 1, shared), F.slice("nodes", shared + 1, F.size("nodes"))))
    return tries.join(F.broadcast(earlier), "part", "left").select("word", nodes.alias("nodes"))


def _pairs(last: Column) -> Column:
    """At each place from 0 to ``last``: the nodes before and after it, 0 standing for the root.

    A word's length as ``last`` inserts a character at each place, one less leaves one out.
    """
    def pair(i: Column) -> Column:
        return F.struct(
            F.when(i > 0, F.get("prefixes", i - 1)).otherwise(F.lit(0)).alias("before"),
            F.when(i < last, F.get("suffixes", last - i - 1)).otherwise(F.lit(0)).alias("after"),
            # Leaving out any of several equal characters in a row gives one word: the first stands for all.
            ((i == 0) | (F.get("letters", i) != F.get("letters", i - 1))).alias("opens"))

    return F.transform(F.sequence(F.lit(0), last), pair)


def numbered_words(words: DataFrame) -> DataFrame:
    """Add to ``words`` (word, n) the nodes of both tries, and ``id``, which orders words by their characters."""
    forward = number_nodes(words).withColumnRenamed("nodes", "prefixes")
    backward = number_nodes(words.select(F.reverse("word").alias("word"))).select(
        F.reverse("word").alias("word"), F.col("nodes").alias("suffixes"))
    return words.join(forward, "word").join(backward, "word").withColumn("id", F.element_at("prefixes", -1))


def near_words(numbered: DataFrame) -> DataFrame:
    """All ordered pairs of words that one inserted, deleted or replaced character turns into each other.

    ``numbered`` is the result of :func:`numbered_words`.  Returns ``id``, ``near_id`` and
    the latter's count ``near_n``.  At most as many words share a pair of nodes as
    there are characters, so no group is large.
    """
    length, words = F.char_length("word"), numbered.withColumn("letters", F.split("word", ""))
    without = words.select("id", "n", F.explode(_pairs(length - 1)).alias("p")).select("id", "n", "p.*")
    whole = words.select(F.col("id").alias("near_id"), F.col("n").alias("near_n"), F.explode(_pairs(length)).alias("p"))
    other = without.select(F.col("id").alias("near_id"), F.col("n").alias("near_n"), "before", "after")
    replaced = without.join(other, ["before", "after"]).where("id != near_id")
    shorter = without.where("opens").join(whole.select("near_id", "near_n", "p.before", "p.after"), ["before", "after"])
    return (replaced.select("id", "near_id", "near_n").union(shorter.select("id", "near_id", "near_n"))
            .union(shorter.select("near_id", "id", "n")))


def _followed(forms: DataFrame) -> DataFrame:
    """The end of each word's chain of forms (``id``, ``form_id``); every step doubles how far chains are followed."""
    ends = forms
    while True:
        further = ends.select(F.col("id").alias("form_id"), F.col("form_id").alias("next_id"))
        ends = staged(ends.join(further, "form_id", "left").select(
            "id", F.coalesce("next_id", "form_id").alias("form_id"), F.col("next_id").isNotNull().alias("moved")), "forms")
        if not ends.where("moved").take(1):
            return ends.select("id", "form_id")
        ends = ends.select("id", "form_id")


def group_spellings(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                    times: int = TIMES_AS_FREQUENT) -> DataFrame:
    """Group the words of ``documents`` (text) under the frequent words they are spellings of.

    Returns for each word of :func:`count_words`: ``word``; ``form``, its near word with
    the largest count (ties: the first in code-point order) if that is at least ``times``
    its own count, else null; ``root``, where following forms ends; its count ``n``; ``n_near``,
    the number of words that differ from it by one character; and ``form_n``.
    Null and empty texts have no words.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its variants")
    words = staged(numbered_words(staged(count_words(documents, least_letters, least_count), "words")), "numbered-words")
    best = F.max(F.struct(F.col("near_n").alias("n"), (-F.col("near_id")).alias("id")))
    near = near_words(words).groupBy("id").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = F.col("best.n") >= times * F.col("n")
    found = staged(words.select("id", "word", "n").join(near, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.id")).alias("form_id"), F.when(frequent, F.col("best.n")).alias("form_n")), "near-words")
    roots = _followed(found.where("form_id IS NOT NULL").select("id", "form_id")).select("id", F.col("form_id").alias("root_id"))
    named = found.select(F.col("id").alias("form_id"), F.col("word").alias("form"))
    return (found.join(roots, "id", "left").join(named, "form_id", "left")
            .join(named.select(F.col("form_id").alias("root_id"), F.col("form").alias("root")), "root_id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
