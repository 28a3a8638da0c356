"""Finding benchmark items in a corpus, also with other numbers, names or units.

Texts are brought to a template: numbers, units after a number, and names (words
with a capital inside a sentence) become placeholders of their type, one for
each however many words it has.  Capitals tell
no names where a text is all in capitals or in lower case, so items are looked for with
their names spelt out, too.  Windows of plain words and of
template words that documents and benchmark share are joined by hash.  Windows that hold the item's own values
show how much of the item a document repeats; so do those with other values where the
document fills the slots consistently, each value of the item standing for one of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.llm.storage import row_key, staged, text_slices
from spotwatt.llm.words import Words

WINDOW_WORDS = 8
# Items of fewer words are too common to tell a leak.
LEAST_WORDS = 5
# Words of a template window that are not placeholders, at least.
LITERAL_WORDS = 4
# A document repeats an item if it shares this many words in a row or in parts, or all of a shorter item word for word.
# With other values, a shorter item is an everyday phrase.
SHARED_WORDS = 13
# Bits of the filter that spares the join most of the corpus; it fits in 8 MB however large the benchmark is.
FILTER_BITS = 26

UNITS = ("mm cm m km in ft yd mi mg g kg t lb oz ml l kl s ms min h hr hrs hours minutes seconds days weeks months years "
         "percent dollars euros pounds miles meters metres kilometers grams kilograms liters litres watts volts degrees")

NUMBER, NAME, UNIT = (np.uint64(x) for x in (1, 2, 3))

# Forms of windows: plain words, and templates of texts as they stand, as if inside a sentence, and with names spelt out.
PLAIN, TEMPLATE, INSIDE, SPELT_OUT = range(4)

# ``at`` counts words of the form; ``starts`` and ``ends`` count those of the text.  A name is ``known_by`` its last
# word: 'Then Anna' and 'Anna' are the same.
_WINDOWS = ("id BIGINT, form INT, at BIGINT, starts BIGINT, ends BIGINT, window BIGINT, length INT, "
            "values ARRAY<BIGINT>, known_by ARRAY<BIGINT>")


def _unit_hashes() -> np.ndarray:
    return Words(pa.array([UNITS])).hashes


def _in_capitals(words: Words, starts_text: np.ndarray) -> np.ndarray:
    """Words without a small letter that stand next to another such word of their text."""
    data = words.data
    small = (data >= 0x61) & (data <= 0x7A)
    small[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x9F)
    count = np.append(0, np.cumsum(small))
    large = count[words.ends] == count[words.starts]
    large &= (data[words.starts] < 0x30) | (data[words.starts] > 0x39)  # a number is in no case
    both = large[:-1] & large[1:] & ~starts_text[1:]
    return np.append(both, False) | np.append(False, both)


def templates(words: Words, inside: bool = False) -> np.ndarray:
    """The words' hashes with placeholders for numbers, units after a number, and names.

    Texts that stand ``inside`` a sentence, as a quoted question does, do not open one.
    """
    n = len(words.starts)
    if not n:
        return words.hashes
    data, initial = words.data, words.data[words.starts]
    after = data[np.minimum(words.starts + 1, len(data) - 1)]
    number = (initial >= 0x30) & (initial <= 0x39)
    capital = ((initial >= 0x41) & (initial <= 0x5A)) | ((initial == 0xC3) & (after >= 0x80) & (after <= 0x9E))
    # A sentence starts a text, a line, or follows '.', '!', '?' or ':'.
    stops = np.append(0, np.cumsum(np.isin(data, np.frombuffer(b".!?:\n", np.uint8))))
    opens = np.ones(n, bool)
    opens[1:] = stops[words.starts[1:]] > stops[words.ends[:-1]]
    starts_text = np.zeros(n, bool)
    starts_text[words.first[:-1][words.first[:-1] < n]] = True
    opens = opens & ~starts_text if inside else opens | starts_text
    unit = np.zeros(n, bool)
    unit[1:] = number[:-1] & np.isin(words.hashes[1:], _unit_hashes())
    unit &= ~starts_text
    out = np.where(capital & ~opens & ~_in_capitals(words, starts_text), NAME, words.hashes)
    return np.where(unit, UNIT, np.where(number, NUMBER, out))


def _joined(words: Words, template: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a template begin if each number (1,200 or 3.5) and each name (Mary Ann) is one, and a hash of each one's words.

    The parts of a number or name have one character between them.
    """
    gap, between = words.starts[1:] - words.ends[:-1], words.data[words.ends[:-1]]
    joins = (template[1:] == template[:-1]) & ((template[1:] == NUMBER) | (template[1:] == NAME))
    joins &= (gap == 1) | ((gap == 2) & (between == 0xC2)) | ((gap == 3) & (between == 0xE2))
    opens = np.append(True, ~joins)
    opens[words.first[:-1][words.first[:-1] < len(opens)]] = True
    begins = np.flatnonzero(opens)
    part = np.arange(len(opens)) - begins[np.cumsum(opens) - 1]
    return begins, np.add.reduceat(words.hashes * (2 * part + 1).astype(np.uint64), begins)


def _windows(batches: Iterator[pa.RecordBatch], wanted: np.ndarray | None, lengths: list[int]) -> Iterator[pa.RecordBatch]:
    """Windows of the plain words and of the template, those in the filter ``wanted`` only.

    Template windows come with hashes of the original words of their slots (0 elsewhere) and
    have a slot at least; plain ones have no ``values`` and come once for each document.
    Without a filter, texts shorter than a window make one window of all their words.  What
    would differ inside a sentence comes in that form, too, and windows with names also with these spelt out.
    """
    for batch in text_slices(batches, max_bytes=1 << 20):
        words = Words(batch.column("text"))
        ids, sizes = batch.column("id"), np.diff(words.first)
        for length in lengths:
            hashes, at, text = words.windows(words.hashes, length)
            if wanted is None:
                keep = np.flatnonzero((sizes[text] == length) | (length == WINDOW_WORDS))
            else:
                keep = np.flatnonzero(_contains(wanted, hashes))
                order = keep[np.lexsort((hashes[keep], text[keep]))]
                again = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
                keep = order[np.append(True, ~again)[: len(order)]]
            at, text = at[keep] - words.first[text[keep]], text[keep]
            yield _batch(ids, PLAIN, text, at, at, at + length, hashes[keep], length, None)
        if not len(words.starts):
            continue
        template = templates(words)
        forms = {TEMPLATE: template}
        if wanted is None:
            forms |= {INSIDE: templates(words, inside=True), SPELT_OUT: np.where(template == NAME, words.hashes, template)}
        for number, form in forms.items():
            other = np.append(0, np.cumsum(form != template))
            begins, parts = _joined(words, form)
            form, first, begins = form[begins], np.searchsorted(begins, words.first), np.append(begins, len(form))
            slot = form <= UNIT
            known_by = np.where(form == NAME, words.hashes[begins[1:] - 1], parts)
            slots = np.append(0, np.cumsum(slot))
            for length in lengths:
                hashes, at, text = words.windows(form, length, first)
                filled = slots[at + length] - slots[at]
                keep = (filled > 0) & (filled <= length - LITERAL_WORDS)
                if number == INSIDE:
                    keep &= other[words.first[text + 1]] > other[words.first[text]]
                elif number == SPELT_OUT:
                    keep &= other[begins[at + length]] > other[begins[at]]
                keep &= (np.diff(first)[text] == length) | (length == WINDOW_WORDS) if wanted is None else _contains(wanted, hashes)
                hashes, at, text = hashes[keep], at[keep], text[keep]
                values = [np.where(slot, of_slot, np.uint64(0))[at[:, None] + np.arange(length)] for of_slot in (parts, known_by)]
                yield _batch(ids, number, text, at - first[text], begins[at] - words.first[text],
                             begins[at + length] - words.first[text], hashes, length, values)


def _batch(ids: pa.Array, form: int, text: np.ndarray, at: np.ndarray, begin: np.ndarray, end: np.ndarray, hashes: np.ndarray,
           length: int, values: list[np.ndarray] | None) -> pa.RecordBatch:
    n = len(text)
    lists = [pa.nulls(n, pa.list_(pa.int64()))] * 2 if values is None else [pa.ListArray.from_arrays(
        pa.array(np.arange(n + 1, dtype=np.int32) * length), pa.array(v.reshape(-1).view(np.int64))) for v in values]
    return pa.record_batch(
        [ids.take(pa.array(text)), pa.array(np.full(n, form, np.int32)), pa.array(at), pa.array(begin), pa.array(end),
         pa.array(hashes.view(np.int64)), pa.array(np.full(n, length, np.int32)), *lists],
        ["id", "form", "at", "starts", "ends", "window", "length", "values", "known_by"])


def _contains(wanted: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - FILTER_BITS)
    return (wanted[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0


def window_filter(windows: DataFrame) -> np.ndarray:
    """A bit for each value of the first ``FILTER_BITS`` bits of a window's hash; other windows are not in ``windows``.

    Every task sends its own bits, which are merged one task at a time.
    """
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
        for batch in batches:
            place = batch.column("window").to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)
            np.bitwise_or.at(found, place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))
        yield pa.record_batch([pa.array([pa.compress(found.tobytes(), codec="zstd", asbytes=True)])], ["bits"])

    merged = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in windows.select("window").mapInArrow(bits, "bits BINARY").toLocalIterator():
        merged |= np.frombuffer(pa.decompress(bytes(row["bits"]), len(merged), codec="zstd", asbytes=True), np.uint8)
    return merged


def find_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find which items of ``benchmark`` (item_id, text) each of ``documents`` (doc_id, text) repeats.

    Returns one row per document and item: ``doc_id``, ``item_id``, ``item_words``,
    ``shared_words`` (words of the item that shared windows cover) and ``exact``
    (whether all slots hold the item's own values).  Null and empty texts, and
    items of fewer than ``LEAST_WORDS`` words, match nothing; rows that repeat a doc_id or item_id count as one text each.
    """
    spark, lengths = documents.sparkSession, list(range(LEAST_WORDS, WINDOW_WORDS + 1))
    texts = benchmark.select(F.col("item_id").alias("id"), "text").where("text IS NOT NULL")
    items = texts.mapInArrow(lambda b: _windows(b, None, lengths), _WINDOWS)
    used = sorted(r["length"] for r in items.select("length").distinct().collect())  # at most WINDOW_WORDS values
    bits = spark.sparkContext.broadcast(window_filter(items))
    # Stored, as two steps need them and the texts are much larger.
    found = staged(documents.select(F.col("doc_id").alias("id"), "text").where("text IS NOT NULL").mapInArrow(
        lambda b: _windows(b, bits.value, used), _WINDOWS), "item-windows")
    item_words = items.where(F.col("form") == PLAIN).groupBy("id").agg(F.max("ends").alias("item_words"))
    shared = (
        items.select("window", "length", "form", "starts", "ends", F.col("id").alias("item_id"),
                     F.col("at").alias("item_at"), F.col("values").alias("item_values"), F.col("known_by").alias("item_known_by"))
        .join(found.select("window", "length", F.col("id").alias("doc_id"), "at", "values", "known_by"), ["window", "length"])
        .withColumn("shift", F.when(F.col("form") != PLAIN, F.col("at") - F.col("item_at")))
        .withColumn("own", (F.col("form") == PLAIN) | (F.col("values") == F.col("item_values")))
    )
    place = ["doc_id", "item_id", "form", "shift"]
    # At one shift, each item value must stand for one value of the document, or only windows with the item's own values count.
    slots = shared.select(*place, F.explode(F.arrays_zip("item_known_by", "known_by", "item_values", "values")).alias("slot"))
    slots = slots.where("slot.item_values != 0").groupBy(*place, "slot.item_known_by").agg(
        (F.min("slot.known_by") == F.max("slot.known_by")).alias("one"), F.bool_and(F.expr("slot.values = slot.item_values")).alias("own"))
    slots = slots.groupBy(*place).agg(F.bool_and("one").alias("consistent"), F.bool_and("own").alias("exact"))

    def covered(where: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_set(F.when(where, F.sequence("starts", F.col("ends") - 1))))))

    return (
        shared.select(*place, "starts", "ends", "own").distinct().join(slots, place, "left")
        .where(F.col("own") | F.col("consistent"))
        .groupBy("doc_id", "item_id")
        .agg(covered(F.lit(True)).alias("shared_words"), covered(F.col("own")).alias("own_words"),
             F.bool_and(F.coalesce("exact", F.lit(True))).alias("exact"))
        .join(item_words.withColumnRenamed("id", "item_id"), "item_id")
        .where((F.col("shared_words") >= SHARED_WORDS) | (F.col("own_words") >= F.col("item_words")))
        .select("doc_id", "item_id", "item_words", "shared_words", "exact")
    )


def without_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that repeat an item of ``benchmark``; all columns stay.

    Ids may be null, and a text goes only for what it holds itself, not for others under its id.
    """
    found = find_items(documents.select(row_key().alias("doc_id"), "text"), benchmark)
    leaks = found.select(F.col("doc_id").alias("_key")).distinct()
    return documents.withColumn("_key", row_key()).join(leaks, "_key", "left_anti").select(documents.columns)
