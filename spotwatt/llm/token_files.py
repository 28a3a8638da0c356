"""Corpus token ids in compact files that decode in parallel.

A file is Parquet whose rows are sections: whole documents of about
``SECTION_IDS`` ids, coded by ``rans`` with one frequency table for the section.
``part`` and ``start`` place a section in the corpus: parts follow each other by
number, and ``start`` counts the ids before the section within its part.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spotwatt.llm import rans
from spotwatt.llm.encoding import read_text, text_encoder
from spotwatt.llm.storage import text_slices

# Ids in a section; a longer document makes a longer section.
SECTION_IDS = 1 << 22

FILE_SCHEMA = ("part INT, section INT, start BIGINT, n_ids BIGINT, doc_ids ARRAY<BIGINT>, "
               "doc_lengths ARRAY<BIGINT>, frequencies BINARY, blocks ARRAY<BINARY>")
IDS_SCHEMA = "doc_id BIGINT, part INT, start_in_part BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"


def _sections(batches: Iterator[pa.RecordBatch], definition: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, part = text_encoder(definition), TaskContext.get().partitionId()
    docs, lengths, ids, size, start, section = [], [], [], 0, 0, 0

    def flush() -> pa.RecordBatch:
        table, blocks = rans.encode(np.concatenate(ids))
        columns = [[part], [section], [start], [size], [docs], [np.concatenate(lengths)], [table], [blocks]]
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                 pa.binary(), pa.list_(pa.binary())]
        names = [field.split()[0] for field in FILE_SCHEMA.split(", ")]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    for batch in text_slices(batches):
        found, offsets = encoder.encode(batch.column("text"))
        found = np.insert(found, offsets[1:], np.uint32(end_id))
        ids.append(found)
        docs += batch.column("doc_id").to_pylist()
        lengths.append(np.diff(offsets) + 1)
        size += len(found)
        if size >= SECTION_IDS:
            yield flush()
            start, section = start + size, section + 1
            docs, lengths, ids, size = [], [], [], 0
    if docs:
        yield flush()


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``documents`` (doc_id, text) and write their ids under ``path`` in ascending doc_id order.

    Each document's ids end with ``end_id``; a null or empty text is only that
    id.  A null doc_id comes first, repeated ones are ordered by text.  Texts are
    range-partitioned before they are encoded, so that the sort moves text once
    and no task holds more than its range.
    """
    definition = read_text(tokenizer_file)
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    sections = ordered.mapInArrow(lambda batches: _sections(batches, definition, end_id), FILE_SCHEMA)
    sections.write.option("compression", "none").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            one = batch.slice(row, 1)
            ids = rans.decode(one.column("frequencies")[0].as_py(), one.column("blocks")[0].as_py())
            lengths = one.column("doc_lengths").flatten().to_numpy()
            ends = np.cumsum(lengths)
            raw, begins = memoryview(ids.tobytes()), ends - lengths
            crcs = [zlib.crc32(raw[4 * a: 4 * b]) for a, b in zip(begins.tolist(), ends.tolist())]
            part = np.full(len(lengths), one.column("part")[0].as_py(), np.int32)
            yield pa.record_batch(
                [one.column("doc_ids").flatten(), pa.array(part), pa.array(begins + one.column("start")[0].as_py()),
                 pa.array(lengths), pa.array(crcs, pa.int64())],
                ["doc_id", "part", "start_in_part", "n_tokens", "ids_crc32"])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files and return each document's place in the corpus and its checksum.

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    (with the end id), ``ids_crc32`` (CRC-32 of its ids as little-endian unsigned
    32-bit integers).  Damaged blocks fail the read.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))  # one row for each written file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))
    documents = files.drop("section", "n_ids").mapInArrow(_documents, IDS_SCHEMA)
    return documents.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32")
