"""Reading corpus tables and staging intermediate results."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwatt.session import shared_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def row_key() -> Column:
    """A key of a document's own, made of its ``doc_id`` and ``text``.

    Ids can be missing or name several texts; only rows that repeat both share a key.
    """
    return F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Later steps then start from stored files: nothing is computed twice, and a
    lost executor costs only its running tasks.
    """
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged_by_key(df: DataFrame, name: str, key: str) -> DataFrame:
    """Like ``staged``, with the rows of each ``key`` kept together.

    A later join on ``key`` reads them as they lie and shuffles only its other side.
    The table that tells Spark so leaves the catalog at once; the files stay.
    """
    spark, path = df.sparkSession, shared_dir(df.sparkSession, name)
    table = path.rpartition("/")[2].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").option("path", path).bucketBy(buckets, key).saveAsTable(table)
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return stored


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``max_bytes`` in each (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_offsets(batch.column(column))[1:]
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else ends[0] - ends[0]
            last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(first, last - first)
            first = last


def text_offsets(texts: pa.Array) -> np.ndarray:
    """Byte offset of each text within the array's bytes, and the total; nulls are empty."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    raw = np.frombuffer(texts.buffers()[1], kind)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    return raw - raw[0]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after another, and each text's offset in them."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    raw = np.frombuffer(texts.buffers()[1], kind)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[raw[0]: raw[-1]], raw - raw[0]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``starts[i] .. starts[i] + lengths[i] - 1`` for every i, one after another."""
    lengths = lengths.astype(np.int64)
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts.astype(np.int64) - before, lengths)


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal integer ``keys``, across record batches; rows come sorted by them."""
    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        waiting = pa.concat_tables([waiting, table]) if waiting else table
        if not waiting.num_rows:
            continue
        values = [waiting.column(k).to_numpy() for k in keys]
        cuts = np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0)) + 1
        for first, last in zip([0, *cuts], cuts):
            yield waiting.slice(first, last - first)
        waiting = waiting.slice(cuts[-1] if len(cuts) else 0)
    if waiting:
        yield waiting
