"""Formatting conversations as token ids for training on the assistant's turns.

A turn is ``<turn>`` role ``<text>`` text ``</turn>``.  The three marks are ids of
their own beyond the vocabulary, put between roles and texts that were encoded on
their own, so nothing a text says can end a turn.  The same strings inside texts
get a backslash, so that the rendered form can be parsed as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.llm.encoding import read_text, text_encoder
from spotwatt.llm.storage import ragged, text_slices

TURN, TEXT, END = "<turn>", "<text>", "</turn>"
# A mark and the backslashes before it; escaping adds one backslash, reading takes one away.
_MARKS = rf"\\*(?:{TURN}|{TEXT}|{END})"

LEARNED_ROLE = "assistant"
# Ids in a row of formatted output; a longer turn makes a longer row.
ROW_IDS = 1 << 16

FORMATTED = "conv_id BIGINT, n_turns INT, input_ids ARRAY<INT>, loss_mask ARRAY<BOOLEAN>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"({_MARKS})", r"\\$1")


def unescaped(text: str) -> str:
    return re.sub(rf"\\({_MARKS})", r"\1", text)


def _encode_segments(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    encoder = text_encoder(definition, ordinary=True)
    for batch in text_slices(batches):
        columns = []
        for name in ("role", "text"):
            ids, offsets = encoder.encode(batch.column(name))
            columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32))))
        yield pa.record_batch([batch.column("conv_id"), batch.column("turn"), batch.column("learned"), *columns],
                              ["conv_id", "turn", "learned", "role_ids", "text_ids"])


def _row(conversation: int | None, turns: list[tuple], marks: np.ndarray) -> pa.RecordBatch:
    """Splice the turns' ids (role, text, whether learned) with the marks; the mask is a running sum of its edges."""
    roles, texts, learned = zip(*turns)
    role, text = np.array([len(x) for x in roles]), np.array([len(x) for x in texts])
    ends = np.cumsum(role + text + 3)
    starts = ends - (role + text + 3)
    ids = np.empty(ends[-1], np.int32)
    ids[starts], ids[starts + role + 1], ids[ends - 1] = marks
    ids[ragged(starts + 1, role)] = np.concatenate(roles)
    ids[ragged(starts + role + 2, text)] = np.concatenate(texts)
    edges = np.zeros(len(ids) + 1, np.int8)
    own = np.array(learned)
    np.add.at(edges, (starts + role + 2)[own], 1)
    np.add.at(edges, (ends - 1)[own], -1)
    mask = np.cumsum(edges[:-1], dtype=np.int8) > 0
    return pa.record_batch([pa.array([conversation], pa.int64()), pa.array([len(turns)], pa.int32()),
                            pa.array([ids], pa.list_(pa.int32())), pa.array([mask], pa.list_(pa.bool_()))],
                           ["conv_id", "n_turns", "input_ids", "loss_mask"])


def _assemble(batches: Iterator[pa.RecordBatch], marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    current, turns, size = None, [], 0
    for batch in batches:
        roles, texts = batch.column("role_ids"), batch.column("text_ids")
        for i, (conversation, learned) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("conv_id", "learned")))):
            if turns and (conversation != current or size >= ROW_IDS):
                yield _row(current, turns, marks)
                turns, size = [], 0
            current = conversation
            turns.append((roles[i].values.to_numpy(), texts[i].values.to_numpy(), learned))
            size += len(turns[-1][1])
    if turns:
        yield _row(current, turns, marks)


def _marks(definition: str) -> np.ndarray:
    """Ids of the three marks: the first beyond the tokenizer's own."""
    return text_encoder(definition, ordinary=True).tokenizer.get_vocab_size() + np.arange(3)


def format_conversations(conversations: DataFrame, tokenizer_file: str) -> DataFrame:
    """Format ``conversations`` (conv_id, turn, role, text), turns in ascending order.

    Returns rows of whole turns: ``conv_id``, ``n_turns``, ``input_ids`` and
    ``loss_mask``, which is true for the ids of the assistant's texts.  A long
    conversation takes several rows; they follow each other in one partition.
    Null roles and texts are empty, null turns come first, and rows of the same
    turn are ordered by the ids of role and text.  Texts are encoded before they are brought
    together, so a long conversation keeps no single task busy with that.
    """
    definition = read_text(tokenizer_file)
    marks = _marks(definition)
    segments = conversations.select(
        "conv_id", "turn", escaped(F.col("role")).alias("role"), escaped(F.col("text")).alias("text"),
        F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False)).alias("learned"),
    ).mapInArrow(lambda b: _encode_segments(b, definition),
                 "conv_id BIGINT, turn BIGINT, learned BOOLEAN, role_ids ARRAY<INT>, text_ids ARRAY<INT>")
    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role_ids", "text_ids")
    return ordered.mapInArrow(lambda b: _assemble(b, marks), FORMATTED)


def _read(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    decode, marks = text_encoder(definition, ordinary=True).tokenizer.decode_batch, _marks(definition)
    current, state = None, None

    def result() -> pa.RecordBatch:
        n, turns, chars, learned, size = state
        columns = [[current], [n], [turns.hexdigest()], [chars], [learned.hexdigest()], [size]]
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    for batch in batches:
        for i, conversation in enumerate(batch.column("conv_id").to_pylist()):
            if state is None or conversation != current:
                if state is not None:
                    yield result()
                current, state = conversation, [0, sha256(), 0, sha256(), 0]
            ids = batch.column("input_ids")[i].values.to_numpy()
            mask = batch.column("loss_mask")[i].values.to_numpy(zero_copy_only=False)
            begins, middles, ends = (np.flatnonzero(ids == mark) for mark in marks)
            segments = [ids[a + 1: b] for pair in zip(begins, middles, middles, ends) for a, b in (pair[:2], pair[2:])]
            learned = [ids[a + 1: b][mask[a + 1: b]] for a, b in zip(middles, ends)]
            texts = decode([x.tolist() for x in segments + learned], skip_special_tokens=False)
            state[0] += len(begins)
            state[4] += sum(map(len, texts[: len(segments)])) + len(begins) * len(TURN + TEXT + END)
            for role, text in zip(texts[: len(segments): 2], texts[1: len(segments): 2]):
                state[1].update(f"{unescaped(role)}\n{unescaped(text)}\n".encode())
            for text in map(unescaped, texts[len(segments):]):
                state[2] += len(text)
                state[3].update(text.encode())
    if state is not None:
        yield result()


def read_conversations(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """Read back what ``format_conversations`` returned and sum up each conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break, text,
    line break for each turn), ``loss_chars`` and ``loss_sha256`` (of all text under
    the loss mask) and ``formatted_chars`` (of the rendered form).  Conversations are
    read as a stream: a long one never lies in memory.
    """
    definition = read_text(tokenizer_file)
    return formatted.mapInArrow(lambda b: _read(b, definition), (
        "conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, formatted_chars BIGINT"))
