"""Joining similar texts with MinHash signatures.

Texts are compared as sets of word shingles.  Each set has a signature of MinHash
codes, which makes it a leaf in each tree of a forest: a tree is a prefix trie over
codes of its own, kept as a sorted list of leaves.  Sets are compared from the
longest common prefixes up.  Prefixes are shortened code by code, where sets are
left to connect, until the trees together find a pair at the threshold with
the target recall.  Sets whose signatures agree enough form clusters, and within a
cluster every pair is verified on the shingles themselves.

A cluster of n sets can hold n * n / 2 links, so links are never listed: they are
counted where they are found, and only as many of them travel as it takes to
connect their sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.llm.components import connected_components
from spotwatt.llm.storage import groups, row_key, staged, text_slices
from spotwatt.llm.words import Words, mixed

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 20
DEPTH = 8  # codes of a leaf; common prefixes are at most this long
TARGET_RECALL = 0.999
# Signatures may agree this many standard deviations less than expected at the threshold.
DEVIATIONS = 4.0
# Sets compared with each other in one go; larger groups are dealt out in parts.
COMPARED_SETS = 512

_ODD = np.uint32(0x9E3779B1)


def shortest_prefix(threshold: float, trees: int = TREES, depth: int = DEPTH, target: float = TARGET_RECALL) -> int:
    """The length at which shortening ends: there the forest finds pairs at ``threshold`` with the target recall."""
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < target:
        depth -= 1
    return depth


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes; a text of fewer words is one shingle, one without words has none."""
    words = Words(texts)
    hashes, _, text = words.windows(words.hashes, SHINGLE_WORDS)
    ends = np.searchsorted(text, np.arange(len(texts) + 1))
    for i in range(len(texts)):
        if ends[i] < ends[i + 1]:
            yield np.unique(hashes[ends[i]: ends[i + 1]])
        else:
            value = np.uint64(0)
            for word in words.hashes[words.first[i]: words.first[i + 1]]:
                value = mixed(np.atleast_1d(value ^ word))[0]
            yield np.array([value] if words.first[i] < words.first[i + 1] else [], np.uint64)


def _set_id(shingles: np.ndarray) -> int:
    return int(mixed(np.atleast_1d(mixed(shingles).sum(dtype=np.uint64)))[0].astype(np.int64))


def _signature(shingles: np.ndarray, salts: np.ndarray, factors: np.ndarray) -> bytes:
    """A byte of each MinHash value."""
    lowest = np.full(len(salts), 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for first in range(0, len(short), 2048):
        part = (short[first: first + 2048, None] ^ salts) * factors
        np.minimum(lowest, part.min(axis=0), out=lowest)
    return ((lowest * _ODD) >> np.uint32(24)).astype(np.uint8).tobytes()


def _features(batches: Iterator[pa.RecordBatch], codes: int) -> Iterator[pa.RecordBatch]:
    random = np.random.default_rng(1)
    salts = random.integers(0, 1 << 32, codes, np.uint32)
    factors = random.integers(0, 1 << 32, codes, np.uint32) | np.uint32(1)
    for batch in text_slices(batches, max_bytes=1 << 20):
        ids, signatures = [], []
        for shingles in _shingle_sets(batch.column("text")):
            ids.append(_set_id(shingles) if len(shingles) else None)
            signatures.append(_signature(shingles, salts, factors) if len(shingles) else None)
        yield pa.record_batch([batch.column("doc_id"), batch.column("text_key"), pa.array(ids, pa.int64()),
                               pa.array(signatures, pa.binary())], ["doc_id", "text_key", "set_id", "codes"])


def _dealt(rows: DataFrame, group: str) -> DataFrame:
    """Bring the sets of each ``group`` together so that any two of them meet once.

    Lone sets go.  A group of many sets is split in parts, and each pair of parts
    (``low``, ``high``) is compared on its own.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("n")).where("n > 1").select(
        group, F.ceil(F.col("n") / COMPARED_SETS).cast("int").alias("parts"))
    return (
        rows.join(sizes, group)
        .withColumn("part", F.pmod(F.xxhash64("set_id"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
        .drop("parts", "other")
    )


def _sides(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the two parts that a group compares; the same rows if it is one part."""
    part, low, high = (group.column(c).to_numpy() for c in ("part", "low", "high"))
    return np.flatnonzero(part == low[0]), np.flatnonzero(part == high[0])


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row connected to each of ``n`` rows by the links ``a``-``b``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _connect(root: np.ndarray, codes: np.ndarray, branch: np.ndarray, least: int) -> None:
    """Give rows of different branches one ``root`` if their ``codes`` agree in ``least`` places, or if others connect them."""
    for i in range(len(root) - 1):
        if (root == root[0]).all():
            return
        others = i + 1 + np.flatnonzero((root[i + 1:] != root[i]) & (branch[i + 1:] != branch[i]))
        alike = others[(codes[others] == codes[i]).sum(axis=1) >= least]
        if len(alike):
            joined = np.append(root[alike], root[i])
            root[np.isin(root, joined)] = joined.min()


def _climb(leaves: np.ndarray, codes: np.ndarray, least: int) -> np.ndarray:
    """Connect the sorted ``leaves`` of a subtree, from its deepest nodes to its top; returns each leaf's root.

    Any two leaves meet once, at the node where they part, and only if nothing
    deeper has connected them.
    """
    shared = np.logical_and.accumulate(leaves[1:] == leaves[:-1], axis=1).sum(axis=1)
    root = np.arange(len(leaves))
    for length in np.unique(shared)[::-1]:
        branch = np.append(0, np.cumsum(shared <= length))
        cuts = np.flatnonzero(np.concatenate([[True], shared < length, [True]]))
        for first, last in zip(cuts[:-1], cuts[1:]):
            _connect(root[first:last], codes[first:last], branch[first:last], least)
    return root


def _alike(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Links that connect the sets of a subtree whose signatures agree in ``least`` codes."""
    for group in groups(batches, ["subtree", "low", "high"]):
        leaves, codes = (np.frombuffer(b"".join(group.column(c).to_pylist()), np.uint8).reshape(group.num_rows, -1)
                         for c in ("leaf", "codes"))
        root, ids = _climb(leaves, codes, least), group.column("set_id").to_numpy()
        linked = root != np.arange(len(root))
        if linked.any():
            yield pa.record_batch([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])


def find_clusters(sets: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Clusters of ``sets`` (set_id, codes) whose members may have links: ``set_id`` and ``cluster``.

    A subtree holds the leaves that share the shortest prefix of a tree.  Subtrees are dealt
    to tasks and sorted there, which lays out all their nodes.
    """
    codes, expected = TREES * DEPTH, threshold + (1 - threshold) / 256
    least = int(codes * expected - DEVIATIONS * (codes * expected * (1 - expected)) ** 0.5)

    def part(tree: Column, length: int) -> Column:
        return F.substring(F.col("codes"), tree * DEPTH + 1, F.lit(length))

    subtrees = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda tree: F.struct(
        tree.alias("tree"), F.xxhash64(tree, part(tree, shortest_prefix(threshold))).alias("subtree")))
    leaves = (_dealt(sets.select("set_id", F.inline(subtrees)), "subtree").join(sets, "set_id")
              .withColumn("leaf", part(F.col("tree"), DEPTH)).drop("tree"))
    alike = (leaves.repartition("subtree", "low", "high").sortWithinPartitions("subtree", "low", "high", "leaf")
             .mapInArrow(lambda b: _alike(b, least), "a BIGINT, b BIGINT"))
    return connected_components(alike, "clusters").withColumnsRenamed({"node": "set_id", "component": "cluster"})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, max_bytes=1 << 20):
        sets = [s for s in _shingle_sets(batch.column("text")) if len(s)]
        yield pa.record_batch([pa.array([_set_id(s) for s in sets], pa.int64()),
                               pa.array([s.tobytes() for s in sets], pa.binary())], ["set_id", "shingles"])


def _verified(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Per set: the texts it links to within a group, and a set that connects it to them."""
    for group in groups(batches, ["cluster", "low", "high"]):
        sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        left, right = _sides(group)
        others = np.concatenate([numbers[starts[i]: starts[i] + sizes[i]] for i in right] or [numbers[:0]])
        firsts = np.cumsum(sizes[right]) - sizes[right]
        marked, links = np.zeros(len(numbers), bool), []
        for i in left if len(right) else []:
            own = numbers[starts[i]: starts[i] + sizes[i]]
            marked[own] = True
            both = np.add.reduceat(marked[others], firsts, dtype=np.int64)
            marked[own] = False
            alike = right[both >= threshold * (sizes[i] + sizes[right] - both) - 1e-9]
            links.append(np.stack([np.full(len(alike), i), alike]))
        a, b = np.concatenate(links, axis=1) if links else np.zeros((2, 0), np.int64)
        a, b = a[a != b], b[a != b]
        texts, ids = group.column("n_texts").to_numpy(), group.column("set_id").to_numpy()
        found = np.bincount(a, texts[b], len(ids))
        if group.column("low")[0] != group.column("high")[0]:  # else each link was met from both ends
            found += np.bincount(b, texts[a], len(ids))
        root = _roots(len(ids), a, b)
        linked = found > 0
        if linked.any():
            yield pa.record_batch([pa.array(ids[linked]), pa.array(found[linked].astype(np.int64)), pa.array(ids[root[linked]])],
                                  ["set_id", "n_links", "root"])


def similar_documents(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Class ``documents`` (doc_id, text) by the similarity of their texts.

    Returns for each row ``doc_id``, ``class_id`` and ``n_links``: the number of
    different texts whose shingles have a Jaccard similarity of at least
    ``threshold`` with its own.  A class is what links and equal texts connect,
    named by its smallest doc_id.  Texts of fewer words than a shingle are one
    shingle; texts without words link to none but share a class with equal ones;
    a null text is a class of its own.
    """
    texts = documents.select("doc_id", "text", F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_key"))
    members = staged(texts.mapInArrow(
        lambda b: _features(b, TREES * DEPTH), "doc_id BIGINT, text_key BIGINT, set_id BIGINT, codes BINARY"), "signatures")
    members = members.withColumn("set_id", F.coalesce("set_id", "text_key"))
    sets = staged(
        members.where("set_id IS NOT NULL")
        .groupBy("set_id", "text_key").agg(F.min("doc_id").alias("doc_id"), F.min("codes").alias("codes"))
        .groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.min("codes").alias("codes"), F.count("*").alias("n_texts")),
        "sets")
    near = find_clusters(sets.where("codes IS NOT NULL").select("set_id", "codes"), threshold).join(sets.drop("codes"), "set_id")
    shingles = (documents.select("doc_id", "text").join(near.select("doc_id"), "doc_id", "left_semi").select("text")
                .mapInArrow(_sets, "set_id BIGINT, shingles BINARY").dropDuplicates(["set_id"]))
    links = staged(
        _dealt(near.select("set_id", "cluster", "n_texts"), "cluster").join(shingles, "set_id")
        .repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high")
        .mapInArrow(lambda b: _verified(b, threshold), "set_id BIGINT, n_links BIGINT, root BIGINT"), "links")
    linked = connected_components(links.select(F.col("set_id").alias("a"), F.col("root").alias("b")), "classes")
    linked = linked.withColumnRenamed("node", "set_id").join(sets.select("set_id", "doc_id"), "set_id")
    names = linked.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    classed = (
        sets.join(linked.join(names, "component").select("set_id", "class_id"), "set_id", "left").join(counts, "set_id", "left")
        .select("set_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                (F.coalesce("n_links", F.lit(0)) + F.col("n_texts") - 1).alias("n_links")))
    return members.select("doc_id", "set_id").join(classed, "set_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_of_each_class(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One of ``documents`` (doc_id, text) of each class, that of the smallest doc_id; all columns stay.

    Rows that repeat both doc_id and text count as one document.  Ids may be null, and
    different texts under one id are different documents.
    """
    keyed = documents.select(row_key().alias("_key"), "doc_id", "text")
    classes = similar_documents(keyed.select(F.col("_key").alias("doc_id"), "text"), threshold)
    first = (keyed.select("_key", "doc_id").join(classes.select(F.col("doc_id").alias("_key"), "class_id").distinct(), "_key")
             .groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key")).alias("first")))
    return (documents.withColumn("_key", row_key()).join(first.select("first._key"), "_key", "left_semi")
            .dropDuplicates(["_key"]).select(documents.columns))
