"""Exact search for the vectors with the largest inner products, by a dual-tree search.

Queries and candidates are cut into blocks, and each block is indexed by a cover
tree: a node's points lie within its radius of its centre, and its children cover
them with half that radius.  Two trees are searched together.  A pair of nodes is
left out when no product between them can reach the worst k-th score that the
queries below the one node have so far.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.llm.storage import groups

BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024
# Blocks of queries that a task searches for together; they stay in memory, while candidates pass by.
JOINT_BLOCKS = 64
LEAF = 1024  # points that a node keeps without children
CHILDREN = 16  # at most, of a node
EXACT_FLOAT = 1 << 24  # integers up to here are exact in single precision


@dataclass
class CoverTree:
    """Points in such an order that those of a node follow each other.

    Per node: ``begin`` and ``end`` of its points, its centre's coordinates, its
    radius, and its ``children``.
    """

    ids: np.ndarray
    points: np.ndarray
    begin: list[int]
    end: list[int]
    centre: np.ndarray
    radius: np.ndarray
    children: list[list[int]]

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> CoverTree:
        points = points.astype(np.float64)
        order = np.arange(len(ids))
        begin, end, centre, radius, children = [], [], [], [], []

        def distances(rows: np.ndarray, to: int) -> np.ndarray:
            return np.sqrt(((points[rows] - points[to]) ** 2).sum(1))

        def add(first: int, last: int, middle: int) -> int:
            node, rows = len(begin), order[first:last].copy()
            away = distances(rows, middle)
            for values, value in ((begin, first), (end, last), (centre, middle), (radius, float(away.max())), (children, [])):
                values.append(value)
            if last - first > LEAF and radius[node] > 0:
                # Greedy cover: the farthest point not yet within half the radius opens the next child.
                nearest, owner, middles = away, np.zeros(len(rows), np.int64), [middle]
                while nearest.max() > radius[node] / 2 and len(middles) < CHILDREN:
                    middles.append(int(rows[nearest.argmax()]))
                    new = distances(rows, middles[-1])
                    owner[new < nearest] = len(middles) - 1
                    nearest = np.minimum(nearest, new)
                by_owner = np.argsort(owner, kind="stable")
                order[first:last] = rows[by_owner]
                edges = first + np.append(0, np.cumsum(np.bincount(owner, minlength=len(middles))))
                children[node] = [add(int(a), int(b), m) for a, b, m in zip(edges, edges[1:], middles) if a < b]
            return node

        add(0, len(ids), 0)
        return cls(ids[order], points[order], begin, end, points[centre], np.array(radius), children)


class Best:
    """The ``k`` best candidates of each query so far: higher scores first, then smaller ids."""

    def __init__(self, queries: int, k: int):
        self.score = np.full((queries, k), -np.inf)
        self.id = np.full((queries, k), np.iinfo(np.int64).max)

    def offer(self, first: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Consider candidates for the queries from ``first`` on, by rows of ``scores``; those of minus infinity are none."""
        k, worst = self.score.shape[1], self.score[first: first + len(scores), -1]
        rows = np.flatnonzero(scores.max(1) >= worst)
        if not len(rows):
            return
        scores, least = scores[rows], worst[rows]
        if len(ids) > k:  # of these candidates, too, only the k best count
            least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
        row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        score, found = scores[row, column].astype(np.float64), ids[column]
        better = (score > worst[rows[row]]) | (found < self.id[first + rows[row], -1])
        row = np.concatenate([row[better], np.repeat(np.arange(len(rows)), k)])
        score = np.concatenate([score[better], self.score[first + rows].reshape(-1)])
        found = np.concatenate([found[better], self.id[first + rows].reshape(-1)])
        order = np.lexsort((found, -score, row))
        count = np.bincount(row, minlength=len(rows))
        top = order[(np.cumsum(count) - count)[:, None] + np.arange(k)]
        self.score[first + rows], self.id[first + rows] = score[top], found[top]


def search(queries: CoverTree, candidates: CoverTree, best: Best) -> None:
    """Add the ``candidates`` to the best of ``queries``, the most promising pairs of nodes first."""
    query_norm = np.sqrt((queries.centre**2).sum(1))
    norm = np.sqrt((candidates.centre**2).sum(1))
    # No sum within a product exceeds the product of the lengths.
    longest = (query_norm[0] + queries.radius[0]) * (norm[0] + candidates.radius[0])
    precision = np.float32 if longest < EXACT_FLOAT else np.float64
    asked, offered = queries.points.astype(precision), candidates.points.astype(precision)
    own = np.flatnonzero(np.isin(candidates.ids, queries.ids))

    def bound(q: np.ndarray, c: np.ndarray) -> np.ndarray:
        product = (queries.centre[q] * candidates.centre[c]).sum(1)
        most = product + queries.radius[q] * norm[c] + candidates.radius[c] * (query_norm[q] + queries.radius[q])
        return most + 1e-9 * np.abs(most) + 1  # beyond rounding

    waiting = [(-float(bound(np.array([0]), np.array([0]))[0]), 0, 0)]
    while waiting:
        most, q, c = heapq.heappop(waiting)
        rows, columns = slice(queries.begin[q], queries.end[q]), slice(candidates.begin[c], candidates.end[c])
        if -most < best.score[rows, -1].min():
            continue
        below_q, below_c = queries.children[q] or [q], candidates.children[c] or [c]
        if below_q == [q] and below_c == [c]:
            scores = asked[rows] @ offered[columns].T
            for at in own[(own >= columns.start) & (own < columns.stop)]:
                scores[queries.ids[rows] == candidates.ids[at], at - columns.start] = -np.inf
            best.offer(queries.begin[q], scores, candidates.ids[columns])
            continue
        pairs_q, pairs_c = np.repeat(below_q, len(below_c)), np.tile(below_c, len(below_q))
        for entry in zip((-bound(pairs_q, pairs_c)).tolist(), pairs_q.tolist(), pairs_c.tolist()):
            heapq.heappush(waiting, entry)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The vectors of each block, which come one after another, as one row; in the shortest integers that hold them."""
    for group in groups(batches, ["dims", "block"]):
        vectors = group.column("vector").combine_chunks().flatten().to_numpy()
        least, most = vectors.min(), vectors.max()
        kind = next(t for t in (np.int16, np.int32, np.int64) if np.iinfo(t).min <= least and most <= np.iinfo(t).max)
        yield pa.record_batch(
            [pa.array([group.column("dims")[0].as_py()], pa.int32()), pa.array([group.column("block")[0].as_py()], pa.int64()),
             pa.array([group.column("vec_id").to_numpy().tobytes()]), pa.array([vectors.astype(kind).tobytes()])],
            ["dims", "block", "ids", "vectors"])


def _blocks(vectors: DataFrame, size: int) -> tuple[DataFrame, int]:
    """``vectors`` in rows of about ``size``, and the number of those; ids decide the block."""
    count = max(1, -(-vectors.count() // size))
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count)))
    return dealt.repartition("dims", "block").sortWithinPartitions("dims", "block").mapInArrow(
        _packed, "dims INT, block BIGINT, ids BINARY, vectors BINARY"), count


def _tree(dims: int, ids: bytes, vectors: bytes) -> CoverTree:
    own = np.frombuffer(ids, np.int64)
    width = len(vectors) // (len(own) * dims)
    return CoverTree.build(own, np.frombuffer(vectors, f"i{width}").reshape(len(own), dims))


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The best of each part's candidates; in a part, which is one run of rows, the queries come first."""
    part, asked = None, []

    def found() -> Iterator[pa.RecordBatch]:
        for queries, best in asked:
            real = best.score > -np.inf
            yield pa.record_batch([pa.array(np.repeat(queries.ids, real.sum(1))), pa.array(best.id[real]),
                                   pa.array(best.score[real].astype(np.int64))], ["query_id", "vec_id", "score"])

    for batch in batches:
        for row in range(batch.num_rows):
            dims, joint, piece, offered, ids, vectors = (
                batch.column(c)[row].as_py() for c in ("dims", "joint", "slice", "offered", "ids", "vectors"))
            if part != (dims, joint, piece):
                yield from found()
                part, asked = (dims, joint, piece), []
            if not offered:
                queries = _tree(dims, ids, vectors)
                asked.append((queries, Best(len(queries.ids), k)))
            elif asked:
                candidates = _tree(dims, ids, vectors)
                for queries, best in asked:
                    search(queries, candidates, best)
    yield from found()


def top_products(vectors: DataFrame, is_query: str, k: int) -> DataFrame:
    """The ``k`` highest integer inner products of each query among ``vectors`` (vec_id, vector).

    ``vector`` holds integers whose products stay below 2 ** 53 in sum, and
    ``is_query`` is a condition on ``vec_id``.  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``: all other vectors if there are fewer than
    ``k``, ties to the smaller id.  Vectors of different length are not compared;
    null vectors and vectors with a null take no part.

    Candidates are dealt to as many tasks as there are shuffle partitions.  Each task
    holds up to ``JOINT_BLOCKS`` blocks of queries, lets its candidates pass by, block by block, and keeps
    only the best.  So every candidate travels once for that many queries.
    """
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    whole = vectors.select("vec_id", F.col("vector").cast("array<bigint>").alias("vector"), F.size("vector").alias("dims"))
    whole = whole.where("vec_id IS NOT NULL AND vector IS NOT NULL AND dims > 0 AND NOT exists(vector, x -> x IS NULL)")
    queries, query_blocks = _blocks(whole.where(is_query), BLOCK_QUERIES)
    candidates, blocks = _blocks(whole, BLOCK_VECTORS)
    joints, slices = -(-query_blocks // JOINT_BLOCKS), min(partitions, blocks)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))

    asked = queries.select("dims", F.pmod("block", F.lit(joints)).alias("joint"), every(slices).alias("slice"),
                           F.lit(False).alias("offered"), "ids", "vectors")
    offered = candidates.select("dims", every(joints).alias("joint"), F.pmod("block", F.lit(slices)).alias("slice"),
                                F.lit(True).alias("offered"), "ids", "vectors")
    tasks = joints * slices
    met = asked.unionByName(offered).repartitionById(tasks, (F.col("joint") * slices + F.col("slice")).cast("int"))
    found = met.sortWithinPartitions("dims", "joint", "slice", "offered").mapInArrow(
        lambda b: _search(b, k), "query_id BIGINT, vec_id BIGINT, score BIGINT")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
