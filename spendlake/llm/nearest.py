"""Approximate nearest vectors by inner product, with a forest of random-projection trees.

Each tree halves the vectors again and again by a plane between two random
vectors, down to leaves. A query walks all trees through one priority queue:
the node whose region lies nearest to the query comes first, whichever tree
it is in, until the leaves reached hold enough vectors. These candidates are
then ranked by their exact inner product in double precision.

Inner products become distances by one more coordinate that gives every
vector the same length. The planes are fitted on a bounded sample; every
vector is put into a leaf of every tree. The queries go to the executors in
blocks, with one bit for each leaf that they reached, and every task compares
its own vectors leaf by leaf with the queries there. So vectors are never
shuffled and no leaf is too large: only the best of each task move on. One
block is ranked and let go before the next, so the driver's memory does not
grow with the number of queries.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.llm.storage import stored

FOUND = "query_id long, vec_id long, score double"
QUERIES = "vec_id long, vector binary, leaves binary"
PAIRS = 65_536


@dataclass
class Forest:
    """Trees as arrays over their inner nodes; a negative child -1 - n is leaf n."""

    planes: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    roots: list[int]
    leaf_share: np.ndarray
    longest: float

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with the coordinate that brings them all to the longest one's length."""
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return np.concatenate((vectors, rest[:, None]), axis=1)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector (rows) in each tree (columns)."""
        lifted = self.lifted(vectors)
        out = np.zeros((len(vectors), len(self.roots)), np.int64)
        for tree, root in enumerate(self.roots):
            at = np.full(len(vectors), root)
            while (inner := np.flatnonzero(at >= 0)).size:
                node = at[inner]
                above = np.einsum("ij,ij->i", lifted[inner], self.planes[node]) > self.offsets[node]
                at[inner] = self.children[node, above.astype(int)]
            out[:, tree] = -1 - at
        return out

    def search(self, query: np.ndarray, share: float) -> list[int]:
        """The leaves nearest to a query, until they hold ``share`` of all vectors in each tree's terms."""
        point = np.append(query * (self.longest / np.linalg.norm(query)), 0.0)
        queue = [(0.0, root) for root in self.roots]
        found, held = [], 0.0
        while queue and held < share:
            cost, node = heapq.heappop(queue)
            while node >= 0:
                margin = float(self.planes[node] @ point) - self.offsets[node]
                near, far = self.children[node, 1 if margin > 0 else 0], self.children[node, 0 if margin > 0 else 1]
                heapq.heappush(queue, (cost + margin * margin, int(far)))
                node = int(near)
            found.append(-1 - node)
            held += self.leaf_share[-1 - node]
        return found


def grow_forest(sample: np.ndarray, longest: float, trees: int, leaves: int, seed: int = 7) -> Forest:
    """Trees over a sample of vectors with about ``leaves`` leaves each."""
    random = np.random.default_rng(seed)
    forest = Forest(np.zeros((0, 0)), np.zeros(0), np.zeros((0, 2), int), [], np.zeros(0), longest)
    lifted = forest.lifted(sample)
    planes, offsets, children, shares = [], [], [], []
    smallest = max(len(sample) / max(leaves, 1), 2)

    def grow(rows: np.ndarray) -> int:
        if len(rows) > smallest:
            a, b = lifted[random.choice(rows, 2, replace=False)]
            plane = a - b
            if (length := np.linalg.norm(plane)) > 0:
                heights = lifted[rows] @ (plane / length)
                offset = float(np.median(heights))
                above = heights > offset
                if above.any() and not above.all():
                    node = len(planes)
                    planes.append(plane / length)
                    offsets.append(offset)
                    children.append((0, 0))
                    children[node] = (grow(rows[~above]), grow(rows[above]))
                    return node
        shares.append(len(rows) / len(sample))
        return -len(shares)

    forest.roots = [grow(np.arange(len(sample))) for _ in range(trees)]
    forest.planes = np.array(planes) if planes else np.zeros((0, lifted.shape[1]))
    forest.offsets, forest.leaf_share = np.array(offsets), np.array(shares)
    forest.children = np.array(children).reshape(-1, 2)
    return forest


def _best(rows: tuple[np.ndarray, np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of (query, vec_id, score) rows, the k best of each query, each vector once."""
    query, ids, score = rows
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    new = np.concatenate(([True], (query[1:] != query[:-1]) | (ids[1:] != ids[:-1])))[: len(query)]
    query, ids, score = query[new], ids[new], score[new]
    first = np.searchsorted(query, query, "left")
    keep = np.arange(len(query)) - first < k
    return query[keep], ids[keep], score[keep]


@dataclass
class QueryBlock:
    """Queries with the leaves that they reached: a bit for each leaf, with those of one leaf side by side."""

    ids: np.ndarray
    vectors: np.ndarray
    reached: np.ndarray

    def at_leaf(self, leaf: int) -> np.ndarray:
        """Places of the queries that reached a leaf."""
        return np.flatnonzero(self.reached[:, leaf >> 3] & (128 >> (leaf & 7)))


def rank_leaves(forest: Forest, block: QueryBlock, ids: np.ndarray, vectors: np.ndarray, best, k: int):
    """Merge the vectors that share a leaf with a query into ``best``, its rows (query, vec_id, score) so far.

    Pairs are scored at most about ``PAIRS`` at a time, and those that cannot
    be among a query's k best go at once, so memory does not grow with a leaf.
    """
    leaves = forest.leaves(vectors)
    slack = 1e-9 * forest.longest**2  # a matrix product may round a score otherwise than a single product

    def lowest_kept(best) -> np.ndarray:
        """Each query's k-th best score so far."""
        lowest = np.full(len(block.ids), -np.inf)
        full = np.flatnonzero(np.bincount(best[0], minlength=len(block.ids)) == k)
        lowest[full] = best[2][np.searchsorted(best[0], full, "right") - 1]
        return lowest

    def merged(best, pairs):
        query, row = (np.concatenate(p) for p in zip(*pairs))
        other = block.ids[query] != ids[row]
        query, row = query[other], row[other]
        score = (block.vectors[query] * vectors[row]).sum(axis=1)
        return _best(tuple(np.concatenate(p) for p in zip(best, (query, ids[row], score))), k)

    lowest, pairs, waiting = lowest_kept(best), [], 0
    for tree in range(leaves.shape[1]):
        order = np.argsort(leaves[:, tree], kind="stable")
        cuts = np.flatnonzero(np.diff(leaves[order, tree])) + 1
        for rows in np.split(order, cuts):
            at_leaf = block.at_leaf(int(leaves[rows[0], tree]))
            step = max(PAIRS // len(rows), 1)
            for start in range(0, len(at_leaf), step):
                queries = at_leaf[start : start + step]
                scores = block.vectors[queries] @ vectors[rows].T
                q, r = np.nonzero(scores >= lowest[queries, None] - slack)
                pairs.append((queries[q], rows[r]))
                waiting += len(q)
                if waiting >= PAIRS:
                    best = merged(best, pairs)
                    lowest, pairs, waiting = lowest_kept(best), [], 0
    return merged(best, pairs) if pairs else best


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, only finite components, not all of them zero."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    trees: int = 6,
    leaf_rows: int = 64,
    share: float = 1.3,
    sample_rows: int = 20_000,
    block_queries: int = 20_000,
    chunk_rows: int = 16_384,
) -> DataFrame:
    """The k nearest other vectors found for each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id (long) and embedding. The score is the inner
    product in double precision; equal scores rank the smaller vec_id first.
    Vectors that are not ``usable`` take no part, nor do those of another
    length than most, nor rows without a vec_id. Rows that repeat a vec_id
    count as one candidate, with their best score.

    Up to ``sample_rows`` vectors, picked by hash, fit the trees. ``share``
    says how large a part of all vectors the leaves reached may hold, over all
    trees together: vectors without any cluster need most of it, clustered
    ones far less.
    """
    spark = vectors.sparkSession
    usual = F.col("vec_id").isNotNull() & usable(F.col("embedding"))
    rows = vectors.where(usual).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("is_query")
    )
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    sizes = rows.groupBy(F.size("embedding").alias("n")).agg(F.count(F.lit(1)).alias("rows"), F.max(norm).alias("longest"))
    most = sizes.orderBy(F.desc("rows"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if most is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("embedding") == most["n"])
    picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("embedding").limit(sample_rows).toArrow()
    sample = _matrix(picked.column("embedding").combine_chunks())
    # As many leaves as the sample can tell apart.
    leaves = min(-(-most["rows"] // leaf_rows), max(len(sample) // 8, 1))
    forest = spark.sparkContext.broadcast(grow_forest(sample, most["longest"], trees, leaves))

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch.column("embedding")) if len(batch) else []
            leaves = np.zeros((len(batch), len(forest.value.leaf_share)), bool)
            for row, query in enumerate(matrix):
                leaves[row, forest.value.search(query, share)] = True
            packed = [bits.tobytes() for bits in np.packbits(leaves, axis=1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([v.tobytes() for v in matrix], pa.binary()), pa.array(packed, pa.binary())],
                names=["vec_id", "vector", "leaves"],
            )

    # Stored, as the search is the expensive part and runs in parallel only here.
    queries = stored(rows.where("is_query").select("vec_id", "embedding").mapInArrow(reach, QUERIES), "queries")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = []
    for block in _query_blocks(queries, block_queries):
        shared = spark.sparkContext.broadcast(block)

        def rank(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
            for batch in batches:
                ids, matrix = batch.column("vec_id").to_numpy(), _matrix(batch.column("embedding")) if len(batch) else None
                for at in range(0, len(ids), chunk_rows):
                    part = slice(at, at + chunk_rows)
                    best = rank_leaves(forest.value, shared.value, ids[part], matrix[part], best, k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shared.value.ids[best[0]]), pa.array(best[1]), pa.array(best[2])], names=["query_id", "vec_id", "score"]
            )

        ranked = (
            rows.select("vec_id", "embedding").mapInArrow(rank, FOUND)
            .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(by_score))
            .where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score")
        )
        found.append(stored(ranked, "nearest"))
        shared.destroy()
    forest.destroy()
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], schema)


def _query_blocks(queries: DataFrame, size: int) -> Iterator[QueryBlock]:
    """The queries in blocks of bounded size, one at a time on the driver."""

    def block(rows: list) -> QueryBlock:
        joined = lambda name, dtype: np.frombuffer(b"".join(r[name] for r in rows), dtype).reshape(len(rows), -1)
        ids = np.array([r["vec_id"] for r in rows])
        return QueryBlock(ids, joined("vector", np.float64), np.asfortranarray(joined("leaves", np.uint8)))

    found = queries.toLocalIterator()
    while rows := list(islice(found, size)):
        yield block(rows)
