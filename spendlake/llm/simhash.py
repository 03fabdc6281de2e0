"""Near duplicates by SimHash: fingerprints, a trie self-join and components.

A fingerprint has a bit set where over half of the text's shingle hashes
have it set. Fingerprints that differ in few bits are linked, and linked
documents form a group. Links are found by walking a binary trie of the
fingerprints against itself: a pair of nodes carries the number of bits in
which their paths differ and is dropped as soon as that passes the limit.

To spread the walk over a cluster, the 64 bits are cut into
``max_bits + 2`` blocks. Two fingerprints within the limit agree in at least
two whole blocks, so for every pair of blocks a trie that starts with those
blocks holds them under one common node at that depth. Only these nodes are
joined with themselves, each apart from the others. Where one node holds
more than ``node_rows`` fingerprints, they are dealt into parts and every
two parts are joined in a task of their own.

Copies of a fingerprint are merged beforehand, and a node's links come back
as one row per fingerprint that points to the smallest of its group there,
so a group of any size gives no more rows than it has members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.llm.components import connected_components
from spendlake.llm.dealing import deal_in_pairs
from spendlake.llm.storage import stored

BITS = 64
FRONTIER = 1_000_000  # node pairs followed at once


def fingerprint(text: str | None, words: int) -> int:
    """The SimHash of a text's word shingles, as an unsigned number.

    Words are cut at ASCII white space and lower-cased in A-Z only. A text
    of fewer words than a shingle counts as one shingle; no words give 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(tokens) - words, 0)
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], 42) for a, b in zip(starts[: last + 1].tolist(), ends[min(words, len(tokens)) - 1 :].tolist())],
        np.uint64,
    )
    set_in = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at : at + 4096].view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * set_in > len(hashes)).tolist())


def fingerprint_column(text: Column, words: int) -> Column:
    """The fingerprint of a text column as a signed long with the same bits."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return hashed(text)


def _blocks(max_bits: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of the blocks that the fingerprint is cut into."""
    cuts = np.linspace(0, BITS, max_bits + 3).astype(int).tolist()
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _spread(max_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each pair of blocks, the fingerprint with those two in front."""
    blocks = _blocks(max_bits)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("fingerprint").to_numpy().view(np.uint64)
            for trie, front in enumerate(combinations(range(len(blocks)), 2)):
                path = np.zeros(len(bits), np.uint64)
                for at in [*front, *(i for i in range(len(blocks)) if i not in front)]:
                    low, width = blocks[at]
                    path = (path << np.uint64(width)) | ((bits >> np.uint64(low)) & np.uint64((1 << width) - 1))
                depth = sum(blocks[i][1] for i in front)
                node = (np.uint64(trie) << np.uint64(56)) | (path >> np.uint64(BITS - depth))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node.view(np.int64)), pa.array(path.view(np.int64)), batch.column("node")],
                    names=["trie_node", "path", "node"],
                )

    return spread


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking positions a and b: each group takes its smallest position."""
    while True:
        low = np.minimum(labels[a], labels[b])
        before = labels.copy()
        np.minimum.at(labels, before[a], low)
        np.minimum.at(labels, before[b], low)
        while True:
            jumped = labels[labels]
            if np.array_equal(jumped, labels):
                break
            labels = jumped
        if np.array_equal(labels, before):
            return labels


def link_paths(nodes: np.ndarray, paths: np.ndarray, max_bits: int, first_bit: int = BITS - 1) -> np.ndarray:
    """Group rows by links within ``max_bits`` inside each trie node.

    ``nodes`` is sorted, ``paths`` (unsigned) is sorted within a node. Paths
    of a node agree in the bits above ``first_bit``.
    Returns for each row the first row of its group.
    """
    n = len(paths)
    labels = np.arange(n)
    if n < 2:
        return labels
    near = np.flatnonzero((nodes[1:] == nodes[:-1]) & (np.bitwise_count(paths[1:] ^ paths[:-1]) <= max_bits))
    labels = _merge(labels, near, near + 1)
    edge = np.flatnonzero(np.concatenate(([True], nodes[1:] != nodes[:-1], [True])))
    low, high = edge[:-1], edge[1:]
    several = high - low > 1
    low, high = low[several], high[several]
    # A pair of trie nodes is two ranges of rows and the bits in which their paths differ so far.
    stack = [(first_bit, np.stack([low, high, low, high, np.zeros_like(low)]))]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        a0, a1, b0, b1, _ = pairs
        # A pair whose rows are all in one group already can add no link.
        run = np.flatnonzero(np.concatenate(([True], labels[1:] != labels[:-1])))
        run_of = np.repeat(run, np.diff(np.concatenate((run, [n]))))
        joined = (run_of[a1 - 1] <= a0) & (run_of[b1 - 1] <= b0) & (labels[a0] == labels[b0])
        pairs = pairs[:, ~joined]
        a0, a1, b0, b1, _ = pairs
        # Two single rows need no walk down to the last bit.
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        x, y = a0[single], b0[single]
        close = np.bitwise_count(paths[x] ^ paths[y]) <= max_bits
        if close.any():
            labels = _merge(labels, x[close], y[close])
        pairs = pairs[:, ~single]
        if not pairs.shape[1] or bit < 0:
            continue
        ones = np.concatenate(([0], np.cumsum((paths >> np.uint64(bit)) & np.uint64(1)).astype(np.int64)))
        a0, a1, b0, b1, differ = pairs
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same = a0 == b0
        below = np.concatenate(
            [
                np.stack([a0, am, b0, bm, differ]),
                np.stack([am, a1, bm, b1, differ]),
                np.stack([a0, am, bm, b1, differ + 1]),
                np.stack([am, a1, b0, bm, differ + 1])[:, ~same],
            ],
            axis=1,
        )
        a0, a1, b0, b1, differ = below
        keep = (a1 > a0) & (b1 > b0) & (differ <= max_bits) & ~((a0 == b0) & (a1 - a0 == 1))
        stack.append((bit - 1, below[:, keep]))
    return labels


def _linked(max_bits: int, batch_rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Walk the tries of whole trie nodes, ``batch_rows`` rows or one node at a time."""
    widths = sorted(width for _, width in _blocks(max_bits))
    first_bit = BITS - 1 - widths[0] - widths[1]

    def walk(columns: list[np.ndarray]) -> pa.RecordBatch:
        cells, paths, nodes = columns
        order = np.lexsort((paths, cells))
        nodes = nodes[order]
        labels = link_paths(cells[order], paths[order], max_bits, first_bit)
        away = labels != np.arange(len(labels))
        return pa.RecordBatch.from_arrays([pa.array(nodes[away]), pa.array(nodes[labels[away]])], names=["a", "b"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        rows = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(
                [batch.column("cell").to_numpy(), batch.column("path").to_numpy().view(np.uint64), batch.column("node").to_numpy()]
            )
            rows += batch.num_rows
            if rows >= batch_rows:
                columns = [np.concatenate(c) for c in zip(*held)]
                cut = int(np.flatnonzero(columns[0] != columns[0][-1])[-1]) + 1 if columns[0][0] != columns[0][-1] else 0
                if cut:
                    yield walk([c[:cut] for c in columns])
                held = [[c[cut:] for c in columns]]
                rows = len(columns[0]) - cut
        if rows:
            yield walk([np.concatenate(c) for c in zip(*held)])

    return linked


def near_fingerprints(fingerprints: DataFrame, max_bits: int, node_rows: int = 500_000) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    ``fingerprints`` has one row per different fingerprint (long) with its
    ``node`` (long). The links form the same groups as all close pairs do.
    """
    tries = fingerprints.mapInArrow(_spread(max_bits), "trie_node long, path long, node long")
    cells = deal_in_pairs(tries, "trie_node", F.col("path"), F.lit(1), node_rows)
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_linked(max_bits, node_rows), "a long, b long")


def simhash_groups(docs: DataFrame, words: int, max_bits: int) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    fingerprint is the text's SimHash over shingles of ``words`` words, in 16
    hex digits. component_id is the smallest doc_id that links reach, the
    document's own included, where two documents are linked if their
    fingerprints differ in at most ``max_bits`` bits. Texts that are null or
    have no word have fingerprint zero and are linked like any other. Rows
    that repeat a doc_id are all returned. A row without a doc_id is returned
    too; it links nothing itself and takes the group of equal fingerprints.
    """
    prints = stored(docs.select("doc_id", fingerprint_column(F.col("text"), words).alias("fingerprint")), "fingerprints")
    different = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where(F.col("node").isNotNull())
    different = stored(different, "different-fingerprints")
    groups = connected_components(near_fingerprints(different, max_bits))
    placed = different.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(placed, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, words: int, max_bits: int) -> DataFrame:
    """The documents without their near duplicates: of each group, the one with the smallest doc_id stays.

    Rows without a doc_id cannot be told apart and all stay. Rows that share
    the smallest doc_id of their group are one document and stay together.
    """
    gone = simhash_groups(docs, words, max_bits).where(F.col("doc_id") > F.col("component_id")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti")
