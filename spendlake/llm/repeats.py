"""Removing passages that an earlier document holds already, byte for byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id. Documents are compared in three steps:

1. Every ``LENGTH``-byte window has a smallest hash among its ``GRAM``-byte
   strings. Equal windows have equal smallest hashes, so windows are compared
   only within one hash. Windows in a row that share it form a stretch, and
   only stretches are shuffled, one for about eighteen bytes of text.
2. Of equal stretches, all but those of the smallest document go at once.
3. Where a hash has different stretches, they may still share windows, as at
   the edges of a copied passage. Their bytes are dealt into shards. Each
   shard sorts its suffixes by Larsson-Sadakane refinement, finds common
   prefixes as Kasai does, and so lists its different windows in order;
   shards that hold the same hash are merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm.dealing import deal_in_pairs
from spendlake.llm.storage import stored

LENGTH = 50
GRAM = 16
SHARD_BYTES = 1_000_000
SLICE_BYTES = 4_000_000
FACTOR = 0x9E3779B97F4A7C15
STRETCH = "gram long, stretch long, doc_id long, start int, stop int"


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """The hash of each string of ``GRAM`` bytes."""
    hashes = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(FACTOR)
    width, factor = 1, FACTOR | 1
    while width < GRAM:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        factor = factor * factor % 2**64
        width *= 2
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def _window_minima(data: np.ndarray) -> np.ndarray:
    """For each window of ``LENGTH`` bytes, the smallest hash of its ``GRAM``-byte strings."""
    hashes = _gram_hashes(data)
    inside, width = LENGTH - GRAM + 1, 1
    while 2 * width <= inside:
        hashes = np.minimum(hashes[:-width], hashes[width:])
        width *= 2
    return np.minimum(hashes[: len(hashes) - inside + width], hashes[inside - width :]) if inside > width else hashes


def stretches(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest hash, first byte and end (of the last window) of each stretch of windows."""
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    minima = _window_minima(np.frombuffer(data, np.uint8))
    starts = np.concatenate(([0], np.flatnonzero(minima[1:] != minima[:-1]) + 1))
    return minima[starts], starts, np.concatenate((starts[1:], [len(minima)])) + LENGTH - 1


def _stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest = xxhash.xxh3_64_intdigest
    for batch in batches:
        columns, size = [], 0
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            grams, starts, stops = stretches(data)
            if len(grams):
                whole = np.array([digest(data[a:b]) for a, b in zip(starts.tolist(), stops.tolist())], np.uint64)
                columns.append((grams.view(np.int64), whole.view(np.int64), np.full(len(grams), doc_id), starts.astype(np.int32), stops.astype(np.int32)))
                size += len(data)
            if size >= SLICE_BYTES:
                yield _rows(columns)
                columns, size = [], 0
        if columns:
            yield _rows(columns)


def _rows(columns: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(c)) for c in zip(*columns)], names=["gram", "stretch", "doc_id", "start", "stop"]
    )


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by (gram, stretch, doc_id): which bytes go, and which stretches may still share windows.

    Gives doc_id, start, stop and gram; gram is null for bytes that go, as a
    smaller document has the same stretch. Others are given if their gram has
    different stretches. Only the newest stretch's rows of one document wait
    for the next batch, so a gram may have any number of rows.
    """
    held = [np.zeros(0, np.int64)] * 5
    before = None  # the gram of the stretch before the held one

    def decided(columns: list[np.ndarray], last: bool) -> pa.RecordBatch:
        nonlocal held, before
        gram, stretch, doc_id, start, stop = columns
        new = np.concatenate(([True], (gram[1:] != gram[:-1]) | (stretch[1:] != stretch[:-1])))
        heads, at = np.flatnonzero(new), np.cumsum(new) - 1
        same = gram[heads][1:] == gram[heads][:-1]
        shared = np.concatenate(([before == gram[0]], same)) | np.concatenate((same, [False]))
        gone = doc_id > doc_id[heads[at]]
        waits = ~gone & (at == at[-1]) & (not last)
        out = gone | (shared[at] & ~waits)
        held = [c[waits] for c in columns]
        before = gram[heads[-2]] if len(heads) > 1 else before
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_id[out]), pa.array(start[out].astype(np.int32)), pa.array(stop[out].astype(np.int32)), pa.array(gram[out], mask=gone[out])],
            names=["doc_id", "start", "stop", "gram"],
        )

    for batch in batches:
        if batch.num_rows:
            yield decided([np.concatenate((c, batch.column(i).to_numpy().astype(np.int64))) for i, c in enumerate(held)], False)
    if len(held[0]):
        yield decided(held, True)


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Positions of ``data`` (bytes) in the order of the suffixes that start there.

    Suffixes are sorted by their first eight bytes. Then only groups that
    are still equal are refined, by the rank of what follows, which doubles
    the sorted length every time.
    """
    padded = np.concatenate((data, np.zeros(8, np.uint8))).astype(np.uint64)
    key = np.zeros(len(data), np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i : i + len(data)]
    order = np.argsort(key, kind="stable")
    new = np.concatenate(([True], key[order][1:] != key[order][:-1]))
    rank = np.empty(len(data), np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    size = 8
    while len(places := np.flatnonzero(~(new & np.concatenate((new[1:], [True]))))):
        suffixes = order[places]
        follows = np.where(suffixes + size < len(data), rank[np.minimum(suffixes + size, len(data) - 1)], -1)
        group = rank[suffixes]
        by = np.lexsort((follows, group))
        order[places] = suffixes[by]
        group, follows = group[by], follows[by]
        new[places] = np.concatenate(([True], (group[1:] != group[:-1]) | (follows[1:] != follows[:-1])))
        rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
        size *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int, block: int = 64) -> np.ndarray:
    """For each place in a suffix array, the bytes shared with the suffix before it, up to ``most``.

    The suffix one byte further on shares at most one byte less with its own
    neighbour, so little is compared twice. Blocks of the text take this walk
    side by side.
    """
    n = len(data)
    padded = np.concatenate((data, np.zeros(most + 1, np.uint8)))
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    shared = np.zeros(n, np.int64)
    starts = np.arange(0, n, block)
    known = np.zeros(len(starts), np.int64)
    for step in range(block):
        at = starts + step
        at = at[at < n]
        known = np.maximum(known[: len(at)] - 1, 0)
        has = place[at] > 0
        before = order[np.maximum(place[at] - 1, 0)]
        active = np.flatnonzero(has)
        while len(active):
            reach = known[active]
            a, b = at[active] + reach, before[active] + reach
            more = (reach < most) & (a < n) & (b < n)
            more &= padded[np.minimum(a, n)] == padded[np.minimum(b, n)]
            active = active[more]
            known[active] += 1
        known[~has] = 0
        shared[place[at]] = known
    return shared


class Shard:
    """The different windows of a few strings, in order, each with the smallest document that has it."""

    def __init__(self, strings: list[bytes], doc_ids: np.ndarray):
        data = np.frombuffer(b"".join(strings), np.uint8)
        lengths = np.array([len(s) for s in strings])
        owner = np.repeat(np.arange(len(strings)), lengths)
        left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(data))
        order = suffix_array(data)
        group = np.cumsum(common_prefixes(data, order, LENGTH) < LENGTH)
        whole = left[order] >= LENGTH
        order, group = order[whole], group[whole]
        heads = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        self.window = np.empty(len(data), np.int64)
        self.window[order] = np.repeat(np.arange(len(heads)), np.diff(np.concatenate((heads, [len(order)]))))
        self.lowest = np.minimum.reduceat(doc_ids[owner[order]], heads)
        self.data, self.heads, self.owner, self.doc_ids = data, order[heads], owner, doc_ids
        self.starts = np.flatnonzero(left >= LENGTH)
        self.first = np.concatenate(([0], np.cumsum(lengths)[:-1]))

    def windows(self) -> np.ndarray:
        """The different windows as fixed-length strings, in order."""
        bytes_ = self.data[self.heads[:, None] + np.arange(LENGTH)]
        return np.ascontiguousarray(bytes_).view(f"S{LENGTH}").ravel()

    def merge(self, other: Shard) -> None:
        """Find the windows that both shards have by binary search; both take the smaller document."""
        mine, theirs = self.windows(), other.windows()
        at = np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)
        both = np.flatnonzero(mine[at] == theirs)
        lowest = np.minimum(self.lowest[at[both]], other.lowest[both])
        self.lowest[at[both]] = other.lowest[both] = lowest

    def repeated(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """String number, start and stop of the bytes that a smaller document has too."""
        owner = self.owner[self.starts]
        gone = self.starts[self.lowest[self.window[self.starts]] < self.doc_ids[owner]]
        if not len(gone):
            return gone, gone, gone
        owner = self.owner[gone]
        new = np.flatnonzero(np.concatenate(([True], (gone[1:] != gone[:-1] + 1) | (owner[1:] != owner[:-1]))))
        last = np.concatenate((new[1:], [len(gone)])) - 1
        return owner[new], gone[new] - self.first[owner[new]], gone[last] - self.first[owner[new]] + LENGTH


def _may_share(strings: list[bytes]) -> np.ndarray:
    """Which strings can share a window with another one of the same smallest hash.

    Beside the gram a window has ``LENGTH - GRAM`` bytes, so at least ``GRAM``
    of them are on one side of it. Both strings then have the same bytes there.
    """
    data = np.frombuffer(b"".join(strings), np.uint8)
    lengths = np.array([len(s) for s in strings])
    first = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(strings)), lengths)[: len(data) - GRAM + 1]
    hashes = _gram_hashes(data)
    place = np.arange(len(hashes)) - first[owner]
    hashes = np.where(place + GRAM <= lengths[owner], hashes, np.uint64(2**64 - 1))
    smallest = np.minimum.reduceat(hashes, first)
    at = np.flatnonzero(hashes == smallest[owner])
    sides = []
    for offset, allowed in ((-GRAM, place[at] >= GRAM), (GRAM, place[at] + 2 * GRAM <= lengths[owner[at]])):
        there = at[allowed]
        sides.append((hashes[there] * np.uint64(3) + hashes[there + offset] + np.uint64(offset > 0), owner[there]))
    key, who = (np.concatenate(c) for c in zip(*sides))
    order = np.lexsort((who, key))
    key, who = key[order], who[order]
    partner = (key[1:] == key[:-1]) & (who[1:] != who[:-1])
    # Rows of a key are sorted by string, so a key with two strings has a change somewhere in its run.
    run = np.cumsum(np.concatenate(([True], key[1:] != key[:-1]))) - 1
    shared = np.bincount(run[1:], weights=partner, minlength=run[-1] + 1 if len(run) else 0) > 0
    out = np.zeros(len(strings), bool)
    out[who[shared[run]]] = True
    return out


def _compare(strings: list[bytes], doc_ids: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """doc_id, start, stop of repeated bytes among strings that may share windows."""
    cuts = np.searchsorted(np.cumsum([len(s) for s in strings]), np.arange(SHARD_BYTES, sum(map(len, strings)), SHARD_BYTES))
    bounds = sorted({0, *cuts.tolist(), len(strings)})
    shards = [Shard(strings[a:b], doc_ids[a:b]) for a, b in zip(bounds, bounds[1:])]
    for i, shard in enumerate(shards):
        for other in shards[:i]:
            shard.merge(other)
    found = []
    for shard, base in zip(shards, bounds):
        owner, start, stop = shard.repeated()
        found.append((doc_ids[base + owner], starts[base + owner] + start, starts[base + owner] + stop))
    columns = [np.concatenate(c) for c in zip(*found)]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0]), pa.array(columns[1].astype(np.int32)), pa.array(columns[2].astype(np.int32))], names=["doc_id", "start", "stop"]
    )


def _compare_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare whole cells, about ``SHARD_BYTES`` or one cell at a time."""
    held: list[pa.RecordBatch] = []
    size = 0

    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if table.num_rows > 1:
            table = table.filter(pa.array(_may_share(table["bytes"].to_pylist())))
        if table.num_rows > 1:
            yield _compare(table["bytes"].to_pylist(), table["doc_id"].to_numpy(), table["start"].to_numpy())

    for batch in batches:
        held.append(batch)
        size += batch.column("bytes").nbytes
        if size >= SHARD_BYTES:
            table = pa.Table.from_batches(held)
            cells = table["cell"].to_numpy()
            cut = int(np.searchsorted(cells, cells[-1]))
            if cut:
                yield from compare(table.slice(0, cut))
                held = table.slice(cut).combine_chunks().to_batches()
                size = sum(b.column("bytes").nbytes for b in held)
    if held:
        yield from compare(pa.Table.from_batches(held))


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the open stretches of each document."""
    for batch in batches:
        rows, size = [], 0
        for doc_id, text, spans in zip(*batch.columns):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            for span in spans.as_py():
                rows.append((span["gram"], doc_id.as_py(), span["start"], data[span["start"] : span["stop"]]))
            size += len(data)
            if size >= SLICE_BYTES and rows:
                yield _strings(rows)
                rows, size = [], 0
        if rows:
            yield _strings(rows)


def _strings(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["gram", "doc_id", "start", "bytes"])


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document without its repeated spans."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + SLICE_BYTES, "right")))
            rows = []
            for doc_id, text, spans in zip(*batch.slice(start, stop - start).columns):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                kept, at, runs = [], 0, 0
                for a, b in sorted((s["start"], min(s["stop"], len(data))) for s in spans.as_py() or ()):
                    if a >= len(data):
                        continue
                    runs += a > at or not runs
                    if a > at:
                        kept.append(data[at:a])
                    at = max(at, b)
                kept.append(data[at:])
                left = b"".join(kept)
                rows.append((doc_id.as_py(), len(data), len(data) - len(left), runs, left))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            )
            start = stop


def without_repeats(docs: DataFrame, cell_bytes: int = 8_000_000) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (runs removed) and the bytes kept.

    Null texts count as empty. Rows without a doc_id are returned whole and
    take nothing from others. Rows that repeat a doc_id are one document: a
    span that is removed from one is removed from each.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.encode("text", "utf-8").alias("text"))
    named = texts.where("doc_id is not null")
    rows = named.mapInArrow(_stretch_rows, STRETCH)
    sorted_rows = rows.repartition("gram").sortWithinPartitions("gram", "stretch", "doc_id")
    settled = stored(sorted_rows.mapInArrow(_settle, "doc_id long, start int, stop int, gram long"), "stretches")
    still_open = settled.where("gram is not null").groupBy("doc_id").agg(F.collect_list(F.struct("gram", "start", "stop")).alias("spans"))
    strings = stored(
        named.join(still_open, "doc_id").mapInArrow(_cut_out, "gram long, doc_id long, start int, bytes binary"), "open-stretches"
    )
    cells = deal_in_pairs(strings, "gram", F.struct("doc_id", "start"), F.octet_length("bytes"), cell_bytes)
    shared = (
        cells.repartition("cell").sortWithinPartitions("cell").select("cell", "doc_id", "start", "bytes")
        .mapInArrow(_compare_cells, "doc_id long, start int, stop int")
    )
    spans = (
        settled.where("gram is null").drop("gram").union(shared)
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )
    return texts.join(spans, "doc_id", "left").mapInArrow(
        _keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
