"""Finding benchmark passages in a corpus, tolerant of replaced words.

A spaced seed is a fixed mask over a few words in a row: the masked
positions must agree, the others may hold anything. The three masks below
are chosen so that any ``WINDOW`` words in a row with up to two words
replaced still agree in at least one of them. Every position of a document
is looked up with every mask among the benchmark's seeds; a hit aligns the
document with an item, and the aligned words around it are then compared.
A document holds an item's passage if some ``WINDOW`` aligned words in a
row agree in at least ``SIMILARITY`` of their positions.

Words are runs of letters, digits and underscores, in lower case; in scripts
written without spaces every character counts as a word. An item of fewer
than ``WINDOW`` words is compared as a whole, with seeds of its own length
and the same ``SIMILARITY``; so one of fewer than five words is found only
where all of its words stand in a row. An item of a single common word is
therefore found in every document with that word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import combinations
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 13
SIMILARITY = 0.8
MASKS = ((0, 1, 2, 4, 5, 6, 7), (0, 1, 2, 4, 7, 8, 9), (0, 1, 3, 6, 8, 11, 12))
# Thai, Lao, Myanmar, Khmer, kana and Han.
UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
ASCII_WORD = re.compile(r"\w+")
WORD = re.compile(rf"[^\W{UNSPACED}]+|[{UNSPACED}]")
SCHEMA = "doc_id long, item_id long, matched_words int, first_word int, last_word int"


@dataclass
class SeedIndex:
    """The seeds of a block of benchmark items.

    ``words`` are the items' word numbers one after the other, from
    ``starts``; ``masks`` pairs each mask with its sorted seed hashes and the
    positions in ``words`` that they stand at.
    """

    vocabulary: dict[str, int]
    item_ids: np.ndarray
    starts: np.ndarray
    words: np.ndarray
    masks: list[tuple[tuple[int, ...], np.ndarray, np.ndarray]]


def split_words(text: str) -> list[str]:
    """The words of ``text`` in lower case."""
    return (ASCII_WORD if text.isascii() else WORD).findall(text.lower())


def short_masks(length: int) -> list[tuple[int, ...]]:
    """Masks for whole items of ``length`` words, one of which agrees however the allowed words are replaced.

    The positions are dealt into two groups more than words may be replaced,
    so two groups always stay whole; each mask is a pair of groups.
    """
    replaced = next(n for n in range(length, -1, -1) if length - n >= SIMILARITY * length)
    if not replaced:
        return [tuple(range(length))]
    groups = [range(i, length, replaced + 2) for i in range(replaced + 2)]
    return [tuple(sorted((*a, *b))) for a, b in combinations(groups, 2)]


def _seeds(words: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Positions where every masked word is known, and the seed hash there."""
    n = len(words) - mask[-1]
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(words[mask[0] : mask[0] + n])
    for offset in mask[1:]:
        at = at[words[at + offset] != 0]
    hashed = np.zeros(len(at), np.uint64)
    for offset in mask:
        hashed = (hashed ^ words[at + offset].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(29)
    return at, hashed


def build_index(items: list[tuple[int, str]]) -> SeedIndex:
    """Index the items (id, text) of one block."""
    vocabulary: dict[str, int] = {}
    ids, starts, words = [], [0], []
    for item_id, text in items:
        found = split_words(text)
        if found:
            ids.append(item_id)
            words.append(np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in found] + [0] * WINDOW, np.int64))
            starts.append(starts[-1] + len(words[-1]))
    joined = np.concatenate(words) if words else np.zeros(0, np.int64)
    lengths = {len(w) - WINDOW for w in words}
    masks = []
    short = [(mask, n) for n in sorted(lengths) if n < WINDOW for mask in short_masks(n)]
    for mask, length in [*((mask, WINDOW) for mask in MASKS), *short]:
        at, hashed = _seeds(joined, mask)
        if length < WINDOW:  # whole items of this length only
            owner = np.searchsorted(starts, at, side="right") - 1
            whole = (at == np.array(starts)[owner]) & (np.diff(starts)[owner] - WINDOW == length)
            at, hashed = at[whole], hashed[whole]
        order = np.argsort(hashed, kind="stable")
        masks.append((mask, hashed[order], at[order]))
    return SeedIndex(vocabulary, np.array(ids, np.int64), np.array(starts, np.int64), joined, masks)


def leaks(text: str, index: SeedIndex) -> list[tuple[int, int, int, int]]:
    """(item id, matched words, first word, last word) of each item found in ``text``.

    The words span the best aligned window and count from 0; of equally
    good windows the first is given.
    """
    known = index.vocabulary.get
    words = np.array([known(w, 0) for w in split_words(text)], np.int64)
    aligned = set()
    for mask, seeds, positions in index.masks:
        at, hashed = _seeds(words, mask)
        if mask == tuple(range(len(mask))):  # all words agree, so the first place is the best
            hashed, firsts = np.unique(hashed, return_index=True)
            at = at[firsts]
        low, high = np.searchsorted(seeds, hashed, "left"), np.searchsorted(seeds, hashed, "right")
        hit = high > low
        at, low, count = at[hit], low[hit], (high - low)[hit]
        if len(at):
            first = np.repeat(np.cumsum(count) - count, count)
            item_at = positions[np.repeat(low, count) + np.arange(count.sum()) - first]
            owner = np.searchsorted(index.starts, item_at, side="right") - 1
            shift = np.repeat(at, count) - item_at + index.starts[owner]
            aligned.update(zip(owner.tolist(), shift.tolist()))
    best: dict[int, tuple[int, int, int]] = {}
    for owner, shift in sorted(aligned):
        item = index.words[index.starts[owner] : index.starts[owner + 1] - WINDOW]
        low, high = max(shift, 0), min(shift + len(item), len(words))
        window = min(WINDOW, len(item))
        if high - low < window:
            continue
        equal = np.concatenate(([0], np.cumsum(words[low:high] == item[low - shift : high - shift])))
        matched = equal[window:] - equal[:-window]
        top = int(matched.argmax())
        if matched[top] >= SIMILARITY * window and (owner not in best or matched[top] > best[owner][0]):
            best[owner] = (int(matched[top]), low + top, low + top + window - 1)
    return [(int(index.item_ids[owner]), *found) for owner, found in best.items()]


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of about ``block_chars`` characters."""
    block, size = [], 0
    rows = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    for item_id, text in rows.toLocalIterator():
        block.append((item_id, text))
        size += len(text)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, block_chars: int = 20_000_000) -> DataFrame:
    """Benchmark items found in documents, one row per document and item.

    The benchmark is a stated query set: its seeds are sent to the executors
    in blocks of ``block_chars`` characters, and each block is one pass over
    all documents, so a benchmark of any size is searched with bounded
    memory. Null or empty texts hold nothing; items with a null id or text
    are left out; an item_id that occurs in several benchmark rows gives the
    row with most matched words.
    """
    spark = docs.sparkSession
    found = None
    for block in _blocks(benchmark, block_chars):
        index = spark.sparkContext.broadcast(build_index(block))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = defaultdict(list)
                for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                    if not text.is_valid:
                        continue
                    for row in leaks(text.as_py(), index.value):
                        for name, value in zip(("item_id", "matched_words", "first_word", "last_word"), row):
                            columns[name].append(value)
                        columns["doc_id"].append(doc_id.as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns["doc_id"], pa.int64()), pa.array(columns["item_id"], pa.int64())]
                    + [pa.array(columns[n], pa.int32()) for n in ("matched_words", "first_word", "last_word")],
                    names=["doc_id", "item_id", "matched_words", "first_word", "last_word"],
                )

        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, SCHEMA)
        found = part if found is None else found.union(part)
    if found is None:
        return spark.createDataFrame([], SCHEMA)
    best = F.max_by(
        F.struct("matched_words", "first_word", "last_word"),
        F.struct(F.col("matched_words"), -F.col("first_word"), -F.col("last_word")),
    )
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = 5) -> DataFrame:
    """The documents that hold no passage of the benchmark; rows without a doc_id stay.

    Fewer than ``least_words`` agreeing words are no sign of a copied passage:
    an item of one common word would take every document with that word.
    """
    copied = find_leaks(docs, benchmark).where(F.col("matched_words") >= least_words)
    return docs.join(copied.select("doc_id").distinct(), "doc_id", "left_anti")
