"""Phrases whose words stand together far more often than their parts would suggest.

Texts are parsed without prefixes: wherever the words under a sliding window
hash to a multiple of ``TRIGGER``, a chunk ends and the next one begins, both
holding the window. Where chunks end depends on nothing but these words, so
repeated passages give equal chunks. The distinct chunks, each with the number
of times it occurs, are the dictionary. Phrases are counted in the dictionary
alone, weighted by these numbers; one that lies within an overlap counts for
the later chunk only.

Counting works on batches of chunks in numpy. Spark adds up the counts by
phrase, so a phrase of any frequency costs one row a batch. Shorter phrases
are counted first: a phrase can only be frequent if both phrases of one word
less in it are. A bitmap of fixed size holds the frequent ones and so saves
most of the rare phrases the way through a shuffle. Where it lets one pass by
chance, that one is counted and falls out later.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.llm.storage import stored

TRIGGER = 24  # about as many words make a chunk
BATCH_BYTES = 4_000_000  # of text that is counted at once
BITMAP_BITS = 27  # the bitmap has two to this power of bits: 16 MB
UNKNOWN = "und"

# Byte classes: part of a word, space between words, end of a piece. Phrases never cross a piece's end.
WORD, SPACE, BREAK = 0, 1, 2
CLASSES = np.zeros(256, np.uint8)
CLASSES[list(b" \t")] = SPACE
CLASSES[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

CHUNKS = "lang string, chunk string, last boolean"
COUNTS = "lang string, words int, phrase string, a bigint"


def _words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """All words of the texts in lower case, with the number of the text and of the piece that each is in."""
    whole = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), "\n")[0]
    data = LOWER[np.frombuffer(whole.as_buffer(), np.uint8)]
    kind = CLASSES[data]
    inside = np.concatenate(([False], kind == WORD, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    piece = np.searchsorted(np.flatnonzero(kind == BREAK), starts)
    text = np.searchsorted(np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1), starts, side="right")
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[kind == WORD]))
    return words, text, piece


def _joined(words: pa.StringArray, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
    """The words from each start up to its end, joined by single spaces."""
    sizes = ends - starts
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.take(pa.array(places))), " ")


def _portions(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """The rows in portions of about ``BATCH_BYTES`` of text, whatever the batches; a longer text is not split."""

    def portion() -> tuple[pa.RecordBatch, pa.Array]:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        return rows, pc.fill_null(rows[column], "")

    held, size = [], 0
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy().astype(np.int64))
        cuts = np.unique(np.concatenate(([0], np.flatnonzero(np.diff(ends // BATCH_BYTES)) + 1, [batch.num_rows])))
        for begin, end in zip(cuts[:-1], cuts[1:]):
            held.append(batch.slice(begin, end - begin))
            size += int(ends[end - 1]) - (int(ends[begin - 1]) if begin else 0)
            if size >= BATCH_BYTES:
                yield portion()
                held, size = [], 0
    if held:
        yield portion()


def _word_hashes(words: pa.StringArray) -> np.ndarray:
    """A hash of each word, the same in every batch: its bytes as the coefficients of a polynomial, modulo 2**64."""
    known = words.dictionary_encode()
    _, offsets, data = known.dictionary.buffers()
    offsets = np.frombuffer(offsets, np.int32)[: len(known.dictionary) + 1]
    sizes = np.diff(offsets)
    powers = np.cumprod(np.full(int(sizes.max()), 0x9E3779B97F4A7C15, np.uint64))
    places = np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)
    values = (np.frombuffer(data, np.uint8)[: offsets[-1]].astype(np.uint64) + np.uint64(1)) * powers[places]
    hashes = np.add.reduceat(values, offsets[:-1])
    hashes ^= hashes >> np.uint64(31)
    return hashes[known.indices.to_numpy()]


def _window_hashes(words: pa.StringArray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each word on; the last ones, which lack words, mean nothing."""
    single = _word_hashes(words)
    window = np.zeros(len(words), np.uint64)
    for place in range(size):
        window = (window + np.roll(single, -place)) * np.uint64(0x9E3779B97F4A7C15)
    return window


def parse(batches: Iterator[pa.RecordBatch], overlap: int) -> Iterator[pa.RecordBatch]:
    """Chunks of the texts (lang, text); ``last`` marks those that no chunk of their piece follows."""
    for part, texts in _portions(batches, "text"):
        words, text, piece = _words(texts)
        if not len(words):
            continue
        triggers = (_window_hashes(words, overlap) >> np.uint64(32)) % np.uint64(TRIGGER) == 0
        inside = np.zeros(len(words), bool)  # the whole window lies in one piece
        inside[: len(words) - overlap + 1] = piece[: len(words) - overlap + 1] == piece[overlap - 1 :]
        begins = np.concatenate(([True], piece[1:] != piece[:-1]))
        starts = np.flatnonzero(begins | (inside & triggers))
        following = np.concatenate((starts[1:], [len(words)]))
        last = np.concatenate((begins[starts[1:]], [True]))
        chunks = _joined(words, starts, np.where(last, following, following + overlap))
        lang = part["lang"].take(pa.array(text[starts]))
        yield pa.RecordBatch.from_arrays([lang, chunks, pa.array(last)], ["lang", "chunk", "last"])


def count_phrases(batches: Iterator[pa.RecordBatch], size: int, overlap: int, bitmap: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Occurrences of the phrases of ``size`` words in the chunks (lang, chunk, last, times).

    A phrase that starts within the ``overlap`` shared with the next chunk is
    left to that one. With a ``bitmap``, phrases go whose first or last words
    are not in it. Together with single words, the empty phrase is counted:
    once for every word.
    """
    for part, texts in _portions(batches, "chunk"):
        words, chunk, _ = _words(texts)
        if not len(words):
            continue
        ends = np.searchsorted(chunk, np.arange(len(texts)), side="right")
        shared = np.where(part["last"].to_numpy(zero_copy_only=False), 0, overlap)
        place = np.arange(len(words))
        counted = (place < (ends - shared)[chunk]) & (place + size <= ends[chunk])
        if bitmap is not None:
            frequent = _in_bitmap(bitmap, _window_hashes(words, size - 1))
            counted &= frequent & np.roll(frequent, -1)
        at = np.flatnonzero(counted)
        if not len(at):
            continue
        times = part["times"].to_numpy()[chunk[at]]
        langs = part["lang"].dictionary_encode()
        lang = langs.indices.to_numpy()[chunk[at]]
        if size == 1:
            total = np.bincount(lang, times, len(langs.dictionary)).astype(np.int64)
            yield _counts(langs.dictionary, 0, pa.array([""] * len(total)), total)
        known = words.dictionary_encode()
        word = known.indices.to_numpy().astype(np.int64)
        phrase = lang.astype(np.int64)  # the number of each phrase, of more words in every step
        for step in range(size):
            _, first, phrase = np.unique(phrase * len(known.dictionary) + word[at + step], return_index=True, return_inverse=True)
        sums = np.bincount(phrase, times).astype(np.int64)
        yield _counts(langs.dictionary.take(pa.array(lang[first])), size, _joined(words, at[first], at[first] + size), sums)


def _counts(lang: pa.Array, size: int, phrase: pa.Array, a: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [lang, pa.array(np.full(len(a), size, np.int32)), phrase, pa.array(a)], ["lang", "words", "phrase", "a"]
    )


def _in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def _bitmap_cells(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The bits of phrases of ``size`` words, as cells of 64."""
    for _, texts in _portions(batches, "phrase"):
        bit = _window_hashes(_words(texts)[0], size)[::size] >> np.uint64(64 - BITMAP_BITS)
        cells = pa.array((bit >> np.uint64(6)).astype(np.int64))
        yield pa.RecordBatch.from_arrays([cells, pa.array((np.uint64(1) << (bit & np.uint64(63))).view(np.int64))], ["cell", "bits"])


def _bitmap(phrases: DataFrame, size: int) -> np.ndarray:
    """Bitmap of the phrases; its size is fixed, however many there are."""
    cells = phrases.select("phrase").mapInArrow(lambda batches: _bitmap_cells(batches, size), "cell bigint, bits bigint")
    found = cells.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    bitmap[found["cell"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bitmap


def frequent_phrases(docs: DataFrame, least_count: int = 10, longest: int = 3) -> DataFrame:
    """(lang, words, phrase, a) for the phrases of up to ``longest`` words that occur ``least_count`` times or more.

    The empty phrase, with words 0, is always there and holds the number of words of the language.
    """
    overlap = longest - 1
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").where(F.col("text").isNotNull())
    chunks = texts.mapInArrow(lambda batches: parse(batches, overlap), CHUNKS)
    dictionary = stored(chunks.groupBy("lang", "chunk", "last").agg(F.count(F.lit(1)).alias("times")), "chunks")
    found, bitmap = [], None
    for size in range(1, longest + 1):
        shared = docs.sparkSession.sparkContext.broadcast(bitmap)
        counted = dictionary.mapInArrow(
            lambda batches, size=size, shared=shared: count_phrases(batches, size, overlap, shared.value), COUNTS
        )
        sums = counted.groupBy("lang", "words", "phrase").agg(F.sum("a").alias("a"))
        found.append(stored(sums.where((F.col("words") == 0) | (F.col("a") >= least_count)), "phrases"))
        if size < longest:
            bitmap = _bitmap(found[-1].where("words > 0"), size)
    return reduce(DataFrame.union, found)


def _first_words(phrase: Column, k: Column) -> Column:
    return F.call_function("substring_index", phrase, F.lit(" "), k)


def collocations(
    docs: DataFrame, best: int = 2000, least_count: int = 10, longest: int = 3, absorbed_percent: int = 50
) -> DataFrame:
    """The ``best`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``docs`` has text and lang; a null text holds nothing, a null lang is
    ``und``, and other columns are ignored. Phrases have 2 to ``longest``
    words in lower case (A-Z only) and occur at least ``least_count`` times
    (a). Cut in two, the parts occur l and r times, and the score is a million
    times a*a/(l*r), rounded down, at the cut where it is lowest. n counts the
    words of the language. A phrase goes if a longer one holds it in at least
    ``absorbed_percent`` of its places. Ties go to the more frequent phrase,
    then to the first by bytes.
    """
    known = frequent_phrases(docs, least_count, longest)
    phrases = known.where("words > 1")

    inner = [
        phrases.where(F.col("words") > size).select(
            "lang",
            F.explode(
                F.transform(
                    F.sequence(F.lit(1), F.col("words") - size + 1),
                    lambda at: F.array_join(F.slice(F.split("phrase", " "), at, size), " "),
                )
            ).alias("phrase"),
            F.col("a").alias("longer"),
        )
        for size in range(2, longest)
    ]
    kept = phrases
    if inner:
        absorbing = reduce(DataFrame.union, inner).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
        kept = phrases.join(absorbing, ["lang", "phrase"], "left").where(
            F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * absorbed_percent)
        )

    cuts = kept.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    head = _first_words(F.col("phrase"), F.col("k"))
    cuts = cuts.select("*", head.alias("head"), F.col("phrase").substr(F.length(head) + 2, F.length("phrase")).alias("tail"))
    part = known.where("words > 0")
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l")), ["lang", "head"])
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r")), ["lang", "tail"])
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    cuts = cuts.withColumn("_above", wide["a"] * wide["a"] * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("_below", wide["l"] * wide["r"])
    scored = cuts.withColumn("score", F.expr("_above div _below")).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    totals = known.where("words = 0").select("lang", F.col("a").alias("n"))  # one row per language
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
