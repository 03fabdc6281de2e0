"""Language identification by cross-parsing against suffix automata.

A suffix automaton of labelled text accepts exactly the substrings of that
text. Reading a new text through it greedily cuts the text into the fewest
phrases that occur in the labelled text; text in the same language gives
long phrases, so few of them. The phrase count, times the bits it takes to
point at a phrase in the labelled text, over the number of letters,
estimates the cross entropy, and the language with the lowest estimate wins.

Letters are lower-cased; every run of other characters counts as one space.
Texts are read whole, in segments of ``SEGMENT`` symbols, so thousands of
segments step through the automata together as numpy arrays and a very long
text costs no more per letter. A phrase runs on over a segment's end: the
start of each segment is read again from where the one before it stopped,
up to the point where both readings agree.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT = 256
STRIDE = 32  # symbols between the points where two readings of a segment are compared
SYMBOLS = 64  # 0 separates words, 1-47 frequent letters, 48-62 the rest by code point, 63 pads segments
FREQUENT, SHARED, PAD = 47, 15, SYMBOLS - 1
SLICE_CHARS = 4_000_000
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Automata of all languages in one transition table.

    ``steps[state * SYMBOLS + symbol]`` is the next state times ``SYMBOLS``;
    where a phrase begins with this symbol it is ``-1 - next``. In a start
    state no phrase is open, so there every symbol begins one; a symbol that
    the labelled text lacks is a phrase of its own and leads back there.
    ``letters`` are the different letters of the labelled texts, in lower case.
    """

    languages: list[str]
    symbol_of: np.ndarray
    steps: np.ndarray
    starts: np.ndarray
    phrase_bits: np.ndarray
    letters: str


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton accepting every substring of ``symbols``."""
    moves: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for s in symbols:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and s not in moves[at]:
            moves[at][s] = new
            at = link[at]
        if at >= 0:
            target = moves[at][s]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = link[new] = copy
                while at >= 0 and moves[at].get(s) == target:
                    moves[at][s] = copy
                    at = link[at]
        last = new
    return moves


def _symbol_table(texts: list[str]) -> np.ndarray:
    counts = Counter(c for text in texts for c in text.lower() if c.isalpha())
    frequent = {c: i + 1 for i, (c, _) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:FREQUENT])}
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()[0]
            table[code] = frequent.get(low) or 1 + FREQUENT + ord(low) % SHARED
    return table


def _symbols(text: str, symbol_of: np.ndarray) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    found = symbol_of[codes]
    return found[(found != 0) | (np.concatenate(([1], found[:-1])) != 0)]


def train(labelled: list[tuple[str, str]], letters: int = 40_000) -> LanguageModel:
    """Build the automata from (language, text) pairs, of each language up to ``letters`` symbols."""
    languages = sorted({lang for lang, _ in labelled})
    symbol_of = _symbol_table([text for _, text in labelled])
    tables, starts, bits, base = [], [], [], 0
    for lang in languages:
        text = " ".join(t for name, t in labelled if name == lang)
        symbols = _symbols(text, symbol_of)[:letters]
        moves = suffix_automaton(symbols.tolist())
        table = np.full((len(moves), SYMBOLS), -1, np.int64)
        for state, out in enumerate(moves):
            table[state, list(out)] = list(out.values())
        first = np.where(table[0] < 0, 0, table[0])
        table[0] = -1
        table = np.where(table < 0, -1 - (first + base) * SYMBOLS, (table + base) * SYMBOLS)
        table[:, PAD] = (np.arange(len(moves)) + base) * SYMBOLS
        tables.append(table.astype(np.int32))
        starts.append(base * SYMBOLS)
        bits.append(np.log2(max(len(symbols), 2)))
        base += len(moves)
    steps = np.concatenate(tables).ravel() if tables else np.zeros(0, np.int32)
    known = "".join(sorted({c for _, text in labelled for c in text.lower() if c.isalpha()}))
    return LanguageModel(languages, symbol_of, steps, np.array(starts, np.int32), np.array(bits), known)


def phrase_counts(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: phrases needed by each language, symbols read, letters among them."""
    lengths = np.array([len(t) + 1 for t in texts])
    codes = np.frombuffer("".join(t + "\n" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    found = model.symbol_of[codes]
    keep = (found != 0) | (np.concatenate(([0], found[:-1])) != 0)  # no text begins with a separator
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)[keep]
    found = found[keep]
    symbols = np.bincount(owner, minlength=len(texts))
    letters = np.bincount(owner, weights=found != 0, minlength=len(texts)).astype(np.int64)
    segments = -(-symbols // SEGMENT)
    first = np.concatenate(([0], np.cumsum(segments)))
    begins = np.concatenate(([0], np.cumsum(symbols)))[:-1]
    rows = np.full(int(first[-1]) * SEGMENT, PAD, np.uint8)
    rows[np.arange(len(found)) + (first[:-1] * SEGMENT - begins)[owner]] = found
    columns = np.ascontiguousarray(rows.reshape(-1, SEGMENT).T)
    phrases = _phrases_per_segment(columns, first[:-1], model)
    owner_of_segment = np.repeat(np.arange(len(texts)), segments)
    totals = np.stack([np.bincount(owner_of_segment, weights=p, minlength=len(texts)) for p in phrases], axis=1)
    return totals, symbols, letters


def _read(columns: np.ndarray, state: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The states after some columns of symbols, and how many phrases began on the way."""
    begun = np.zeros(state.shape, np.int32)
    for column in columns:
        state = model.steps.take(state + column)
        begun += state < 0
        state ^= state >> 31  # -1 - next becomes next
    return state, begun


def _phrases_per_segment(columns: np.ndarray, first: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Phrases that begin in each segment, by language; ``first`` are the segments that begin a text."""
    state = np.repeat(model.starts[:, None], columns.shape[1], axis=1)
    shape, strides = state.shape, range(0, SEGMENT, STRIDE)
    reached, begun = [], []
    for at in strides:
        state, count = _read(columns[at : at + STRIDE], state, model)
        reached.append(state.ravel())
        begun.append(count.ravel())
    # Every segment was read as if no phrase were open before it. Those that continue a text are read again from the
    # state before them until both readings meet; where they never do, the next segment's beginning changed as well.
    continues = np.ones(shape[1] + 1, bool)
    continues[first] = continues[-1] = False
    lanes = np.flatnonzero(np.tile(continues[:-1], shape[0]))
    state = reached[-1][lanes - 1]
    while lanes.size:
        for i, at in enumerate(strides):
            state, count = _read(columns[at : at + STRIDE, lanes % shape[1]], state, model)
            differs = state != reached[i][lanes]
            reached[i][lanes], begun[i][lanes] = state, count
            lanes, state = lanes[differs], state[differs]
            if not lanes.size:
                break
        follows = continues[lanes % shape[1] + 1]
        lanes, state = lanes[follows] + 1, state[follows]
    return sum(begun).reshape(shape)


def _slices(texts: list[str]) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def identify(texts: list[str | None], model: LanguageModel) -> pd.DataFrame:
    """Columns lang_pred, score and bits_per_letter for each text."""
    out = []
    for part in _slices(["" if t is None else t for t in texts]):
        if not model.languages:
            out.append(pd.DataFrame({"lang_pred": [UNKNOWN] * len(part), "score": 0.0, "bits_per_letter": 0.0}))
            continue
        phrases, symbols, letters = phrase_counts(part, model)
        bits = phrases * model.phrase_bits / np.maximum(symbols, 1)[:, None]
        best = bits.argmin(axis=1)
        ranked = np.sort(bits, axis=1)
        lowest = ranked[:, 0]
        score = 1 - lowest / np.maximum(ranked[:, 1], 1e-9) if len(model.languages) > 1 else np.ones(len(part))
        known = letters > 0
        out.append(
            pd.DataFrame(
                {
                    "lang_pred": np.where(known, np.array(model.languages, object)[best], UNKNOWN),
                    "score": np.where(known, score, 0.0),
                    "bits_per_letter": np.where(known, lowest, 0.0),
                }
            )
        )
    return pd.concat(out) if out else pd.DataFrame({"lang_pred": [], "score": [], "bits_per_letter": []})


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a fixed quarter, by the CRC-32 of its id's text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def learn_languages(docs: DataFrame, texts: int = 60, letters: int = 40_000) -> LanguageModel:
    """Fit the automata on labelled documents that are not held out.

    Per language the model learns from at most ``texts`` different texts,
    picked by hash, and ``letters`` symbols of them; these bounds keep the
    model's size apart from the corpus's.
    """
    usable = docs.where(
        F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))
    )
    by_hash = Window.partitionBy("lang").orderBy("hash")
    chosen = (
        usable.groupBy("lang", F.xxhash64("text").alias("hash"))
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("rank", F.row_number().over(by_hash))
        .where(F.col("rank") <= texts)
        .select("lang", "doc_id", "rank")
    )
    # At most languages x texts rows, so it may be broadcast.
    rows = usable.select("lang", "doc_id", "text").join(F.broadcast(chosen), ["lang", "doc_id"]).collect()
    return train([(r["lang"], r["text"]) for r in sorted(rows, key=lambda r: (r["lang"], r["rank"], r["text"]))], letters)


def with_language(docs: DataFrame, model: LanguageModel, name: str = "language") -> DataFrame:
    """Add struct column ``name`` (lang_pred, score, bits_per_letter) from the column ``text``.

    lang_pred is ``und`` with score 0 where the text is null or has no
    letter, or where nothing was labelled. score is one minus the lowest
    estimate over the second lowest: 0 for a tie (the first language by
    name wins it), towards 1 for a clear winner, 1 if there is one language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, bits_per_letter double")
    def predict(text: pd.Series) -> pd.DataFrame:
        return identify(text.tolist(), shared.value)

    return docs.withColumn(name, predict(F.col("text")))
