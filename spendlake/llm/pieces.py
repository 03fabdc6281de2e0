"""SentencePiece encoding that keeps, for every piece, its bytes in the source text.

Pieces are cut from a normalised text, which may be longer or shorter than
its source. ``Normalizer`` applies the character map compiled into the
model: at each position the longest prefix that has a rule is replaced, and
every normalised byte remembers the source bytes that it came from. The
lengths of a text's pieces then walk along the normalised bytes, which
projects each piece back to a span of source bytes.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SPACE = "▁"
SLICE_BYTES = 2_000_000  # text encoded at once


class Normalizer:
    """Longest-prefix normalisation with source alignment, as a model's specification asks for."""

    def __init__(self, spec):
        self.spec = spec
        self.trie: list[int] = []
        blob = spec.precompiled_charsmap
        if blob:
            size = int.from_bytes(blob[:4], "little")
            self.trie = np.frombuffer(blob[4 : 4 + size], "<u4").tolist()
            self.replacements = blob[4 + size :]

    def rule(self, source: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest prefix of ``source[at:]`` that has a rule."""
        # Units of a double-array trie: label in the low byte, leaf flag in bit 8, offset from bit 10.
        trie, found = self.trie, None
        step = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
        node = step(trie[0])
        for i in range(at, len(source)):
            node ^= source[i]
            if node >= len(trie) or trie[node] & 0x800000FF != source[i]:
                break
            unit = trie[node]
            node ^= step(unit)
            if unit >> 8 & 1:
                found = (i + 1 - at, trie[node] & 0x7FFFFFFF)
        if found is None:
            return None
        length, start = found
        return length, self.replacements[start : self.replacements.index(b"\0", start)]

    def mapped(self, source: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Normalised bytes before white space is handled, with begin and end of their source."""
        if not self.trie:
            begins = np.arange(len(source))
            return np.frombuffer(source, np.uint8), begins, begins + 1
        out, begins, ends = bytearray(), [], []
        at = 0
        while at < len(source):
            rule = self.rule(source, at)
            if rule is None:
                length = 1
                while at + length < len(source) and source[at + length] & 0xC0 == 0x80:
                    length += 1
                out += source[at : at + length]
                begins += range(at, at + length)
                ends += range(at + 1, at + length + 1)
            else:
                length, new = rule
                out += new
                begins += [at] * len(new)
                ends += [at + length] * len(new)
            at += length
        return np.frombuffer(bytes(out), np.uint8), np.array(begins, np.int64), np.array(ends, np.int64)

    def __call__(self, text: str) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Normalised bytes with spaces escaped, and for each the begin and end of its source bytes."""
        out, begins, ends = self.mapped(text.encode("utf-8", "replace"))
        space = out == 32
        if self.spec.remove_extra_whitespaces and len(out):
            inner = ~space | np.concatenate(([False], ~space[:-1]))
            last = np.flatnonzero(~space)
            inner[last[-1] + 1 if len(last) else 0 :] = False
            out, begins, ends, space = out[inner], begins[inner], ends[inner], space[inner]
        if self.spec.add_dummy_prefix and len(out):
            first = begins[:1]
            out = np.concatenate((np.array([32], np.uint8), out))
            begins, ends = np.concatenate((first, begins)), np.concatenate((first, ends))
            space = np.concatenate(([True], space))
        if self.spec.escape_whitespaces:
            width = np.where(space, 3, 1)
            begins, ends = np.repeat(begins, width), np.repeat(ends, width)
            return out.tobytes().replace(b" ", SPACE.encode()), begins, ends
        return out.tobytes(), begins, ends


class PieceEncoder:
    """A SentencePiece model that encodes texts to ids and source spans."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        self.processor = SentencePieceProcessor(model_proto=model)
        self.normalizer = Normalizer(proto.normalizer_spec)
        pieces = [p.piece for p in proto.pieces]
        self.is_unknown = np.array([p.type == p.UNKNOWN for p in proto.pieces])
        self.lengths = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces])
        self.plain_lengths = np.array(
            [1 if p.type == p.BYTE else len(p.piece.replace(SPACE, " ").encode()) for p in proto.pieces], np.int32
        )
        spec = proto.normalizer_spec
        # Then the normalised text is the source behind one more space.
        self.unmapped = (
            not spec.precompiled_charsmap
            and spec.add_dummy_prefix
            and spec.escape_whitespaces
            and not spec.remove_extra_whitespaces
            and proto.trainer_spec.byte_fallback
        )
        self.names = [str(i) for i in range(len(proto.pieces))]

    def encode(self, texts: list[str]) -> list[tuple[list[int], np.ndarray, np.ndarray]]:
        """Per text: ids of its pieces, and begin and end of each piece's bytes in the UTF-8 text."""
        found = self.processor.encode(texts, num_threads=1)
        return [(ids, *self.spans(text, ids)) for text, ids in zip(texts, found)]

    def spans(self, text: str, ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of each piece's source bytes."""
        if not ids:
            return np.zeros(0, np.int32), np.zeros(0, np.int32)
        numbers = np.frombuffer(array("i", ids), np.int32)
        if self.unmapped and SPACE not in text:
            ends = np.cumsum(self.plain_lengths[numbers], dtype=np.int32) - np.int32(1)
            return np.concatenate((np.zeros(1, np.int32), ends[:-1])), ends
        _, begins, ends = self.normalizer(text)
        lengths = self.lengths[numbers]
        if self.is_unknown[numbers].any():  # an unknown piece is as long as what it stands for
            lengths = np.array([len(p.encode()) for p in self.processor.encode(text, out_type=str)])
        stops = np.cumsum(lengths)
        return begins[stops - lengths].astype(np.int32), ends[stops - 1].astype(np.int32)

    def decode(self, ids: list[int]) -> str:
        return self.processor.decode(ids) if ids else ""


def _encoded(docs: DataFrame, model_path: str, schema: str, row: Callable) -> DataFrame:
    """One output row for each document, made by ``row`` from the encoder, its id, its pieces and their spans."""
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    types = pa.schema(
        [
            pa.field(name, {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}[kind])
            for name, kind in (column.split(" ") for column in schema.split(", "))
        ]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model.value)
        for batch in batches:
            texts = batch.column("text").fill_null("")
            ends = np.cumsum(pc.binary_length(texts).to_numpy())
            start = 0
            while start < len(texts):
                reach = (ends[start - 1] if start else 0) + SLICE_BYTES
                stop = max(start + 1, int(np.searchsorted(ends, reach, "right")))
                part = encoder.encode(texts[start:stop].to_pylist())
                ids = batch.column("doc_id")[start:stop].to_pylist()
                rows = [row(encoder, doc_id, *found) for doc_id, found in zip(ids, part)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.types)], schema=types)
                start = stop

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encode, schema)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document: ids, starts and ends of its pieces in the text's UTF-8 bytes, and the decoded text.

    No begin or end ids are added. A null or empty text has no pieces and
    decodes to an empty text. The space that the model puts in front of a
    text has an empty span at 0, unless it is part of the first word's piece.
    """
    return _encoded(
        docs,
        model_path,
        "doc_id long, ids array<int>, starts array<int>, ends array<int>, decoded string",
        lambda encoder, doc_id, ids, starts, ends: (doc_id, ids, starts, ends, encoder.decode(ids)),
    )


def encoding_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document: token count, SHA-256 of the comma-joined ids and of the decoded text, and bytes spanned.

    spanned_bytes is the end of the last piece's span; it equals the text's
    length in bytes where the pieces cover the whole text.
    """

    def digests(encoder, doc_id, ids, starts, ends):
        names = encoder.names
        joined = sha256(",".join([names[i] for i in ids]).encode()).hexdigest()
        decoded = sha256(encoder.decode(ids).encode()).hexdigest()
        return doc_id, len(ids), joined, decoded, int(ends[-1]) if ids else 0

    return _encoded(
        docs,
        model_path,
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, spanned_bytes long",
        digests,
    )
