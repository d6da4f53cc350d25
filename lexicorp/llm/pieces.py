"""SentencePiece BPE encoding that keeps, for every piece, the source bytes it came from.

A text is first normalised by the character map compiled into the model: at
each position the longest mapped prefix is replaced, and every normalised
character remembers the source byte where its prefix began.  The library splits
the mapped text into pieces, and the characters that each piece takes lead back
to its bytes in the source.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lexicorp.sources.tables import read_table

SPANS = ["ids", "starts", "ends"]
#: Documents whose pieces a task holds at a time.
PART = 100


def _fields(message: bytes) -> dict[int, int | bytes]:
    """The last value of each field of a protocol buffer message."""
    found, at = {}, 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            found[key >> 3] = number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            found[key >> 3] = message[at : at + size]
            at += size
    return found


class CharacterMap:
    """The compiled map of a normaliser: a double-array trie of source prefixes, and their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size :]

    def longest(self, source: bytes, at: int) -> tuple[int, str] | None:
        """Length of the longest mapped prefix of ``source[at:]`` and its replacement, if there is one."""
        best, node = None, self._children(self.units[0])
        for end in range(at, len(source)):
            node ^= source[end]
            if node >= len(self.units) or self.units[node] & 0x800000FF != source[end]:
                break
            unit = self.units[node]
            node ^= self._children(unit)
            if unit >> 8 & 1:
                start = self.units[node] & 0x7FFFFFFF
                best = end + 1 - at, start
        if best is None:
            return None
        return best[0], self.replacements[best[1] : self.replacements.index(b"\0", best[1])].decode()

    @staticmethod
    def _children(unit: int) -> int:
        return unit >> 10 << ((unit & 512) >> 6)

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The mapped text, and the source byte at which each of its characters and its end begin."""
        if not self.units:
            points = np.frombuffer(text.encode("utf-32-le"), "<u4")
            widths = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
            return text, np.concatenate([[0], np.cumsum(widths)])
        source, out, begins, at = text.encode(), [], [], 0
        while at < len(source):
            lead = source[at]
            width = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            used, new = self.longest(source, at) or (width, source[at : at + width].decode())
            out.append(new)
            begins += [at] * len(new)
            at += used
        return "".join(out), np.array([*begins, at])


class PieceEncoder:
    """Encoder for one BPE model, given as the bytes of its file, so that it can be sent to the workers."""

    def __init__(self, model: bytes):
        self.model = model

    def __getstate__(self) -> dict:
        return {"model": self.model}

    @cached_property
    def library(self) -> sentencepiece.SentencePieceProcessor:
        """The library's processor with an empty character map, as texts arrive here already mapped.

        A field appended to a protocol buffer overrides the same field before it.
        """
        return sentencepiece.SentencePieceProcessor(model_proto=self.model + b"\x1a\x02\x12\x00")

    @cached_property
    def character_map(self) -> CharacterMap:
        rules = _fields(_fields(self.model)[3])
        if rules.get(4, 1) or not rules.get(3, 1):
            raise ValueError("needs a model that keeps white space and puts a space before the text")
        return CharacterMap(rules.get(2, b""))

    @cached_property
    def widths(self) -> np.ndarray:
        """Characters that each piece takes.  Of a character spelt in bytes, the first byte takes it."""
        lib = self.library
        pieces = [lib.id_to_piece(i) for i in range(len(lib))]
        return np.array(
            [
                int(not 0x80 <= int(p[1:-1], 16) < 0xC0) if lib.is_byte(i) else 0 if lib.is_control(i) else len(p)
                for i, p in enumerate(pieces)
            ]
        )

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with the begin and end ids, and the source bytes ``[start, end)`` of each piece.

        Null is the empty text.  The begin and end ids, and the space put
        before the text, take no source bytes.
        """
        plain, begins = self.character_map.normalise(text or "")
        ids = np.array(self.library.encode(plain), np.int32)
        ends = begins[np.maximum(np.cumsum(self.widths[ids]) - 1, 0)]  # the space before the text counts as one
        ends = np.concatenate([[0], ends, begins[-1:]]).astype(np.int32)
        ids = np.concatenate([[self.library.bos_id()], ids, [self.library.eos_id()]]).astype(np.int32)
        return ids, np.concatenate([[0], ends[:-1]]).astype(np.int32), ends


def encoder_from_file(path: str) -> PieceEncoder:
    """The encoder of a model file, read here once and sent along with the tasks."""
    with open(path, "rb") as file:
        return PieceEncoder(file.read())


def encoded_parts(batches: Iterator[pd.DataFrame], encoder: PieceEncoder) -> Iterator[pd.DataFrame]:
    """Batches with a ``text`` column, cut into parts of ``PART`` rows with ``ids``, ``starts`` and ``ends`` added.

    Ids and spans take several times the room of the text, so only those of one
    part are in memory.
    """
    for batch in batches:
        for first in range(0, len(batch), PART):
            part = batch.iloc[first : first + PART].reset_index(drop=True)
            pieces = [encoder.encode(text) for text in part["text"]]
            yield part.assign(**{name: [p[k] for p in pieces] for k, name in enumerate(SPANS)})


def tokenized_documents(docs: DataFrame, encoder: PieceEncoder, spans: bool = True) -> DataFrame:
    """``docs`` with ``ids``, and with ``starts`` and ``ends`` if ``spans``, in place of ``text``.

    Every piece comes with the source bytes that it covers.  Null is the empty
    text.  Columns named like the added ones are replaced.
    """
    added = SPANS if spans else SPANS[:1]
    others = [f for f in docs.schema.fields if f.name not in ("text", *added)]
    schema = T.StructType([*others, *(T.StructField(name, T.ArrayType(T.IntegerType())) for name in added)])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in encoded_parts(batches, encoder):
            yield part[schema.names]

    return docs.select(*(f.name for f in others), "text").mapInPandas(encode, schema)


def document_token_digests(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Token count of every document, with SHA-256 sums of its ids (little-endian, 32 bits each) and of the text they decode to."""
    encoder = encoder_from_file(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in encoded_parts(batches, encoder):
            decoded = [encoder.library.decode(ids.tolist()) for ids in part["ids"]]
            yield pd.DataFrame(
                {
                    "doc_id": part["doc_id"],
                    "n_tokens": part["ids"].map(len),
                    "ids_sha256": [hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest() for ids in part["ids"]],
                    "decoded_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in decoded],
                }
            )

    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return docs.mapInPandas(digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
