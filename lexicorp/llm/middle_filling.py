"""Fill-in-the-middle examples: a text is cut at two token ends and its middle part moved to the end.

The cuts fall between tokens (a run of ASCII letters, or any other single
character), so the ``k``-th token end of a text has to be found.  That is a select query on a
bit string.  The UTF-8 bytes of a whole batch are viewed as 64-bit words; a few
arithmetic steps mark the bytes that end a token, eight at a time, their counts per
word are added up, and a cut is found by a search among those sums and
within one word.  No text is decoded or tokenized.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicorp.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of the texts that stay as they are, and of the others that begin with the suffix.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
#: Bytes of text that are marked at once; a longer text is taken alone.
BLOCK_BYTES = 1 << 22

CUTS = "struct<n: bigint, first: bigint, second: bigint>"


def _bytes(value: int) -> np.uint64:
    """The same byte eight times."""
    return np.uint64(value * 0x0101010101010101)


HIGH = _bytes(0x80)


def _letters(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is an ASCII letter."""
    low = (words | _bytes(0x20)) & _bytes(0x7F)
    return (low + _bytes(0x80 - ord("a"))) & ~(low + _bytes(0x80 - ord("z") - 1)) & ~words & HIGH


def _continued(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that continues a character."""
    return words & ~(words << np.uint64(1)) & HIGH


def _next_byte(marks: np.ndarray) -> np.ndarray:
    """Every byte's mark moved to the byte before it."""
    moved = marks >> np.uint64(8)
    moved[:-1] |= marks[1:] << np.uint64(56)
    return moved


class Marks:
    """Marked bytes of a string, for counting them up to a place and finding the ``k``-th."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def rank(self, places: np.ndarray) -> np.ndarray:
        """How many of the bytes before each place are marked."""
        word, byte = places >> 3, (places & 7).astype(np.uint64)
        below = (np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1)
        padded = np.append(self.words, np.uint64(0))
        return self.before[word] + np.bitwise_count(padded[word] & below)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The place of the marked byte that has ``ranks`` marked bytes before it."""
        word = np.searchsorted(self.before, ranks, side="right") - 1
        rest, left = self.words[word], ranks - self.before[word]
        for step in range(7):
            rest = np.where(left > step, rest & (rest - np.uint64(1)), rest)
        return word * 8 + (np.bitwise_count((rest & (~rest + np.uint64(1))) - np.uint64(1)) >> 3)


def token_cuts(data: np.ndarray, ends: np.ndarray, draws: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """For texts that stand one after the other in ``data`` and stop at ``ends``: their numbers of tokens
    ``n``, and for each array of draws the characters before the end of token ``draw % (n + 1)``."""
    words = np.zeros((len(data) >> 3) + 1, np.uint64)
    words.view(np.uint8)[: len(data)] = data
    letters, continued = _letters(words), _continued(words)
    closed = HIGH & ~_next_byte(continued) & ~(letters & _next_byte(letters))
    starts = np.concatenate([[0], ends[:-1]])
    flags = closed.view(np.uint8)
    flags[len(data) :] = 0
    flags[ends[ends > starts] - 1] = 0x80
    tokens, characters = Marks(closed), Marks(HIGH & ~continued)
    first = tokens.rank(starts)
    count = tokens.rank(ends) - first
    cuts = []
    for draw in draws:
        wanted = draw % (count + 1)
        place, some = starts.copy(), wanted > 0
        place[some] = tokens.select(first[some] + wanted[some] - 1) + 1
        cuts.append(characters.rank(place) - characters.rank(starts))
    return count, cuts


def _blocks(ends: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of texts of at most ``BLOCK_BYTES`` together, or of one longer text."""
    found, low, start = [], 0, 0
    while low < len(ends):
        high = max(low + 1, int(np.searchsorted(ends, start + BLOCK_BYTES, side="right")))
        found.append((low, high))
        low, start = high, int(ends[high - 1])
    return found


def _cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    draws = [one.to_numpy(zero_copy_only=False), other.to_numpy(zero_copy_only=False)]
    parts = []
    for low, high in _blocks(offsets[1:] - offsets[0]) if len(texts) else []:
        start, stop = offsets[low], offsets[high]
        count, cuts = token_cuts(data[start:stop], offsets[low + 1 : high + 1] - start, [d[low:high] for d in draws])
        parts.append(np.stack([count, np.minimum(*cuts), np.maximum(*cuts)]))
    columns = np.concatenate(parts, axis=1) if parts else np.zeros((3, 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["n", "first", "second"])


def _draw(key: Column, seed: int, place: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256)
    return F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("bigint")


def middle_filling(text: Column, key: Column, seed: int = 1) -> Column:
    """``struct<n, form, prefix_chars, middle_chars, output>`` for a text, drawn by its key.

    Form ``psm`` has prefix, suffix and middle in that order, ``spm`` the suffix first, and ``plain``
    the text itself, as all empty texts and those that hold a marker.  ``n`` counts the tokens.  A null
    text counts as empty, a null key as 0; equal keys and texts give equal examples.
    """
    whole, key = F.coalesce(text, F.lit("")), F.coalesce(key, F.lit(0))
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(whole, F.lit(marker))
    plain = (whole == "") | marked | (_draw(key, seed, 2) % 100 >= 100 - PLAIN_PERCENT)
    form = F.when(plain, "plain").when(_draw(key, seed, 3) % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")

    def arranged(at: Column) -> Column:
        first, second = at["cuts"]["first"].cast("int"), at["cuts"]["second"].cast("int")
        prefix = F.substring(whole, F.lit(1), first)
        middle = F.substring(whole, first + 1, second - first)
        suffix = F.substring(whole, second + 1, F.length(whole))
        moved = F.when(at["form"] == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix)).otherwise(
            F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix)
        )
        cut = at["form"] != "plain"
        return F.struct(
            at["cuts"]["n"].alias("n"),
            at["form"].alias("form"),
            F.when(cut, first.cast("bigint")).alias("prefix_chars"),
            F.when(cut, (second - first).cast("bigint")).alias("middle_chars"),
            F.when(cut, F.concat(moved, F.lit(MIDDLE), middle)).otherwise(whole).alias("output"),
        )

    cuts = F.arrow_udf(_cuts, CUTS)(whole, _draw(key, seed, 0), _draw(key, seed, 1))
    return F.get(F.transform(F.array(F.struct(cuts.alias("cuts"), form.alias("form"))), arranged), F.lit(0))


def original_text(output: Column, form: Column) -> Column:
    """The text that an example was made of."""

    def part(after: str, before: str | None) -> Column:
        start = F.instr(output, after) + 3
        stop = F.instr(output, before) if before else F.length(output) + 1
        return F.substring(output, start, stop - start)

    psm = F.concat(part(PREFIX, SUFFIX), part(MIDDLE, None), part(SUFFIX, MIDDLE))
    spm = F.concat(part(PREFIX, MIDDLE), part(MIDDLE, None), part(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def document_middle_filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's form and cuts, with digests of the example and of the text restored from it."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    made = documents.select("doc_id", middle_filling(F.col("text"), F.col("doc_id")).alias("made")).select("doc_id", "made.*")
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
