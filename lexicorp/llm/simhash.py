"""Near-duplicate documents by SimHash fingerprints, compared around the codewords of a covering code.

A fingerprint has 64 bits.  Two that differ in at most three bits differ in at
most one bit in one of their 32-bit halves.  Each half is therefore searched on
its own: 31 of its bits are covered by the (31, 26) Hamming code, whose
codewords (the anchors) lie within one bit of every pattern.  A fingerprint is
sent to all anchors within the covering radius plus the half's threshold, two
bits, which makes 16 anchors a half.  Fingerprints within one bit of each other
share the anchor nearest to either, so comparing per anchor misses no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicorp.llm.groups import connected_components, group_starts, meeting_rows, whole_groups
from lexicorp.llm.words import word_list
from lexicorp.session import ensure_checkpoint_dir
from lexicorp.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Most fingerprints of one anchor that are compared in one piece.
PIECE = 4096

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACE = 256 * np.arange(8)


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of one text as a signed number; 0 for a text without words."""
    words = word_list(text)
    if not words:
        return 0
    line = b" ".join(words).lower()
    ends = np.cumsum([len(w) + 1 for w in words])
    width = min(shingle_words, len(words))
    starts = [0, *ends[: len(words) - width].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(line[a:b], HASH_SEED) for a, b in zip(starts, (ends[width - 1 :] - 1).tolist(), strict=True)], "<u8"
    )
    places = (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACE).ravel()
    ones = np.bincount(places, minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int(np.packbits(2 * ones.ravel() > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, the fingerprint as a signed 64-bit number."""

    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(docs[id_col].cast("bigint").alias("doc_id"), fingerprints(docs[text_col]).alias("fingerprint"))


def _anchors(half: Column) -> Column:
    """The codewords within two bits of the low 31 bits of ``half``.

    The check sum of a pattern is the XOR of the positions (1 to 31) of its
    set bits.  Flipping positions i and j, where i XOR j is that sum, gives a
    codeword; position 0 stands for no flip.
    """
    word = half.bitwiseAND(F.lit((1 << 31) - 1))
    check = F.lit(0)
    for bit in range(5):
        mask = sum(1 << (p - 1) for p in range(1, 32) if p >> bit & 1)
        check = check + (F.bit_count(word.bitwiseAND(F.lit(mask))) % 2) * (1 << bit)
    flips = [F.lit(0).cast("bigint"), *(F.lit(1 << (p - 1)).cast("bigint") for p in range(1, 32))]

    def codewords(part: Column) -> Column:
        found = F.transform(
            F.filter(F.sequence(F.lit(0), F.lit(31)), lambda i: i < i.bitwiseXOR(part["check"])),
            lambda i: part["word"]
            .bitwiseXOR(F.get(part["flips"], i))
            .bitwiseXOR(F.get(part["flips"], i.bitwiseXOR(part["check"]))),
        )
        return F.when(part["check"] == 0, F.array(part["word"])).otherwise(found)

    part = F.struct(word.alias("word"), check.cast("int").alias("check"), F.array(*flips).alias("flips"))
    return F.flatten(F.transform(F.array(part), codewords))


def _links(rows: pd.DataFrame, keys: list[str], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links that join all near fingerprints of each group, without listing every pair of a large one."""
    ids, prints = rows["rep"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64)
    starts = group_starts(*(rows[k].to_numpy() for k in keys))
    sizes = np.diff(np.append(starts, len(rows)))
    group = np.repeat(np.arange(len(starts)), sizes)
    small = np.flatnonzero(sizes[group] <= 32)
    left, right = [], []
    for step in range(1, 32):
        a = small[: len(small) - step]
        b = small[step:]
        same = group[a] == group[b]
        if not same.any():
            break
        a, b = a[same], b[same]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        left.append(ids[a[near]])
        right.append(ids[b[near]])
    for g in np.flatnonzero(sizes > 32):
        rest = np.arange(starts[g], starts[g] + sizes[g])
        while len(rest):  # each search reaches one connected set, a link for each member
            front, rest = [rest[0]], rest[1:]
            while front and len(rest):
                at = front.pop()
                near = np.bitwise_count(prints[rest] ^ prints[at]) <= max_bits
                if near.any():
                    found, rest = rest[near], rest[~near]
                    left.append(np.full(len(found), ids[at]))
                    right.append(ids[found])
                    front.extend(found)
    if left:
        yield pd.DataFrame({"a": np.concatenate(left), "b": np.concatenate(right)})


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect the ids ``rep`` of all distinct fingerprints within ``max_bits`` bits.

    An anchor with more than ``PIECE`` fingerprints is cut into blocks, and
    each pair of blocks is compared on its own, so that no task holds a group
    whose size grows with the data.
    """
    if max_bits > 3:
        raise ValueError("the anchors cover differences of at most three bits")
    low = F.col("fingerprint").bitwiseAND(F.lit((1 << 32) - 1))
    high = F.shiftrightunsigned("fingerprint", 32)
    sent = prints.select(
        "rep",
        "fingerprint",
        F.explode(
            F.concat(_anchors(low), F.transform(_anchors(high), lambda a: a.bitwiseOR(F.lit(1 << 31))))
        ).alias("anchor"),
    )
    keys = ["anchor", "i", "j"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, keys):
            yield from _links(rows, keys, max_bits)

    return meeting_rows(sent, ["anchor"], "fingerprint", PIECE).mapInPandas(compare, "a bigint, b bigint")


def near_duplicate_groups(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row.

    ``component_id`` is the smallest id that links of at most ``max_bits``
    differing bits reach, the row's own included.  Null and empty texts have
    fingerprint 0 and link like any other.  A text shorter than a shingle is
    one shingle.  Repeated rows each get a row.  A null id links by its text
    and has a null component if no other id is reached.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = with_fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("rep")).checkpoint()
    parts = connected_components(fingerprint_links(classes.where("rep is not null"), max_bits))
    merged = classes.join(parts, classes["rep"] == parts["node"], "left").select(
        "fingerprint", F.coalesce("component", "rep").alias("component_id")
    )
    return prints.join(merged, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with the fingerprint that each was judged by."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents", ["doc_id", "text"]), "doc_id", "text")
