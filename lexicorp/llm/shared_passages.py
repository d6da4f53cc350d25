"""Removal of passages that an earlier document has, found with an FM-index per shard.

A passage counts from 50 consecutive words.  Every such window is routed by the
smallest hash among its 16-word runs, so equal windows of different documents
meet in one shard, and windows whose hash no other document has go nowhere.

A shard indexes the words around its windows.  Ten words make one symbol, and
the symbol ten words further on is the next one, so a window is a pattern of
five symbols.  Backward search over a wavelet tree of the Burrows-Wheeler
transform finds all places that match a window; the window is a repeat if one of
them lies in a document with a smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicorp.llm.groups import whole_groups
from lexicorp.llm.words import word_list
from lexicorp.session import fresh_folder
from lexicorp.sources.tables import read_table

WINDOW = 50
SEED_WORDS = 16
STEP = 10
#: Windows of one segment at most, and segments that an index holds for one seed; beyond it windows go by their own hash.
SEGMENT_WINDOWS = 64
CROWDED = 4096
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_codes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word."""
    words = word_list(text)
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def run_hashes(codes: np.ndarray, words: int) -> np.ndarray:
    """A 64-bit hash of every run of so many words."""
    count = max(len(codes) - words + 1, 0)
    total = np.zeros(count, np.uint64)
    for k in range(words):
        total = (total + codes[k : k + count] + np.uint64(1)) * _FACTOR
        total ^= total >> np.uint64(29)
    return total


def window_segments(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seeds, first windows and window counts: runs of neighbouring windows with one smallest hash."""
    smallest, width = run_hashes(codes, SEED_WORDS), 1
    wanted = WINDOW - SEED_WORDS + 1
    if len(smallest) < wanted:
        return np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)
    while width < wanted:
        more = min(width, wanted - width)
        smallest, width = np.minimum(smallest[:-more], smallest[more:]), width + more
    new = np.append(True, smallest[1:] != smallest[:-1])
    begun = np.flatnonzero(new)
    since = np.arange(len(smallest)) - begun[np.cumsum(new) - 1]
    first = np.flatnonzero(since % SEGMENT_WINDOWS == 0)
    return smallest[first].view(np.int64), first.astype(np.int32), np.diff(np.append(first, len(smallest))).astype(np.int32)


class WaveletTree:
    """Ranks of symbols in a sequence, one packed bit vector a level."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits, self.levels = bits, []
        for level in range(bits - 1, -1, -1):
            ones = (symbols >> level & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((packed, before, len(ones) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        start = np.zeros_like(end)
        for level, (packed, before, zeros) in enumerate(self.levels):
            bit = (symbol >> (self.bits - 1 - level) & 1).astype(bool)
            moved = []
            for at in (start, end):
                word, rest = at >> 6, (at & 63).astype(np.uint64)
                ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << rest) - np.uint64(1)))
                moved.append(np.where(bit, zeros + ones, at - ones))
            start, end = moved
        return end - start


def repeated_windows(codes: np.ndarray, sizes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Which word starts a window that also starts in a segment of a smaller owner.

    ``codes`` holds the segments one after the other, ``sizes`` their words and
    ``owners`` their documents.
    """
    # A place after each segment ends its last symbols, so that every symbol has a suffix behind it.
    codes, sizes = np.insert(codes, np.cumsum(sizes), 0), sizes + 1
    ends = np.repeat(np.cumsum(sizes), sizes)
    at, owner = np.arange(len(codes)), np.repeat(owners, sizes)
    hashes = run_hashes(np.append(codes, np.zeros(STEP - 1, np.uint64)), STEP)
    whole = at + STEP < ends
    distinct, symbol = np.unique(hashes, return_inverse=True)
    symbol = np.where(whole, symbol + 1, 0)
    later = [symbol]
    for k in range(1, WINDOW // STEP):
        place = at + k * STEP
        later.append(np.where(place < ends, symbol[np.minimum(place, len(at) - 1)], 0))
    order = np.lexsort(later[::-1])
    previous = at - STEP
    before = np.where(previous >= ends - np.repeat(sizes, sizes), symbol[np.maximum(previous, 0)], 0)
    tree = WaveletTree(before[order], int(len(distinct)).bit_length())
    smaller = np.concatenate([[0], np.cumsum(np.bincount(symbol, minlength=len(distinct) + 1))])
    window = np.flatnonzero(at + WINDOW < ends)
    last = later[-1][window]
    low, high = smaller[last], smaller[last + 1]
    for pattern in later[-2::-1]:
        one = pattern[window]
        low, high = smaller[one] + tree.rank(one, low), smaller[one] + tree.rank(one, high)
    starts, group = np.unique(low, return_inverse=True)
    stops = np.zeros_like(starts)
    stops[group] = high
    holders = np.append(owner[order], np.iinfo(np.int64).max)
    least = np.minimum.reduceat(holders, np.stack([starts, stops], axis=1).ravel())[::2] if len(starts) else starts
    found = np.zeros(len(codes), bool)
    found[window] = least[group] < owner[window]
    return np.delete(found, np.cumsum(sizes) - 1)


def _spans(found: np.ndarray, sizes: np.ndarray, owners: np.ndarray, firsts: np.ndarray) -> pd.DataFrame:
    """Word spans ``[low, high)`` of each document that runs of found windows cover."""
    segment = np.repeat(np.arange(len(sizes)), sizes)
    at = np.flatnonzero(found)
    new = np.append(True, (np.diff(at) != 1) | (np.diff(segment[at]) != 0)) if len(at) else np.zeros(0, bool)
    begin, end = at[new], at[np.append(new[1:], True)] if len(at) else at
    own = segment[begin]
    shift = firsts[own] - (np.cumsum(sizes) - sizes)[own]
    return pd.DataFrame({"doc_id": owners[own], "low": begin + shift, "high": end + shift + WINDOW})


def _segments(docs: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            found = [window_segments(word_codes(text)) for text in batch["text"]]
            seed, first, count = (np.concatenate(column) for column in zip(*found, strict=True))
            owner = np.repeat(batch["doc_id"].to_numpy(), [len(own[0]) for own in found])
            yield pd.DataFrame({"doc_id": owner, "seed": seed, "first": first, "count": count})

    return docs.mapInPandas(cut, "doc_id bigint, seed bigint, first int, count int")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, low, high)``: spans of words that windows of documents with smaller ids cover; they may overlap."""
    spark = docs.sparkSession
    staged = f"{fresh_folder(spark, 'passages')}/segments"
    _segments(docs).write.parquet(staged)
    segments = spark.read.parquet(staged)
    shared = (
        segments.groupBy("seed")
        .agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.count("*").alias("n"))
        .where("least < most")
        .select("seed", (F.col("n") > CROWDED).alias("crowded"))
    )

    def parts(crowded: bool) -> DataFrame:
        """The words of the segments that the index gets, or the hashes of the windows that go without it."""
        wanted = segments.join(shared.where(F.col("crowded") == crowded), "seed")
        wanted = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("seed", "first", "count")).alias("segments"))

        def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = []
                for doc_id, text, own in zip(batch["doc_id"], batch["text"], batch["segments"], strict=True):
                    codes = word_codes(text)
                    sent, more = (run_hashes(codes, WINDOW), 0) if crowded else (codes, WINDOW - 1)
                    rows += [(s["seed"], doc_id, s["first"], sent[s["first"] : s["first"] + s["count"] + more].tobytes()) for s in own]
                yield pd.DataFrame(rows, columns=["seed", "doc_id", "first", "part"])

        return docs.join(wanted, "doc_id").mapInPandas(send, "seed bigint, doc_id bigint, first int, part binary")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["seed"]):
            codes = np.frombuffer(b"".join(rows["part"]), np.uint64)
            sizes, owners = rows["part"].map(len).to_numpy() // 8, rows["doc_id"].to_numpy()
            yield _spans(repeated_windows(codes, sizes, owners), sizes, owners, rows["first"].to_numpy())

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for doc_id, first, part in zip(rows["doc_id"], rows["first"], rows["part"], strict=True):
                own = np.frombuffer(part, np.int64)
                yield pd.DataFrame({"doc_id": doc_id, "low": first + np.arange(len(own)), "window": own})

    spans = "doc_id bigint, low bigint, high bigint"
    indexed = parts(crowded=False).repartition("seed").sortWithinPartitions("seed").mapInPandas(search, spans)
    crowded = parts(crowded=True).mapInPandas(windows, "doc_id bigint, low bigint, window bigint")
    holders = crowded.groupBy("window").agg(F.min("doc_id").alias("holder"))
    hashed = crowded.join(holders, "window").where("doc_id > holder").select("doc_id", "low", F.col("low") + WINDOW)
    return indexed.union(hashed)


def without_shared_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs (doc_id, text)``; ``kept`` has single spaces.

    A word goes if some window of 50 words around it also starts in a document
    with a smaller id.  All windows are judged on the texts as given.  Null,
    empty and shorter texts lose nothing.  Rows with the same id count as one
    document.
    """
    docs = docs.select("doc_id", "text")
    # The joins with the texts, here and for the index, read the same columns and rows, so Spark shuffles the texts once.
    known, nameless = docs.where("doc_id is not null"), docs.where("doc_id is null")
    spans = (
        repeated_spans(known)
        .groupBy(F.col("doc_id").alias("of"))
        .agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, own in zip(batch["doc_id"], batch["text"], batch["spans"], strict=True):
                words = word_list(text)
                if own is not None:
                    gone = np.zeros(len(words), bool)
                    for span in own:
                        gone[span["low"] : span["high"]] = True
                    kept = [words[i] for i in np.flatnonzero(~gone)]
                else:
                    kept = words
                rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept"])

    return (
        known.join(spans, F.col("doc_id") == F.col("of"), "left")
        .drop("of")
        .unionByName(nameless, allowMissingColumns=True)
        .mapInPandas(cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string")
    )


def document_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word counts and a check sum of the words that are left."""
    kept = without_shared_passages(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
