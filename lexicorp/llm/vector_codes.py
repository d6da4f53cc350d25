"""Product quantization of vectors in exact integer arithmetic.

Vectors become integers and are cut into parts.  Every part position has a small
codebook, which starts from given vectors and is moved to the means of the parts
nearest to its entries, round by round.  All sums are exact, so the
result does not depend on how rows are dealt over tasks or in which order they come.

Distances come from matrix products.  These run in floating point, which is
fast, on limbs: pieces of the integers so small that every sum of products stays
below 2**53 and is exact.  The pieces' products are put together as integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicorp.session import ensure_checkpoint_dir
from lexicorp.sources.tables import read_table

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Integers of this size or more could make a sum of squared distances overflow.
LIMIT = 1 << 27


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Arrays of ``bits``-bit integers, lowest first, that add up to ``values`` when shifted to their places; the last has the sign."""
    found = []
    while np.abs(values).max(initial=0) >= 1 << bits:
        found.append((values & ((1 << bits) - 1)).astype(float))
        values = values >> bits
    return [*found, values.astype(float)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of 64-bit integers, exact as long as the results fit."""
    bits = (53 - int(a.shape[1]).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(limbs(b, bits)):
            total += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest_entries(vectors: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part, the first of equally near ones, and its squared distance.

    ``vectors [row, part, position]`` and ``codebook [part, entry, position]``; results are ``[row, part]``.
    """
    codes, distances = [], []
    for part, entries in enumerate(codebook):
        own = vectors[:, part]
        far = (own**2).sum(axis=1)[:, None] + (entries**2).sum(axis=1) - 2 * exact_products(own, entries)
        code = far.argmin(axis=1)
        codes.append(code)
        distances.append(far[np.arange(len(far)), code])
    return np.stack(codes, axis=1), np.stack(distances, axis=1)


def integer_vectors(vectors: DataFrame, vector: str, scale: int = SCALE) -> DataFrame:
    """The rows whose vector is neither null nor empty and holds neither null nor non-finite numbers, scaled and rounded down."""
    number = lambda x: x.cast("double")
    sound = ~F.exists(vector, lambda x: x.isNull() | F.isnan(number(x)) | (F.abs(number(x)) == float("inf")))
    small = F.forall(vector, lambda x: F.abs(number(x)) < LIMIT / scale)
    message = F.lit(f"vector components must be smaller than {LIMIT / scale:g}")
    checked = F.when(small, F.transform(vector, lambda x: F.floor(number(x) * scale))).otherwise(F.raise_error(message))
    return vectors.where(F.coalesce(sound & (F.size(vector) > 0), F.lit(False))).withColumn(vector, checked)


def _parts(column: pa.Array, codebook: np.ndarray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, codebook.shape[0], codebook.shape[2])


def _moved(rows: DataFrame, vector: str, codebook: np.ndarray) -> np.ndarray:
    """The codebook after one round: every entry at the mean, rounded down, of the parts nearest to it."""
    parts, entries, width = codebook.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros((parts, entries), np.int64), np.zeros(codebook.shape, np.int64)
        for batch in batches:
            vectors = _parts(batch.column(0), codebook)
            codes, _ = nearest_entries(vectors, codebook)
            for part in range(parts):
                np.add.at(counts[part], codes[:, part], 1)
                np.add.at(totals[part], codes[:, part], vectors[:, part])
        place = np.indices(codebook.shape).reshape(3, -1)
        columns = [*place, np.repeat(counts.ravel(), width), totals.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "entry", "at", "n", "total"])

    found = rows.select(vector).mapInArrow(sums, "part bigint, entry bigint, at bigint, n bigint, total bigint")
    codebook = codebook.copy()
    for r in found.groupBy("part", "entry", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).where("n > 0").collect():
        codebook[r["part"], r["entry"], r["at"]] = r["total"] // r["n"]
    return codebook


def fit_codebook(rows: DataFrame, key: str, vector: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """``[part, entry, position]``, fitted on all integer vectors, starting from those with the smallest keys.

    Every round reads all rows, so they should be stored.  The driver holds the
    codebook only.  Without rows there are no entries; with fewer rows than
    ``entries``, as many entries as rows.
    """
    first = rows.orderBy(key, vector).limit(entries).select(vector).collect()
    width = len(first[0][0]) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} numbers cannot be cut into {parts} equal parts")
    start = np.array([r[0] for r in first], np.int64).reshape(len(first), parts, width // parts)
    codebook = np.ascontiguousarray(start.transpose(1, 0, 2))
    for _ in range(rounds if first else 0):
        codebook = _moved(rows, vector, codebook)
    return codebook


def encoded(rows: DataFrame, vector: str, codebook: np.ndarray) -> DataFrame:
    """``rows`` with their vector replaced by ``codes`` (one a part) and ``error``, the squared distance to what they stand for."""

    def encode(vectors: pa.Array) -> pa.Array:
        codes, distances = nearest_entries(_parts(vectors, codebook), codebook)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(codes.ravel().astype(np.int32)), codebook.shape[0])
        return pa.StructArray.from_arrays([lists.cast(pa.list_(pa.int32())), pa.array(distances.sum(axis=1))], names=["codes", "error"])

    found = F.arrow_udf(encode, "struct<codes: array<int>, error: bigint>")(F.col(vector))
    return rows.withColumn(vector, found).select(*[c for c in rows.columns if c != vector], f"{vector}.codes", f"{vector}.error")


def codebook_digest(codebook: np.ndarray) -> str:
    """SHA-256 of all numbers of a codebook in decimal, separated by commas."""
    return hashlib.sha256(",".join(str(x) for x in codebook.ravel().tolist()).encode()).hexdigest()


def code_text(codes: Column) -> Column:
    """Codes in hexadecimal, two digits each."""
    return F.array_join(F.transform(codes, lambda code: F.lpad(F.lower(F.hex(code)), 2, "0")), "")


def coded_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` for the usable rows of ``vectors (vec_id, embedding, label)``.

    All usable vectors must have the same length.  Repeated rows count and are returned each; an empty table
    gives an empty one.  Errors are added up per label before they meet the rows, and
    null labels count as one label.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = integer_vectors(vectors.select("vec_id", "embedding", "label"), "embedding").checkpoint()
    codebook = fit_codebook(rows, "vec_id", "embedding")
    coded = encoded(rows, "embedding", codebook)
    by_label = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", code_text(F.col("codes")).alias("code"), "error", "label_error", F.lit(codebook_digest(codebook)).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding's code and what coding costs it and its label."""
    return coded_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding", "label"]))
