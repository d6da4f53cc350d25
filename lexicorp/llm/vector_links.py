"""Near-duplicate embeddings by a subspace pigeonhole join.

Unit vectors with cosine ``c`` lie at squared distance ``2 - 2c``.  They are
rotated, which spreads their differences evenly, and split into blocks of a few
dimensions.  If every block were further apart than its share of that squared
distance, the whole would be too; so near vectors are near in some block.  Each
block is range-joined on a grid: a vector is at home in one cell and visits the
cells within range.  Pairs found in any block are then checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicorp.llm.groups import connected_components, group_starts, meeting_rows, whole_groups
from lexicorp.session import ensure_checkpoint_dir
from lexicorp.sources.tables import read_table

MIN_COSINE = 0.98
BLOCK_DIMENSIONS = 8
#: Width of a grid cell in units of a block's range.
CELL_RANGES = 3.5
#: Most vectors of one cell that are compared in one piece.
PIECE = 2048
CELLS = "array<struct<block: int, cell: bigint, home: boolean, part: binary>>"


@lru_cache(maxsize=8)
def rotation(dimensions: int) -> np.ndarray:
    """A fixed orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(dimensions).normal(size=(dimensions, dimensions)))[0]


def block_cells(vectors: np.ndarray, min_cosine: float) -> pd.DataFrame:
    """Rows ``(row, block, cell, home, part)``: the cells that each vector touches in each block."""
    rotated = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ rotation(vectors.shape[1])
    found = []
    for block, first in enumerate(range(0, vectors.shape[1], BLOCK_DIMENSIONS)):
        part = rotated[:, first : first + BLOCK_DIMENSIONS]
        reach = block_reach(part.shape[1], vectors.shape[1], min_cosine)
        width = CELL_RANGES * np.sqrt(reach)
        row, spent, cell = np.arange(len(part)), np.zeros(len(part)), np.zeros(len(part), np.int64)
        home = np.ones(len(part), bool)
        for axis in part.T:
            at = np.floor(axis / width)
            below, at = (axis - at * width)[row], at.astype(np.int64)[row]
            steps = [(0, np.zeros(len(row))), (-1, below**2), (1, (width - below) ** 2)]
            kept = [(np.flatnonzero(spent + cost <= reach), step, cost) for step, cost in steps]
            cell = np.concatenate([(cell[k] * 1_000_003) + at[k] + step for k, step, _ in kept])
            spent = np.concatenate([spent[k] + cost[k] for k, _, cost in kept])
            home = np.concatenate([home[k] & (step == 0) for k, step, _ in kept])
            row = np.concatenate([row[k] for k, _, _ in kept])
        packed = np.array([p.tobytes() for p in part.astype("<f4")], dtype=object)
        found.append(pd.DataFrame({"row": row, "block": block, "cell": cell, "home": home, "part": packed[row]}))
    return pd.concat(found, ignore_index=True)


def block_reach(block_dimensions: int, dimensions: int, min_cosine: float) -> float:
    """The squared distance a block may have: its share by dimensions, and a little for rounding."""
    return (2 - 2 * min_cosine) * block_dimensions / dimensions + 1e-6


def _cells(vector: Column, min_cosine: float) -> Column:
    @F.pandas_udf(CELLS)
    def cells(vectors: pd.Series) -> pd.Series:
        out: list[list[dict]] = [[] for _ in range(len(vectors))]
        sizes = vectors.map(len).to_numpy()
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            touched = block_cells(np.array(vectors.iloc[rows].tolist(), float), min_cosine)
            for row, *cell in touched.itertuples(index=False):
                out[rows[row]].append(dict(zip(("block", "cell", "home", "part"), cell, strict=True)))
        return pd.Series(out, dtype=object)

    return cells(vector)


def _candidates(rows: pd.DataFrame, keys: list[str], min_cosine: float) -> Iterator[pd.DataFrame]:
    """Pairs of each group that are in range in their block and of which one is at home."""
    starts = group_starts(*(rows[k].to_numpy() for k in keys))
    ids, home, size = rows["rep"].to_numpy(), rows["home"].to_numpy(), rows["size"].to_numpy()
    part = rows["part"].to_numpy()
    for first, end in zip(starts, [*starts[1:], len(rows)], strict=True):
        own = home[first:end]
        if end - first < 2 or not own.any():
            continue
        points = np.frombuffer(b"".join(part[first:end]), "<f4").reshape(end - first, -1).astype(float)
        reach = block_reach(points.shape[1], int(size[first]), min_cosine)
        squares, here = (points**2).sum(axis=1), ids[first:end]
        residents = np.flatnonzero(own)
        for low in range(0, len(residents), 512):
            at = residents[low : low + 512]
            near = squares[at, None] + squares - 2 * points[at] @ points.T <= reach
            a, b = np.nonzero(near)
            a = at[a]
            once = (a != b) & (~own[b] | (a < b))
            if once.any():
                pair = here[a[once]], here[b[once]]
                yield pd.DataFrame({"a": np.minimum(*pair), "b": np.maximum(*pair)})


def vector_links(classes: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of the ids ``rep`` of different vectors of one label with at least that cosine."""
    touched = classes.select(
        "label", "rep", F.size("vector").alias("size"), F.explode(_cells(F.col("vector"), min_cosine)).alias("c")
    ).select("label", "rep", "size", "c.*")
    keys = ["label", "size", "block", "cell"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, [*keys, "i", "j"]):
            yield from _candidates(rows, [*keys, "i", "j"], min_cosine)

    pairs = meeting_rows(touched, keys, "rep", PIECE, F.max("home")).mapInPandas(compare, "a bigint, b bigint").distinct()
    vectors = classes.select("rep", F.transform("vector", lambda x: x.cast("double")).alias("v"))
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)
    return (
        pairs.join(vectors.select(F.col("rep").alias("a"), F.col("v").alias("va")), "a")
        .join(vectors.select(F.col("rep").alias("b"), F.col("v").alias("vb")), "b")
        .where(dot(F.col("va"), F.col("vb")) / F.sqrt(dot(F.col("va"), F.col("va")) * dot(F.col("vb"), F.col("vb"))) >= min_cosine)
        .select("a", "b")
    )


def linked_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors (vec_id, embedding, label)``.

    Only vectors of one label and length are compared.  A vector that is null,
    empty, all zero, or holds a null or non-finite number links with nothing,
    nor does one without a label.  Equal vectors are compared once, as a class;
    rows with the same id count as copies of each other.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = F.coalesce(
        F.col("label").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0), F.lit(False)
    )
    marked = vectors.select("vec_id", "label", "embedding", sound.alias("sound"))
    classes = (
        marked.where("sound")
        .groupBy("label", F.col("embedding").alias("vector"))
        .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
        .checkpoint()
    )
    links = vector_links(classes, min_cosine).checkpoint()
    both = links.union(links.select("b", "a"))
    copies = classes.select(F.col("rep").alias("b"), "copies")
    direct = both.join(copies, "b").groupBy("a").agg(F.sum("copies").alias("others"))
    parts = connected_components(links)
    judged = (
        classes.join(direct, F.col("rep") == F.col("a"), "left")
        .join(parts, F.col("rep") == F.col("node"), "left")
        .select(
            "label",
            F.col("vector").alias("embedding"),
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
            F.coalesce("component", "rep").alias("component_id"),
        )
    )
    linked = marked.where("sound").join(judged, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = marked.where("not sound").select("vec_id", F.lit(0).cast("bigint"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-equal embeddings, label by label."""
    return linked_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding", "label"]))
