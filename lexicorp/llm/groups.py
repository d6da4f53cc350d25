"""Whole groups out of a sorted stream of Arrow batches, and connected components of a link table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicorp.session import ensure_checkpoint_dir


def group_starts(*keys: np.ndarray) -> np.ndarray:
    """Positions at which a run of equal keys begins."""
    if not len(keys[0]):
        return np.zeros(0, np.int64)
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Re-cut batches sorted by ``keys`` so that no group spans two of them.

    Memory holds one batch and the group that is still open, so callers bound
    the size of a group.
    """
    open_group: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = batch[keys].iloc[-1].to_numpy()
        cut = len(batch)
        same = (batch[keys].to_numpy() == last).all(axis=1)
        cut = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0
        if open_group and (cut or (open_group[-1][keys].iloc[-1].to_numpy() != last).any()):
            yield pd.concat([*open_group, batch.iloc[:cut]], ignore_index=True)
            open_group = []
        elif cut:
            yield batch.iloc[:cut].reset_index(drop=True)
        open_group.append(batch.iloc[cut:])
    if open_group:
        yield pd.concat(open_group, ignore_index=True)


def meeting_rows(rows: DataFrame, keys: list[str], member: str, piece: int, useful: Column | None = None) -> DataFrame:
    """Rows sorted by ``keys, i, j`` so that any two of a group meet in a run of at most two pieces.

    A group of more than ``piece`` rows is cut into blocks by the hash of
    ``member``, and every two blocks meet in a run of their own; so no task
    holds a group that grows with the data.  Groups of one row, and those
    where the aggregate ``useful`` is false, are left out.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("_n"), (F.lit(True) if useful is None else useful).alias("_use"))
    blocks = F.ceil(F.col("_n") / piece).cast("int")
    own = F.pmod(F.xxhash64(member), blocks).cast("int")
    meeting = F.transform(
        F.sequence(F.lit(0), blocks - 1),
        lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")),
    )
    met = rows.join(sizes.where("_n > 1 and _use"), keys).withColumn("_at", F.explode(meeting))
    return (
        met.select(*rows.columns, "_at.i", "_at.j").repartition(*keys, "i", "j").sortWithinPartitions(*keys, "i", "j")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected links ``(a, b)``; a component is its smallest node.

    Alternating star contractions: every node hands its larger neighbours, then
    its smaller ones, to its smallest neighbour.  The table never outgrows the
    links, a node with many links is spread by the skew handling of plain
    joins, and each round ends in a reliable checkpoint.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where("u <> v")
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        outward = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = outward.groupBy("u").agg(F.min("v").alias("m"))
        inward = outward.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = inward.union(least).distinct().checkpoint()
