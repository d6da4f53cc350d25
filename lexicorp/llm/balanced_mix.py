"""Mixing sources to target weights by balanced sampling with the cube method.

Every document of a source is wanted equally often, say 1.3 times: once for
sure, and once more with chance 0.3.  The cube method settles these chances.  It
moves the chances of a block's documents along a direction that changes neither
the expected number of documents nor of words, until one of them reaches 0 or 1.
At most two documents of a block stay open, and a dozen of different length sit
out.  Those of all blocks of a source meet again, level by level, until the
source has a single block, be it at the first level or later.  There the best
choice among the last ones brings the words within a few of the target.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexicorp.llm.words import word_count
from lexicorp.session import ensure_checkpoint_dir
from lexicorp.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
#: Documents that one task settles together.
BLOCK = 2_000
#: Documents of each block that sit out, so that every source has as many for its last decision.
LANDING = 12


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS) -> dict[str | None, float]:
    """Words wanted of each source.  They add up to all words there are.

    Sources in code point order, null last, take the weights in turn.  No
    source gives more than ``MOST_COPIES`` times its words; the rest is shared
    by weight among the others until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, targets = float(sum(sizes.values())), set(order), {}
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * share >= MOST_COPIES * sizes[s]}
        if not full:
            return targets | {s: weight[s] * share for s in free}
        targets |= {s: float(MOST_COPIES * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        free -= full
    return targets


def flight(chance: np.ndarray, size: np.ndarray, seed: int) -> np.ndarray:
    """Chances moved to 0 or 1, all but at most two, with their sum and the expected words unchanged.

    One document after the other is settled, and all later ones make up for it
    together.  So a document much longer than the rest does not stay open, if it comes first.
    """
    chance, rng = chance.copy(), np.random.default_rng(seed)
    rest = np.flatnonzero((chance > 0) & (chance < 1))
    skipped = 0
    while len(rest) - skipped > 1:
        now, words = chance[rest], size[rest].astype(float)
        room = now * (1 - now)
        room[: skipped + 1] = 0
        apart = words - room @ words / room.sum()
        spread = room @ apart**2
        lead = apart[skipped]
        if spread > 1e-9 * room.sum():
            way = -room * (1 / room.sum() + lead * apart / spread)
        elif abs(lead) < 1e-6:
            way = -room / room.sum()
        else:  # All later ones are equally long and cannot make up for this one.
            skipped += 1
            continue
        way[skipped] = 1
        moving = way != 0
        now, way = now[moving], way[moving]
        up = np.min(np.where(way > 0, 1 - now, now) / abs(way))
        down = np.min(np.where(way > 0, now, 1 - now) / abs(way))
        now = now + way * (up if rng.random() * (up + down) < down else -down)
        chance[rest[moving]] = np.where(now < 1e-9, 0, np.where(now > 1 - 1e-9, 1, now))
        rest = rest[(chance[rest] > 0) & (chance[rest] < 1)]
    return chance


def landing(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The last open documents taken or left so that the words are off by as little as possible."""
    chance, rest = chance.copy(), np.flatnonzero((chance > 0) & (chance < 1))
    if len(rest):
        ways = np.array(list(product([0.0, 1.0], repeat=len(rest))))
        off = ways - chance[rest]
        chance[rest] = ways[np.lexsort((abs(off.sum(axis=1)), abs(off @ size[rest])))[0]]
    return chance


def _settle(seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The flight of one block, with the landing if it is the only one left of its source.

    Long documents go first, so that those left open are short.  Some of the
    shorter half sit out, for the landing to choose among.
    """

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], ignore_index=True)
        size = rows["size"].to_numpy()
        chance = rows["chance"].to_numpy(copy=True)
        free = (chance > 0) & (chance < 1)
        at = np.flatnonzero(free & (size > 0))
        at = at[max(min(len(at) // 2, len(at) - LANDING), 0) :]
        if len(at):
            free[at[np.unique(np.linspace(0, len(at) - 1, LANDING).astype(int))]] = False
        chance[free] = flight(chance[free], size[free], seed + 7919 * int(rows["block"].iloc[0]))
        return rows.assign(chance=landing(chance, size) if rows["n"].iloc[0] <= BLOCK else chance)

    return settle


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 1) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, taken`` for every row of ``docs (doc_id, source, text)``.

    ``copies`` is how often the mix has the document, ``taken`` the words this
    makes.  Null and empty texts have size 0.  Sources without words have
    target 0.  There is one row per source on the driver, never one per
    document.  Equal input gives equal output, in whatever order rows come.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    sized = docs.select("doc_id", "source", word_count(docs["text"]).alias("size")).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    targets = source_targets({r["source"]: r["size"] for r in totals}, weights)
    wanted = [
        (r["source"], r["size"], targets[r["source"]], round(targets[r["source"]] / max(r["size"], 1), 12), r["n"])
        for r in totals
    ]
    plan = F.broadcast(
        spark.createDataFrame(wanted, "of string, source_size bigint, target double, times double, n bigint")
    )
    state = sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.floor("times").alias("sure"),
        (F.col("times") - F.floor("times")).alias("chance"),
        "n",
    )
    schema = T.StructType([*state.schema.fields, T.StructField("block", T.LongType())])
    most, level, settled = max([r["n"] for r in totals], default=0), 0, None
    while True:
        last = most <= BLOCK
        blocks = F.greatest(F.ceil(F.col("n") / BLOCK), F.lit(1))
        moved = (
            state.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(level)), blocks).cast("bigint"))
            .groupBy("source", "block")
            .applyInPandas(_settle(seed + level), schema)
            .drop("block")
            .checkpoint()
        )
        still_open = "chance > 0 and chance < 1"
        done = moved if last else moved.where(f"not ({still_open})")
        settled = done if settled is None else settled.union(done)
        if last:
            break
        # A block leaves two open documents at most, besides those that sit out.
        left = LANDING + 2
        state = moved.where(still_open).withColumn("n", (left * F.ceil(F.col("n") / BLOCK)).cast("bigint"))
        most, level = left * -(-most // BLOCK), level + 1
    copies = (F.col("sure") + F.col("chance")).cast("bigint")
    return settled.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "source", "text"])
    return mixed_documents(docs).select("doc_id", "size", "source_size", "target", "taken")
