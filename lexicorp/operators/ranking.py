"""Ranks over whole tables and top-k per group, without funnelling rows into one task.

* ``global_rank`` numbers every row of a table in a total order.  A window
  without a partition would send the whole table to one task; instead the
  table is range-partitioned and sorted, each partition numbers its own rows,
  and per-partition row counts (one small row per partition) give offsets.
* ``top_k_per_group`` keeps the k first rows of each group.  A group is first
  cut into parts by hash, each of which keeps its own k first rows, so no task
  sorts a whole group, whatever k is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexicorp.session import ensure_checkpoint_dir

_POS_MASK = (1 << 33) - 1
#: Parts that a group is cut into before its first rows are merged.
PARTS = 64


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add a 1-based, gap-free ``rank_col`` following ``order`` (which must be total)."""
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_POS_MASK)))
    )
    # Freeze the sorted partitions so the offsets and the rows come from the same layout.
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias("_off"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, (F.col("_off") + F.col("_pos") + 1).cast("long"))
        .drop("_pid", "_pos", "_off")
    )


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The k first rows of the whole table in ``order``, ranked 1..k.

    ``orderBy().limit()`` is planned as a take-ordered: each task keeps its own
    k best rows and only those are merged, so the ranking window sees k rows.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group (fewer if the group is smaller)."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    rank = F.row_number()
    part = Window.partitionBy(*group_cols, "_part").orderBy(*order)
    heads = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(PARTS)))
    heads = heads.withColumn(rank_col, rank.over(part)).where(F.col(rank_col) <= k).drop("_part", rank_col)
    whole = Window.partitionBy(*group_cols).orderBy(*order)
    return heads.withColumn(rank_col, rank.over(whole)).where(F.col(rank_col) <= k)
