"""Deterministic train/test splits that do not depend on partitioning or row order.

* ``hash_split``: a row's side follows from its id alone (MD5 of ``'<seed>:<id>'``),
  so reruns, repartitioning and copies of a row always agree.
* ``exact_holdout``: exactly ``ceil(fraction * N)`` examples go to test: the
  ones with the smallest seeded 64-bit hash.  Examples are bucketed by the
  hash's leading bits, bucket sizes (a small table) locate the boundary
  bucket, and only that bucket is ranked, so nothing is sorted globally.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEED = 42
TEST_FRACTION = 0.2


def hash_bucket(id_col: Column | str, seed: int = SEED, buckets: int = 100) -> Column:
    """First 8 hex digits of md5('<seed>:<id>') as an unsigned number, modulo ``buckets``."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % buckets).cast("int")


def split_side(bucket: Column, test_from: int = 80) -> Column:
    return F.when(bucket >= test_from, F.lit("test")).otherwise(F.lit("train"))


def train_test_split(df: DataFrame, id_col: str = "rev_id", seed: int = SEED) -> DataFrame:
    """Add ``bucket`` and ``split`` ('test' for buckets 80..99)."""
    return df.withColumn("bucket", hash_bucket(id_col, seed)).withColumn("split", split_side(F.col("bucket")))


def exact_holdout(df: DataFrame, key_cols: list[str], fraction: float = TEST_FRACTION, seed: int = SEED, bucket_bits: int = 16) -> DataFrame:
    """Add ``split``: exactly ceil(fraction * N) rows are 'test', chosen by a seeded hash of the key."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    keyed = df.withColumn("_h", h).withColumn("_b", F.shiftrightunsigned(F.col("_h"), 64 - bucket_bits))
    sizes = keyed.groupBy("_b").agg(F.count("*").alias("_n"))
    total = sizes.agg(F.sum("_n")).first()[0] or 0
    m = int(math.ceil(fraction * total - 1e-9))
    cum = sizes.select(
        "_b", "_n", F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)).alias("_cum")
    )
    # Buckets entirely inside the first m rows, and the one bucket that straddles the boundary.
    bounds = cum.select("_b", (F.col("_cum") - F.col("_n")).alias("_before"), "_cum")
    tagged = keyed.join(F.broadcast(bounds), "_b")
    boundary = tagged.where((F.col("_before") < m) & (F.col("_cum") > m))
    inner_rank = F.row_number().over(Window.partitionBy("_b").orderBy("_h", *key_cols))
    boundary_test = boundary.withColumn("_r", inner_rank).where(F.col("_before") + F.col("_r") <= m).select(*key_cols).withColumn("_bt", F.lit(True))
    out = tagged.join(boundary_test, key_cols, "left")
    side = F.when(F.col("_cum") <= m, "test").when(F.col("_before") >= m, "train").when(F.col("_bt"), "test").otherwise("train")
    return out.withColumn("split", side).drop("_h", "_b", "_before", "_cum", "_bt", "_n")
