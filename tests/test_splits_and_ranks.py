"""Splits and whole-table ranks: exact counts, stability under repartitioning, brute-force order."""

import math
import random

from pyspark.sql import functions as F

from lexicorp.operators import splits
from lexicorp.operators.ranking import global_rank, top_k, top_k_per_group


def test_hash_split_known_ids(spark):
    ids = spark.range(1000).withColumnRenamed("id", "rev_id")
    test = splits.train_test_split(ids).where(F.col("split") == "test")
    assert test.count() == 197
    assert test.agg(F.sum("rev_id")).first()[0] == 108741


def test_exact_holdout_size_and_stability(spark):
    df = spark.range(1037).select(F.col("id").alias("a"), (F.col("id") % 7).alias("b"))
    one = splits.exact_holdout(df, ["a", "b"])
    assert one.where("split = 'test'").count() == math.ceil(0.2 * 1037)
    other = splits.exact_holdout(df.repartition(5, "b").orderBy(F.rand(3)), ["a", "b"])
    a = {r.a for r in one.where("split = 'test'").collect()}
    b = {r.a for r in other.where("split = 'test'").collect()}
    assert a == b


def test_exact_holdout_small_bucket_space(spark):
    """With few buckets the boundary bucket is large; the count stays exact."""
    df = spark.range(501).select(F.col("id").alias("k"))
    out = splits.exact_holdout(df, ["k"], bucket_bits=2)
    assert out.where("split = 'test'").count() == math.ceil(0.2 * 501)


def test_global_rank_matches_sort(spark):
    rnd = random.Random(7)
    rows = [(f"t{i}", rnd.randint(1, 20)) for i in range(700)]
    df = spark.createDataFrame(rows, "term string, count long").repartition(6)
    ranked = {r.term: r["rank"] for r in global_rank(df, [F.desc("count"), F.asc("term")]).collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [ranked[t] for t, _ in expected] == list(range(1, len(rows) + 1))


def test_top_k_and_per_group(spark):
    rows = [(g, i) for g in ("a", "b", "c") for i in range(50)]
    df = spark.createDataFrame(rows, "g string, v long")
    per = top_k_per_group(df, ["g"], [F.desc("v")], 3).collect()
    assert sorted((r.g, r.v, r["rank"]) for r in per) == sorted((g, 49 - i, i + 1) for g in "abc" for i in range(3))
    head = top_k(df, [F.desc("v"), F.asc("g")], 4).collect()
    assert [(r.g, r.v, r["rank"]) for r in sorted(head, key=lambda r: r["rank"])] == [
        ("a", 49, 1), ("b", 49, 2), ("c", 49, 3), ("a", 48, 4)]
