"""Corpus statistics: token and n-gram counts, entropies, and approximate summaries.

All counts are hash aggregates with map-side partial aggregation, which
absorbs the skew of very common tokens.  Entropy is one aggregate over the
counts: ``H = log2(T) - sum(c * log2 c) / T`` with ``T = sum(c)``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicorp.functions.text import clean_text, ngrams, tokenize
from lexicorp.operators.ranking import global_rank


def with_tokens(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``clean_text`` and ``tokens``; null text gives nulls."""
    return df.withColumn("clean_text", clean_text(text_col)).withColumn("tokens", tokenize("clean_text"))


def ngram_rows(df: DataFrame, ns: list[int], tokens_col: str = "tokens", keep: list[str] | None = None) -> DataFrame:
    """One row per (input row, n) with at least n tokens: keep..., n, ngrams."""
    keep = keep or []
    per_n = F.array(*[F.struct(F.lit(n).alias("n"), ngrams(tokens_col, n).alias("ngrams")) for n in ns])
    return (
        df.where(F.col(tokens_col).isNotNull())
        .select(*keep, F.size(tokens_col).alias("_len"), F.explode(per_n).alias("_g"))
        .where(F.col("_len") >= F.col("_g.n"))
        .select(*keep, F.col("_g.n").cast("int").alias("n"), F.col("_g.ngrams").alias("ngrams"))
    )


def ngram_occurrences(df: DataFrame, ns: list[int], keep: list[str] | None = None, mark: bool = False) -> DataFrame:
    """One row (keep..., n, term) per n-gram occurrence of :func:`ngram_rows`; with ``mark`` also a null term per (input row, n).

    Terms are built one at a time from the tokens, so no row holds all n-grams of a document, and the
    aggregation that follows runs in the same compiled loop.
    """
    keep = keep or []
    at, n, tokens = F.col("_at"), F.col("n"), F.col("tokens")
    last = F.size("tokens") if mark else F.size("tokens") - 1
    placed = df.where(tokens.isNotNull()).select(*keep, "tokens", F.explode(F.sequence(F.lit(0), last)).alias("_at"))
    each = placed.select(*keep, "tokens", "_at", F.explode(F.array(*[F.lit(k) for k in ns])).alias("n"))
    term = F.lit(None).cast("string")
    for k in ns:  # positions after the last token are null and left out by concat_ws
        gram = F.get(tokens, at) if k == 1 else F.concat_ws(" ", *[F.get(tokens, at + i) for i in range(k)])
        term = F.when(n == k, gram).otherwise(term)
    return each.where(F.size("tokens") >= n).select(*keep, "n", F.when(at < F.size("tokens"), term).alias("term"))


def word_counts(token_rows: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """(term, count) over every row's tokens, repeats included; the empty token counts."""
    return (
        token_rows.select(F.explode(tokens_col).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("count"))
    )


def most_common_words(counts: DataFrame) -> DataFrame:
    """(rank, term, count): count descending, then term ascending; ranks 1..V."""
    return global_rank(counts, [F.desc("count"), F.asc("term")]).select("rank", "term", "count")


def ngram_counts(token_rows: DataFrame, ns: list[int]) -> DataFrame:
    """(n, term, count) for each n: every row with at least n tokens, short tails included."""
    return ngram_occurrences(token_rows, ns).groupBy("n", "term").agg(F.count("*").alias("count"))


def _entropy_aggs(count: Column) -> list[Column]:
    total = F.sum(count)
    plogp = F.sum(count * F.log2(count))
    entropy = F.when(total > 0, F.log2(total) - plogp / total).otherwise(F.lit(0.0))
    return [
        F.coalesce(total, F.lit(0)).cast("long").alias("occurrences"),
        F.count(count).cast("long").alias("distinct_terms"),
        F.greatest(entropy, F.lit(0.0)).alias("entropy"),
    ]


def vocabulary_entropy(counts: DataFrame) -> DataFrame:
    """One row: tokens, distinct_tokens, entropy (bits)."""
    out = counts.agg(*_entropy_aggs(F.col("count")))
    return out.select(
        F.col("occurrences").alias("tokens"), F.col("distinct_terms").alias("distinct_tokens"), "entropy"
    )


def top_words_entropy(counts: DataFrame, x: int = 100) -> DataFrame:
    """Entropy of the x most frequent tokens, renormalized over them alone."""
    if x < 1:
        raise ValueError(f"x must be at least 1, got {x}")
    top = counts.orderBy(F.desc("count"), F.asc("term")).limit(x)
    return top.agg(*_entropy_aggs(F.col("count"))).select(
        F.lit(x).cast("int").alias("x"),
        F.col("distinct_terms").cast("int").alias("words"),
        F.col("occurrences").alias("total"),
        "entropy",
    )


def ngram_entropy(ngram_counts_df: DataFrame, ns: list[int]) -> DataFrame:
    """One row per n: occurrences, distinct_terms, entropy; an empty n still gives a row."""
    spark = ngram_counts_df.sparkSession
    per_n = ngram_counts_df.groupBy("n").agg(*_entropy_aggs(F.col("count")))
    all_n = spark.createDataFrame([(n,) for n in ns], "n int")
    return all_n.join(per_n, "n", "left").select(
        "n",
        F.coalesce("occurrences", F.lit(0)).cast("long").alias("occurrences"),
        F.coalesce("distinct_terms", F.lit(0)).cast("long").alias("distinct_terms"),
        F.coalesce("entropy", F.lit(0.0)).alias("entropy"),
    )


def label_vocabulary_entropy(labelled_token_rows: DataFrame) -> DataFrame:
    """Per label: documents (rows), tokens, distinct_tokens, entropy of its token counts."""
    rows = labelled_token_rows.where(F.col("tokens").isNotNull())
    docs = rows.groupBy("label").agg(F.count("*").alias("documents"))
    counts = rows.select("label", F.explode("tokens").alias("term")).groupBy("label", "term").agg(F.count("*").alias("count"))
    ent = counts.groupBy("label").agg(*_entropy_aggs(F.col("count")))
    return docs.join(ent, docs["label"].eqNullSafe(ent["label"]), "left").select(
        docs["label"],
        "documents",
        F.coalesce("occurrences", F.lit(0)).cast("long").alias("tokens"),
        F.coalesce("distinct_terms", F.lit(0)).cast("long").alias("distinct_tokens"),
        F.coalesce("entropy", F.lit(0.0)).alias("entropy"),
    )


def approx_distinct_ngrams(token_rows: DataFrame, ns: list[int], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct n-grams per n; sketches merge across tasks."""
    return (
        ngram_rows(token_rows, ns)
        .select("n", F.explode("ngrams").alias("term"))
        .groupBy("n")
        .agg(F.approx_count_distinct("term", rsd).cast("long").alias("distinct_estimate"))
    )


def approx_frequent_terms(token_rows: DataFrame, support: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Tokens with at least ``support`` of all occurrences, counts within ``error`` of the total.

    Spark's frequent-items sketch overcounts a token by at most 3.5 / slots of
    the total, and its memory does not grow with the vocabulary.  Every token at
    ``support`` is reported and none below ``support - error``.
    """
    if not (0 < error < support < 1):
        raise ValueError("need 0 < error < support < 1")
    slots, most = math.ceil(3.5 / error), math.ceil(1 / (support - error))
    tokens = token_rows.select(F.explode("tokens").alias("term"))
    summary = tokens.agg(F.count("term").alias("total"), F.expr(f"approx_top_k(term, {most}, {slots})").alias("top"))
    found = summary.select("total", F.explode("top").alias("t")).where(F.col("t.count") >= support * F.col("total"))
    return found.select(F.col("t.item").alias("term"), F.col("t.count").cast("long").alias("count_estimate"))
