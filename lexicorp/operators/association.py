"""Term-label association: occurrence counts with marginals, both PMI variants, and true MI.

Only observed (term, label) pairs are scored.  The per-term marginal is a
window over one term's labels (bounded by the number of labels); per-label
and per-n totals are aggregates of a handful of rows joined back on their
keys, so no step needs the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexicorp.operators.ranking import global_rank
from lexicorp.operators.stats import ngram_occurrences


def _count_with_marker(grams: DataFrame, keys: list[str]) -> DataFrame:
    """Occurrences per key, with ``_marker`` = 1 on the null-term document-marker rows.

    The marker is an aggregate output, so filters on it stay above the
    aggregation and every consumer shares one shuffle of the counts.
    """
    return grams.groupBy(*keys).agg(
        F.count("*").alias("count"), F.max(F.col("term").isNull().cast("int")).alias("_marker")
    )


def ngram_label_counts(labelled_token_rows: DataFrame, ns: list[int]) -> DataFrame:
    """(n, term, label, count, term_total, label_total, documents) over rows with >= n tokens.

    Each (row, n) contributes its n-grams and one null-term marker; the marker
    counts documents in the same pass as the pairs.
    """
    return label_counts_from_counted(ngram_marker_counts(labelled_token_rows, ns))


def label_counts_from_counted(counted: DataFrame) -> DataFrame:
    """Marginals for (n, term, label, count, _marker) counts, where marker rows count documents.

    Shared by the batch path and by incremental jobs that keep running counts.
    """
    docs = counted.groupBy("n").agg(F.sum(F.when(F.col("_marker") == 1, F.col("count"))).alias("documents"))
    label_totals = counted.groupBy("n", "label").agg(
        F.sum(F.when(F.col("_marker") == 0, F.col("count"))).alias("label_total")
    )
    pairs = counted.where(F.col("_marker") == 0).drop("_marker")
    with_term = pairs.withColumn("term_total", F.sum("count").over(Window.partitionBy("n", "term")))
    lt = label_totals.withColumnRenamed("n", "_ln").withColumnRenamed("label", "_ll")
    return (
        with_term.join(F.broadcast(lt), (F.col("n") == F.col("_ln")) & F.col("label").eqNullSafe(F.col("_ll")))
        .join(F.broadcast(docs), "n")
        .select(
            "n",
            "term",
            "label",
            "count",
            F.col("term_total").cast("long").alias("term_total"),
            F.col("label_total").cast("long").alias("label_total"),
            F.col("documents").cast("long").alias("documents"),
        )
    )


def ngram_marker_counts(labelled_token_rows: DataFrame, ns: list[int]) -> DataFrame:
    """(n, term, label, count, _marker): occurrence counts plus per-label document markers."""
    return _count_with_marker(ngram_occurrences(labelled_token_rows, ns, ["label"], mark=True), ["n", "term", "label"])


def ngram_pmi(label_counts: DataFrame) -> DataFrame:
    """score = log2(count * documents / (term_total * label_total)) per observed pair."""
    score = F.log2(
        (F.col("count").cast("double") * F.col("documents")) / (F.col("term_total").cast("double") * F.col("label_total"))
    )
    return label_counts.select("n", "term", "label", "count", "term_total", "label_total", score.alias("score"))


def word_pmi_doc_prior(labelled_token_rows: DataFrame) -> DataFrame:
    """The document-prior PMI: log2(count * N / (term_total * label_documents)), ranked."""
    rows = labelled_token_rows.where(F.col("tokens").isNotNull())
    grams = rows.select("label", F.explode(F.concat("tokens", F.array(F.lit(None).cast("string")))).alias("term"))
    counted = _count_with_marker(grams, ["term", "label"])
    label_docs = counted.groupBy("label").agg(F.sum(F.when(F.col("_marker") == 1, F.col("count"))).alias("label_documents"))
    n_docs = label_docs.agg(F.sum("label_documents").alias("N"), F.lit(1).alias("_one"))
    pairs = counted.where(F.col("_marker") == 0).drop("_marker").withColumn(
        "term_total", F.sum("count").over(Window.partitionBy("term"))
    )
    scored = (
        pairs.join(F.broadcast(label_docs), pairs["label"].eqNullSafe(label_docs["label"]))
        .drop(label_docs["label"])
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(n_docs), "_one")
        .select(
            "term",
            "label",
            "count",
            F.col("term_total").cast("long").alias("term_total"),
            F.col("label_documents").cast("long").alias("label_documents"),
            F.log2(
                (F.col("count").cast("double") * F.col("N")) / (F.col("term_total").cast("double") * F.col("label_documents"))
            ).alias("score"),
        )
    )
    order = [F.desc(F.round("score", 6)), F.desc("count"), F.asc("term"), F.asc("label")]
    return global_rank(scored, order).select("rank", "term", "label", "count", "term_total", "label_documents", "score")


def term_mutual_information(labelled_token_rows: DataFrame) -> DataFrame:
    """(term, documents, mi): mutual information between presence of a token and the label.

    With n_l documents of label l (N in all), d_wl documents of l containing w
    and d_w = sum_l d_wl, the labels where w never occurs contribute
    ``(N - sum_{l: d_wl>0} n_l)/N * log2(1/p0)``, so only observed pairs are needed.
    """
    rows = labelled_token_rows.where(F.col("tokens").isNotNull())
    present = rows.select("label", F.explode(F.concat(F.array_distinct("tokens"), F.array(F.lit(None).cast("string")))).alias("term"))
    counted = _count_with_marker(present, ["term", "label"]).withColumn("d_wl", F.col("count").cast("double"))
    label_docs = counted.groupBy("label").agg(F.sum(F.when(F.col("_marker") == 1, F.col("d_wl"))).alias("n_l"))
    n_all = label_docs.agg(F.sum("n_l").alias("N"), F.lit(1).alias("_one"))
    ld = label_docs.withColumnRenamed("label", "_ll")
    pairs = (
        counted.where(F.col("_marker") == 0)
        .join(F.broadcast(ld), F.col("label").eqNullSafe(F.col("_ll")))
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(n_all), "_one")
    )
    N = F.col("N")
    p1l = F.col("d_wl") / N
    pl = F.col("n_l") / N
    p0l = (F.col("n_l") - F.col("d_wl")) / N
    per_pair = pairs.select(
        "term",
        "d_wl",
        "n_l",
        "N",
        p1l.alias("p1l"),
        pl.alias("pl"),
        p0l.alias("p0l"),
    )
    agg = per_pair.groupBy("term").agg(
        F.sum("d_wl").alias("d_w"),
        F.sum("n_l").alias("n_seen"),
        F.first("N").alias("N"),
        F.collect_list(F.struct("p1l", "pl", "p0l")).alias("cells"),
    )
    p1 = F.col("d_w") / F.col("N")
    p0 = 1.0 - p1
    seen_terms = F.aggregate(
        "cells",
        F.lit(0.0),
        lambda acc, c: acc
        + c["p1l"] * F.log2(c["p1l"] / (p1 * c["pl"]))
        + F.when(c["p0l"] > 0, c["p0l"] * F.log2(c["p0l"] / (p0 * c["pl"]))).otherwise(F.lit(0.0)),
    )
    unseen_share = (F.col("N") - F.col("n_seen")) / F.col("N")
    unseen = F.when((unseen_share > 0) & (p0 > 0), unseen_share * -F.log2(p0)).otherwise(F.lit(0.0))
    return agg.select("term", F.col("d_w").cast("long").alias("documents"), (seen_terms + unseen).alias("mi"))
