"""Term selection from PMI scores, and the term lists derived from it.

Scores are compared after rounding to 6 decimals so that terms tied in exact
arithmetic stay tied whatever the floating-point noise, then by count,
term and label: a total order, so reruns select the same terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexicorp.operators.ranking import top_k_per_group

def pmi_order() -> list[F.Column]:
    """Rounded score descending, count descending, term, label."""
    return [F.desc(F.round("score", 6)), F.desc("count"), F.asc("term"), F.asc("label")]


def top_pmi_terms(pmi: DataFrame, k: int = 500) -> DataFrame:
    """(n, rank, term, label, count, score): the k best pairs of each n, over all labels."""
    return top_k_per_group(pmi, ["n"], pmi_order(), k).select(
        "n", F.col("rank").cast("int").alias("rank"), "term", "label", "count", "score"
    )


def per_label_top_terms(pmi: DataFrame, k: int = 125, min_count: int = 1) -> DataFrame:
    """(n, label, rank, term, count, score): the k best terms of each (n, label)."""
    kept = pmi.where(F.col("count") >= min_count)
    order = [F.desc(F.round("score", 6)), F.desc("count"), F.asc("term")]
    return top_k_per_group(kept, ["n", "label"], order, k).select(
        "n", "label", F.col("rank").cast("int").alias("rank"), "term", "count", "score"
    )


def column_safe(term) -> F.Column:
    """A term as saved lists and feature names hold it: spaces become underscores."""
    return F.translate(term, " ", "_")


def ranked_terms_head(top: DataFrame, k: int = 20) -> DataFrame:
    """(n, rank, term) for ranks 1..k with spaces written as '_'."""
    return top.where(F.col("rank") <= k).select("n", "rank", column_safe(F.col("term")).alias("term"))


def unigram_bigram_overlap(head: DataFrame) -> DataFrame:
    """Head unigrams equal to the first word ('_'-separated) of some head bigram."""
    uni = head.where(F.col("n") == 1).select("term").distinct()
    first_words = head.where(F.col("n") == 2).select(F.substring_index("term", "_", 1).alias("term")).distinct()
    return uni.join(first_words, "term", "left_semi")


def feature_term_names(top: DataFrame) -> DataFrame:
    """(n, position, rank, term, name): distinct non-blank terms at their best rank."""
    kept = top.where(F.col("term").rlike("\\S"))
    best = kept.groupBy("n", "term").agg(F.min("rank").alias("rank"))
    pos = F.row_number().over(Window.partitionBy("n").orderBy("rank"))
    return best.select(
        "n", pos.cast("int").alias("position"), F.col("rank").cast("int").alias("rank"), "term", column_safe(F.col("term")).alias("name")
    )


def computed_once(terms: DataFrame) -> DataFrame:
    """The selected terms, computed once however often they are used.  The list is short: at most k terms for each n."""
    return terms.sparkSession.createDataFrame(terms.collect(), terms.schema)


def require_terms(terms: DataFrame) -> DataFrame:
    """:func:`computed_once`, but an empty list is an error: a model without features is useless."""
    found = computed_once(terms)
    if found.isEmpty():
        raise ValueError("no usable feature terms were selected")
    return found
