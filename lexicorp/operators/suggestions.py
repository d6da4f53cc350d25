"""Keywords that a lexicon lacks: words whose presence goes with one topic's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicorp.operators.labeling import OTHER
from lexicorp.operators.ranking import top_k_per_group


def association_score(both: Column, word: Column, topic: Column, pages: Column) -> Column:
    """A word's and a topic's share of their pages' mutual information: the share of pages with both, times the
    logarithm of how much more often they meet than by chance."""
    return both / pages * F.log2(both * pages / (word * topic))


def keyword_candidates(pages: DataFrame, keywords: DataFrame, topics: list[str], k: int = 25) -> DataFrame:
    """``topic, rank, keyword, topic_pages, pages, other_pages, score``: the ``k`` best candidates of each topic.

    ``pages`` has one row a page with its ``label`` and distinct ``lemmas``.  A word that is among the
    ``keyword`` column of ``keywords`` already is no candidate, nor is one that meets a topic as rarely as chance has it.
    Each word is counted once for all topics together, so the words of the pages are shuffled once.
    """
    labels = [*topics, OTHER]
    sizes = {r["label"]: r["count"] for r in pages.groupBy("label").count().collect()}
    total = sum(sizes.values())
    words = pages.select("label", F.explode("lemmas").alias("keyword"))
    counts = words.groupBy("keyword").agg(
        F.count("*").alias("pages"), *[F.count_if(F.col("label") == t).alias(f"n{i}") for i, t in enumerate(labels)]
    )
    known = keywords.select("keyword").distinct()
    per_topic = F.array(
        *[F.struct(F.lit(t).alias("topic"), F.lit(sizes.get(t, 0)).alias("size"), F.col(f"n{i}").alias("n")) for i, t in enumerate(topics)]
    )
    pairs = (
        counts.join(known, "keyword", "left_anti")
        .select("keyword", "pages", F.col(f"n{len(topics)}").alias("other_pages"), F.explode(per_topic).alias("t"))
        .where(F.col("t.n") * F.lit(total) > F.col("pages") * F.col("t.size"))
    )
    scored = pairs.select(
        "t.topic", "keyword", F.col("t.n").alias("topic_pages"), "pages", "other_pages",
        association_score(F.col("t.n"), F.col("pages"), F.col("t.size"), F.lit(total)).alias("score"),
    )
    order = [F.desc(F.round("score", 9)), F.desc("topic_pages"), F.asc("keyword")]
    top = top_k_per_group(scored, ["topic"], order, k)
    return top.select("topic", F.col("rank").cast("int").alias("rank"), "keyword", "topic_pages", "pages", "other_pages", "score")
