"""Corpus-level row operators: distinct revisions, latest revisions, long texts, label changes.

The articles table is not unique on ``article_id``: pages appear once per
revision and extraction, exact repeats exist, and one list page can hold a
large share of all rows.  Per-page reductions therefore use hash/sort
aggregates with map-side partial aggregation, never a window over a page,
so a hot page is reduced on every mapper before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicorp.sources.tables import ARTICLE_COLUMNS, DOC_KEY


def distinct_revisions(articles: DataFrame) -> DataFrame:
    """One row per distinct (rev_id, extracted_at); copies collapse to one."""
    return articles.dropDuplicates(DOC_KEY)


def latest_revisions(articles: DataFrame) -> DataFrame:
    """One row per article_id: the highest rev_id, then the latest extracted_at.

    ``max`` over a struct led by (rev_id, extracted_at) picks exactly that row
    (rows tied on both are copies), and it aggregates partially on each mapper.
    """
    others = [c for c in ARTICLE_COLUMNS if c not in ("article_id", "rev_id", "extracted_at")]
    newest = F.max(F.struct("rev_id", "extracted_at", *others)).alias("r")
    return articles.groupBy("article_id").agg(newest).select("article_id", *[F.col(f"r.{c}").alias(c) for c in ARTICLE_COLUMNS if c != "article_id"]).select(*ARTICLE_COLUMNS)


def long_article_titles(articles: DataFrame, min_chars: int = 500) -> DataFrame:
    """Rows whose raw text has more than ``min_chars`` code points; repeats kept."""
    return articles.where(F.length("text") > min_chars).select("article_id", "rev_id", "title")


def revision_label_changes(labelled_rows: DataFrame) -> DataFrame:
    """Pages whose label differs between their first and last revision.

    ``labelled_rows`` has article_id, rev_id, extracted_at and label.  First is
    the lowest rev_id (earliest extraction among its copies), last the highest
    rev_id (latest extraction).  Only pages with two or more revisions count.
    """
    first = F.min(F.struct("rev_id", "extracted_at", "label")).alias("first")
    last = F.max(F.struct("rev_id", "extracted_at", "label")).alias("last")
    per_page = labelled_rows.groupBy("article_id").agg(
        first, last, F.count_distinct("rev_id").alias("revisions")
    )
    return per_page.where(
        (F.col("revisions") >= 2) & ~F.col("first.label").eqNullSafe(F.col("last.label"))
    ).select(
        "article_id",
        "revisions",
        F.col("first.rev_id").alias("first_rev_id"),
        F.col("first.label").alias("first_label"),
        F.col("last.rev_id").alias("last_rev_id"),
        F.col("last.label").alias("last_label"),
    )
