"""Queries compared with independent DuckDB statements on the small and the odd tables."""

import datetime

import duckdb
import pytest

from lexicorp.plans import classification, queries, reference_sql

QUERY_FUNCTIONS = {
    "word_counts": queries.word_counts,
    "most_common_words": queries.most_common_words,
    "vocabulary_entropy": queries.vocabulary_entropy,
    "long_article_titles": queries.long_article_titles,
    "latest_article_revisions": queries.latest_article_revisions,
    "train_test_split": classification.train_test_split,
    "ngram_counts": queries.ngram_counts,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_matches_duckdb(spark, data_root, name, sf):
    d = f"{data_root}/{sf}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("articles", "article_sections", "topic_keywords", "lemma_forms"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    expected = sorted((tuple(_norm(x) for x in r) for r in con.execute(reference_sql.QUERIES[name]).fetchall()), key=repr)
    got = sorted((tuple(_norm(x) for x in r) for r in QUERY_FUNCTIONS[name](spark, d).collect()), key=repr)
    assert got == expected
