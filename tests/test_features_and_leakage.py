"""Wide feature tables and the audit of leaks, on made-up documents and the small tables."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from lexicorp.plans import classification, leakage


DOCS = "article_id bigint, rev_id bigint, extracted_at timestamp, label string, tokens array<string>, copies bigint"


def test_no_page_is_on_both_sides_when_split_by_page(spark):
    rows = [(k % 20, k, datetime(2026, 10, 1), "a", ["x"], 1) for k in range(100)]
    docs = spark.createDataFrame(rows, DOCS)
    tested, leaked = leakage.tested_and_leaked(leakage.split_by(docs, "rev_id"))
    assert 0 < leaked <= tested < 50
    tested, leaked = leakage.tested_and_leaked(leakage.split_by(docs, "article_id"))
    assert tested % 5 == 0 and leaked == 0


def test_selection_counts_copies(spark):
    rows = [(1, 1, datetime(2026, 10, 1), "a", ["rare", "z"], 1), (2, 2, datetime(2026, 10, 1), "a", ["often"], 9), (3, 3, datetime(2026, 10, 1), "b", ["z"], 1)]
    docs = spark.createDataFrame(rows, DOCS)
    assert classification.selected_terms(docs, 1)[:3] == ["z", "often", "rare"]
    assert classification.class_labels(docs) == ["a", "b"]
    assert classification.with_copies(docs).count() == 11


def test_terms_are_selected_on_one_side_or_on_all_documents(spark):
    rows = [(k, k, datetime(2026, 10, 1), "ab"[k % 2], ["x", f"own{k}"], 1) for k in range(40)]
    docs = leakage.split_by(spark.createDataFrame(rows, DOCS), "rev_id")
    tested = {f"own{r.rev_id}" for r in docs.where(F.col("split") == "test").collect()}
    found = {on: set(classification.fit_presence(spark, "", 1, docs=docs, select_on=on)[0].stages[0].vocabulary) for on in ("train", "all")}
    assert tested and not tested & found["train"] and tested <= found["all"]
    with pytest.raises(ValueError, match="select_on"):
        classification.fit_presence(spark, "", docs=docs, select_on="test")
