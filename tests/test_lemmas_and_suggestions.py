"""Lemmas of whole documents and suggested keywords, against plain Python on the small tables and a large made-up dictionary."""

import math
import os
from collections import Counter

import duckdb
import pytest
import regex

from lexicorp.operators import labeling
from lexicorp.operators.labeling import Lexicon
from lexicorp.plans import queries

WORD = regex.compile(r"[\p{L}\p{N}_]+")


def table(data_dir, sql):
    con = duckdb.connect()
    con.execute(f"SET TimeZone='UTC'; SET file_search_path='{data_dir}'")
    return con.execute(sql).fetchall()


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_lemmas_of_every_document(spark, data_dir):
    forms = dict(table(data_dir, "SELECT form, lemma FROM 'lemma_forms.parquet'"))
    expected = {}
    for rev, text in table(data_dir, "SELECT rev_id, text FROM 'articles.parquet'"):
        words = None if text is None else WORD.findall(text.lower())
        expected[rev] = words, None if words is None else sorted({forms.get(w, w) for w in words})
    assert {r.rev_id: (r.words, r.lemmas) for r in queries.article_lemmas(spark, data_dir).collect()} == expected


def test_a_large_dictionary_stays_out_of_the_rows(spark):
    forms = spark.range(300_000).selectExpr("concat('form', id) AS form", "concat('lemma', id % 1000) AS lemma")
    lex = Lexicon(spark.createDataFrame([], "topic string, priority int, keyword string"), forms)
    docs = spark.range(500).selectExpr("id", "concat('form', id, ' Form', id + 1000, ' plain') AS text")
    found = {r.id: r.lemmas for r in labeling.with_lemmas(docs, lex, ["id"]).collect()}
    assert found == {k: [f"lemma{k}", "plain"] for k in range(500)}
    assert len(labeling.with_lemmas(docs, lex, ["id"])._jdf.queryExecution().optimizedPlan().toString()) < 20_000


def test_suggested_keywords(spark, data_dir):
    forms = dict(table(data_dir, "SELECT form, lemma FROM 'lemma_forms.parquet'"))
    lexicon = {}
    for topic, priority, keyword in table(data_dir, "SELECT topic, priority, keyword FROM 'topic_keywords.parquet'"):
        lexicon.setdefault((priority, topic), set()).add(keyword)
    latest = table(data_dir, "SELECT arg_max(struct_pack(t := text), (rev_id, extracted_at)) FROM 'articles.parquet' GROUP BY article_id")
    pages, labels, both = Counter(), Counter(), Counter()
    for text in (row[0]["t"] for row in latest if row[0]["t"] is not None):
        lemmas = {forms.get(w, w) for w in WORD.findall(text.lower())}
        label = min(((-len(k & lemmas), p, t) for (p, t), k in lexicon.items() if k & lemmas), default=(0, 0, "other"))[2]
        labels[label] += 1
        pages.update(lemmas)
        both.update((label, w) for w in lemmas)
    total, known = sum(labels.values()), set().union(*lexicon.values())
    expected = {}
    for _, topic in lexicon:
        found = [(w, n) for (t, w), n in both.items() if t == topic and w not in known and n * total > pages[w] * labels[t]]
        scored = [(n / total * math.log2(n * total / (pages[w] * labels[topic])), n, w) for w, n in found]
        for rank, (score, n, w) in enumerate(sorted(scored, key=lambda r: (-round(r[0], 9), -r[1], r[2]))[:25], 1):
            expected[topic, rank] = w, n, pages[w], both["other", w], pytest.approx(score)
    rows = queries.lexicon_keyword_candidates(spark, data_dir).collect()
    assert len(rows) == len(expected) > 0
    assert {(r.topic, r["rank"]): (r.keyword, r.topic_pages, r.pages, r.other_pages, r.score) for r in rows} == expected
