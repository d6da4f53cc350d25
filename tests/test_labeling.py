"""Keyword labelling: hand-made lexicon cases, relational/inline agreement, brute force on the tables."""

import duckdb
import regex
from pyspark.sql import functions as F

from lexicorp.operators import labeling
from lexicorp.operators.labeling import Lexicon
from lexicorp.plans import queries

# A made-up two-topic lexicon and lemma dictionary for the cases below.
LEXICON = [("politics", 1, "vote"), ("politics", 1, "law"), ("politics", 1, "law"), ("politics", 1, "party"),
           ("sports", 2, "goal"), ("sports", 2, "team"), ("sports", 2, "win"), ("sports", 2, "party")]
LEMMAS = [("teams", "team"), ("laws", "law"), ("votes", "vote")]

CASES = [
    (1, "Teams score a GOAL", "sports", 2),
    (2, "goal goal goal vote law", "politics", 2),
    (3, "team vote", "politics", 1),
    (4, "team teams law", "politics", 1),
    (5, "party", "politics", 1),
    (6, "law goal win", "sports", 2),
    (7, "goal-line", "sports", 1),
    (8, "goal2 team_a winning", "other", 0),
    (9, "", "other", 0),
    (10, None, None, 0),
]


def _lexicon(spark, unrelated_forms=0):
    kw = spark.createDataFrame(LEXICON, "topic string, priority int, keyword string")
    lem = spark.createDataFrame(LEMMAS, "form string, lemma string")
    more = spark.range(unrelated_forms).selectExpr("concat('x', id, 's') AS form", "concat('x', id) AS lemma")
    return Lexicon(kw, lem.union(more))


def _docs(spark):
    return spark.createDataFrame([(i, t) for i, t, _, _ in CASES], "doc_id long, text string")


def test_label_cases(spark):
    got = {r.doc_id: (r.label, r.score) for r in labeling.with_labels(_docs(spark), _lexicon(spark)).collect()}
    assert got == {i: (lab, s) for i, _, lab, s in CASES}


def test_large_dictionary_labels_batches_and_streams_alike(spark, scratch_dir):
    lex = _lexicon(spark, unrelated_forms=300_000)
    expected = {i: (lab, s) for i, _, lab, s in CASES}
    assert {r.doc_id: (r.label, r.score) for r in labeling.with_labels(_docs(spark), lex).collect()} == expected
    _docs(spark).write.parquet(f"{scratch_dir}/docs")
    stream = labeling.with_labels(spark.readStream.schema("doc_id long, text string").parquet(f"{scratch_dir}/docs"), lex)
    sink = stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch_dir}/progress")
    sink.trigger(availableNow=True).start(f"{scratch_dir}/labels").awaitTermination()
    assert {r.doc_id: (r.label, r.score) for r in spark.read.parquet(f"{scratch_dir}/labels").collect()} == expected


def test_lemma_sets(spark):
    found = {r.doc_id: r.lemmas for r in labeling.with_lemmas(_docs(spark), _lexicon(spark), ["doc_id"]).collect()}
    assert found[1] == ["a", "goal", "score", "team"]
    assert found[4] == ["law", "team"]
    assert found[8] == ["goal2", "team_a", "winning"]
    assert found[10] is None and found[9] == []


def test_texts_are_labelled_before_copies_go(spark, small_dir):
    # Made-up repeat of every document.
    docs = _docs(spark).union(_docs(spark))
    rows = labeling.topic_score_rows(docs, _lexicon(spark), ["doc_id"])
    assert rows.count() == rows.distinct().count() > 0
    plan = queries.article_topic_labels(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_topic_score_rows(spark):
    rows = labeling.topic_score_rows(_docs(spark), _lexicon(spark), ["doc_id"]).where(F.col("doc_id") == 5).collect()
    assert sorted((r.topic, r.score) for r in rows) == [("politics", 1), ("sports", 1)]


def _brute_labels(data_dir):
    con = duckdb.connect()
    arts = con.execute(f"SELECT DISTINCT rev_id, text FROM '{data_dir}/articles.parquet'").fetchall()
    kw = con.execute(f"SELECT DISTINCT topic, priority, keyword FROM '{data_dir}/topic_keywords.parquet'").fetchall()
    lem = dict(con.execute(f"SELECT form, lemma FROM '{data_dir}/lemma_forms.parquet'").fetchall())
    topics = {}
    for t, p, k in kw:
        topics.setdefault((t, p), set()).add(k)
    word = regex.compile(r"[\p{L}\p{N}_]+")
    out = {}
    for rev, text in arts:
        if text is None:
            out[rev] = (None, 0)
            continue
        lemmas = {lem.get(w, w) for w in word.findall(text.lower())}
        best = min(((-len(ks & lemmas), p, t) for (t, p), ks in topics.items() if ks & lemmas), default=None)
        out[rev] = ("other", 0) if best is None else (best[2], -best[0])
    return out


def test_labels_match_brute_force(spark, data_root):
    for sf in ("sf0.001", "odd"):
        d = f"{data_root}/{sf}"
        expected = _brute_labels(d)
        got = {r.rev_id: (r.label, r.score) for r in queries.article_topic_labels(spark, d).collect()}
        assert got == expected
