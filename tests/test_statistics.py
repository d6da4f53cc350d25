"""Counts, entropies, PMI variants and TF-IDF on a four-document corpus with known values."""

import math

import pytest
from pyspark.sql import functions as F

from lexicorp.operators import association, stats

# A made-up corpus: two sports and two politics documents.
DOCS = [(1, "goal team goal", "sports"), (2, "team win", "sports"), (3, "vote law", "politics"),
        (4, "law team vote law", "politics")]


@pytest.fixture
def rows(spark):
    df = spark.createDataFrame(DOCS, "doc_id long, text string, label string")
    return stats.with_tokens(df)


def test_entropies(rows):
    counts = stats.ngram_counts(rows, [1, 2, 3])
    ent = {r.n: r for r in stats.ngram_entropy(counts, [1, 2, 3]).collect()}
    assert (ent[1].occurrences, ent[1].distinct_terms) == (11, 5)
    assert ent[1].entropy == pytest.approx(2.231270, abs=1e-6)
    assert (ent[2].occurrences, ent[2].distinct_terms) == (11, 9)
    assert ent[2].entropy == pytest.approx(3.095795, abs=1e-6)
    assert (ent[3].occurrences, ent[3].distinct_terms) == (7, 7)
    assert ent[3].entropy == pytest.approx(2.807355, abs=1e-6)
    top2 = stats.top_words_entropy(stats.word_counts(rows), 2).first()
    assert (top2.words, top2.total) == (2, 6) and top2.entropy == pytest.approx(1.0)


def test_empty_n_still_reported(spark, rows):
    counts = stats.ngram_counts(rows.where("doc_id = 2"), [1, 2, 3])
    ent = {r.n: r for r in stats.ngram_entropy(counts, [1, 2, 3]).collect()}
    assert ent[3].occurrences == 0 and ent[3].entropy == 0.0


def test_pmi_variants(rows):
    j1 = {(r.term, r.label): r for r in association.ngram_pmi(association.ngram_label_counts(rows, [1])).collect()}
    j2 = {(r.term, r.label): r for r in association.word_pmi_doc_prior(rows).collect()}
    expected = {("goal", "sports"): (-0.321928, 1.0), ("win", "sports"): (-0.321928, 1.0),
                ("law", "politics"): (-0.584963, 1.0), ("vote", "politics"): (-0.584963, 1.0),
                ("team", "sports"): (-0.906891, 0.415037), ("team", "politics"): (-2.169925, -0.584963)}
    assert set(j1) == set(expected) == set(j2)
    for key, (s1, s2) in expected.items():
        assert j1[key].score == pytest.approx(s1, abs=1e-6)
        assert j2[key].score == pytest.approx(s2, abs=1e-6)
    assert j2[("law", "politics")].rank == 1


def test_marginals_sum(rows):
    c = association.ngram_label_counts(rows, [1, 2])
    by_term = c.groupBy("n", "term").agg(F.sum("count").alias("s"), F.first("term_total").alias("t"))
    assert by_term.where("s != t").count() == 0
    by_label = c.groupBy("n", "label").agg(F.sum("count").alias("s"), F.first("label_total").alias("t"))
    assert by_label.where("s != t").count() == 0


def test_mutual_information_brute_force(rows):
    mi = {r.term: r.mi for r in association.term_mutual_information(rows).collect()}
    docs = [(set(t.split()), lab) for _, t, lab in DOCS]
    n = len(docs)
    labels = {lab for _, lab in docs}
    for w in {x for s, _ in docs for x in s}:
        total = 0.0
        for x in (0, 1):
            px = sum(1 for s, _ in docs if (w in s) == bool(x)) / n
            for lab in labels:
                pl = sum(1 for _, l2 in docs if l2 == lab) / n
                pxl = sum(1 for s, l2 in docs if (w in s) == bool(x) and l2 == lab) / n
                if pxl > 0:
                    total += pxl * math.log2(pxl / (px * pl))
        assert mi[w] == pytest.approx(total, abs=1e-9)


def test_occurrences_are_the_ngrams_of_every_row_and_one_marker(spark):
    # Made-up texts: short ones, an empty one, empty tokens at the ends, and none.
    texts = [("a b c a b",), ("a",), ("",), (" a  b ",), (None,)]
    rows = stats.with_tokens(spark.createDataFrame(texts, "text string")).withColumn("label", F.lit("x"))
    listed = stats.ngram_rows(rows, [1, 2, 3], keep=["label"])
    expected = listed.select("label", "n", F.explode(F.concat("ngrams", F.array(F.lit(None).cast("string")))).alias("term"))
    found = stats.ngram_occurrences(rows, [1, 2, 3], ["label"], mark=True)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))
    assert sorted(map(repr, stats.ngram_occurrences(rows, [1, 2, 3], ["label"]).collect())) == sorted(map(repr, expected.where("term is not null").collect()))


def test_frequent_terms_bounds_with_pruning(spark):
    # Made-up skewed token stream; the small summary forces pruning.
    words = [("w%d" % (i % 7),) for i in range(2000)] + [("r%d" % i,) for i in range(3000)]
    df = spark.createDataFrame(words, "t string").repartition(4).select(F.array("t").alias("tokens"))
    support, error = 0.05, 0.02
    est = {r.term: r.count_estimate for r in stats.approx_frequent_terms(df, support, error).collect()}
    exact = {}
    for (t,) in words:
        exact[t] = exact.get(t, 0) + 1
    total = len(words)
    assert all(t in est for t, c in exact.items() if c >= support * total)
    assert all(exact[t] >= (support - error) * total and abs(est[t] - exact[t]) <= error * total for t in est)
