"""Cleaning, tokenizing and n-grams on hand-made texts with edge cases."""

import pytest
from pyspark.sql import functions as F

from lexicorp.functions.text import clean_text, label_words, ngrams, tfidf_terms, tokenize

TOKEN_CASES = [
    ("Hello, World!", ["hello", "world"]),
    ("day-night isn't 19th", ["daynight", "isnt", "th"]),
    (" a  b ", ["", "a", "b", ""]),
    ("born in 1990.", ["born", "in", ""]),
    ("Café über", ["caf", "ber"]),
    ("a\xa0b", ["ab"]),
    ("a\tb\nc\x0bd", ["a", "b", "c", "d"]),
    ("", [""]),
    ("123", [""]),
    ("1 2", ["", ""]),
    (None, None),
]


def test_tokens(spark):
    df = spark.createDataFrame(TOKEN_CASES, "text string, expected array<string>")
    rows = df.select("expected", tokenize(clean_text("text")).alias("got")).collect()
    for r in rows:
        assert r["got"] == r["expected"]


@pytest.mark.parametrize(
    "tokens,n,expected",
    [
        (["a", "b", "c"], 2, ["a b", "b c", "c"]),
        (["a", "b", "c"], 3, ["a b c", "b c", "c"]),
        (["a", "b", ""], 2, ["a b", "b ", ""]),
        (["a", "b", ""], 3, ["a b ", "b ", ""]),
        (["", "a"], 2, [" a", "a"]),
        (["x"], 1, ["x"]),
    ],
)
def test_ngrams_keep_short_tails(spark, tokens, n, expected):
    got = spark.createDataFrame([(tokens,)], "t array<string>").select(ngrams("t", n).alias("g")).first()["g"]
    assert got == expected
    assert len(got) == len(tokens)


def test_ngram_order_must_be_positive():
    with pytest.raises(ValueError):
        ngrams("t", 0)


def test_label_words_split_at_hyphens_and_keep_unicode(spark):
    df = spark.createDataFrame([("Goal-line CAFÉ x_1 ΑΒΓ don't",)], "text string")
    assert df.select(label_words("text")).first()[0] == ["goal", "line", "café", "x_1", "αβγ", "don", "t"]


def test_tfidf_terms_drop_single_letters(spark):
    df = spark.createDataFrame([("a bc def g hi",)], "clean string")
    assert df.select(tfidf_terms("clean")).first()[0] == ["bc", "def", "hi"]


def test_join_law(spark):
    """Joining tokens with single spaces equals clean text with whitespace runs collapsed."""
    df = spark.createDataFrame([(t,) for t, _ in TOKEN_CASES if t is not None], "text string")
    out = df.select(
        F.array_join(tokenize(clean_text("text")), " ").alias("joined"),
        F.regexp_replace(clean_text("text"), "[ \\t\\n\\x0B\\f\\r]+", " ").alias("collapsed"),
    ).collect()
    assert all(r["joined"] == r["collapsed"] for r in out)
