"""Keyword labelling of documents from a topic lexicon and a noun-lemma dictionary.

A document's words (``label_words``) are mapped to lemmas (a word listed as a
form is replaced by its lemma, any other word stays), deduplicated, and
compared exactly with the lexicon's keywords.  A topic scores the number of
its distinct keywords found; the highest score wins, ties going to the
smaller priority, and a document without any hit is ``other``.

The lexicon is a hand-written list.  Its keywords and their listed forms are
compiled into map and array literals, so every document is labelled inside its
own row, in batch and streaming alike: no shuffle and no join back to the
corpus.  The literals grow with the lexicon, not with the dictionary or the
corpus.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexicorp.functions.text import label_words

OTHER = "other"


@dataclass(frozen=True)
class Topic:
    name: str
    priority: int
    keywords: tuple[str, ...]


class Lexicon:
    """Topic keywords and lemma forms, ready to label documents."""

    def __init__(self, keywords: DataFrame, lemma_forms: DataFrame):
        self.keywords_df = keywords.select("topic", "priority", "keyword").dropDuplicates(["topic", "keyword"])
        self.lemma_forms_df = lemma_forms.select("form", "lemma")

    def word_keyword_table(self) -> DataFrame:
        """(word, keyword): the words whose lemma is a keyword.

        A form listed in the dictionary maps to its lemma only, so a keyword that
        is itself a listed form (say ``data`` -> ``datum``) is matched by no word.
        """
        kw = self.keywords_df.select("keyword").distinct()
        forms = self.lemma_forms_df
        via_form = forms.join(kw, forms["lemma"] == kw["keyword"]).select(F.col("form").alias("word"), "keyword")
        as_written = kw.join(forms, kw["keyword"] == forms["form"], "left_anti").select(
            F.col("keyword").alias("word"), "keyword"
        )
        return via_form.unionByName(as_written)

    @cached_property
    def word_keywords(self) -> dict[str, str]:
        """The keyword that each matching word stands for."""
        return {r["word"]: r["keyword"] for r in self.word_keyword_table().collect()}

    @cached_property
    def topics(self) -> list[Topic]:
        found: dict[tuple[int, str], set[str]] = {}
        for r in self.keywords_df.collect():
            found.setdefault((r["priority"], r["topic"]), set()).add(r["keyword"])
        return [Topic(name, priority, tuple(sorted(words))) for (priority, name), words in sorted(found.items())]

    @staticmethod
    def _map_literal(d: dict[str, str]) -> Column:
        """A map literal, passed as one JSON string and folded to a constant by the optimizer."""
        return F.from_json(F.lit(json.dumps(d, sort_keys=True)), "map<string,string>")

    @staticmethod
    def _array_literal(values: list[str]) -> Column:
        return F.from_json(F.lit(json.dumps(sorted(values))), "array<string>")

    def keyword_hits(self, words: Column) -> Column:
        """Distinct keywords matched by a document's words (lemmatized).

        ``array_intersect`` hashes the word forms that can match, so each
        document costs time linear in its length; only the few words that do
        match are then looked up in the (linear-scan) map literal.
        """
        found = F.array_intersect(words, self._array_literal(list(self.word_keywords)))
        kw_map = self._map_literal(self.word_keywords)
        return F.array_distinct(F.transform(found, lambda w: F.element_at(kw_map, w)))

    def topic_scores(self, hits: Column) -> Column:
        """array<struct<topic, priority, score>> for every topic with at least one hit."""
        per_topic = [
            F.struct(
                F.lit(t.name).alias("topic"),
                F.lit(t.priority).cast("int").alias("priority"),
                F.size(F.array_intersect(hits, self._array_literal(list(t.keywords)))).cast("int").alias("score"),
            )
            for t in self.topics
        ]
        if not per_topic:
            return F.array().cast("array<struct<topic:string,priority:int,score:int>>")
        return F.filter(F.array(*per_topic), lambda s: s["score"] > 0)

    @staticmethod
    def best_topic(scores: Column) -> Column:
        """struct<label, score>: highest score, then smaller priority, then topic name."""
        ranked = F.transform(scores, lambda s: F.struct((-s["score"]).alias("neg"), s["priority"].alias("p"), s["topic"].alias("t")))
        best = F.array_min(ranked)
        return F.when(
            F.size(scores) > 0, F.struct(best["t"].alias("label"), (-best["neg"]).cast("int").alias("score"))
        ).otherwise(F.struct(F.lit(OTHER).alias("label"), F.lit(0).alias("score")))


def with_labels(df: DataFrame, lex: Lexicon, text_col: str = "text") -> DataFrame:
    """Add ``label`` (string) and ``score`` (int): null label and 0 for null text."""
    # Staged projections: hits and scores are referenced several times by the next
    # step, so the optimizer keeps them as columns and computes each once per row.
    is_null = F.col(text_col).isNull()
    staged = (
        df.withColumn("_hits", lex.keyword_hits(label_words(text_col)))
        .withColumn("_scores", lex.topic_scores(F.col("_hits")))
        .withColumn("_best", Lexicon.best_topic(F.col("_scores")))
    )
    return (
        staged.withColumn("label", F.when(is_null, F.lit(None).cast("string")).otherwise(F.col("_best.label")))
        .withColumn("score", F.when(is_null, F.lit(0)).otherwise(F.col("_best.score")).cast("int"))
        .drop("_hits", "_scores", "_best")
    )


def confidence_histogram(df: DataFrame, lex: Lexicon, text_col: str = "text") -> DataFrame:
    """``label, margin, documents, share``: how far winning topics lead over the runner-up.

    Rows in which no topic scores are left out.  The margin is 0 for a tie and
    the whole score where no other topic scores.
    """
    scored = df.select(lex.keyword_hits(label_words(text_col)).alias("hits")).select(lex.topic_scores(F.col("hits")).alias("scores"))
    ordered = F.sort_array(F.transform("scores", lambda s: s["score"]), asc=False)
    margins = scored.select(
        Lexicon.best_topic(F.col("scores"))["label"].alias("label"),
        (F.get(ordered, F.lit(0)) - F.coalesce(F.get(ordered, F.lit(1)), F.lit(0))).alias("margin"),
    )
    counts = margins.groupBy("label", "margin").agg(F.count("margin").alias("documents")).where("documents > 0")
    return counts.withColumn("share", F.col("documents") / F.sum("documents").over(Window.partitionBy("label")))


def topic_score_rows(df: DataFrame, lex: Lexicon, key_cols: list[str], text_col: str = "text") -> DataFrame:
    """One row per (key, topic) scoring at least 1: key..., topic, priority, score.

    Rows equal in ``key_cols`` are copies.  They are scored before they are
    removed, so that scores are shuffled and not texts.
    """
    hits = df.where(F.col(text_col).isNotNull()).select(*key_cols, lex.keyword_hits(label_words(text_col)).alias("_hits"))
    scored = hits.select(*key_cols, lex.topic_scores(F.col("_hits")).alias("_scores")).dropDuplicates(key_cols)
    return scored.select(*key_cols, F.explode("_scores").alias("s")).select(*key_cols, "s.topic", "s.priority", "s.score")


def with_lemmas(df: DataFrame, lex: Lexicon, key_cols: list[str], text_col: str = "text") -> DataFrame:
    """Add ``words`` and ``lemmas`` (sorted distinct lemmas); null text gives nulls.

    The words are looked up by a join with the dictionary, so its size does not
    matter to a document, and only the few words it lists come back to their rows.
    ``key_cols`` must be unique and not null.
    """
    words = df.withColumn("words", label_words(text_col))
    present = words.select(*key_cols, F.explode(F.array_distinct("words")).alias("form"))
    listed = present.join(lex.lemma_forms_df, "form").groupBy(*key_cols).agg(F.collect_list(F.struct("form", "lemma")).alias("_listed"))
    unlisted = F.array_except("words", F.coalesce("_listed.form", F.array().cast("array<string>")))
    lemmas = F.array_union(unlisted, F.coalesce("_listed.lemma", F.array().cast("array<string>")))
    return words.join(listed, key_cols, "left").withColumn("lemmas", F.array_sort(lemmas)).drop("_listed")
