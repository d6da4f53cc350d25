"""A quality classifier: gradient-boosted trees over statistics of each document, grown on histograms.

The statistics of a document are a few dozen numbers, whatever its length.  The
trees are fitted to a bounded sample of labelled rows and flattened into
arrays, so a batch of documents walks through all trees at once.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicorp.llm.holdout import id_remainder
from lexicorp.llm.words import word_list
from lexicorp.session import ensure_checkpoint_dir
from lexicorp.sources.tables import read_table

#: Labelled rows that the trees are fitted to, at most.
SAMPLE_ROWS = 40_000
TREES, DEPTH, BINS, RATE, PENALTY = 80, 4, 64, 0.15, 1.0

_BYTES = np.arange(256)
_CLASSES = np.stack(
    [
        (_BYTES >= 65) & (_BYTES <= 90),
        (_BYTES >= 97) & (_BYTES <= 122),
        (_BYTES >= 48) & (_BYTES <= 57),
        _BYTES >= 0xC0,
        np.isin(_BYTES, list(b"#*$%&|<>")),
        np.isin(_BYTES, list(b"!?")),
        np.isin(_BYTES, list(b".,;:")),
        np.isin(_BYTES, list(b"{}[]()=_/\\\"'@+-")),
        _BYTES == 10,
    ],
    axis=1,
).astype(float)


def text_features(text: str | None) -> list[float]:
    """Shares of character classes, word and line variety, and how well the text compresses; zeros for no text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = word_list(text)
    if not words:
        return [0.0] * FEATURES
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _CLASSES / len(raw)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    pairs = len(set(zip(words, words[1:], strict=False)))
    return [
        *shares.tolist(),
        float(np.log1p(len(words))),
        len(raw) / len(words),
        len(set(words)) / len(words),
        pairs / max(len(words) - 1, 1),
        len(set(lines)) / len(lines),
        len(words) / len(lines),
        len(max(words, key=len)) / len(raw),
        len(zlib.compress(raw, 1)) / len(raw),
    ]


FEATURES = _CLASSES.shape[1] + 8


@dataclass
class Trees:
    """Complete binary trees in level order: the children of node ``i`` are ``2i + 1`` and ``2i + 2``."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        node = np.zeros((len(rows), len(self.feature)), np.int64)
        tree, at = np.arange(len(self.feature)), np.arange(len(rows))[:, None]
        for _ in range(DEPTH):
            node = 2 * node + 1 + (rows[at, self.feature[tree, node]] > self.threshold[tree, node])
        return 1 / (1 + np.exp(-self.base - self.value[tree, node - self.feature.shape[1]].sum(axis=1)))


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Boosted trees for the log loss.  With one kind of label, or none, the score is constant."""
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    inner = 2**DEPTH - 1
    model = Trees(
        float(np.log(rate / (1 - rate))),
        np.zeros((TREES, inner), np.int64),
        np.full((TREES, inner), np.inf),
        np.zeros((TREES, inner + 1)),
    )
    if not 0 < labels.sum() < len(labels):
        return model
    n_features = rows.shape[1]
    cuts = np.quantile(rows, np.arange(1, BINS) / BINS, axis=0)
    binned = np.stack([np.searchsorted(cuts[:, f], rows[:, f], "left") for f in range(n_features)], axis=1)
    places = binned + BINS * np.arange(n_features)
    logit = np.full(len(rows), model.base)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-logit))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(DEPTH):
            count, first = 2**level, 2**level - 1
            slots = (places + (node - first)[:, None] * n_features * BINS).ravel()
            shape = (count, n_features, BINS)
            g = np.bincount(slots, np.repeat(slope, n_features), np.prod(shape)).reshape(shape).cumsum(axis=2)
            h = np.bincount(slots, np.repeat(curve, n_features), np.prod(shape)).reshape(shape).cumsum(axis=2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + PENALTY) + (all_g - g) ** 2 / (all_h - h + PENALTY) - all_g**2 / (all_h + PENALTY)
            gain[(h < 1) | (all_h - h < 1)] = 0
            best = gain[:, :, :-1].reshape(count, -1).argmax(axis=1)
            feature, cut = np.divmod(best, BINS - 1)
            useful = gain[np.arange(count), feature, cut] > 1e-9
            model.feature[tree, first : first + count] = feature
            model.threshold[tree, first : first + count] = np.where(useful, cuts[cut, feature], np.inf)
            own = node
            node = 2 * own + 1 + (rows[np.arange(len(rows)), model.feature[tree, own]] > model.threshold[tree, own])
        leaf = node - inner
        g, h = (np.bincount(leaf, x, inner + 1) for x in (slope, curve))
        model.value[tree] = RATE * g / (h + PENALTY)
        logit += model.value[tree, leaf]
    return model


def with_features(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(doc_id, features)`` of every row."""

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts], dtype=object)

    return docs.select(docs[id_col].alias("doc_id"), features(docs[text_col]).alias("features"))


def fit_quality(featured: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Trees fitted to ``labels (doc_id, label)``: at most ``sample_rows`` rows, those with the smallest id hashes."""
    known = labels.where("label is not null").select("doc_id", F.col("label").cast("double").alias("label"))
    sample = (
        featured.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows).toPandas()
    )
    rows = np.array(sample["features"].tolist(), float).reshape(-1, FEATURES)
    return fit_trees(rows, sample["label"].to_numpy(float))


def quality_score(features: Column, model: Trees) -> Column:
    """The score of each feature row, from 0 to 1."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array(rows.tolist(), float).reshape(-1, FEATURES)))

    return score(features)


def document_quality_scores(spark: SparkSession, data_dir: str, accepted: float = 0.3) -> DataFrame:
    """The quality score of every document; a fifth of the ids takes no part in learning.

    Null and empty texts score like any other, from features that are all 0.
    """
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    featured = with_features(docs, "doc_id", "text").checkpoint()
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality"]).withColumnRenamed("quality", "label")
    model = fit_quality(featured, labels.where(id_remainder(F.col("doc_id"), 5) != 0))
    return featured.select(
        "doc_id",
        (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"),
        quality_score(F.col("features"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= accepted).cast("int"))
