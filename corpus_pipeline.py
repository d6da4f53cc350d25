"""Training text from raw documents: identify languages, remove repeats, mix the sources and tokenize.

Each stage takes the documents that the one before it kept, as a table with the
columns ``doc_id, text, lang, source, n_chars``, and returns the same columns;
the last returns token ids instead of text.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicorp.llm import balanced_mix, holdout, language_id, line_runs, pieces, simhash
from lexicorp.session import fresh_folder
from lexicorp.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents whose language can be told; null texts and texts without letters go."""
    references = language_id.learn_references(docs.where(holdout.id_remainder(F.col("doc_id"), 4) != 2))
    found = docs.withColumn("_found", language_id.predicted_language(docs["text"], references))
    return found.where(F.col("_found.lang_pred") != language_id.UNKNOWN).drop("_found")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that a document with a smaller id has; ``n_chars`` follows the text that is left."""
    cut = line_runs.without_repeated_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = simhash.near_duplicate_groups(docs, "doc_id", "text")
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target weights: a document is left out, stays, or comes up to three times."""
    copies = balanced_mix.mixed_documents(docs).where("copies > 0").select("doc_id", "copies")
    repeated = docs.join(copies, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, lang, source, ids``: the SentencePiece ids of every text, with the begin and end ids."""
    encoder = pieces.encoder_from_file(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.tokenized_documents(docs.select("doc_id", "lang", "source", "text"), encoder, spans=False)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("identify_languages", identify_languages),
    ("remove_repeated_lines", remove_repeated_lines),
    ("remove_near_duplicates", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; each one's result is written and read again by the next."""
    docs, folder = read_table(spark, data_dir, "documents"), fresh_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
