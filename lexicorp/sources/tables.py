"""The corpus tables and their schemas.

Tables live as ``<name>.parquet`` under one data folder.  Readers select only
the columns a job needs so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lexicorp.sources.fingerprint import file_listing

#: Bytes of a table's files for one task; texts take several times as much, and their n-grams many times.
TASK_BYTES = 16 << 20

ARTICLES_SCHEMA = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("rev_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("shard", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

SECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("section_no", T.IntegerType()),
        T.StructField("heading", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

ARTICLE_COLUMNS = [f.name for f in ARTICLES_SCHEMA.fields]

# A document is one revision as extracted: rows equal in these two columns are copies.
DOC_KEY = ["rev_id", "extracted_at"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def spread(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """A table in at least one part for each core, and for each ``TASK_BYTES`` of its files.

    A scan is split by row groups, so a table stored as a few large ones would be tokenized and
    labelled by a few long tasks, however many cores there are.
    """
    df = read_table(spark, data_dir, name, columns)
    size = sum(length for _, length, _ in file_listing(spark, table_path(data_dir, name)))
    target = max(spark.sparkContext.defaultParallelism, ceil(size / TASK_BYTES))
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def articles(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return spread(spark, data_dir, "articles", columns)


def article_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(spark, data_dir, "article_sections")


def topic_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_keywords", ["topic", "priority", "keyword"])


def lemma_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lemma_forms", ["form", "lemma"])
