"""Selected term lists as UTF-8 text files: one term per line, in rank order.

A list is bounded by the selection size k, so it is written by one task and
read back as one whole-file row that is split into numbered lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_term_list(terms: DataFrame, path: str, rank_col: str = "rank", term_col: str = "term") -> str:
    """Write ``term_col`` ordered by ``rank_col`` as one text file under ``path``."""
    (
        terms.select(rank_col, F.col(term_col).alias("value"))
        .repartition(1)
        .sortWithinPartitions(rank_col)
        .select("value")
        .write.mode("errorifexists")
        .text(path)
    )
    return path


def read_term_list(spark: SparkSession, path: str) -> DataFrame:
    """(line, term): lines numbered from 1, stripped of surrounding whitespace, blank lines kept."""
    whole = spark.read.text(path, wholetext=True)
    body = F.when(F.col("value").endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(F.col("value"))
    lines = whole.where(F.length("value") > 0).select(F.posexplode(F.split(body, "\n", -1)).alias("pos", "raw"))
    return lines.select((F.col("pos") + 1).cast("int").alias("line"), F.regexp_replace("raw", "^\\s+|\\s+$", "").alias("term"))
