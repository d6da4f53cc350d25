"""Removal of lines that an earlier document already has, with levelled sorted runs of line hashes.

Documents come in batches.  A run is a table of line hashes, bucketed and sorted
by hash, with the document that keeps each line.  The hashes of a new batch are
merge-joined against all runs; those not found become a run of their own.  When
a level has ``FAN_IN`` runs they are merged into one run of the next level, so
a hash is rewritten once a level and a batch meets few runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicorp.session import fresh_folder
from lexicorp.sources.tables import read_table

MIN_CHARS = 10
BATCHES = 4
FAN_IN = 3
KEY = ["h1", "h2"]
SPACES = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class LineRuns:
    """The runs of one corpus, as bucketed tables in a new folder of the shared work folder."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = fresh_folder(spark, "line_runs")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def _write(self, keepers: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (
            keepers.select(*KEY, "keeper")
            .repartition(self.buckets, *KEY)
            .write.bucketBy(self.buckets, *KEY)
            .sortBy(*KEY)
            .option("path", f"{self.folder}/{name}")
            .saveAsTable(name)
        )
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def add(self, lines: DataFrame) -> None:
        """Add the hashes of a batch ``(doc_id, h1, h2)``; the smallest id keeps a line that no run has."""
        fresh = lines.groupBy(*KEY).agg(F.min("doc_id").alias("keeper"))
        for run in self.runs():
            fresh = fresh.join(run, KEY, "left_anti")
        self._write(fresh, 0)
        for level, names in enumerate(self.levels):
            if len(names) >= FAN_IN:
                merged = [self.spark.table(name) for name in names]
                self.levels[level] = []
                whole = merged[0]
                for run in merged[1:]:
                    whole = whole.union(run)
                self._write(whole, level + 1)
                for name in names:
                    self.spark.sql(f"DROP TABLE {name}")

    def keepers(self) -> DataFrame:
        """``(h1, h2, keeper)``: every line hash seen so far, once."""
        names = [name for level in self.levels for name in level]
        frames = [self.spark.read.schema(self.spark.table(n).schema).parquet(f"{self.folder}/{n}") for n in names]
        whole = frames[0]
        for frame in frames[1:]:
            whole = whole.union(frame)
        return whole

    def close(self) -> None:
        """Take the tables out of the catalogue; their files stay in the work folder."""
        for level in self.levels:
            for name in level:
                self.spark.sql(f"DROP TABLE {name}")


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACES)), UPPER, LOWER)


def hashed_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, pos, h1, h2)`` of each line of ``docs (doc_id, text)`` that is long enough to count."""
    keys = docs.select("doc_id", F.posexplode_outer(F.transform(F.split("text", "\n"), line_key)).alias("pos", "key"))
    return keys.where(F.length("key") >= MIN_CHARS).select(
        "doc_id", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")
    )


def without_repeated_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``docs`` with ``text`` cut, and ``n_lines`` and ``n_dropped`` added.

    A line of at least ``MIN_CHARS`` characters stays only in the document with
    the smallest ``doc_id`` that has it, there as often as it occurs.  The
    batches follow the ids.  A null or empty text is one empty line.  Rows with
    the same id count as one document.  Columns named like the added ones are
    replaced.
    """
    spark = docs.sparkSession
    plain = docs.select("doc_id", "text")
    staged = f"{fresh_folder(spark, 'line_hashes')}/lines"
    hashed_lines(plain).write.parquet(staged)
    lines = spark.read.parquet(staged)
    bounds = lines.agg(F.percentile_approx("doc_id", [k / batches for k in range(1, batches)])).first()[0] or []
    runs = LineRuns(spark)
    for low, high in zip([None, *sorted(set(bounds))], [*sorted(set(bounds)), None], strict=True):
        batch = lines if low is None else lines.where(F.col("doc_id") > low)
        runs.add(batch if high is None else batch.where(F.col("doc_id") <= high))
    keepers = runs.keepers()
    runs.close()
    dropped = (
        lines.join(keepers, KEY)
        .where("doc_id > keeper")
        .groupBy(F.col("doc_id").alias("_of"))
        .agg(F.collect_list("pos").alias("_dropped"))
    )
    split = F.split(F.coalesce("text", F.lit("")), "\n")
    gone = F.coalesce(F.array_distinct("_dropped"), F.array().cast("array<int>"))
    stay = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), gone)
    return (
        docs.drop("n_lines", "n_dropped")
        .join(dropped, F.col("doc_id") == F.col("_of"), "left")
        .withColumns(
            {
                "n_lines": F.size(split).cast("bigint"),
                "n_dropped": F.size(gone).cast("bigint"),
                "text": F.when(
                    F.size(gone) > 0,
                    F.array_join(
                        F.get(F.transform(F.array(split), lambda own: F.transform(stay, lambda i: F.get(own, i))), F.lit(0)),
                        "\n",
                    ),
                ).otherwise(F.col("text")),
            }
        )
        .drop("_of", "_dropped")
    )


def document_line_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's line counts and a check sum of the text that is left."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return without_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
