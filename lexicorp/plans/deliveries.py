"""Merging daily deliveries of article files into a current-revision corpus table.

A delivery is the set of rows whose ``shard`` starts with that day
(``YYYYMMDD``).  Deliveries are applied in date order.  Each adds one part to
the target, with the newest row of every page it holds, and a commit record that
names all parts and their days is written last.  The target is the newest row per
page over its parts, which are merged into one when there are many; so a day costs
about as much as it delivers, not as much as the target holds.  A restart resumes
at the first day that is not committed, and re-applying a committed day changes
nothing.  The record also has the row count and a checksum of every day.  If they
no longer hold, because rows came late, were corrected or are gone, the part with
that day is written anew.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicorp.operators.corpus import latest_revisions
from lexicorp.session import work_root
from lexicorp.sources import tables
from lexicorp.sources.fingerprint import list_names, read_text, write_text
from lexicorp.sources.tables import ARTICLE_COLUMNS, ARTICLES_SCHEMA

#: Parts that a target may have before they are merged.
MOST_PARTS = 16


def delivery_day(shard_col: str = "shard") -> F.Column:
    return F.substring(F.col(shard_col), 1, 8)


def day_contents(rows: DataFrame, *by: str) -> DataFrame:
    """Row count and checksum of the article rows for each ``by``, the same in whatever order rows come."""
    columns = [F.col(c) for c in ARTICLE_COLUMNS]
    # The hash passes over nulls, so it needs to be told where they are.
    row_hash = F.xxhash64(*columns, *(c.isNull() for c in columns))
    return rows.groupBy(*by).agg(
        F.count("*").alias("rows"), F.sum(row_hash.cast("decimal(20,0)")).cast("string").alias("checksum")
    )


class DeliveryMerge:
    """State of a merged target under ``root``: its parts and one record per commit, the last of which holds."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._last: dict | None = None

    def _record(self) -> dict:
        if self._last is None:
            names = [n for n in list_names(self.spark, f"{self.root}/_commits") if n.endswith(".json")]
            text = read_text(self.spark, f"{self.root}/_commits/{names[-1]}") if names else None
            self._last = json.loads(text) if text else {"step": 0, "parts": []}
        return self._last

    def _commit(self, parts: list[dict]) -> None:
        record = {"step": self._record()["step"] + 1, "parts": parts}
        write_text(self.spark, f"{self.root}/_commits/{record['step']:08d}.json", json.dumps(record))
        self._last = record

    def applied(self) -> dict[str, dict]:
        """The commit record that holds, under each applied day."""
        record = self._record()
        return {day: record for part in record["parts"] for day in part["days"]}

    def _newest(self, parts: list[dict]) -> DataFrame:
        return latest_revisions(self.spark.read.schema(ARTICLES_SCHEMA).parquet(*(p["path"] for p in parts)))

    def current(self) -> DataFrame | None:
        return self._newest(self._record()["parts"]) if self.applied() else None

    def _write_part(self, name: str, newest: DataFrame, days: dict[str, list]) -> dict:
        path = f"{self.root}/parts/{name}-{uuid.uuid4().hex[:8]}"
        newest.write.mode("errorifexists").parquet(path)
        return {"path": path, "days": days}

    def apply(self, day: str, delivery: DataFrame, contents: list | None = None) -> bool:
        """Apply one day; returns False (and does nothing) if that day is already committed.

        ``contents`` is the day's row count and checksum, if they are known.
        """
        if day in self.applied():
            return False
        contents = contents or list(day_contents(delivery).first())
        newest = latest_revisions(delivery.select(*ARTICLE_COLUMNS))
        parts = [*self._record()["parts"], self._write_part(day, newest, {day: contents})]
        if len(parts) > MOST_PARTS:
            parts = [self._write_part("merged", self._newest(parts), {d: c for p in parts for d, c in p["days"].items()})]
        self._commit(parts)
        return True

    def run(self, articles: DataFrame, stop_after: int | None = None) -> DataFrame | None:
        """Bring the target up to ``articles``, the table of all deliveries.

        Parts with a day that changed are written anew.  Then every delivery not
        yet committed is applied in date order; at most ``stop_after`` of them.
        """
        rows = articles.withColumn("_day", delivery_day())
        found = {r["_day"]: [r["rows"], r["checksum"]] for r in day_contents(rows, "_day").collect()}
        changed = [p for p in self._record()["parts"] if any(found.get(d) != c for d, c in p["days"].items())]
        again = [d for p in changed for d in p["days"] if d in found]
        days = sorted(set(found) - set(self.applied()))[:stop_after]
        # Stage the days to apply once, partitioned, so that each delivery reads only its own folder.
        staged = f"{self.root}/_staged/{uuid.uuid4().hex[:8]}"
        if days or again:
            rows.where(F.col("_day").isin(days + again)).write.partitionBy("_day").parquet(staged)

        def delivered(some: list[str]) -> DataFrame:
            return self.spark.read.schema(ARTICLES_SCHEMA).parquet(*(f"{staged}/_day={day}" for day in some))

        for part in changed:
            parts = [p for p in self._record()["parts"] if p["path"] != part["path"]]
            if left := {d: found[d] for d in part["days"] if d in found}:
                parts.append(self._write_part("again", latest_revisions(delivered(list(left))), left))
            self._commit(parts)
        for day in days:
            self.apply(day, delivered([day]), found[day])
        return self.current()


def daily_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the articles table's deliveries, day by day, into one row per page (restartable).

    The target belongs to ``data_dir``: a later call applies only the days that are new or changed there.
    """
    target = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    merge = DeliveryMerge(spark, f"{work_root(spark)}/delivery_merge/{target}")
    return merge.run(tables.read_table(spark, data_dir, "articles"))
