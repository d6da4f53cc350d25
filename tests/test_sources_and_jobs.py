"""Round trips and restarts: term lists, reusable outputs, JSON dumps, delivery merges."""

import json
import os

import pytest
from pyspark.sql import functions as F
from lexicorp.operators.corpus import latest_revisions
from lexicorp.plans import deliveries, queries
from lexicorp.plans.deliveries import DeliveryMerge
from lexicorp.sources import json_dumps, tables
from lexicorp.sources.tables import ARTICLES_SCHEMA
from lexicorp.sources.term_lists import read_term_list, write_term_list


def test_term_list_round_trip(spark, scratch_dir):
    terms = ["alpha", "b ", "", " c", "alpha", "zeta"]
    df = spark.createDataFrame([(i + 1, t) for i, t in enumerate(terms)], "rank int, term string")
    path = write_term_list(df.repartition(3), f"{scratch_dir}/list")
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 1
    back = sorted((r.line, r.term) for r in read_term_list(spark, path).collect())
    assert back == [(i + 1, t.strip()) for i, t in enumerate(terms)]


def test_article_dump_ingest_with_quarantine(spark, scratch_dir):
    root = f"{scratch_dir}/dump"
    os.makedirs(f"{root}/AA/deep")
    good = {"article_id": 1, "rev_id": 10, "title": " T ", "url": "u", "text": "é x\x0b", "shard": "s",
            "extracted_at": "2026-10-01T01:02:03.123456Z"}
    with open(f"{root}/AA/wiki_00", "w") as f:
        f.write(json.dumps(good) + "\n{bad\n")
    with open(f"{root}/AA/deep/wiki_01", "w") as f:
        f.write(json.dumps(dict(good, rev_id=11, text=None)) + "\n")
    with open(f"{root}/AA/notes", "w") as f:
        f.write(json.dumps(dict(good, rev_id=12)) + "\n")
    corpus, quarantine = json_dumps.ingest_article_files(spark, root, f"{scratch_dir}/t", f"{scratch_dir}/q")
    rows = sorted(corpus.collect(), key=lambda r: r.rev_id)
    assert [r.rev_id for r in rows] == [10, 11]
    assert rows[0].text == "é x\x0b" and rows[1].text is None and rows[0].title == " T "
    assert rows[0].extracted_at.microsecond == 123456
    q = quarantine.collect()
    assert len(q) == 1 and q[0].raw_line == "{bad" and q[0].file_path.endswith("wiki_00")


def test_section_dump_lines_arrays_and_bad_files(spark, scratch_dir):
    folder = f"{scratch_dir}/sections"
    os.makedirs(folder)
    recs = [{"article_id": 1, "section_no": 0, "heading": None, "text": "a"},
            {"article_id": 2, "section_no": 1, "heading": "H", "text": None}]
    with open(f"{folder}/0.json", "w") as f:
        f.write(json.dumps(recs[0]) + "\n" + json.dumps(recs[0]) + "\n")
    with open(f"{folder}/5.json", "w") as f:
        json.dump([recs[1]], f, indent=2)
    with open(f"{folder}/9.json", "w") as f:
        f.write("not json at all")
    sections, report = json_dumps.ingest_section_files(spark, folder)
    got = sorted((r.article_id, r.section_no, r.heading, r.text) for r in sections.collect())
    assert got == [(1, 0, None, "a"), (1, 0, None, "a"), (2, 1, "H", None)]
    assert [r.file_path.endswith("9.json") for r in report.collect()] == [True]


def _made_up_articles(spark):
    # Made-up revisions of two pages across three delivery days, with a late re-extraction.
    rows = [
        (1, 100, "a", "u1", "x", "20261001/AA/wiki_00", "2026-10-01 01:00:00"),
        (1, 101, "a", "u1", "y", "20261002/AA/wiki_00", "2026-10-02 01:00:00"),
        (2, 200, "b", "u2", "z", "20261002/AA/wiki_00", "2026-10-02 02:00:00"),
        (1, 100, "a", "u1", "x", "20261003/AA/wiki_00", "2026-10-03 05:00:00"),
        (2, 200, "b", "u2", "z", "20261003/AA/wiki_01", "2026-10-03 06:00:00"),
    ]
    df = spark.createDataFrame(rows, "article_id long, rev_id long, title string, url string, text string, shard string, ts string")
    return df.select(*[c for c in ARTICLES_SCHEMA.fieldNames() if c != "extracted_at"], F.to_timestamp("ts").alias("extracted_at"))


def test_delivery_merge_restart_and_replay(spark, scratch_dir):
    articles = _made_up_articles(spark)
    expected = sorted(latest_revisions(articles).collect())
    merge = DeliveryMerge(spark, f"{scratch_dir}/merge")
    merge.run(articles, stop_after=1)
    resumed = DeliveryMerge(spark, f"{scratch_dir}/merge").run(articles)
    assert sorted(resumed.collect()) == expected
    assert resumed.where("article_id = 1").first().rev_id == 101
    again = DeliveryMerge(spark, f"{scratch_dir}/merge")
    assert again.apply("20261003", articles) is False
    assert sorted(again.current().collect()) == expected


def test_a_new_day_is_all_that_a_later_merge_applies(spark, scratch_dir):
    articles = _made_up_articles(spark)
    DeliveryMerge(spark, f"{scratch_dir}/merge").run(articles.where("shard < '20261003'"))
    later = DeliveryMerge(spark, f"{scratch_dir}/merge")
    before = len(os.listdir(f"{scratch_dir}/merge/parts"))
    assert sorted(later.run(articles).collect()) == sorted(latest_revisions(articles).collect())
    assert list(later.applied()) == ["20261001", "20261002", "20261003"]
    assert len(os.listdir(f"{scratch_dir}/merge/parts")) == before + 1


@pytest.mark.parametrize("most_parts", [1, 16])
def test_late_corrected_and_removed_rows_reach_the_target(spark, scratch_dir, monkeypatch, most_parts):
    monkeypatch.setattr(deliveries, "MOST_PARTS", most_parts)
    articles = _made_up_articles(spark)
    newest = articles.orderBy(F.desc("rev_id")).first()
    late = spark.createDataFrame([newest.asDict() | {"article_id": 77, "shard": "20261001/AA/wiki_99"}], articles.schema)
    corrected = articles.withColumn("title", F.when(F.col("shard") < "20261002", "corrected").otherwise(F.col("title")))
    removed = articles.where(F.col("rev_id") < newest.rev_id)
    for table in (articles, articles.union(late), corrected, removed, articles.where("shard >= '20261002'"), articles):
        found = DeliveryMerge(spark, f"{scratch_dir}/merge").run(table)
        assert sorted(found.collect(), key=str) == sorted(latest_revisions(table).collect(), key=str)


def test_merge_of_many_days_joins_its_parts(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(deliveries, "MOST_PARTS", 2)
    articles = _made_up_articles(spark)
    merge = DeliveryMerge(spark, f"{scratch_dir}/merge")
    assert sorted(merge.run(articles).collect()) == sorted(latest_revisions(articles).collect())
    assert len(merge.applied()["20261003"]["parts"]) == 1


def test_a_large_row_group_is_spread_over_more_tasks_than_cores(spark, scratch_dir, monkeypatch):
    spark.range(2000).selectExpr("id AS article_id", "md5(string(id)) AS text").coalesce(1).write.parquet(f"{scratch_dir}/articles.parquet")
    monkeypatch.setattr(tables, "TASK_BYTES", 1000)
    rows = tables.articles(spark, scratch_dir, ["article_id"])
    assert rows.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism and rows.distinct().count() == 2000


def test_selected_terms_are_not_counted_again(spark, small_dir):
    found = queries.unigram_bigram_overlap(spark, small_dir)
    assert "parquet" not in found._jdf.queryExecution().optimizedPlan().toString()
