"""The softmax solver's optimum, ranks beyond 1,000, whole records, and files that start with white space."""

import json

import numpy as np
from pyspark.sql import functions as F

from lexicorp.operators.association import term_mutual_information
from lexicorp.operators.labeling import Lexicon, confidence_histogram, with_labels
from lexicorp.operators.models import label_index_table
from lexicorp.operators.ranking import top_k_per_group
from lexicorp.operators.stats import with_tokens
from lexicorp.sources.fingerprint import list_names, read_text, write_text
from lexicorp.sources.json_dumps import ingest_section_files


def test_top_k_per_group_beyond_a_thousand(spark):
    frame = spark.range(5000).select((F.col("id") % 2).alias("g"), "id")
    top = top_k_per_group(frame, ["g"], [F.desc("id")], 2000).where("g = 1").orderBy("rank").collect()
    assert [r["id"] for r in top] == list(range(4999, 999, -2)) and [r["rank"] for r in top] == list(range(1, 2001))


def test_records_are_replaced_whole(spark, scratch_dir):
    path = f"{scratch_dir}/record.json"
    write_text(spark, path, "one")
    write_text(spark, path, "two")
    assert read_text(spark, path) == "two"
    assert list_names(spark, scratch_dir) == ["record.json"]


def test_arrays_after_much_white_space_or_a_byte_order_mark(spark, scratch_dir):
    row = [{"article_id": 1, "section_no": 0, "heading": None, "text": "t"}]
    for name, start in (("a", b" " * 5000), ("b", b"\xef\xbb\xbf")):
        with open(f"{scratch_dir}/{name}.json", "wb") as file:
            file.write(start + json.dumps(row, indent=1).encode())
    sections, report = ingest_section_files(spark, scratch_dir)
    assert sections.count() == 2 and report.count() == 0


def _lexicon(spark):
    words = spark.createDataFrame(
        [("sports", 2, "goal"), ("sports", 2, "team"), ("politics", 1, "vote")], "topic string, priority int, keyword string"
    )
    return Lexicon(words, spark.createDataFrame([("teams", "team")], "form string, lemma string"))


def test_margins_of_the_winning_topic(spark):
    rows = [("goal teams vote",), ("goal vote",), ("vote",), ("vote",), ("nothing",), (None,)]
    found = confidence_histogram(spark.createDataFrame(rows, "text string"), _lexicon(spark)).collect()
    assert {(r["label"], r["margin"]): (r["documents"], r["share"]) for r in found} == {
        ("sports", 1): (1, 1.0),
        ("politics", 0): (1, 1 / 3),
        ("politics", 1): (2, 2 / 3),
    }


def test_labels_are_computed_once(spark):
    rows = spark.createDataFrame([(1, "goal vote")], "rev_id bigint, text string")
    labelled = with_tokens(with_labels(rows, _lexicon(spark)))
    for frame in (label_index_table(labelled), term_mutual_information(labelled)):
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        scans = plan.count("LogicalRDD") + plan.count("LocalRelation")
        assert scans and plan.count("regexp_extract_all") == scans
