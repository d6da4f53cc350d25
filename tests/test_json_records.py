"""JSON records of unknown fields, read by a path pattern from made-up files."""

import json
import os

import pytest
from pyspark.errors import AnalysisException

from lexicorp.functions.names import distinct_names
from lexicorp.sources.json_dumps import ingest_records


def write(path, *lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join((line if isinstance(line, str) else json.dumps(line, ensure_ascii=False)) + "\n" for line in lines))


def test_mixed_records_of_two_folders_become_one_table(spark, scratch_dir):
    pages = [{"id": 1, "code": "007", "at": "2026-10-01T08:30:00.000000Z", "gone": None}, {"id": 2**53 + 1, "code": None, "at": "é\u000b\n"}]
    write(f"{scratch_dir}/dump/pages/a.json", *pages, pages[0])
    write(f"{scratch_dir}/dump/day=3/b.json", {"id": 3, "share": 0.5, "tags": ["x"], "mixed": 5}, {"mixed": "five"})
    write(f"{scratch_dir}/dump/pages/a.txt", {"id": 9, "other": 1})
    write(f"{scratch_dir}/dump/top.json", {"id": 10})
    rows, bad = ingest_records(spark, f"{scratch_dir}/dump/*/*.json", f"{scratch_dir}/out")
    assert dict(rows.dtypes) == {
        "id": "bigint", "code": "string", "at": "string", "gone": "string", "share": "double", "tags": "array<string>", "mixed": "string",
    }
    found = sorted((r.asDict() for r in rows.collect()), key=lambda r: (r["id"] or 0, r["code"] or ""))
    blank = dict.fromkeys(rows.columns)
    expected = [{"mixed": "five"}, pages[0], pages[0], {"id": 3, "share": 0.5, "tags": ["x"], "mixed": "5"}, pages[1]]
    assert found == [blank | r for r in expected]
    assert bad.count() == 0


def test_bad_lines_and_names_equal_but_for_case(spark, scratch_dir):
    write(f"{scratch_dir}/in/a.json", {"Id": 1, "id": "x", "id_2": 2, "in": {"A": 1, "a": 2}, "file_path": "p"}, "{bad", "", {"Id": 4})
    rows, bad = ingest_records(spark, f"{scratch_dir}/in/*.json", f"{scratch_dir}/out")
    found = {r["Id"]: r.asDict(recursive=True) for r in rows.collect()}
    assert found[1] == {"Id": 1, "id_3": "x", "id_2": 2, "in": {"A": 1, "a_2": 2}, "file_path": "p"}
    assert set(found) == {1, 4} and found[4]["in"] is None
    assert [(r.file_path.endswith("a.json"), r.raw_line) for r in bad.collect()] == [(True, "{bad")]


def test_records_over_several_lines(spark, scratch_dir):
    write(f"{scratch_dir}/in/a.json", json.dumps([{"a": 1}, {"b": 2}], indent=2))
    write(f"{scratch_dir}/in/b.json", json.dumps({"a": 3}, indent=2))
    rows, _ = ingest_records(spark, f"{scratch_dir}/in/*.json", f"{scratch_dir}/out", multi_line=True)
    assert sorted(map(tuple, rows.collect()), key=str) == [(1, None), (3, None), (None, 2)]


def test_nothing_to_read(spark, scratch_dir):
    write(f"{scratch_dir}/in/a.json", "{bad")
    rows, bad = ingest_records(spark, f"{scratch_dir}/in/a.json", f"{scratch_dir}/out")
    assert rows.columns == [] and rows.count() == 0 and bad.count() == 1
    with pytest.raises(AnalysisException):
        ingest_records(spark, f"{scratch_dir}/in/*.csv", f"{scratch_dir}/none")


def test_names_that_stand_alone_never_change():
    assert distinct_names(["a", "A", "a_2", "b"], ["B"]) == ["a", "A_3", "a_2", "b_2"]
