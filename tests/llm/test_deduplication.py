"""Near duplicates, repeated lines, shared passages and near-equal vectors against brute force on small made-up rows."""

import random

import numpy as np
import pytest
import xxhash

from lexicorp.llm import (
    balanced_mix,
    language_id,
    likelihood_filter,
    line_runs,
    page_text,
    quality_trees,
    shared_passages,
    simhash,
    vector_links,
)

DOCS = "doc_id bigint, text string"


def components(ids, linked):
    best = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and best[a] != best[b]:
                    best[a] = best[b] = min(best[a], best[b])
                    changed = True
    return best


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = [f"w{i}é" for i in range(60)]
    rows = [(i, " ".join(rng.choices(vocabulary, k=200))) for i in range(30)]
    for i in range(30, 80):  # near copies, exact copies and shared passages
        words = rows[i % 7][1].split()
        if i % 3:
            words[rng.randrange(200)] = "changed"
        rows.append((i, " ".join(words) + ("\nsome shared closing line" if i % 2 else "")))
    return [*rows, (90, None), (91, ""), (92, " \t\n"), (93, "One two"), (94, "one TWO"), (95, "x" * 50_000), (96, "a a " * 200)]


def test_near_duplicate_groups(spark, texts):
    found = simhash.near_duplicate_groups(spark.createDataFrame(texts, DOCS), "doc_id", "text").collect()
    prints = {i: plain_fingerprint(t) for i, t in texts}
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in found} == prints
    expected = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {r["doc_id"]: r["component_id"] for r in found} == expected


def test_large_groups_stay_connected(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE", 20)
    rows = [(i, i ^ (1 << i % 60) if i % 2 else i) for i in range(200)]
    classes = spark.createDataFrame(rows, "rep bigint, fingerprint bigint").dropDuplicates(["fingerprint"])
    prints = {r["rep"]: r["fingerprint"] for r in classes.collect()}
    from lexicorp.llm.groups import connected_components

    found = {r["node"]: r["component"] for r in connected_components(simhash.fingerprint_links(classes)).collect()}
    expected = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: found.get(i, i) for i in prints} == expected


def test_repeated_lines(spark):
    rows = [
        (3, "Shared line here\nown\nshared LINE here "),
        (1, "\t shared line here\nshared line here\nshort"),
        (2, "short\nanother one of its own"),
        (4, None),
        (5, ""),
    ]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], f"{DOCS}, n_lines string")
    found = {r["doc_id"]: r for r in line_runs.without_repeated_lines(docs, batches=3).collect()}
    assert found[1]["text"] == rows[1][1] and found[1]["n_dropped"] == 0
    assert (found[3]["text"], found[3]["n_lines"], found[3]["n_dropped"]) == ("own", 3, 2)
    assert found[2]["text"] == rows[2][1]
    assert (found[4]["text"], found[4]["n_lines"], found[5]["text"]) == (None, 1, "")


def test_empty_tables(spark):
    docs = spark.createDataFrame([], f"{DOCS}, lang string, source string")
    assert line_runs.without_repeated_lines(docs).count() == 0
    assert simhash.near_duplicate_groups(docs, "doc_id", "text").count() == 0
    assert shared_passages.without_shared_passages(docs).count() == 0
    assert vector_links.linked_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).count() == 0
    assert balanced_mix.mixed_documents(docs).count() == 0
    assert language_id.learn_references(docs) == {}
    assert likelihood_filter.judged_texts(docs, "doc_id", "text").count() == 0
    assert page_text.main_texts(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0
    featured = quality_trees.with_features(docs, "doc_id", "text")
    assert quality_trees.fit_quality(featured, spark.createDataFrame([], "doc_id bigint, label int")).base == 0


@pytest.mark.parametrize("crowded", [4096, 3])
def test_shared_passages(spark, texts, monkeypatch, crowded):
    monkeypatch.setattr(shared_passages, "CROWDED", crowded)
    first, expected = {}, {}
    for doc_id, text in sorted(texts):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - 49):
            if first.setdefault(tuple(words[i : i + 50]), doc_id) < doc_id:
                gone.update(range(i, i + 50))
        expected[doc_id] = (len(words), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    found = shared_passages.without_shared_passages(spark.createDataFrame(texts, DOCS)).collect()
    assert {r["doc_id"]: (r["n_words"], r["kept"]) for r in found} == expected


def test_passages_that_differ_in_words_of_one_checksum(spark):
    words = [f"w{i}" for i in range(100)]  # "plumless" and "buckeroo" have the same CRC-32
    rows = [(k, " ".join([*words[:50], word, *words[51:]]), None) for k, word in enumerate(("plumless", "buckeroo"))]
    found = shared_passages.without_shared_passages(spark.createDataFrame(rows, "doc_id bigint, text string, x string")).collect()
    assert {r["doc_id"]: r["n_removed"] for r in found} == {0: 0, 1: 50}


def test_linked_vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + rng.normal(size=16) * 0.12).tolist(), i % 2) for i in range(90)]
    rows += [(100, rows[0][1], 0), (101, None, 0), (102, [0.0] * 16, 0), (103, [float("nan")] * 16, 0), (104, rows[0][1], None)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    stored = {r["vec_id"]: (np.array(r["embedding"], float), r["label"]) for r in frame.where("vec_id < 101").collect()}

    def linked(a, b):
        if a == b or a not in stored or b not in stored or stored[a][1] != stored[b][1]:
            return False
        x, y = stored[a][0], stored[b][0]
        return x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98

    ids = [r[0] for r in rows]
    found = {r["vec_id"]: r for r in vector_links.linked_vectors(frame).collect()}
    assert {i: found[i]["n_links"] for i in ids} == {i: sum(linked(i, j) for j in ids) for i in ids}
    assert {i: found[i]["component_id"] for i in ids} == components(ids, linked)
