"""Paragraph fingerprints, fill-in-the-middle examples and vector codes against plain versions on made-up rows."""

import hashlib
import math
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexicorp.llm import middle_filling, multiset_hash, vector_codes

TEXTS = [
    None,
    "",
    "x",
    " \n\t",
    "<",
    "a<P>b",
    "<S",
    "one two three, four. five",
    "é́ ﬁ 日本 😀\x00z\x7f",
    "ab\nab\nab\n",
    "long " * 40_000,
    "ends<",
    "[a{z@A`Z",
    "😀" * 9,
]


def lanes(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    found = rows.select("k", multiset_hash.fingerprint(F.col("text")).alias("lanes")).collect()
    return [r.lanes for r in sorted(found)]


def test_fingerprints_ignore_the_order_of_paragraphs_only(spark):
    abc, cab, abb, ab, null, empty = lanes(spark, ["a b\nc\nb", "b\na b\nc", "a b\nb\nb", "a b\nc", None, ""])
    assert abc == cab and abc != abb and abc != ab
    assert null == empty and len(set(map(len, [abc, abb, null]))) == 1


def test_paragraphs_are_inserted_and_deleted_without_the_text(spark):
    rows = spark.createDataFrame([("a b c d\ne", "new line\nlast", "a b c d\nnew line\ne\nlast")], "one string, more string, all string")
    one, more, every = (multiset_hash.fingerprint(F.col(c)) for c in ("one", "more", "all"))
    assert rows.select(multiset_hash.with_paragraphs(one, more) == every, multiset_hash.without_paragraphs(every, more) == one).first() == (True, True)


def test_bits_are_counted_like_one_by_one(spark):
    hashes = [int(x) for x in np.random.default_rng(5).integers(-(2**63), 2**63, 300)]
    found = spark.createDataFrame([(hashes,), ([],)], "h array<bigint>").select(multiset_hash._bit_counts(F.col("h"))).collect()
    assert found[0][0] == [sum(h >> bit & 1 for h in hashes) for at in range(8) for bit in range(at * 8, at * 8 + 8)]
    assert found[1][0] == [0] * 64


def test_likeness_follows_the_shared_part(spark):
    words = [f"w{i}" for i in range(900)]
    texts = [" ".join(words), " ".join(words[:675]), " ".join(f"other{i}" for i in range(900)), ""]
    whole, most, other, empty = lanes(spark, texts)
    pairs = spark.createDataFrame([(whole, whole), (whole, most), (whole, other), (whole, empty), (empty, empty)], "a array<bigint>, b array<bigint>")
    same, near, far, none, nothing = [r[0] for r in pairs.select(multiset_hash.likeness(F.col("a"), F.col("b"))).collect()]
    assert same == nothing == 1.0 and none == 0.0 and near > 0.65 and far < 0.4


def test_edited_documents(spark):
    rows = [(7, "abcdefgh", "x"), (3, None, "y"), (9, "12345678901234567890", None), (4, "ü" * 5, "z")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lanes string")
    found = {r.doc_id: r for r in multiset_hash.edited_documents(table).collect()}
    edited = {3: "", 4: "üüüüa", 7: "abcdef12", 9: "123456789012345"}
    assert {k: r.edited_sha256 for k, r in found.items()} == {k: hashlib.sha256(t.encode()).hexdigest() for k, t in edited.items()}
    assert {k: r.n_chars for k, r in found.items()} == {3: 0, 4: 5, 7: 8, 9: 20}
    assert [found[k].edited_lanes for k in sorted(edited)] == lanes(spark, [edited[k] for k in sorted(edited)])
    assert found[9].next_lanes == found[3].lanes
    assert multiset_hash.edited_documents(table.limit(0)).count() == 0


def plain_example(key, text):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    first, second = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(t) for t in (tokens[:first], tokens[first:second], tokens[second:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_equal_a_plain_version_and_restore_the_text(spark):
    rows = [(k, text) for k, text in enumerate(TEXTS * 12)]
    table = spark.createDataFrame(rows, "k bigint, text string").repartition(3)
    found = table.select("k", middle_filling.middle_filling(F.col("text"), F.col("k")).alias("made")).select("k", "made.*")
    found = found.withColumn("restored", middle_filling.original_text(F.col("output"), F.col("form"))).collect()
    assert {r.k: tuple(r)[1:6] for r in found} == {k: plain_example(k, text) for k, text in rows}
    assert {r.k: r.restored for r in found} == {k: text or "" for k, text in rows}


def test_texts_are_taken_in_blocks_of_bounded_size(monkeypatch):
    monkeypatch.setattr(middle_filling, "BLOCK_BYTES", 10)
    assert middle_filling._blocks(np.array([4, 9, 9, 40, 41, 52])) == [(0, 3), (3, 4), (4, 5), (5, 6)]


@pytest.mark.parametrize("size", [3, 2**26])
def test_products_are_exact(size):
    a, b = (np.random.default_rng(s).integers(-size, size, (40, 8)) for s in (1, 2))
    a[0], b[0] = size, -size
    exact = [[sum(int(x) * int(y) for x, y in zip(p, q, strict=True)) for q in b] for p in a]
    assert vector_codes.exact_products(a, b).tolist() == exact


def plain_codes(rows):
    kept = [(k, [math.floor(4096 * x) for x in v], label) for k, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort()
    width = len(kept[0][1]) // 8
    piece = lambda v, part: v[part * width : (part + 1) * width]

    def nearest(x, entries):
        far = [sum((a - b) ** 2 for a, b in zip(x, e, strict=True)) for e in entries]
        return far.index(min(far)), min(far)

    book = [[piece(v, part) for _, v, _ in kept[:16]] for part in range(8)]
    for _ in range(6):
        for part in range(8):
            groups = defaultdict(list)
            for _, v, _ in kept:
                groups[nearest(piece(v, part), book[part])[0]].append(piece(v, part))
            book[part] = [[sum(c) // len(groups[e]) for c in zip(*groups[e], strict=True)] if e in groups else x for e, x in enumerate(book[part])]
    digest = hashlib.sha256(",".join(str(x) for part in book for e in part for x in e).encode()).hexdigest()
    coded = [(k, [nearest(piece(v, part), book[part]) for part in range(8)], label) for k, v, label in kept]
    errors = defaultdict(int)
    for _, found, label in coded:
        errors[label] += sum(d for _, d in found)
    return sorted((k, "".join(f"{c:02x}" for c, _ in found), sum(d for _, d in found), errors[label], digest) for k, found, label in coded)


@pytest.mark.parametrize("count", [5, 90])
def test_codes_equal_a_plain_version(spark, count):
    made = np.random.default_rng(count).normal(size=(count, 16)).astype(np.float32).round(1)
    rows = [(k, [float(x) for x in v], [None, 1, 2][k % 3]) for k, v in enumerate(made)]
    rows += [(200, None, 1), (201, [], 1), (202, [None] * 16, 1), (203, [math.nan] * 16, 1), (204, [math.inf] * 16, 1), rows[3], (205, rows[3][1], 1)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").repartition(5)
    assert sorted(tuple(r) for r in vector_codes.coded_vectors(table).collect()) == plain_codes(rows)
    assert vector_codes.coded_vectors(table.where("vec_id > 199 and vec_id < 205")).count() == 0
