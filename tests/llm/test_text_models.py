"""Tokens, languages, quality, mixing and pages on small made-up rows."""

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from lexicorp.llm import balanced_mix, language_id, likelihood_filter, page_text, pieces, quality_trees

ODD_TEXTS = ["", " ", "a  b ", "▁x", "日本 😀\x00", "<s> <0x41>", "é́ ﬁ\n\n\tx", "y" * 3000, "I saw a cat."]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_library_and_spans_cover_the_source(model_file):
    encoder, library = pieces.encoder_from_file(model_file), sentencepiece.SentencePieceProcessor(model_file=model_file)
    for text in ODD_TEXTS:
        ids, starts, ends = encoder.encode(text)
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
        source = text.encode()
        assert b"".join(source[a:b] for a, b in zip(starts, ends, strict=True)) == source
    assert encoder.encode(None)[0].tolist() == [1, 2]


def test_character_map_equals_the_library():
    normaliser = sentencepiece.SentencePieceNormalizer(rule_name="nfkc")
    rules = pieces._fields(pieces._fields(normaliser.serialized_model_proto())[3])
    mapped, begins = pieces.CharacterMap(rules[2]).normalise("ｱﾞ①ﬁx")
    assert mapped == "ア゙1fix" or mapped == normaliser.normalize("ｱﾞ①ﬁx").strip("▁")
    assert begins[-1] == len("ｱﾞ①ﬁx".encode()) and (np.diff(begins) >= 0).all()


def test_languages():
    known = {"aa": language_id.reference_text(["the cat sat on the mat"]), "bb": language_id.reference_text(["der hund und die katze"])}
    found = language_id.identify(["The cat, the mat!", "die Katze und", None, "123 !?", "", "½", "²", "Ⅷ", "³ 12", "cat²"], known)
    assert [lang for lang, _ in found] == ["aa", "bb", *["und"] * 7, "aa"]
    assert all(0 <= score <= 1 for _, score in found)
    assert language_id.identify(["text"], {}) == [("und", 0.0)]


def test_phrases_are_the_longest_matches():
    reference = " banana band "

    def parse(unit):
        count, at = 1, 0
        for end in range(1, len(unit) + 1):
            if unit[at:end] not in reference:
                count, at = count + 1, end - 1
        return count

    pieces = [" banana band ", " nab", " bandana banana", " dab é ", "x"]
    assert language_id.phrase_counts(pieces, [reference])[:, 0].tolist() == [parse(p) for p in pieces]


def test_long_texts_are_parsed_whole():
    known = {"aa": language_id.reference_text(["the cat sat on the mat"]), "bb": language_id.reference_text(["der hund und die katze"])}
    text = "the cat " * 100 + "die katze " * 20_000
    assert language_id.identify([text, "the cat"], known)[0][0] == "bb"
    assert len(language_id.reference_text(["word " * 50_000])) == language_id.REFERENCE_CHARS


def test_quality_counts(spark):
    texts = ["a b c a b c d", "x\nx\n\n \ny #1", None, "", "one two three " * 40, " ".join(f"w{i}" for i in range(60))]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in likelihood_filter.judged_texts(frame, "doc_id", "text").collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = Counter(windows)
        inside = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        assert found[i]["n_words"] == len(words) and found[i]["word_chars"] == sum(map(len, words))
        assert found[i]["n_repeat_words"] == len(inside) and found[i]["n_dup_lines"] == len(lines) - len(set(lines))
    assert [found[i]["kept"] for i in range(6)] == [False, False, False, False, False, True]


def test_trees_separate_held_out_rows():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(2000, 4))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 2] > 0.5)).astype(float)
    scores = quality_trees.fit_trees(rows[:1500], labels[:1500]).scores(rows[1500:])
    assert ((scores > 0.5) == labels[1500:]).mean() > 0.95
    constant = quality_trees.fit_trees(np.zeros((0, 4)), np.zeros(0)).scores(rows[:3])
    assert np.allclose(constant, 0.5)
    assert len(quality_trees.text_features(None)) == len(quality_trees.text_features("a b\nc"))


def test_mix_reaches_its_targets(spark, monkeypatch):
    monkeypatch.setattr(balanced_mix, "BLOCK", 50)
    rng = np.random.default_rng(2)
    rows = [(i, [None, "a", "b", "c"][i % 4], "w " * int(rng.integers(1, 90))) for i in range(600)]
    rows += [(900, "tiny", "w w"), (901, "void", None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    found = balanced_mix.mixed_documents(frame).collect()
    assert len(found) == len(rows) and all(r["taken"] <= 3 * r["size"] for r in found)
    targets = {r["source"]: r["target"] for r in found}
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in found))
    for source, target in targets.items():
        assert abs(sum(r["taken"] for r in found if r["source"] == source) - target) <= 30
    again = balanced_mix.mixed_documents(frame.repartition(5)).collect()
    assert {r["doc_id"]: r["taken"] for r in again} == {r["doc_id"]: r["taken"] for r in found}


def test_small_sources_meet_their_targets_beside_a_large_one(spark, monkeypatch):
    monkeypatch.setattr(balanced_mix, "BLOCK", 100)
    rng = np.random.default_rng(4)
    rows = [(i, "large" if i < 900 else f"small {i % 4}", "w " * int(rng.integers(20, 900))) for i in range(1200)]
    rows += [(2000 + i, f"small {i}", "w " * 9000) for i in range(4)]
    found = balanced_mix.mixed_documents(spark.createDataFrame(rows, "doc_id bigint, source string, text string")).collect()
    for source, target in {r["source"]: r["target"] for r in found}.items():
        assert abs(sum(r["taken"] for r in found if r["source"] == source) - target) <= 10


PAGE = """<html><head><title>T</title></head><body><nav><li>menu</nav><article><h1>A &amp; b</h1><p>One
  <b>two<br>three<p>four <span class="ad">buy</span> five<script>"</p>"</script><ul><li>x<li>y</ul>{}
  <div class="comments"><p>no</div></article><footer>f</footer></body></html>"""


def test_page_text(spark):
    shared = "<section><p>read more here</section>"
    rows = [(i, f"https://h.example/{i}", PAGE.format(f"<p>own {i}</p>{shared}")) for i in range(12)]
    rows += [(50, None, None), (51, "https://h.example/z", ""), (52, "https://other.example/", PAGE.format(shared))]
    found = {r["page_id"]: r for r in page_text.main_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found[3]["text"].split("\n") == ["A & b", "One two three", "four five", "own 3"]
    assert "read more here" in found[52]["text"]
    assert (found[50]["text"], found[51]["n_chars"]) == ("", 0)


def _pages(spark, bodies):
    rows = [(i, f"https://{host}.example/{i}", f"<body>{body}</body>") for i, (host, body) in enumerate(bodies)]
    found = page_text.main_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


def _made_up_text(seed, words=120):
    return " ".join(f"w{n}" for n in np.random.default_rng(seed).integers(0, 5000, words))


def test_class_words_alone_drop_no_article(spark):
    wrapped = [
        '<main class="content has-sidebar"><p>{}</main>',
        '<article class="post comments-open"><p>{}</article>',
        '<div class="sidebar"><article class="related"><p>{}</article></div>',
        '<article><section id="related-work"><h2 id="search">Search</h2><p>{}</section></article>',
    ]
    texts = [_made_up_text(i) for i in range(24)]
    found = _pages(spark, [(f"h{i % 4}", wrapped[i % 4].format(text)) for i, text in enumerate(texts[:16])])
    assert all(text in page for text, page in zip(texts, found, strict=False))
    once = _pages(spark, [("one", f'<article><h2 id="search">Search</h2><p>{texts[0]}</article>')])
    assert once == [f"Search\n{texts[0]}"]
    advert = '<article><p>{} <b class="ad">buy {}</b> end</p><div class="comments">said {}</div></article>'
    assert _pages(spark, [("ads", advert.format(text, i, i)) for i, text in enumerate(texts[:5])]) == [f"{t} end" for t in texts[:5]]


def test_only_what_a_large_share_of_a_site_repeats_is_template(spark):
    table = "<table><tr><td>shared figures</table>"
    some = [("big", f"<article><p>{_made_up_text(i)}</p>{table if i < 12 else ''}</article>") for i in range(40)]
    assert sum("shared figures" in text for text in _pages(spark, some)) == 12
    text = _made_up_text(99, 600)  # near copies of one article, and few others
    copies = [("copied", f"<article><p>{text} {i}</p>{table}</article>") for i in range(20)]
    assert all("shared figures" in page for page in _pages(spark, copies))
    small = [("small", f"<div>{_made_up_text(i)}</div><p>All rights reserved</p><ul><li>Home</ul>") for i in range(4)]
    assert _pages(spark, small) == [_made_up_text(i) for i in range(4)]


def test_what_an_element_holds_decides_about_forms_headers_and_teasers(spark):
    text, more = _made_up_text(1), _made_up_text(2)
    pages = [
        ("a", f'<form action="x"><div>menu</div><main><article><p>{text}</p></article></main></form>', text),
        ("b", f"<form><p>{text}</p><p>{more}</p><input></form>", f"{text}\n{more}"),
        ("c", f"<article><p>{text}</p><form><p>Write to us</p><label>Name</label></form></article>", text),
        ("d", f"<article><header><h1>Title</h1><p>{more}</p><nav>Home</nav></header><p>{text}</p></article>", f"Title\n{more}\n{text}"),
        ("e", f"<article><p>Read this too</p></article><p>{text}</p><p>{more}</p>", f"Read this too\n{text}\n{more}"),
        ("f", f'<article><div class="ad">Buy now</div><p>{text}</p><section class="comments"><p>I agree</p></section></article>', text),
        ("g", f'<article><div class="comments"><p>{text}</p></div><p>end</p></article>', f"{text}\nend"),
        ("h", "<form><label>Name</label></form>", ""),
    ]
    assert _pages(spark, [(host, body) for host, body, _ in pages]) == [expected for *_, expected in pages]


def test_ngram_bins_hold_words_and_pairs(spark):
    # Made-up word hashes: the same words in another order have the same bins for words, but not for pairs.
    rows = spark.createDataFrame([([1, 2, 3],), ([3, 2, 1],), ([7],), ([],)], "h array<long>")
    forward, backward, single, none = (r[0] for r in rows.select(likelihood_filter.ngram_bins(rows["h"])).collect())
    assert forward[:3] == [1, 2, 3] and len(forward) == 5 and not set(forward[3:]) & set(backward[3:])
    assert single == [7] and none == []
