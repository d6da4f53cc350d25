"""Language identification by cross-parsing: how few phrases of known text does a document need?

For each language a suffix automaton holds running text of labelled documents.
A document is cut into the longest phrases that occur there.  Text of the same
language is covered by few long phrases, foreign text by many short ones; the
language with the fewest phrases wins.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicorp.llm.holdout import id_remainder
from lexicorp.sources.tables import read_table

UNKNOWN = "und"
#: Labelled documents of each language that are sampled, and characters of their running text that an automaton holds.
SAMPLE_DOCUMENTS = 300
REFERENCE_CHARS = 40_000
#: Characters that are parsed in one go; a phrase ends with its piece.
PIECE_CHARS = 512
#: Characters of text that are parsed side by side; a longer text is taken alone.
BLOCK_CHARS = 2_000_000
NO_LETTERS = regex.compile(r"\P{L}+")


def running_text(text: str | None) -> str:
    """The words of a text, runs of letters of any script, in lower case with one space between and around them; empty without letters."""
    words = NO_LETTERS.sub(" ", (text or "").lower()).strip()
    return f" {words} " if words else ""


def reference_text(texts: list[str], limit: int = REFERENCE_CHARS) -> str:
    """Running text of whole documents, the shortest first; the one that passes ``limit`` characters is cut there."""
    running = sorted(filter(None, map(running_text, texts)), key=lambda t: (len(t), t))
    return "".join(running)[:limit]


@lru_cache(maxsize=64)
def suffix_automaton(reference: str, alphabet: str) -> np.ndarray:
    """Transitions ``[state, letter]`` of the automaton of all substrings; state 0 is the start, -1 stands for none.

    The last letter is any other character, and nothing follows the last state, which stands for such a character.
    """
    letters = {c: i for i, c in enumerate(alphabet)}
    arcs: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for letter in (letters[c] for c in reference):
        new = len(arcs)
        arcs.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and letter not in arcs[at]:
            arcs[at][letter] = new
            at = link[at]
        if at >= 0:
            target = arcs[at][letter]
            if length[target] != length[at] + 1:
                copy = len(arcs)
                arcs.append(dict(arcs[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at >= 0 and arcs[at].get(letter) == target:
                    arcs[at][letter] = copy
                    at = link[at]
                link[target] = copy
                target = copy
            link[new] = target
        last = new
    table = np.full((len(arcs) + 1, len(alphabet) + 1), -1, np.int32)
    for state, own in enumerate(arcs):
        table[state, list(own)] = list(own.values())
    return table


def phrase_counts(pieces: list[str], references: list[str]) -> np.ndarray:
    """Phrases ``[piece, language]`` that each piece of text needs in each language.  All pieces are parsed side by side."""
    alphabet = "".join(sorted(set("".join(references)) | {" "}))
    counts = np.ones((len(pieces), len(references)), np.int64)
    sizes = np.array([len(p) for p in pieces])
    order = np.argsort(-sizes, kind="stable")
    known = np.array([ord(c) for c in alphabet])
    joined = np.frombuffer("".join(pieces[k] for k in order).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.minimum(np.searchsorted(known, joined), len(known) - 1)
    codes = np.where(known[codes] == joined, codes, len(known))
    ordered = sizes[order]
    place = np.arange(len(codes)) - np.repeat(np.cumsum(ordered) - ordered, ordered)
    letters = np.full((int(sizes.max(initial=0)), len(pieces)), len(known))
    letters[place, np.repeat(np.arange(len(pieces)), ordered)] = codes
    live = np.searchsorted(-ordered, -np.arange(len(letters)), "left")  # pieces longer than each step
    for k, reference in enumerate(references):
        table = suffix_automaton(reference, alphabet)
        flat, width = table.ravel(), table.shape[1]
        anew = np.where(table[0] < 0, len(table) - 1, table[0])
        state, found = np.zeros(len(pieces), np.int64), np.ones(len(pieces), np.int64)
        for step, count in enumerate(live):
            letter = letters[step, :count]
            after = flat[state[:count] * width + letter]
            broken = after < 0
            found[:count] += broken
            state[:count] = np.where(broken, anew[letter], after)
        counts[order, k] = found
    return counts


def identify(texts: list[str | None], references: dict[str, str]) -> list[tuple[str, float]]:
    """Language and margin of each text: 1 minus the winner's phrases over the runner-up's.

    Whole texts are parsed, whatever their length.  A text that is null or has no letters is ``und`` with
    margin 0, as is any text if no language is known.  Of languages with equally few phrases the
    first in code point order wins.
    """
    names, running = sorted(references), [running_text(t) for t in texts]
    owner = np.repeat(np.arange(len(texts)), [-(-len(t) // PIECE_CHARS) for t in running])
    if not names or not len(owner):
        return [(UNKNOWN, 0.0)] * len(texts)
    pieces = [t[at : at + PIECE_CHARS] for t in running for at in range(0, len(t), PIECE_CHARS)]
    phrases = phrase_counts(pieces, [references[n] for n in names])
    totals = np.stack([np.bincount(owner, phrases[:, k], len(texts)) for k in range(len(names))], axis=1)
    best, least = totals.argmin(axis=1), np.sort(totals, axis=1)
    margin = 1 - least[:, 0] / np.maximum(least[:, 1], 1) if len(names) > 1 else np.ones(len(texts))
    return [(names[b], float(m)) if own else (UNKNOWN, 0.0) for b, m, own in zip(best, margin, running, strict=True)]


def learn_references(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> dict[str, str]:
    """The reference text of each language, from ``docs (doc_id, text, lang)``.

    At most ``sample_documents`` whole documents of a language are used: those
    with the smallest hashes of their ids.
    """
    labelled = docs.where("lang is not null and text is not null")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = labelled.select("doc_id", "lang", rank.alias("rank")).where(F.col("rank") <= sample_documents)
    texts: dict[str, list[str]] = {}
    for row in labelled.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi").select("lang", "text").toLocalIterator():
        texts.setdefault(row["lang"], []).append(row["text"])
    return {lang: reference_text(own) for lang, own in texts.items()}


def predicted_language(text: Column, references: dict[str, str]) -> Column:
    """Struct ``lang_pred, score`` for a text column."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows, block, size = [], [], 0
        for text in texts:
            if block and size + len(text or "") > BLOCK_CHARS:
                rows += identify(block, references)
                block, size = [], 0
            block.append(text)
            size += len(text or "")
        rows += identify(block, references)
        return pd.DataFrame(rows, columns=["lang_pred", "score"])

    return predict(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the ids takes no part in learning."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    references = learn_references(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predicted_language(docs["text"], references).alias("p")).select(
        "doc_id", "held_out", "p.*"
    )
