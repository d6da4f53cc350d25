"""The three tokenizers of the corpus, as JVM-side Column expressions.

* ``clean_text`` / ``tokenize`` feed every count, entropy, score and presence
  feature: only ASCII letters and whitespace survive, everything else is
  deleted (not replaced), so ``day-night`` becomes ``daynight``.  Splitting
  keeps empty tokens at the edges, and empty text gives ``['']``.
* ``label_words`` feeds the keyword labeller: Unicode word runs of the
  lower-cased raw text, so accents, digits and non-Latin letters stay and
  hyphens split words.
* ``tfidf_terms`` feeds the TF-IDF vectors: runs of two or more letters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six whitespace characters: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE_CLASS = " \\t\\n\\x0B\\f\\r"
# ASCII letters and the same six; as named classes they match many times faster than as ranges and single characters.
DELETED_CHARS = "[^\\p{Alpha}\\s]"
TOKEN_SEPARATOR = f"[{WHITESPACE_CLASS}]+"
# Letters of any script, digits of any numeric category, and underscore.
WORD_RUN = "[\\p{L}\\p{N}_]+"
TFIDF_TERM = "[a-z]{2,}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: Column | str) -> Column:
    """Delete all but ASCII letters and whitespace, then lower-case; null stays null."""
    return F.lower(F.regexp_replace(_col(text), DELETED_CHARS, ""))


def tokenize(clean: Column | str) -> Column:
    """Split clean text at whitespace runs, keeping empty edge tokens; null stays null."""
    return F.split(_col(clean), TOKEN_SEPARATOR, -1)


def ngrams(tokens: Column | str, n: int) -> Column:
    """L tokens give L n-grams: token i joined with up to n-1 followers, so the tail is short."""
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    t = _col(tokens)
    if n == 1:
        return t
    return F.transform(t, lambda _x, i: F.array_join(F.slice(t, i + 1, n), " "))


def label_words(text: Column | str) -> Column:
    """Unicode word runs of the lower-cased raw text, in order with repeats."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_RUN), 0)


def tfidf_terms(clean: Column | str) -> Column:
    """Runs of two or more letters in clean text: the TF-IDF vocabulary's terms."""
    return F.regexp_extract_all(_col(clean), F.lit(TFIDF_TERM), 0)
