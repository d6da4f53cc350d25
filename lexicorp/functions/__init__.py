"""Column expressions shared by all jobs."""

from lexicorp.functions.text import (
    clean_text,
    label_words,
    ngrams,
    tfidf_terms,
    tokenize,
)

__all__ = ["clean_text", "label_words", "ngrams", "tfidf_terms", "tokenize"]
