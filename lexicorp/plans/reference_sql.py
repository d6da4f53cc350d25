"""DuckDB statements that state, independently of Spark, what some queries return.

Tables are views named after the Parquet tables.  Tests compare the Spark
queries with these statements on small inputs.
"""

from __future__ import annotations

# Tokens exactly as the corpus statistics see them: only ASCII letters and the six whitespace
# characters survive, lower-cased, split at whitespace runs keeping empty edge tokens.
TOKENS_EXPR = (
    "regexp_split_to_array(lower(regexp_replace(text, '[^A-Za-z \\t\\n\\x0B\\f\\r]', '', 'g')), "
    "'[ \\t\\n\\x0B\\f\\r]+')"
)

WORD_COUNTS_SQL = f"""
SELECT term, count(*)::BIGINT AS count
FROM (SELECT unnest({TOKENS_EXPR}) AS term FROM articles WHERE text IS NOT NULL)
GROUP BY term
"""

MOST_COMMON_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, term ASC)::BIGINT AS rank, term, count
FROM ({WORD_COUNTS_SQL})
"""

VOCABULARY_ENTROPY_SQL = f"""
SELECT coalesce(sum(count), 0)::BIGINT AS tokens, count(*)::BIGINT AS distinct_tokens,
       coalesce(-sum((count / t) * log2(count / t)), 0.0) AS entropy
FROM ({WORD_COUNTS_SQL}) w, (SELECT sum(count)::DOUBLE AS t FROM ({WORD_COUNTS_SQL}))
"""

LONG_ARTICLE_TITLES_SQL = """
SELECT article_id, rev_id, title FROM articles WHERE length(text) > 500
"""

LATEST_ARTICLE_REVISIONS_SQL = """
SELECT article_id, rev_id, title, url, text, shard, extracted_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY rev_id DESC, extracted_at DESC) AS r
  FROM articles
) WHERE r = 1
"""

TRAIN_TEST_SPLIT_SQL = """
SELECT rev_id, bucket, CASE WHEN bucket >= 80 THEN 'test' ELSE 'train' END AS split
FROM (
  SELECT DISTINCT rev_id,
         (('0x' || substr(md5('42:' || rev_id::VARCHAR), 1, 8))::BIGINT % 100)::INTEGER AS bucket
  FROM articles
)
"""

NGRAM_COUNTS_SQL = f"""
WITH t AS (SELECT {TOKENS_EXPR} AS tok FROM articles WHERE text IS NOT NULL),
g AS (
  SELECT n, array_to_string(tok[i:least(i + n - 1, len(tok))], ' ') AS term
  FROM t, (VALUES (2), (3)) v(n), range(1, len(tok) + 1) r(i)
  WHERE len(tok) >= n
)
SELECT n::INTEGER AS n, term, count(*)::BIGINT AS count FROM g GROUP BY n, term
"""

QUERIES = {
    "word_counts": WORD_COUNTS_SQL,
    "most_common_words": MOST_COMMON_WORDS_SQL,
    "vocabulary_entropy": VOCABULARY_ENTROPY_SQL,
    "long_article_titles": LONG_ARTICLE_TITLES_SQL,
    "latest_article_revisions": LATEST_ARTICLE_REVISIONS_SQL,
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "ngram_counts": NGRAM_COUNTS_SQL,
}
