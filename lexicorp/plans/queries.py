"""Named queries over a data folder holding the corpus tables as ``<table>.parquet``.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame (a few
run small actions first, such as loading the lexicon or checkpointing a
sort).  They read ``articles`` (and, where labels are involved,
``topic_keywords`` and ``lemma_forms``) in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicorp.functions.text import label_words
from lexicorp.operators import association, corpus, labeling, selection, stats, suggestions
from lexicorp.operators.labeling import Lexicon
from lexicorp.operators.ranking import top_k
from lexicorp.session import fresh_folder
from lexicorp.sources import tables
from lexicorp.sources.tables import DOC_KEY

NGRAM_ORDERS = [1, 2, 3]
SELECTED_ORDERS = [1, 2]
TOP_TERMS = 500


# ---- shared inputs ------------------------------------------------------------------------------

def load_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return Lexicon(tables.topic_keywords(spark, data_dir), tables.lemma_forms(spark, data_dir))


def token_rows(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Every articles row (repeats included) with clean_text and tokens."""
    cols = columns or ["text"]
    return stats.with_tokens(tables.articles(spark, data_dir, cols))


def labelled_token_rows(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Every articles row with tokens, label and score."""
    cols = sorted(set((columns or []) + DOC_KEY + ["text"]))
    lex = load_lexicon(spark, data_dir)
    rows = labeling.with_labels(tables.articles(spark, data_dir, cols), lex)
    return stats.with_tokens(rows)


def labelled_documents(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct (rev_id, extracted_at) with tokens and label."""
    cols = sorted(set((columns or []) + DOC_KEY + ["text"]))
    docs = corpus.distinct_revisions(tables.articles(spark, data_dir, cols))
    lex = load_lexicon(spark, data_dir)
    return stats.with_tokens(labeling.with_labels(docs, lex))


def top_pmi_selection(spark: SparkSession, data_dir: str, ns: list[int], k: int = TOP_TERMS) -> DataFrame:
    rows = labelled_token_rows(spark, data_dir)
    return selection.top_pmi_terms(association.ngram_pmi(association.ngram_label_counts(rows, ns)), k)


# ---- text ----------------------------------------------------------------------------------------

def article_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text and tokens of each distinct revision."""
    docs = corpus.distinct_revisions(tables.articles(spark, data_dir, ["article_id", "rev_id", "extracted_at", "text"]))
    return stats.with_tokens(docs).select("article_id", "rev_id", "extracted_at", "clean_text", "tokens")


def article_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigrams, bigrams and trigrams of each distinct revision with at least n tokens."""
    docs = corpus.distinct_revisions(tables.articles(spark, data_dir, ["rev_id", "extracted_at", "text"]))
    return stats.ngram_rows(stats.with_tokens(docs), NGRAM_ORDERS, keep=DOC_KEY)


def article_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label words and their sorted distinct noun lemmas per distinct revision."""
    docs = corpus.distinct_revisions(tables.articles(spark, data_dir, ["rev_id", "extracted_at", "text"]))
    out = labeling.with_lemmas(docs, load_lexicon(spark, data_dir), DOC_KEY)
    return out.select("rev_id", "extracted_at", "words", "lemmas")


# ---- labelling -----------------------------------------------------------------------------------

def article_topic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct revision and topic: distinct keywords of the topic among its lemmas."""
    return labeling.topic_score_rows(tables.articles(spark, data_dir, DOC_KEY + ["text"]), load_lexicon(spark, data_dir), DOC_KEY)


def article_topic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best topic (or 'other') and its score per distinct revision; copies go after labelling, so no text is shuffled."""
    rows = labeling.with_labels(tables.articles(spark, data_dir, DOC_KEY + ["text"]), load_lexicon(spark, data_dir))
    return corpus.distinct_revisions(rows.select(*DOC_KEY, "label", "score"))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and share per label over all rows; null text gives the null label."""
    lex = load_lexicon(spark, data_dir)
    rows = labeling.with_labels(tables.articles(spark, data_dir, DOC_KEY + ["text"]), lex)
    per = rows.groupBy("label").agg(F.count("*").alias("documents"))
    total = per.agg(F.sum("documents").alias("_all"), F.lit(1).alias("_one"))
    return (
        per.withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .select("label", "documents", (F.col("documents") / F.col("_all")).alias("share"))
    )


def label_confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per label and margin of the winning topic, to judge how ambiguous the labels are."""
    return labeling.confidence_histogram(tables.articles(spark, data_dir, ["text"]), load_lexicon(spark, data_dir))


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class index per label: 0 for the most documents, ties by label."""
    from lexicorp.operators.models import label_index_table

    rows = labeling.with_labels(tables.articles(spark, data_dir, DOC_KEY + ["text"]), load_lexicon(spark, data_dir))
    return label_index_table(rows)


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents (rows) whose lemma set holds each lexicon keyword, and their share."""
    lex = load_lexicon(spark, data_dir)
    rows = tables.articles(spark, data_dir, DOC_KEY + ["text"]).where(F.col("text").isNotNull())
    hits = rows.select(F.explode(lex.keyword_hits(label_words("text"))).alias("keyword"))
    per_kw = hits.groupBy("keyword").agg(F.count("*").alias("documents"))
    n_docs = rows.agg(F.count("*").alias("_n"), F.lit(1).alias("_one"))
    kw = lex.keywords_df.select("topic", "priority", "keyword").withColumn("_one", F.lit(1))
    return (
        kw.join(per_kw, "keyword", "left")
        .join(F.broadcast(n_docs), "_one")
        .select(
            "topic",
            F.col("priority").cast("int").alias("priority"),
            "keyword",
            F.coalesce("documents", F.lit(0)).cast("long").alias("documents"),
            F.when(F.col("_n") > 0, F.coalesce("documents", F.lit(0)) / F.col("_n")).otherwise(F.lit(0.0)).alias("share"),
        )
    )


def lexicon_keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words typical of a topic's current pages that the lexicon lacks, and how many unlabelled pages each would reach."""
    lex = load_lexicon(spark, data_dir)
    latest = corpus.latest_revisions(tables.read_table(spark, data_dir, "articles")).where("text is not null")
    labelled = labeling.with_labels(latest.select("article_id", "text"), lex)
    pages = labeling.with_lemmas(labelled, lex, ["article_id"]).select("article_id", "label", "lemmas")
    stored = fresh_folder(spark, "page_lemmas")
    pages.write.parquet(stored)
    return suggestions.keyword_candidates(spark.read.parquet(stored), lex.keywords_df, [t.name for t in lex.topics])


def revision_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages whose label differs between their earliest and latest revision."""
    rows = labeling.with_labels(
        tables.articles(spark, data_dir, ["article_id"] + DOC_KEY + ["text"]), load_lexicon(spark, data_dir)
    )
    return corpus.revision_label_changes(rows)


def section_topic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each section's label beside the label of its page's latest revision."""
    lex = load_lexicon(spark, data_dir)
    heading = F.lower(F.regexp_replace("heading", "^\\s+|\\s+$", "")).alias("heading")
    sec = (
        labeling.with_labels(tables.article_sections(spark, data_dir), lex)
        .select("article_id", "section_no", heading, "label", "score")
        .dropDuplicates(["article_id", "section_no"])
    )
    rows = labeling.with_labels(tables.articles(spark, data_dir, ["article_id"] + DOC_KEY + ["text"]), lex)
    newest = rows.groupBy("article_id").agg(F.max(F.struct(*DOC_KEY, "label")).alias("newest"))
    pages = newest.select("article_id", F.col("newest.label").alias("page_label"))
    return sec.join(pages, "article_id", "left").select("article_id", "section_no", "heading", "label", "score", "page_label")


def top_term_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best PMI unigrams, each labelled as a one-word document."""
    top = top_pmi_selection(spark, data_dir, [1]).where(F.col("rank") <= 10)
    lex = load_lexicon(spark, data_dir)
    labelled = labeling.with_labels(top.select("rank", "term", "label").withColumnRenamed("label", "pmi_label"), lex, text_col="term")
    return labelled.select("rank", "term", "pmi_label", F.col("label").alias("topic"))


# ---- corpus rows ---------------------------------------------------------------------------------

def latest_article_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per page: its highest rev_id, latest extraction among copies."""
    return corpus.latest_revisions(tables.read_table(spark, data_dir, "articles"))


def long_article_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles of rows whose raw text exceeds 500 characters."""
    return corpus.long_article_titles(tables.articles(spark, data_dir, ["article_id", "rev_id", "title", "text"]))


# ---- counts and entropy --------------------------------------------------------------------------

def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token over all rows."""
    return stats.word_counts(token_rows(spark, data_dir))


def most_common_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """All tokens ranked by falling frequency, ties by term."""
    return stats.most_common_words(stats.word_counts(token_rows(spark, data_dir)))


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every bigram and trigram."""
    return stats.ngram_counts(token_rows(spark, data_dir), [2, 3])


def vocabulary_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy in bits of the token distribution."""
    return stats.vocabulary_entropy(stats.word_counts(token_rows(spark, data_dir)))


def top_words_entropy(spark: SparkSession, data_dir: str, x: int = 100) -> DataFrame:
    """Entropy of the 100 most frequent tokens, renormalized over them."""
    return stats.top_words_entropy(stats.word_counts(token_rows(spark, data_dir)), x)


def ngram_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint entropy of the unigram, bigram and trigram distributions."""
    counts = stats.ngram_counts(token_rows(spark, data_dir), NGRAM_ORDERS)
    return stats.ngram_entropy(counts, NGRAM_ORDERS)


def label_vocabulary_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: documents, tokens, distinct tokens and token entropy."""
    return stats.label_vocabulary_entropy(labelled_token_rows(spark, data_dir))


def approx_distinct_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct unigrams, bigrams and trigrams."""
    return stats.approx_distinct_ngrams(token_rows(spark, data_dir), NGRAM_ORDERS)


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens above 0.1% of all occurrences, from bounded per-task summaries."""
    return stats.approx_frequent_terms(token_rows(spark, data_dir))


# ---- association and selection -------------------------------------------------------------------

def ngram_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences per (n, term, label) with the marginals PMI needs."""
    return association.ngram_label_counts(labelled_token_rows(spark, data_dir), NGRAM_ORDERS)


def ngram_pmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """PMI with token-level label totals for every observed pair, n = 1..3."""
    return association.ngram_pmi(association.ngram_label_counts(labelled_token_rows(spark, data_dir), NGRAM_ORDERS))


def word_pmi_doc_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """PMI whose label prior counts documents, ranked over all pairs."""
    return association.word_pmi_doc_prior(labelled_token_rows(spark, data_dir))


def top_pmi_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 500 best (term, label) pairs per n by PMI."""
    return top_pmi_selection(spark, data_dir, NGRAM_ORDERS)


def per_label_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 125 best terms of every label, n = 1 and 2."""
    rows = labelled_token_rows(spark, data_dir)
    pmi = association.ngram_pmi(association.ngram_label_counts(rows, SELECTED_ORDERS))
    return selection.per_label_top_terms(pmi, 125, 1)


def term_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 500 tokens sharing most information with the label."""
    mi = association.term_mutual_information(labelled_token_rows(spark, data_dir))
    order = [F.desc(F.round("mi", 9)), F.desc("documents"), F.asc("term")]
    return top_k(mi, order, TOP_TERMS).select(F.col("rank").cast("int").alias("rank"), "term", "documents", "mi")


def ranked_terms_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks 1..20 of the unigram and bigram selections, spaces as '_'."""
    return selection.ranked_terms_head(top_pmi_selection(spark, data_dir, SELECTED_ORDERS), 20)


def unigram_bigram_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-20 unigrams that begin a top-20 bigram."""
    head = selection.computed_once(selection.ranked_terms_head(top_pmi_selection(spark, data_dir, SELECTED_ORDERS), 20))
    return selection.unigram_bigram_overlap(head)


def feature_term_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-blank selected terms with positions and column-safe names."""
    return selection.feature_term_names(top_pmi_selection(spark, data_dir, SELECTED_ORDERS))
