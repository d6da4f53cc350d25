"""Splits, features and classifiers over the labelled corpus, as named queries.

Documents are the distinct revisions ``(rev_id, extracted_at)`` with their
keyword label.  The hash split on ``rev_id`` is shared by every classifier,
so all methods are compared on the same held-out documents, and every term
selection and fit uses the train side only.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicorp.functions.text import ngrams, tfidf_terms
from lexicorp.operators import association, corpus, features, labeling, models, selection, splits, stats
from lexicorp.operators.softmax import fit_softmax
from lexicorp.plans.queries import load_lexicon
from lexicorp.session import fresh_folder, work_root
from lexicorp.sources import tables
from lexicorp.sources.fingerprint import fingerprint
from lexicorp.sources.reuse import ReusableOutputs
from lexicorp.sources.tables import DOC_KEY

TOP_TERMS = 500
PER_LABEL_TERMS = 125


# ---- documents -----------------------------------------------------------------------------------

def split_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct revisions with clean_text, tokens, label, bucket and split, and how many ``copies`` of each there are."""
    rows = tables.articles(spark, data_dir, ["article_id"] + DOC_KEY + ["text"])
    docs = rows.groupBy(*DOC_KEY).agg(F.first("article_id").alias("article_id"), F.first("text").alias("text"), F.count("*").alias("copies"))
    docs = labeling.with_labels(docs, load_lexicon(spark, data_dir))
    return splits.train_test_split(stats.with_tokens(docs).drop("text"))


def labelled_split_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same documents from a written table, as every fit reads them several times."""
    path = fresh_folder(spark, "split_documents")
    split_documents(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def with_copies(docs: DataFrame) -> DataFrame:
    """Every document as often as the corpus has it."""
    return docs.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("_copy")


def class_labels(docs: DataFrame) -> list[str]:
    """Labels in class-index order, counted over all rows before any split."""
    return models.ordered_labels(models.label_index_table(with_copies(docs.select("label", "copies"))))


# ---- splits --------------------------------------------------------------------------------------

def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket and side of every distinct rev_id."""
    ids = tables.articles(spark, data_dir, ["rev_id"]).distinct()
    return splits.train_test_split(ids).select("rev_id", "bucket", "split")


def complete_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = corpus.distinct_revisions(tables.articles(spark, data_dir, DOC_KEY + ["text"]))
    docs = stats.with_tokens(labeling.with_labels(docs, load_lexicon(spark, data_dir)))
    return docs.where(F.col("clean_text").isNotNull())  # a text has a label exactly if it is not null


def exact_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly ceil(N/5) complete examples held out, chosen by a seeded hash."""
    rows = tables.articles(spark, data_dir, DOC_KEY + ["text"]).where("text is not null")
    return splits.exact_holdout(rows.select(*DOC_KEY).distinct(), DOC_KEY).select(*DOC_KEY, "split")


# ---- presence classifiers ------------------------------------------------------------------------

def with_ngrams(docs: DataFrame, n: int) -> DataFrame:
    """The documents of at least n tokens, with their n-grams as ``grams``.

    ``grams`` is never null: a later filter on a model's output may run the model before null texts are gone.
    """
    return docs.where(F.size("tokens") >= n).withColumn("grams", F.coalesce(ngrams("tokens", n), F.array().cast("array<string>")))


def selected_terms(docs: DataFrame, n: int, per_label: bool = False) -> list[str]:
    """Distinct PMI-selected terms of the documents, copies counted, in order of their best rank (at most k)."""
    pmi = association.ngram_pmi(association.ngram_label_counts(with_copies(docs.select("label", "tokens", "copies")), [n]))
    if per_label:
        top = selection.per_label_top_terms(pmi, PER_LABEL_TERMS, 1)
        best = top.groupBy("term").agg(F.min(F.struct(F.round("score", 6).alias("s"), "rank", "label")).alias("b"))
        rows = best.orderBy(F.col("b.rank"), F.desc("b.s"), "term").select("term").collect()
    else:
        top = selection.top_pmi_terms(pmi, TOP_TERMS)
        rows = top.groupBy("term").agg(F.min("rank").alias("r")).orderBy("r").select("term").collect()
    return [r["term"] for r in rows]


def fit_flags(train: DataFrame, terms: list[str], labels: list[str]) -> PipelineModel:
    """The classifier on 0/1 presence of ``terms`` among ``grams``."""
    return models.presence_pipeline(terms, labels, tokens_col="grams").fit(models.index_labels(train, labels))


def fit_presence(spark: SparkSession, data_dir: str, n: int = 1, per_label: bool = False, docs: DataFrame | None = None,
                 select_on: str = "train"):
    """Fit the presence-flag classifier for n; returns (model, documents with grams, labels).

    Terms are selected on the train side.  With ``select_on="all"`` they are selected on all documents before the
    split, which lets the test side influence them.
    """
    if select_on not in ("train", "all"):
        raise ValueError(f"select_on must be 'train' or 'all', got {select_on!r}")
    docs = docs if docs is not None else labelled_split_documents(spark, data_dir)
    grams = with_ngrams(docs, n)
    train = grams.where(F.col("split") == "train")
    terms = selected_terms(train if select_on == "train" else grams, n, per_label)
    labels = class_labels(docs)
    return fit_flags(train, terms, labels), grams, labels


def presence_model_path(spark: SparkSession, data_dir: str, n: int = 1, docs: DataFrame | None = None) -> str:
    """The folder of the presence model for n, which is fitted only if the input has changed since the last time."""
    store = ReusableOutputs(spark, f"{work_root(spark)}/presence_models/n={n}")
    params = {"data_dir": data_dir, "terms": TOP_TERMS}
    inputs = fingerprint(spark, [tables.table_path(data_dir, t) for t in ("articles", "topic_keywords", "lemma_forms")], params)
    known = store.match(inputs)
    if not known:
        model, _, _ = fit_presence(spark, data_dir, n, docs=docs)
        path = models.save_model(model, f"{store.new_version()}/model", overwrite=False)
        known = store.publish(inputs, params, {"model": path})
    return known["outputs"]["model"]


def presence_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the saved unigram presence model."""
    model = PipelineModel.load(presence_model_path(spark, data_dir))
    test = with_ngrams(split_documents(spark, data_dir).where(F.col("split") == "test"), 1)
    return model.transform(test).select(*DOC_KEY, "label", "predicted")


def predict_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the saved unigram presence model for every document."""
    model = PipelineModel.load(presence_model_path(spark, data_dir))
    docs = stats.with_tokens(corpus.distinct_revisions(tables.articles(spark, data_dir, DOC_KEY + ["text"])))
    return model.transform(with_ngrams(docs, 1)).select(*DOC_KEY, "predicted")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts with per-class precision, recall and F1 on the held-out documents."""
    return models.confusion_matrix(presence_classifier(spark, data_dir))


def saved_presence_accuracy(spark: SparkSession, data_dir: str, n: int, method: str, docs: DataFrame) -> DataFrame:
    """(method, test_documents, accuracy) of the saved presence model for n, fitted only where there is none for this input."""
    model = PipelineModel.load(presence_model_path(spark, data_dir, n, docs))
    found = models.accuracy(model.transform(with_ngrams(docs, n).where(F.col("split") == "test")))
    return found.select(F.lit(method).alias("method"), "test_documents", "accuracy")


def presence_accuracy(spark: SparkSession, data_dir: str, n: int, method: str, per_label: bool = False) -> DataFrame:
    """(method, test_documents, accuracy) of one presence classifier."""
    model, grams, _ = fit_presence(spark, data_dir, n, per_label)
    models.save_model(model, fresh_folder(spark, f"models/{method}"), overwrite=False)
    preds = model.transform(grams.where(F.col("split") == "test"))
    return models.accuracy(preds).select(F.lit(method).alias("method"), "test_documents", "accuracy")


def trigram_presence_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of presence flags of PMI-selected trigrams."""
    from lexicorp.sources.metrics import write_metrics

    out = presence_accuracy(spark, data_dir, 3, "trigram")
    row = out.first()
    write_metrics(spark, {"trigram_accuracy": row["accuracy"]}, fresh_folder(spark, "metrics/trigram"))
    return spark.createDataFrame([row], out.schema)


def per_label_presence_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of presence flags of the terms chosen per label."""
    return presence_accuracy(spark, data_dir, 1, "unigram_per_label", per_label=True)


# ---- TF-IDF --------------------------------------------------------------------------------------

def _tfidf_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = corpus.distinct_revisions(tables.articles(spark, data_dir, DOC_KEY + ["text"]))
    return stats.with_tokens(docs).where(F.col("clean_text").isNotNull())


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10,000 terms of two or more letters with most occurrences."""
    return features.top_terms(features.tfidf_term_totals(_tfidf_docs(spark, data_dir)))


def tfidf_vocabulary_drift(spark: SparkSession, data_dir: str, from_day: str = "20261130", to_day: str | None = None) -> DataFrame:
    """Terms in only one of the vocabularies of two delivery days, to judge when a model must be refitted.

    A day's vocabulary covers everything delivered up to it; ``to_day`` is the
    latest delivery by default.
    """
    rows = tables.articles(spark, data_dir, DOC_KEY + ["text", "shard"]).withColumn("day", F.substring("shard", 1, 8))
    to_day = to_day or rows.agg(F.max("day")).first()[0] or from_day
    sides = {}
    for side, day in (("from", from_day), ("to", to_day)):
        docs = stats.with_tokens(corpus.distinct_revisions(rows.where(F.col("day") <= day)))
        totals = features.tfidf_term_totals(docs)
        vocabulary = features.top_terms(totals).select("term", F.col("rank").alias(f"{side}_rank"))
        uses = totals.select("term", F.col("occurrences").alias(f"{side}_occurrences"))
        sides[side] = uses.join(vocabulary, "term", "left")
    both = sides["from"].join(sides["to"], "term", "full")
    return both.where(F.col("from_rank").isNull() != F.col("to_rank").isNull()).select(
        "term",
        F.when(F.col("from_rank").isNull(), "entered").otherwise("left").alias("change"),
        F.coalesce("from_rank", "to_rank").alias("rank"),
        F.coalesce("from_occurrences", F.lit(0)).cast("bigint").alias("from_occurrences"),
        F.coalesce("to_occurrences", F.lit(0)).cast("bigint").alias("to_occurrences"),
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length TF-IDF weight of every vocabulary term in every document."""
    docs = _tfidf_docs(spark, data_dir)
    idf = features.vocabulary_idf(docs)
    return features.weight_rows(features.tfidf_vectors(docs, idf), idf, DOC_KEY)


def tfidf_top_terms_per_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's five heaviest TF-IDF terms."""
    docs = _tfidf_docs(spark, data_dir)
    idf = features.vocabulary_idf(docs)
    return features.top_terms_per_document(features.tfidf_vectors(docs, idf), idf, DOC_KEY, 5)


def fit_tfidf(train: DataFrame, strength: float = 1.0, tolerance: float = 1e-6) -> tuple[PipelineModel, list[str], list[str]]:
    """Fit vocabulary, idf and the L2 logistic regression on ``train`` (clean_text, label).

    ``strength`` multiplies the cross-entropy against the penalty; ``tolerance`` is that of the solver.

    Returns (model, vocabulary terms, labels by name).  The driver holds the
    vocabulary and one coefficient per label and term.  A tie between labels
    goes to the first by name.
    """
    known = features.vocabulary_idf(train)
    if not known:
        raise ValueError("empty TF-IDF vocabulary")
    labels = sorted(r["label"] for r in train.select("label").distinct().collect() if r["label"] is not None)
    place = F.array_position(F.lit(labels), F.col("label")) - 1
    examples = features.tfidf_vectors(train, known).select(place.cast("int").alias("label_idx"), "positions", "weights")
    coefficients = fit_softmax(examples, len(labels), len(known), tolerance, strength)
    terms = [r["term"] for r in known]
    return models.tfidf_model(terms, [float(r["idf"]) for r in known], labels, coefficients), terms, labels


def tfidf_logreg_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients (and centred intercepts) of the TF-IDF regression fitted on the train side."""
    docs = labelled_split_documents(spark, data_dir)
    train = docs.where((F.col("split") == "train") & F.col("clean_text").isNotNull())
    model, terms, labels = fit_tfidf(train)
    lr = model.stages[3]
    coef = lr.coefficientMatrix.toArray()
    icpt = lr.interceptVector.toArray()
    mean_icpt = float(icpt.mean()) if len(icpt) else 0.0
    rows = []
    for ci, label in enumerate(labels):
        rows.extend((label, t, float(coef[ci, j])) for j, t in enumerate(terms))
        rows.append((label, None, float(icpt[ci] - mean_icpt)))
    return spark.createDataFrame(rows, "label string, term string, coefficient double")


def tfidf_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the TF-IDF regression (vocabulary, weights and model saved together)."""
    docs = labelled_split_documents(spark, data_dir)
    usable = docs.where(F.col("clean_text").isNotNull())
    model, _, _ = fit_tfidf(usable.where(F.col("split") == "train"))
    models.save_model(model, fresh_folder(spark, "models/tfidf"), overwrite=True)
    test = usable.where(F.col("split") == "test").withColumn("terms", tfidf_terms("clean_text"))
    return model.transform(test).select(*DOC_KEY, "label", "predicted")
