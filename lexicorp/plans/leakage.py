"""How much of a classifier's held-out accuracy is owed to leakage.

Two leaks are measured: terms selected on all documents before the split, and
revisions of one page on both sides of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicorp.operators import models, splits
from lexicorp.plans import classification

ORDERS = (1, 2)
SPLITS = ("rev_id", "article_id")


def split_by(docs: DataFrame, group: str) -> DataFrame:
    """The documents split by another column, so that all rows with the same ``group`` are on one side."""
    return splits.train_test_split(docs.drop("bucket", "split"), group)


def tested_and_leaked(docs: DataFrame, page: str = "article_id") -> tuple[int, int]:
    """The number of test documents, and of those whose page has a train document too."""
    seen = docs.where("split = 'train'").select(page).distinct().withColumn("_seen", F.lit(1))
    test = docs.where("split = 'test'").join(seen, page, "left")
    return tuple(test.agg(F.count("*"), F.count("_seen")).first())


def classifier_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the presence classifiers, with and without each leak, and the number of leaked documents."""
    stored = classification.labelled_split_documents(spark, data_dir)
    labels, rows = classification.class_labels(stored), []
    for n in ORDERS:
        documents = classification.with_ngrams(stored, n)
        terms = {"all": classification.selected_terms(documents, n)}
        for split_on in SPLITS:
            docs = split_by(documents, split_on)
            train = docs.where("split = 'train'")
            terms["train"] = classification.selected_terms(train, n)
            tested, leaked = tested_and_leaked(docs)
            for selected_on in ("train", "all"):
                model = classification.fit_flags(train, terms[selected_on], labels)
                right = models.accuracy(model.transform(docs.where("split = 'test'"))).first()["accuracy"]
                rows.append((n, selected_on, split_on, tested, leaked, right if tested else None))
    kinds = "n int, selected_on string, split_on string, test_documents bigint, leaked_documents bigint, accuracy double"
    return spark.createDataFrame(rows, kinds)
