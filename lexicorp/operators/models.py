"""Class indexing, classifiers and their evaluation (Spark ML)."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import (
    CountVectorizerModel,
    IndexToString,
    StringIndexerModel,
)
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexicorp.operators.features import tfidf_stages
from lexicorp.session import ensure_checkpoint_dir


def label_index_table(labelled_rows: DataFrame) -> DataFrame:
    """(label, documents, label_index): 0 for the most documents, ties by label.

    Counts rows with non-null label (so non-null text).  The result has one row
    per label, bounded by the lexicon's topics, so the ranking window is small.
    """
    # A filter on the count stays above the aggregation; one on the label would be
    # pushed into the scan and compute the labels a second time.
    per = labelled_rows.groupBy("label").agg(F.count("label").alias("documents")).where("documents > 0")
    idx = F.row_number().over(Window.orderBy(F.desc("documents"), F.asc("label"))) - 1
    return per.select("label", "documents", idx.cast("double").alias("label_index"))


# ---- pipelines -----------------------------------------------------------------------------------


def ordered_labels(index_table: DataFrame) -> list[str]:
    """Label names in class-index order (a list bounded by the number of topics)."""
    return [r["label"] for r in index_table.orderBy("label_index").select("label").collect()]


def presence_pipeline(terms: list[str], labels: list[str], tokens_col: str = "tokens") -> Pipeline:
    """0/1 presence of each term -> multinomial logistic regression without penalty."""
    if not terms:
        raise ValueError("no usable feature terms were selected")
    return Pipeline(
        stages=[
            CountVectorizerModel.from_vocabulary(terms, inputCol=tokens_col, outputCol="features", binary=True),
            LogisticRegression(
                featuresCol="features",
                labelCol="label_idx",
                family="multinomial",
                regParam=0.0,
                maxIter=100,
                standardization=True,
            ),
            IndexToString(inputCol="prediction", outputCol="predicted", labels=labels),
        ]
    )


def regression_model(coefficients: np.ndarray) -> LogisticRegressionModel:
    """A Spark ML model with the given coefficients ``[class, feature]``, the intercept last."""
    sc = SparkContext.getOrCreate()
    classes, width = coefficients.shape
    matrix = DenseMatrix(classes, width - 1, coefficients[:, :-1].ravel(order="F"))
    made = sc._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
        f"tfidf_regression_{uuid.uuid4().hex[:12]}",
        _py2java(sc, matrix),
        _py2java(sc, Vectors.dense(coefficients[:, -1])),
        classes,
        True,
    )
    return LogisticRegressionModel(made).setFeaturesCol("features")


def tfidf_model(vocab: list[str], idf_plus_one: list[float], labels: list[str], coefficients: np.ndarray) -> PipelineModel:
    """Counts of vocabulary terms -> x (idf + 1) -> unit L2 norm -> fitted softmax regression."""
    return PipelineModel(
        stages=[
            *tfidf_stages(vocab, idf_plus_one),
            regression_model(coefficients),
            IndexToString(inputCol="prediction", outputCol="predicted", labels=labels),
        ]
    )


def index_labels(df: DataFrame, labels: list[str]) -> DataFrame:
    """Add ``label_idx`` (class index in ``labels`` order) for training.

    Indexing stays outside the saved pipeline: a fitted model predicts from
    text alone, and the class count is exactly ``len(labels)``.
    """
    indexer = StringIndexerModel.from_labels(labels, inputCol="label", outputCol="label_idx", handleInvalid="skip")
    return indexer.transform(df.where(F.col("label").isNotNull()))


def save_model(model: PipelineModel, path: str, overwrite: bool) -> str:
    """Save; with ``overwrite=False`` an existing model folder is kept as it is."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    try:
        writer.save(path)
    except Exception as exc:  # an existing folder without overwrite
        if overwrite or "already exists" not in str(exc):
            raise
    return path


def accuracy(predictions: DataFrame) -> DataFrame:
    """One row: test_documents and the share predicted correctly."""
    return predictions.agg(
        F.count("*").alias("test_documents"),
        F.coalesce(F.avg((F.col("predicted") == F.col("label")).cast("double")), F.lit(0.0)).alias("accuracy"),
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """(label, predicted, documents, precision, recall, f1) with per-class metrics of ``label``."""
    ensure_checkpoint_dir(predictions.sparkSession)
    # The pairs are few and feed four sums; without the checkpoint each sum would predict all documents again.
    pairs = predictions.groupBy("label", "predicted").agg(F.count("*").alias("documents")).checkpoint()
    correct = pairs.where(F.col("label") == F.col("predicted")).select(F.col("label").alias("_c"), F.col("documents").alias("_tp"))
    actual = pairs.groupBy("label").agg(F.sum("documents").alias("_actual"))
    guessed = pairs.groupBy("predicted").agg(F.sum("documents").alias("_guessed")).withColumnRenamed("predicted", "_g")
    out = (
        pairs.join(F.broadcast(actual), "label")
        .join(F.broadcast(correct), F.col("label") == F.col("_c"), "left")
        .join(F.broadcast(guessed), F.col("label") == F.col("_g"), "left")
    )
    tp = F.coalesce(F.col("_tp"), F.lit(0)).cast("double")
    precision = F.when(F.coalesce(F.col("_guessed"), F.lit(0)) > 0, tp / F.col("_guessed")).otherwise(F.lit(0.0))
    recall = tp / F.col("_actual")
    return out.select(
        "label",
        "predicted",
        F.col("documents").cast("long").alias("documents"),
        precision.alias("precision"),
        recall.alias("recall"),
    ).withColumn(
        "f1",
        F.when((F.col("precision") + F.col("recall")) > 0, 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0)),
    )
