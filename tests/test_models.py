"""Classifiers on the small corpus: floor accuracy, reload parity, confusion-matrix laws."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import functions as F

from lexicorp.operators import models, stats
from lexicorp.plans import classification


def test_presence_model_reload_and_floor(spark, small_dir, scratch_dir):
    model, grams, _ = classification.fit_presence(spark, small_dir, 1)
    test = grams.where(F.col("split") == "test")
    before = {(r.rev_id, r.extracted_at): r.predicted for r in model.transform(test).collect()}
    path = models.save_model(model, f"{scratch_dir}/m", overwrite=False)
    after = {(r.rev_id, r.extracted_at): r.predicted for r in PipelineModel.load(path).transform(test).collect()}
    assert before == after
    preds = model.transform(test).select("label", "predicted")
    acc = models.accuracy(preds).first()
    majority = preds.groupBy("label").count().agg(F.max("count")).first()[0] / acc.test_documents
    assert acc.accuracy >= majority - 0.02


def test_confusion_matrix_laws(spark):
    # Made-up predictions.
    rows = [("a", "a"), ("a", "b"), ("b", "b"), ("b", "b"), ("c", "a")]
    cm = models.confusion_matrix(spark.createDataFrame(rows, "label string, predicted string"))
    got = {(r.label, r.predicted): r for r in cm.collect()}
    assert got[("a", "a")].documents == 1 and got[("a", "a")].recall == 0.5
    assert abs(got[("a", "b")].precision - 0.5) < 1e-12
    assert got[("c", "a")].precision == 0.0 and got[("c", "a")].f1 == 0.0
    assert got[("b", "b")].precision == 2 / 3 and got[("b", "b")].recall == 1.0


def test_models_never_see_a_null_text(spark):
    # Made-up documents, every third without a text.
    texts = spark.createDataFrame([(k, None if k % 3 == 0 else "red rose") for k in range(60)], "rev_id long, text string")
    docs = classification.with_ngrams(stats.with_tokens(texts), 1)
    assert not docs.schema["grams"].nullable
    flags = CountVectorizerModel.from_vocabulary(["red"], inputCol="grams", outputCol="features").transform(docs)
    assert flags.where("features is not null").count() == 40
