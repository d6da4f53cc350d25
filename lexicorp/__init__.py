"""lexicorp: corpus analytics and topic classification on Spark.

The package turns an encyclopedia corpus into labelled, tokenized tables and
then into statistics (token and n-gram counts, entropies, PMI and mutual
information), selected feature terms, presence and TF-IDF features, and
logistic-regression topic classifiers.  Every step is a lazy DataFrame
transformation or a Spark ML stage, so the corpus never leaves the cluster.

Layout:

* ``functions`` - Column expressions (cleaning, tokens, n-grams, label words).
* ``sources``   - tables, JSON ingest, term lists, metrics and reusable tables.
* ``operators`` - DataFrame operators: corpus, labelling, statistics,
  association scores, selection, features, splits and models.
* ``plans``     - end-to-end jobs and the named queries over a data folder.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
