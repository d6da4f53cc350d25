"""Quality rules on text statistics, and a likelihood ratio of hashed n-grams between trusted texts and the whole corpus.

Words and pairs of neighbouring words are hashed into a fixed number of bins.  Their shares in
the trusted texts and in all texts make two multinomials.  A text scores the
mean log ratio of its n-grams under the two, so length does not matter, and is
kept if the score reaches a fixed threshold.  Everything is a column expression
or an aggregate: one pass counts, one pass scores, and no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicorp.llm.words import WHITE_SPACE, word_array
from lexicorp.sources.tables import read_table

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
BINS = 1 << 18
#: Pseudo-count of each bin in both multinomials.
SMOOTHING = 1.0
#: Lowest mean log ratio of a kept text, over words and pairs together.
MIN_SCORE = -0.25


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(hashes: Column) -> Column:
    """The number of words inside three-word windows that occur twice or more in the text.

    Each window is one number: the upper 40 bits of its hash and its position.
    Sorted, equal windows stand side by side, and their whole hashes are compared.
    """
    low = F.lit((1 << 24) - 1)

    def window(h: Column, i: Column) -> Column:
        return F.xxhash64(F.get(h, i), F.get(h, i + 1), F.get(h, i + 2))

    def again(h: Column, x: Column, y: Column) -> Column:
        place = lambda z: z.bitwiseAND(low).cast("int")
        return (F.shiftright(x, 24) == F.shiftright(y, 24)) & (window(h, place(x)) == window(h, place(y)))

    def covered(at: Column) -> Column:
        steps = F.zip_with(at, F.slice(at, 2, F.size(at)), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, step: total + step)

    def count(h: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(h) - 3), lambda i: window(h, i).bitwiseAND(F.lit(-1 << 24)).bitwiseOR(i)
        )
        repeated = _let(
            F.sort_array(windows),
            lambda s: F.filter(s, lambda x, k: again(h, x, F.get(s, k + 1)) | again(h, x, F.get(s, k - 1))),
        )
        places = F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(low)))
        return _let(places, lambda at: F.when(F.size(at) > 0, covered(at)).otherwise(0))

    return _let(hashes, lambda h: F.when(F.size(h) > 2, count(h)).otherwise(0))


def text_statistics(text: Column, hashes: Column) -> dict[str, Column]:
    """The counts that the base rules use, by name; ``hashes`` are those of the words."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^ \t-\r]")))
    return {
        "n_words": F.size(hashes).cast("bigint"),
        "word_chars": (F.length(whole) - F.regexp_count(whole, F.lit(WHITE_SPACE))).cast("bigint"),
        "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("bigint"),
        "n_dup_lines": _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("bigint"),
        "n_repeat_words": repeated_words(hashes),
    }


def ngram_bins(hashes: Column) -> Column:
    """The bins of a text's n-grams: every word, then every pair of neighbouring words."""
    pairs = F.zip_with(F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0))), F.slice(hashes, 2, F.size(hashes)), lambda a, b: F.xxhash64(a, b))
    return F.transform(F.concat(hashes, pairs), lambda h: h.bitwiseAND(F.lit(BINS - 1)))


def log_ratios(bins: DataFrame) -> DataFrame:
    """``(bin, ratio)``: the log ratio of each bin that occurs, from rows ``(bins, trusted)``.

    There are ``BINS`` rows at most, at any corpus size.  Without trusted texts
    all ratios are 0.
    """
    counts = (
        bins.select(F.explode_outer("bins").alias("bin"), F.coalesce("trusted", F.lit(False)).cast("bigint").alias("t"))
        .groupBy("bin")
        .agg(F.count("*").alias("raw"), F.sum("t").alias("trusted"))
        .where("bin is not null")
    )
    all_raw, all_trusted = F.sum("raw").over(Window.partitionBy()), F.sum("trusted").over(Window.partitionBy())
    share = lambda n, total: F.log((n + SMOOTHING) / (total + SMOOTHING * BINS))
    ratio = F.when(all_trusted > 0, share(F.col("trusted"), all_trusted) - share(F.col("raw"), all_raw)).otherwise(0.0)
    return counts.select("bin", ratio.alias("ratio"))


def judged_texts(docs: DataFrame, id_col: str, text_col: str, trusted: Column | None = None) -> DataFrame:
    """``doc_id``, the base counts, ``base_failed``, ``score`` and ``kept`` for every row.

    ``trusted`` marks the texts that stand for the wanted kind, from the
    columns of ``docs``.  By default these are texts that pass the base rules
    with room to spare: long enough, hardly any symbols, capitals or exclamation
    marks, and no repeated lines.  Null and empty texts have no words, so they fail the
    base rules; their score is null.  Equal texts are judged alike.
    """
    base = docs.select(
        docs[id_col].alias("doc_id"),
        docs[text_col].alias("text"),
        (F.lit(None).cast("boolean") if trusted is None else trusted).alias("given"),
        F.transform(word_array(docs[text_col]), lambda w: F.xxhash64(w)).alias("words"),
    )
    counted = base.select("doc_id", "text", "given", "words", *(c.alias(k) for k, c in text_statistics(F.col("text"), F.col("words")).items()))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    loud = F.regexp_count("text", F.lit(r"[\p{Lu}!]"))
    sound = (
        (F.col("n_words") >= MIN_WORDS)
        & (100 * F.col("n_symbols") <= F.col("word_chars"))
        & (10 * loud <= F.col("word_chars"))
        & (F.col("n_dup_lines") == 0)
    )
    bins = ngram_bins(F.col("words")).alias("bins")
    ratios = log_ratios(counted.select(bins, (sound if trusted is None else F.col("given")).alias("trusted")))
    scored = (
        counted.select(F.monotonically_increasing_id().alias("row"), "doc_id", *counts, bins)
        .select("row", "doc_id", *counts, F.explode_outer("bins").alias("bin"))
        .join(F.broadcast(ratios), "bin", "left")  # bounded by the number of bins
        .groupBy("row")
        .agg(*(F.first(c).alias(c) for c in ["doc_id", *counts]), F.avg("ratio").alias("score"))
        .drop("row")
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    scored = scored.withColumn("base_failed", failed)
    return scored.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("score") >= MIN_SCORE, F.lit(False)))


def document_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the verdict of the rules and of the likelihood ratio for every document."""
    return judged_texts(read_table(spark, data_dir, "documents", ["doc_id", "text"]), "doc_id", "text")
