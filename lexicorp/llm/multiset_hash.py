"""Document fingerprints that add up: a homomorphic hash of the multiset of a text's paragraphs.

Every paragraph (the text between two ``\\n``) is hashed to a wide vector, and a
text's fingerprint is the sum of its paragraphs' vectors, each lane modulo
2**32.  So the order of paragraphs does not matter, and a paragraph is inserted
or deleted by adding or subtracting its vector, without reading the rest.

A paragraph's vector has two sections:

* ``EXACT_LANES`` lanes hold its whole 128-bit hash.  They tell whether two texts
  have the same paragraphs.
* One lane counts its word groups (up to ``GROUP_WORDS`` consecutive words), and
  64 lanes add up the bits of the groups' hashes.  Counted from the middle, those
  bits are random signs, so the cosine of two such sections estimates how many
  groups two texts share, with a standard error of about 1/8.

All functions are column expressions, evaluated in the row of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicorp.operators.ranking import global_rank
from lexicorp.sources.tables import read_table

EXACT_LANES = 4
GROUP_WORDS = 3
MODULUS = 1 << 32
#: Up to three words in a row; white space other than the line break may stand between them.
WORD_GROUP = rf"[^ \t-\r]+(?:[ \t\x0B-\r]+[^ \t-\r]+){{0,{GROUP_WORDS - 1}}}"
#: The lowest bit of every byte of a 64-bit number, and how many such numbers add up without a carry between bytes.
BYTE_BITS = 0x0101010101010101
RUN = 127


def _total(values: Column, term) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda total, value: total + term(value))


def _halves(number: Column) -> list[Column]:
    return [number.bitwiseAND(F.lit(MODULUS - 1)), F.shiftrightunsigned(number, 32)]


def _bit_counts(hashes: Column) -> Column:
    """How many of the hashes have each of their 64 bits set.

    Up to ``RUN`` hashes are counted eight bits at a time, in the bytes of eight numbers.
    """

    def run(start: Column) -> Column:
        none = F.struct(*[F.lit(0).cast("bigint").alias(f"b{bit}") for bit in range(8)])
        more = lambda counts, h: F.struct(
            *[(counts[f"b{bit}"] + F.shiftright(h, bit).bitwiseAND(F.lit(BYTE_BITS))).alias(f"b{bit}") for bit in range(8)]
        )
        packed = lambda counts: F.array(*[counts[f"b{bit}"] for bit in range(8)])
        return F.aggregate(F.slice(hashes, start, RUN), none, more, packed)

    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size(hashes), F.lit(1)), F.lit(RUN)), run)

    def lane(counts: Column, at: Column) -> Column:
        byte = F.call_function("shiftright", F.get(counts, at % 8), F.floor(at / 8).cast("int") * 8)
        return byte.bitwiseAND(F.lit(255))

    return F.flatten(
        F.transform(
            F.array(runs),
            lambda every: F.transform(F.sequence(F.lit(0), F.lit(63)), lambda at: _total(every, lambda counts: lane(counts, at))),
        )
    )


def fingerprint(text: Column) -> Column:
    """The lanes of a text, as ``array<bigint>``; a null text counts as an empty one.

    An empty text is one empty paragraph, so it has a fingerprint like any other.
    Time grows with the length of the text, and no text is cut.
    """
    whole = F.coalesce(text, F.lit(""))
    paragraphs = F.transform(F.split(whole, "\n", -1), lambda p: F.struct(F.xxhash64(p).alias("a"), F.xxhash64(F.lit(1), p).alias("b")))
    groups = F.transform(F.regexp_extract_all(whole, F.lit(WORD_GROUP), F.lit(0)), lambda g: F.xxhash64(g))

    def exact(hashed: Column) -> list[Column]:
        sums = [_total(hashed, lambda h, s=side, k=half: _halves(h[s])[k]) for side in "ab" for half in (0, 1)]
        return [total % MODULUS for total in sums]

    # One-element arrays keep the hashes from being computed once for every lane.
    exact_lanes = F.transform(F.array(paragraphs), lambda hashed: F.array(*exact(hashed)))
    group_lanes = F.transform(F.array(groups), lambda hashes: F.concat(F.array(F.size(hashes).cast("bigint")), _bit_counts(hashes)))
    return F.flatten(F.concat(exact_lanes, group_lanes))


def with_paragraphs(lanes: Column, other: Column) -> Column:
    """The fingerprint after inserting the paragraphs that ``other`` stands for, wherever they go."""
    return F.zip_with(lanes, other, lambda a, b: (a + b) % MODULUS)


def without_paragraphs(lanes: Column, other: Column) -> Column:
    """The fingerprint after deleting the paragraphs that ``other`` stands for."""
    return F.zip_with(lanes, other, lambda a, b: (a - b + MODULUS) % MODULUS)


def as_text(lanes: Column) -> Column:
    """A fingerprint in hexadecimal, eight digits a lane."""
    return F.array_join(F.transform(lanes, lambda lane: F.lpad(F.lower(F.hex(lane)), 8, "0")), "")


def likeness(lanes: Column, other: Column) -> Column:
    """About the share of word groups that two texts have in common, from 0 to 1; 1 for equal fingerprints.

    A text without words has nothing in common with any text of another fingerprint.
    """

    def signs(values: Column) -> Column:
        count = F.get(values, F.lit(EXACT_LANES))
        return F.transform(
            F.slice(values, EXACT_LANES + 2, 64), lambda lane: (2 * lane - count).cast("double")
        )

    def product(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    def cosine(both: Column) -> Column:
        size = F.sqrt(product(both["a"], both["a"]) * product(both["b"], both["b"]))
        return F.when(size > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), product(both["a"], both["b"]) / size))).otherwise(0.0)

    pair = F.array(F.struct(signs(lanes).alias("a"), signs(other).alias("b")))
    return F.when(lanes == other, F.lit(1.0)).otherwise(F.get(F.transform(pair, cosine), F.lit(0)))


def following_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, next_id, n_chars``: every document, the one after it by ascending id (the first after the last), its length."""
    sizes = documents.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_chars"))
    ranked = global_rank(sizes, [F.asc("doc_id")])
    last = ranked.agg(F.max("rank")).first()[0] or 1
    following = ranked.select(F.col("doc_id").alias("next_id"), F.col("rank").alias("next_rank"))
    return ranked.join(following, F.col("rank") % last + 1 == F.col("next_rank")).select("doc_id", "next_id", "n_chars")


def edited_documents(documents: DataFrame) -> DataFrame:
    """Fingerprints of all ``documents (doc_id, text)``, and how they change when a quarter of the text does.

    The last quarter of a text gives way to as much of the beginning of the next
    document.  A single document is its own next one.  Ids must be unique, rows without one are
    left out, and other columns are ignored.  Texts are shuffled once, for both joins, and their
    first quarters once more.
    """
    texts = documents.select("doc_id", "text").where("doc_id is not null")
    whole, changed = F.coalesce("text", F.lit("")), F.floor(F.col("n_chars") / 4).cast("int")
    before = following_documents(documents).withColumnRenamed("doc_id", "before_id")
    begins = (
        texts.join(before, F.col("doc_id") == F.col("next_id"))
        .select("before_id", "n_chars", F.substring(whole, F.lit(1), changed).alias("begin"), fingerprint(whole).alias("next_lanes"))
    )
    kept = F.substring(whole, F.lit(1), (F.col("n_chars") - changed).cast("int"))
    edited = texts.join(begins, F.col("doc_id") == F.col("before_id")).withColumn("edited", F.concat(kept, "begin"))
    return edited.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(whole).alias("lanes"),
        fingerprint(F.col("edited")).alias("edited_lanes"),
        "next_lanes",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, its edited text's, and their likeness to each other and to the next document's."""
    found = edited_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return found.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("lanes")).alias("fingerprint"),
        as_text(F.col("edited_lanes")).alias("edited_fingerprint"),
        likeness(F.col("lanes"), F.col("edited_lanes")).alias("near_edited"),
        likeness(F.col("lanes"), F.col("next_lanes")).alias("near_next"),
    )
