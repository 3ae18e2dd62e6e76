"""I-Match fingerprints of documents.

Terms are lower-cased words, hashed to a fixed number of slots.  The lexicon
holds the slots that occur in neither too few nor too many documents: such
terms tell texts apart, and small edits rarely touch them.  A fingerprint has
a hash of all distinct lexicon terms of a text in order, and one for each of
several random subsets of the lexicon, which stay the same unless an edit hits
a term of the subset.  The share of equal hashes is the likeness of two texts.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galecast.operators.ordered import fixed, with_previous

SLOT_BITS = 22
#: Shares of all documents between which a term's document frequency lies.
BAND = (0.001, 0.05)
#: Subsets of each size: a 16th, 64th, 256th and 1024th of the lexicon, so that texts of any
#: length have some with few of their terms.  Slots are hashes, so their bits choose at random.
SUBSETS = 16
SIZES = 4


def term_slots(text: Column) -> Column:
    """Distinct slots of the words of a text."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \t\n\x0B\f\r]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""),
                                        lambda w: F.xxhash64(w).bitwiseAND(F.lit(2**SLOT_BITS - 1))))


def build_lexicon(texts: DataFrame, band: tuple[float, float] = BAND) -> list[int]:
    """Bitmap, in 64-bit words, of the slots within the band over all ``texts(text)``; always of the same size."""
    number = texts.count()
    inside = (texts.select(F.explode(term_slots(F.col("text"))).alias("slot")).groupBy("slot").count()
              .where(F.col("count").between(band[0] * number, max(1, band[1] * number))))
    words = dict(inside.groupBy(F.shiftright("slot", 6).alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, CAST(slot & 63 AS INT))")).alias("bits")).collect())
    return [words.get(k, 0) for k in range(2**SLOT_BITS // 64)]


def with_signature(df: DataFrame, text: str, lexicon: list[int], name: str) -> DataFrame:
    """Adds ``name``: the hashes of the fingerprint, null where a subset has no term of the text.

    A text without lexicon terms is described by all of its terms.
    """
    table = F.from_json(F.lit(json.dumps(lexicon)), "array<bigint>")  # folded to a constant when planned
    known = lambda slot: F.getbit(F.element_at(table, (F.shiftright(slot, 6) + 1).cast("int")), slot.bitwiseAND(F.lit(63)).cast("int")) == 1
    df = df.withColumn("_slots", term_slots(F.col(text)))
    df = df.withColumn("_terms", F.array_sort(F.filter("_slots", known)))
    df = df.withColumn("_terms", F.when(F.size("_terms") > 0, F.col("_terms")).otherwise(F.array_sort("_slots")))

    def hashed(terms: Column) -> Column:
        return F.when(F.size(terms) > 0, F.hash(terms))

    def subset(size: int, k: int) -> Column:
        return F.filter(f"_terms{size}", lambda slot: slot.bitwiseAND(F.lit(16 * 4**size - 1)) == k)

    for size in range(SIZES):
        df = df.withColumn(f"_terms{size}", F.filter(f"_terms{size - 1}" if size else "_terms",
                                                     lambda slot: slot.bitwiseAND(F.lit(16 * 4**size - 16)) == 0))
    subsets = [subset(size, k) for size in range(SIZES) for k in range(SUBSETS)]
    return (df.withColumn("_subsets", F.array(F.col("_terms"), *subsets))
            .withColumn(name, F.transform("_subsets", hashed))
            .drop("_slots", "_terms", "_subsets", *(f"_terms{size}" for size in range(SIZES))))


def fingerprint(signature: Column) -> Column:
    """A signature as text: eight hexadecimal digits for each hash, or dashes."""
    return F.array_join(F.transform(signature, lambda h: F.coalesce(F.lpad(F.hex(h.cast("long").bitwiseAND(F.lit(2**32 - 1))), 8, "0"),
                                                                    F.lit("--------"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among those that either text has; 1 for two texts without words."""
    pairs = F.arrays_zip(a.alias("a"), b.alias("b"))
    either = F.size(F.filter(pairs, lambda p: p["a"].isNotNull() | p["b"].isNotNull()))
    equal = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
    return F.when(either == 0, 1.0).otherwise(equal / either)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of ``docs(doc_id, text)`` and of edited texts, to see how stable they are.

    The edit replaces the second half of a text, in code points, by the start
    of the next document in descending order of doc_id; after the last comes
    the first.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``
    (likeness to the edited text and to the next document).  Null texts count
    as empty, rows with a null doc_id are left out, and of rows with the same
    doc_id one counts.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ids = fixed(docs.select("doc_id", F.char_length("text").alias("n_chars")))
    if ids.groupBy("doc_id").count().where("count > 1").limit(1).count():
        docs = docs.dropDuplicates(["doc_id"])
        ids = fixed(docs.select("doc_id", F.char_length("text").alias("n_chars")))
    last = ids.agg(F.max("doc_id")).first()[0]
    borrowers = (with_previous(ids, [F.col("doc_id")], ["doc_id"])
                 .select(F.col("doc_id").alias("borrower"), F.floor(F.col("n_chars") / 2).cast("int").alias("half"),
                         F.coalesce("prev_doc_id", F.lit(last)).alias("doc_id")))
    lexicon = build_lexicon(docs)
    signed = with_signature(docs, "text", lexicon, "signature")
    lent = (signed.join(borrowers, "doc_id")
            .select(F.col("borrower").alias("doc_id"), "half", F.expr("substring(text, 1, half)").alias("head"),
                    F.col("signature").alias("next_signature")))
    edited = (signed.join(lent, "doc_id").withColumn("n_chars", F.char_length("text").cast("long"))
              .withColumn("edited", F.expr("concat(substring(text, 1, CAST(n_chars AS INT) - half), head)")))
    edited = with_signature(edited, "edited", lexicon, "edited_signature")
    own, other = F.col("signature"), F.col("edited_signature")
    return edited.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                         fingerprint(own).alias("fingerprint"), fingerprint(other).alias("edited_fingerprint"),
                         likeness(own, other).alias("near_edited"), likeness(own, F.col("next_signature")).alias("near_next"))
