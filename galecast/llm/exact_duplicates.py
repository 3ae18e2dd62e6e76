"""Exact duplicates by counting quotient filters.

Texts are equal when the same bytes remain after deleting ASCII white space.
Every partition summarises the fingerprints of its texts in a counting
quotient filter: a fingerprint is split into a quotient, which is its bucket,
and a remainder, and each bucket keeps its remainders in order with a counter.
As nothing of a fingerprint is lost, filters of any size merge into one by
merging their ordered remainders and adding counters.  Filters are cut by
leading bits, so that parts merge in parallel, and a text that fills a third
of the table is one entry of each partition.

Only texts whose fingerprint occurs more than once are compared byte by byte.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galecast.llm.text_arrays import utf8
from galecast.operators.ordered import fixed

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Fingerprints of one merged part of the filters, about.
PART_ENTRIES = 250_000
#: Texts with one fingerprint that are compared in the same task, about.
COMPARED_TOGETHER = 500

Filter = tuple[np.ndarray, np.ndarray, np.ndarray]


def build_filter(fingerprints: np.ndarray, counts: np.ndarray, skip_bits: int) -> Filter:
    """Bucket sizes, remainders and counters of distinct ascending fingerprints that agree in ``skip_bits`` leading bits."""
    quotient_bits = max(1, int(len(fingerprints)).bit_length())
    low = 64 - skip_bits - quotient_bits
    quotients = (fingerprints >> np.uint64(low)) & np.uint64(2**quotient_bits - 1)
    sizes = np.bincount(quotients.astype(np.int64), minlength=2**quotient_bits).astype(np.uint32)
    return sizes, fingerprints & np.uint64(2**low - 1), counts.astype(np.int64)


def read_filter(parts: Filter, prefix: int, skip_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints and counts that a filter was built from."""
    sizes, remainders, counts = parts
    low = 64 - skip_bits - (len(sizes).bit_length() - 1)
    quotients = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    high = np.uint64(prefix << (64 - skip_bits)) if skip_bits else np.uint64(0)
    return high | (quotients << np.uint64(low)) | remainders, counts


def merge_counts(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ascending fingerprints with the sum of their counts."""
    order = np.argsort(fingerprints, kind="stable")
    ordered = fingerprints[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])
    return ordered[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def _fingerprints(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    drop = WHITE_SPACE.encode()
    for batch in batches:
        digests = [hashlib.sha256((text or b"").translate(None, drop)).digest() for text in utf8(batch.column("text"))]
        marks = np.frombuffer(b"".join(d[:8] for d in digests), dtype=">u8").astype(np.uint64) >> np.uint64(64 - bits) << np.uint64(64 - bits)
        chars = pc.fill_null(pc.utf8_length(batch.column("text")), 0)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), chars.cast(pa.int64()), pa.array(marks.view(np.int64)), pa.array(digests, pa.binary())],
            names=["doc_id", "n_chars", "mark", "digest"])


def _partition_filters(batches: Iterator[pa.RecordBatch], part_bits: int) -> Iterator[pa.RecordBatch]:
    marks = [batch.column("mark").to_numpy().view(np.uint64) for batch in batches]
    if not marks:
        return
    marks, counts = np.unique(np.concatenate(marks), return_counts=True)
    parts = (marks >> np.uint64(64 - part_bits)).astype(np.int64) if part_bits else np.zeros(len(marks), np.int64)
    names, starts = np.unique(parts, return_index=True)
    built = [build_filter(m, c, part_bits) for m, c in zip(np.split(marks, starts[1:]), np.split(counts, starts[1:]))]
    yield pa.RecordBatch.from_arrays(
        [pa.array(names), *(pa.array([f[k].tobytes() for f in built], pa.binary()) for k in range(3))],
        names=["part", "sizes", "remainders", "counts"])


def _merge_part(filters: pa.Table, part_bits: int) -> pa.Table:
    read = [read_filter((np.frombuffer(s, np.uint32), np.frombuffer(r, np.uint64), np.frombuffer(c, np.int64)), p, part_bits)
            for p, s, r, c in zip(*(filters.column(k).to_pylist() for k in ("part", "sizes", "remainders", "counts")))]
    marks, counts = merge_counts(np.concatenate([x[0] for x in read]), np.concatenate([x[1] for x in read]))
    return pa.table({"mark": marks[counts > 1].view(np.int64), "n": counts[counts > 1]})


def exact_duplicate_groups(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Groups of documents with equal texts, white space aside.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id``, ``keep_id`` (the row of the group that
    stays: most code points in its text, then smallest doc_id), ``group_size``,
    ``kept`` and ``text_sha256`` of the text without white space.  A null text
    counts as empty, and empty texts are equal.  Repeated rows count each.
    Rows with a null doc_id are left out.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    rows = fixed(docs.mapInArrow(lambda batches: _fingerprints(batches, fingerprint_bits),
                                 "doc_id long, n_chars long, mark long, digest binary"))
    part_bits = max(0, math.ceil(math.log2(max(1, rows.count() / PART_ENTRIES))))
    repeated = (rows.select("mark").mapInArrow(lambda batches: _partition_filters(batches, part_bits),
                                               "part long, sizes binary, remainders binary, counts binary")
                .groupBy("part").applyInArrow(lambda filters: _merge_part(filters, part_bits), "mark long, n long"))
    # the counts tell over how many tasks to spread the texts of one fingerprint
    shares = F.ceil(F.col("n") / COMPARED_TOGETHER)
    suspects = fixed(rows.join(repeated, "mark").select("mark", "digest", "doc_id", shares.alias("shares")))

    # byte verification: each suspect against the first text of its fingerprint
    texts = (docs.join(suspects, "doc_id")
             .select("mark", "digest", "doc_id", "shares", F.pmod(F.xxhash64("doc_id"), "shares").alias("share"),
                     F.translate(F.coalesce("text", F.lit("")), WHITE_SPACE, "").alias("text")))
    firsts = suspects.groupBy("mark").agg(F.min("doc_id").alias("doc_id"))
    models = (texts.join(firsts, ["mark", "doc_id"]).select("mark", "shares", F.col("text").alias("model")).dropDuplicates(["mark"])
              .withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))).drop("shares"))
    unequal = fixed(texts.join(models, ["mark", "share"]).where("text <> model").select("mark", "digest").distinct()
                    .withColumn("own", F.col("digest")))
    # without different texts of one fingerprint, which is the rule, no row has to move for this join
    grouped = (rows.withColumn("own", F.lit(None).cast("binary")) if unequal.isEmpty()
               else rows.join(unequal, ["mark", "digest"], "left"))
    groups = grouped.groupBy("mark", "own").agg(
        F.max(F.struct("n_chars", (-F.col("doc_id")).alias("minus"))).alias("best"), F.count(F.lit(1)).alias("group_size"))
    return (grouped.alias("r").join(groups.alias("g"), F.expr("r.mark = g.mark AND r.own <=> g.own"))
            .select("doc_id", (-F.col("best.minus")).alias("keep_id"), "group_size",
                    (F.col("doc_id") == -F.col("best.minus")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
