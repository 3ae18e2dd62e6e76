"""Near-duplicate documents by b-bit MinHash.

Words are runs of anything but ASCII white space, with A-Z lower-cased; a
document is the set of its distinct word shingles.  One pass over the texts
gives each document its minima under many hash functions.  Groups of
consecutive minima form band keys, which find candidates; the low bits of all
minima, packed into a few integers, estimate the similarity of a candidate
pair by counting equal bits, corrected for chance agreement.  Pairs that are
not clearly apart are confirmed on their full shingle sets.

Groups of copies may hold a large share of all documents, so pairs within a
bucket are never all listed.  Documents with the same shingle set are one
class from the start.  Each bucket then compares its members with one pivot:
the document that shares most buckets, which in a group of edited copies is
the text they come from.  That connects nearly all of a group.  Members left
apart are compared with the rest of their bucket in blocks of bounded size,
by shared shingles, and report one link for each component they reach.  Every
link between different texts counts, and no step lists more than a few rows
for each member.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galecast.llm.components import connected_components
from galecast.llm.text_arrays import mix64, text_chunks, utf8, word_bounds, word_hashes
from galecast.operators.ordered import fixed

ROWS_PER_BAND = 4
BANDS = 32
HASHES = ROWS_PER_BAND * BANDS
#: Low bits kept of each minimum; 64 must be a multiple of it.
LOW_BITS = 2
#: The estimate from 128 minima has a standard deviation of about 0.04, so pairs
#: this far below the threshold are not links.
ESTIMATE_MARGIN = 0.3
#: Shingles of one side of a block.
BLOCK_SHINGLES = 250_000

_rng = np.random.default_rng(7)
_FACTORS = (_rng.integers(1, 2**32, HASHES, dtype=np.uint32) | np.uint32(1))[:, None]
_SHIFTS = _rng.integers(0, 2**32, HASHES, dtype=np.uint32)[:, None]


def shingle_sets(texts: list[bytes | None], size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text with fewer words is one shingle."""
    for first, last, data, offsets in text_chunks(texts):
        data = np.frombuffer(data.tobytes().lower(), dtype=np.uint8)
        starts, ends = word_bounds(data)
        words = word_hashes(data, starts, ends)
        cuts = np.searchsorted(starts, np.append(offsets, len(data)))
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            n = min(size, hi - lo)
            if n == 0:
                yield words[:0]
                continue
            # the length is part of the hash: short texts differ from shingles of longer ones
            rolled = np.full(hi - lo - n + 1, n, dtype=np.uint64)
            for k in range(n):
                rolled = mix64(rolled * np.uint64(0x9E3779B97F4A7C15) + words[lo + k:hi - n + 1 + k])
            yield np.unique(rolled)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a shingle set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(HASHES, 2**32 - 1, dtype=np.uint32)
    for k in range(0, len(short), 4096):
        np.minimum(out, (short[k:k + 4096] * _FACTORS + _SHIFTS).min(axis=1), out=out)
    return out


def _sketch(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    per_long = 64 // LOW_BITS
    places = np.arange(per_long, dtype=np.uint64) * np.uint64(LOW_BITS)
    band_ids = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        counts, keys, bands, low = [], [], [], []
        for shingles in shingle_sets(utf8(batch.column("text")), shingle_words):
            counts.append(len(shingles))
            if not len(shingles):
                keys.append(None)
                bands.append(None)
                low.append(None)
                continue
            keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            least = minima(shingles).astype(np.uint64)
            band = band_ids
            for k in range(ROWS_PER_BAND):
                band = mix64(band * np.uint64(0x9E3779B97F4A7C15) + least[k::ROWS_PER_BAND])
            bands.append(band.view(np.int64))
            bits = mix64(least) & np.uint64(2**LOW_BITS - 1)
            low.append(np.bitwise_or.reduce(bits.reshape(-1, per_long) << places, axis=1).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(low, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "set_key", "bands", "low_bits"])


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity from two packed signatures: the share of equal low bits, less what chance gives."""
    unequal = F.lit(0)
    ones = sum(1 << k for k in range(0, 64, LOW_BITS))
    ones = ones - 2**64 if ones >= 2**63 else ones
    for k in range(HASHES * LOW_BITS // 64):
        x = a[k].bitwiseXOR(b[k])
        any_bit = x
        for s in range(1, LOW_BITS):
            any_bit = any_bit.bitwiseOR(F.shiftrightunsigned(x, s))
        unequal = unequal + F.bit_count(any_bit.bitwiseAND(F.lit(ones)))
    chance = 1 / 2**LOW_BITS
    return (1 - unequal / HASHES - chance) / (1 - chance)


def _confirm(batches: Iterator[pa.RecordBatch], shingle_words: int, percent: int) -> Iterator[pa.RecordBatch]:
    pivot, pivot_set = None, None
    for batch in batches:
        left, right = utf8(batch.column("text_a")), utf8(batch.column("text_b"))
        keep = []
        for a, other, text in zip(batch.column("a").to_pylist(), shingle_sets(right, shingle_words), left):
            if a != pivot:
                pivot, pivot_set = a, next(shingle_sets([text], shingle_words))
            shared = len(np.intersect1d(pivot_set, other, assume_unique=True))
            keep.append(100 * shared >= percent * (len(pivot_set) + len(other) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _compare_block(block: pa.Table, shingle_words: int, percent: int) -> pa.Table:
    """Links from the unconnected members of a block to each other component in it."""
    apart = np.array(block.column("apart").to_pylist(), dtype=bool)
    doc, component = block.column("doc").to_numpy(), block.column("component").to_numpy()
    sets = list(shingle_sets(utf8(block.column("text").combine_chunks()), shingle_words))
    others = np.flatnonzero(~apart)
    sizes = np.array([len(sets[k]) for k in others], dtype=np.int64)
    shingles = np.concatenate([sets[k] for k in others]) if len(others) else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(others)), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    a, b = [], []
    for k in np.flatnonzero(apart):
        lo, hi = np.searchsorted(shingles, sets[k], side="left"), np.searchsorted(shingles, sets[k], side="right")
        n = hi - lo
        hits = owner[np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum())]
        shared = np.bincount(hits, minlength=len(others))
        linked = others[(100 * shared >= percent * (len(sets[k]) + sizes - shared)) & (component[others] != component[k])]
        reached = component[linked[np.unique(component[linked], return_index=True)[1]]]
        a += [component[k]] * len(reached)
        b += reached.tolist()
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Connected groups of documents whose shingle sets overlap by ``percent`` of their union.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest doc_id of its group) and ``kept`` (whether it is that one).
    Texts that are null, empty or all white space have no shingles and are
    linked with nothing.  Repeated rows repeat in the result.  Rows with a null
    doc_id are left out, as nothing could refer to them.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    sketches = fixed(docs.mapInArrow(
        lambda batches: _sketch(batches, shingle_words),
        "doc_id long, n_shingles long, set_key binary, bands array<long>, low_bits array<long>"))
    classes = fixed(sketches.where("set_key IS NOT NULL").groupBy("set_key")
                    .agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands"),
                         F.first("low_bits").alias("low_bits"), F.first("n_shingles").alias("n_shingles")))
    members = classes.select(F.explode("bands").alias("key"), F.col("rep").alias("doc"))
    shared = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    weights = members.join(shared, "key").groupBy("doc").agg(F.sum("n").alias("weight"))
    live = fixed(members.join(shared.select("key"), "key").join(weights, "doc"))
    texts = fixed(docs.join(weights.select(F.col("doc").alias("doc_id")), "doc_id", "left_semi")
                  .dropDuplicates(["doc_id"]))

    pivots = fixed(live.groupBy("key").agg(F.max_by("doc", F.struct("weight", "doc")).alias("pivot")))
    pairs = (live.join(pivots, "key").where("doc <> pivot").select(F.col("pivot").alias("a"), F.col("doc").alias("b"))
             .distinct())
    side = lambda c: classes.select(F.col("rep").alias(c), F.col("low_bits").alias(f"bits_{c}"))
    close = (pairs.join(side("a"), "a").join(side("b"), "b")
             .where(estimated_similarity(F.col("bits_a"), F.col("bits_b")) >= percent / 100 - ESTIMATE_MARGIN)
             .select("a", "b"))
    text = lambda c: texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))
    links = (close.join(text("b"), "b").join(text("a"), "a").select("a", "b", "text_a", "text_b")
             .mapInArrow(lambda batches: _confirm(batches, shingle_words, percent), "a long, b long"))
    first = connected_components(links)

    component_of = lambda c: F.coalesce("component", c).alias("component")
    members = (live.join(pivots, "key").where("doc <> pivot")
               .join(first, F.col("doc") == F.col("node"), "left").select("key", "doc", component_of("doc"), "pivot")
               .join(classes.select(F.col("rep").alias("doc"), "n_shingles"), "doc"))
    homes = (pivots.join(first, F.col("pivot") == F.col("node"), "left")
             .select("key", F.coalesce("component", "pivot").alias("home")))
    members = members.join(homes, "key").withColumn("apart", F.expr("component <> home"))
    blocks = lambda n: F.ceil(F.coalesce(n, F.lit(0)) / BLOCK_SHINGLES)
    grid = (members.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"),
                                       blocks(F.expr("sum(n_shingles) FILTER (WHERE apart)")).alias("rows"),
                                       blocks(F.sum("n_shingles")).alias("columns"))
            .where("lo <> hi").select("key", "rows", "columns"))
    members = fixed(members.join(grid, "key").select("key", "doc", "component", "apart", "rows", "columns"))
    own = lambda n: F.expr(f"pmod(xxhash64(doc), {n})").alias(n[:-1])
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)).alias(n[:-1])
    placed = (members.where("apart").select("key", "doc", "component", "apart", own("rows"), every("columns"))
              .union(members.select("key", "doc", "component", F.lit(False), every("rows"), own("columns"))))
    more = (placed.join(texts.withColumnRenamed("doc_id", "doc"), "doc").groupBy("key", "row", "column")
            .applyInArrow(lambda block: _compare_block(block, shingle_words, percent), "a long, b long"))
    second = connected_components(more)

    result = (sketches.join(classes.select("set_key", "rep"), "set_key", "left")
              .join(first, F.col("rep") == F.col("node"), "left")
              .select("doc_id", "n_shingles", F.coalesce("component", "rep", "doc_id").alias("part"))
              .join(second, F.col("part") == F.col("node"), "left"))
    return (result.select("doc_id", "n_shingles", F.coalesce("component", "part").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
