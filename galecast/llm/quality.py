"""Text quality by hashed word n-gram logistic regression.

A word counts as itself and as its form: letters, capitals and digits become
one sign each, repeats collapse, other bytes stay, and a word that repeats the
one before it is marked.  Words, forms and pairs of forms are hashed into one
weight vector.  Weights are learned by follow-the-regularised-leader updates,
one text at a time, on several parts of a bounded sample side by side, and
averaged; a score is a sparse dot product with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galecast.llm.text_arrays import mix64, text_chunks, utf8, word_bounds, word_hashes

WEIGHT_BITS = 18
#: Labelled texts that a model is fitted on, at most; more are sampled by a hash of their id.
MAX_TRAINING_TEXTS = 16_384
PARTS = 4
EPOCHS = 3

ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.05, 0.1
#: A text's features have this sum, so that long and short texts weigh alike.
SCALE = 16.0

_FORM = np.arange(256, dtype=np.uint8)
_FORM[ord("a"):ord("z") + 1] = ord("a")
_FORM[128:] = ord("a")
_FORM[ord("A"):ord("Z") + 1] = ord("A")
_FORM[ord("0"):ord("9") + 1] = ord("0")


def _features(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each chunk of texts: hashed features, and where those of each text start (with the end)."""
    for _, _, data, offsets in text_chunks(texts):
        starts, ends = word_bounds(data)
        cuts = np.searchsorted(starts, np.append(offsets, len(data)))
        if not len(starts):
            yield np.zeros(0, np.int64), cuts
            continue
        words = word_hashes(data, starts, ends)
        forms = _FORM[data]
        forms = forms[np.append(True, forms[1:] != forms[:-1])]
        forms = word_hashes(forms, *word_bounds(forms))
        first = np.zeros(len(words), dtype=bool)
        first[cuts[:-1][cuts[:-1] < len(words)]] = True
        again = np.append(False, words[1:] == words[:-1]) & ~first
        forms = mix64(forms + again.astype(np.uint64))
        before = np.where(first, np.uint64(0), np.append(np.uint64(0), forms[:-1]))
        pairs = mix64(before * np.uint64(3) + forms)
        found = np.stack([words, forms + np.uint64(1), pairs], axis=1).ravel()
        yield (mix64(found) >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64), 3 * cuts


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weights learned from one part of the sample."""
    examples = []
    for batch in batches:
        labels = iter(batch.column("label").to_pylist())
        for found, cuts in _features(utf8(batch.column("text"))):
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                slots, n = np.unique(found[lo:hi], return_counts=True)
                examples.append((slots, n * (SCALE / max(1, hi - lo)), next(labels)))
    if not examples:
        return
    z, n = np.zeros(2**WEIGHT_BITS + 1), np.zeros(2**WEIGHT_BITS + 1)
    weight = lambda k: np.where(np.abs(z[k]) <= L1, 0, (np.sign(z[k]) * L1 - z[k]) / ((BETA + np.sqrt(n[k])) / ALPHA + L2))
    order = np.random.default_rng(11)
    for _ in range(EPOCHS):
        for k in order.permutation(len(examples)):
            slots, x, label = examples[k]
            slots, x = np.append(slots, 2**WEIGHT_BITS), np.append(x, 1.0)  # the last weight is the bias
            w = weight(slots)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[slots] += g - (np.sqrt(n[slots] + g * g) - np.sqrt(n[slots])) / ALPHA * w
            n[slots] += g * g
    w = weight(np.arange(len(z))).astype(np.float32)
    used = np.flatnonzero(w)
    yield pa.RecordBatch.from_arrays([pa.array([len(examples)], pa.int64()), pa.array([used.tobytes()], pa.binary()),
                                      pa.array([w[used].tobytes()], pa.binary())], names=["n", "slots", "weights"])


def train_quality_model(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> np.ndarray | None:
    """Weights that tell texts labelled 1 from those labelled 0, or None without labels.

    ``labels`` holds ``doc_id`` and ``label``.  At most ``max_texts`` of them,
    chosen by a hash of the id, are used, so the sample and the weights stay
    small at any size of the corpus.
    """
    chosen = (labels.where("label IS NOT NULL AND doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
              .agg(F.max(F.col("label").cast("int")).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts))
    # the sample has a fixed bound, so its ids can go to every task
    sample = (docs.select(F.col("doc_id").cast("long"), "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
              .repartition(PARTS, "doc_id").sortWithinPartitions("doc_id", "text"))
    parts = sample.select("text", "label").mapInArrow(_fit, "n long, slots binary, weights binary").collect()
    if not parts:
        return None
    weights = np.zeros(2**WEIGHT_BITS + 1)
    for part in parts:
        weights[np.frombuffer(part["slots"], np.int64)] += part["n"] * np.frombuffer(part["weights"], np.float32)
    return (weights / sum(part["n"] for part in parts)).astype(np.float32)


def _score(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    weights = model.value
    for batch in batches:
        scores = []
        for found, cuts in _features(utf8(batch.column("text"))):
            total = np.append(0.0, np.cumsum(weights[found], dtype=np.float64))[cuts]
            dots = np.diff(total) * SCALE / np.maximum(1, np.diff(cuts)) + weights[-1]
            scores.append(1 / (1 + np.exp(-np.clip(dots, -30, 30))))
        yield batch.append_column("score", pa.array(np.concatenate(scores) if scores else np.zeros(0), pa.float64()))


def score_quality(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """Adds ``score`` to ``docs``, or replaces it: how likely the text has label 1, from 0 to 1.

    Null and empty texts get the score of a text without words.  Without a
    model nothing speaks against any text, and every score is 1.
    """
    if weights is None:
        return docs.withColumn("score", F.lit(1.0))
    docs = docs.drop("score")
    model = docs.sparkSession.sparkContext.broadcast(weights)
    schema = docs.select("*", F.lit(0.0).alias("score")).schema
    return docs.mapInArrow(lambda batches: _score(batches, model), schema)
