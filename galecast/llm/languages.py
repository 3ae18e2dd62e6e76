"""Language of texts, also of texts that mix languages.

The script of a word narrows the languages it can be in.  Each of those scores
the word by its byte trigrams, and a Viterbi pass over the words of a text
finds the best sequence of languages, where each switch costs a penalty; so a
foreign word does not break a span, but a foreign sentence does.  The language
of a text is the one whose spans hold most of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galecast.llm.text_arrays import IS_SPACE, text_chunks, utf8, word_bounds

GRAM_BITS = 16
SWITCH_PENALTY = 12.0
#: What a word loses in a language that was never seen in its script.
WRONG_SCRIPT = 50.0
#: Scores held at once: words times languages.
MAX_CELLS = 1 << 24
UNDETERMINED = "und"

#: First UTF-8 bytes of each script's ranges; a word has the last script in this list that it has a letter of.
SCRIPTS = {"latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCB)], "greek": [0xCE, 0xCF], "cyrillic": range(0xD0, 0xD4),
           "hebrew": [0xD6, 0xD7], "arabic": range(0xD8, 0xDC), "indic": [0xE0], "other": [0xE1, *range(0xF0, 0xF5)],
           "han_kana": [0xE3, *range(0xE4, 0xEA)], "hangul": range(0xEA, 0xEE)}
_SCRIPT = np.zeros(256, dtype=np.uint8)
for _k, _bytes in enumerate(SCRIPTS.values(), 1):
    _SCRIPT[list(_bytes)] = _k
_LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)


@dataclass
class LanguageModel:
    names: list[str]
    grams: np.ndarray  # log probability by trigram and language
    scripts: np.ndarray  # 0 or minus WRONG_SCRIPT by script and language


def _grams(data: np.ndarray) -> np.ndarray:
    """Hash of the trigram that ends with each byte; white space is alike."""
    b = np.where(IS_SPACE[data], 32, _LOWER[data]).astype(np.uint32)
    before, second = np.append(np.uint32(32), b[:-1]), np.append(np.uint32([32, 32]), b[:-2])[:len(b)]
    return ((b | before << 8 | second << 16) * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram and script counts of one partition, by language; scripts follow the trigrams."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        texts, langs = utf8(batch.column("text")), batch.column("lang").to_pylist()
        for lang in dict.fromkeys(langs):
            total = counts.setdefault(lang, np.zeros(2**GRAM_BITS + 256, dtype=np.int64))
            for _, _, data, _ in text_chunks(t for t, name in zip(texts, langs) if name == lang):
                total[:2**GRAM_BITS] += np.bincount(_grams(data)[~IS_SPACE[data]], minlength=2**GRAM_BITS)
                total[2**GRAM_BITS:] += np.bincount(_SCRIPT[data], minlength=256)
    for lang, total in counts.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int64()), pa.array(total[seen])],
                                         names=["lang", "slot", "n"])


def train_language_model(docs: DataFrame) -> LanguageModel | None:
    """Counts over all ``docs`` with a ``text`` and a ``lang``; None if there are none.

    The counts add up in Spark; the driver gets one number for each language
    and trigram slot, whatever the size of the corpus.
    """
    rows = (docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
            .mapInArrow(_count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(rows["lang"].unique())
    if not names:
        return None
    table = np.zeros((2**GRAM_BITS + 256, len(names)))
    table[rows["slot"], np.searchsorted(names, rows["lang"])] = rows["n"]
    grams, scripts = table[:2**GRAM_BITS] + 0.5, table[2**GRAM_BITS:]
    scripts[0] = 0
    # a script counts for a language from a thousandth of its letters on
    used = scripts >= np.maximum(1, 0.001 * scripts.sum(axis=0))
    used[~used.any(axis=1)] = True
    return LanguageModel(names, np.log(grams / grams.sum(axis=0)).astype(np.float32), np.where(used, 0, -WRONG_SCRIPT).astype(np.float32))


def label_words(scores: np.ndarray, cuts: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Best language of each word, given word scores by language and where each text's words start.

    All texts take their first step together, then their second, and so on.
    """
    sizes = np.diff(cuts)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = cuts[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(1, (sizes[0] if len(sizes) else 0) + 1), side="right")
    source = np.zeros(scores.shape, dtype=np.uint16 if scores.shape[1] > 255 else np.uint8)
    own = np.arange(scores.shape[1], dtype=source.dtype)
    best = np.zeros((len(sizes), scores.shape[1]))
    for t, m in enumerate(active):
        at, value = starts[:m] + t, best[:m]
        if t:
            top = value.argmax(axis=1)
            switched = value[np.arange(m), top][:, None] - penalty
            source[at] = np.where(switched > value, top[:, None], own)
            value = np.maximum(value, switched)
        best[:m] = value + scores[at]
    labels = np.zeros(len(scores), dtype=np.int64)
    state = best.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        at = starts[:active[t]] + t
        labels[at] = state[:active[t]]
        state[:active[t]] = source[at, state[:active[t]]] if t else 0
    return labels


def _word_scores(texts: list[bytes | None], model: LanguageModel) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Scores and lettered flags of the words of several texts at a time, with where each text's words start."""
    held, cells, begin = [], 0, 0
    for first, last, data, offsets in text_chunks(texts):
        starts, ends = word_bounds(data)
        scores, lettered = np.zeros((len(starts), len(model.names)), np.float32), np.zeros(len(starts), bool)
        if len(starts):
            inside = ~IS_SPACE[data]
            words = np.cumsum(ends - starts) - (ends - starts)
            grams, script = _grams(data)[inside], np.maximum.reduceat(_SCRIPT[data][inside], words)
            for k in range(len(model.names)):
                scores[:, k] = np.add.reduceat(model.grams[:, k][grams], words) + model.scripts[script, k]
            lettered = script > 0
            scores[~lettered] = 0
        held.append((scores, lettered, np.diff(np.searchsorted(starts, np.append(offsets, len(data))))))
        cells += scores.size
        if cells > MAX_CELLS or last == len(texts):
            scores, lettered, sizes = map(np.concatenate, zip(*held))
            yield begin, last, scores, lettered, np.append(0, np.cumsum(sizes))
            held, cells, begin = [], 0, last


def _predict(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    model = shared.value
    width = len(model.names)
    for batch in batches:
        texts, names, scores, spans = utf8(batch.column("text")), [], [], []
        for first, last, word_scores, lettered, cuts in _word_scores(texts, model):
            labels = label_words(word_scores, cuts)
            owner = np.repeat(np.arange(last - first), np.diff(cuts))
            votes = np.bincount((owner * width + labels)[lettered], minlength=(last - first) * width).reshape(-1, width)
            edge = np.append(True, (labels[1:] != labels[:-1]) | (owner[1:] != owner[:-1]))[:len(labels)]
            runs = np.flatnonzero(edge)
            run_cuts = np.searchsorted(runs, cuts)
            for k, text in enumerate(texts[first:last]):
                total = votes[k].sum()
                if not text or not any(c.isalpha() for c in text.decode()):
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    spans.append([])
                    continue
                if not total:  # letters of no listed script: the text is one span
                    names.append(model.names[model.grams[_grams(np.frombuffer(text, np.uint8))].sum(axis=0).argmax()])
                    scores.append(1.0)
                    spans.append([{"first_word": 0, "lang": names[-1]}])
                    continue
                names.append(model.names[votes[k].argmax()])
                scores.append(votes[k].max() / total)
                own = runs[run_cuts[k]:run_cuts[k + 1]]
                spans.append([{"first_word": int(a - cuts[k]), "lang": model.names[labels[a]]} for a in own])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
             pa.array(spans, pa.list_(pa.struct([("first_word", pa.int64()), ("lang", pa.string())])))],
            names=["doc_id", "lang_pred", "score", "spans"])


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Language of each text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns one row per input row: ``doc_id``, ``lang_pred``, ``score`` (share
    of the text's words in that language) and ``spans`` (first word and
    language of each run of words in one language).  Texts that are null or
    have no letter, and all texts if there is no model, are ``und`` with score
    0.  Of languages with as many words, the first by name is taken.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, lang_pred string, score double, spans array<struct<first_word: long, lang: string>>"
    if model is None:
        return docs.selectExpr("doc_id", f"'{UNDETERMINED}' AS lang_pred", "0D AS score", "from_json('[]', 'array<struct<first_word: bigint, lang: string>>') AS spans")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(lambda batches: _predict(batches, shared), schema)
