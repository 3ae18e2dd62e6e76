"""Packing documents into training sequences of a fixed number of tokens.

Documents become token ids with an end token and are cut where they exceed a
sequence.  The histogram of piece lengths, a few thousand numbers for a corpus
of any size, is packed instead of the pieces: lengths are placed longest first,
each into the patterns with the fewest tokens so far, whose counts are split
as needed.  The patterns then hand out places in sequences, and every piece
finds its own by its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from galecast.llm.text_arrays import CACHE_BYTES, ENTRY_BYTES, utf8
from galecast.operators.ordered import fixed, with_global_position

#: Words of printable ASCII, which a tokenizer's normalisation leaves alone but for case, without
#: apostrophes, which may begin a contraction, and ``<``, which may begin a special token.
PLAIN_WORD = re.compile(rb"[!-&(-;=-~]+")
#: What such words are split into: letters, single digits, and the rest.
PLAIN_PART = re.compile("[a-z]+|[0-9]|[^a-z0-9]+")


class WordIds(dict):
    """Ids of words under a tokenizer that drops white space and case and splits words into letters, digits and the
    rest, as little-endian unsigned 32-bit integers.

    Words are split at ASCII white space, which never joins two tokens, and
    each new one is encoded once.  The parts of plain words go straight to the
    tokenizer's model.  Other new words go to the whole tokenizer together, with a
    special token between them that shows where each ends.
    """

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        if (spec.get("normalizer") or {}).get("type") != "Sequence" or spec["model"].get("end_of_word_suffix") != "</w>":
            raise ValueError("expected a definition that drops white space and case and marks ends of words")
        self.size = 0
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.parts: dict[str, bytes] = {}
        added = self.tokenizer.get_added_tokens_decoder()
        self.cut, self.between = next(((i, t.content) for i, t in sorted(added.items()) if t.special), (None, None))

    def part_ids(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            found = [token.id for token in self.model.tokenize(part)]
            self.parts[part] = ids = pack(f"<{len(found)}I", *found)
            self.size += ENTRY_BYTES + len(part) + len(ids)
        return ids

    def learn(self, words: list[bytes]) -> None:
        other = []
        for word in words:
            if PLAIN_WORD.fullmatch(word):
                self[word] = b"".join(map(self.part_ids, PLAIN_PART.findall(word.decode().lower())))
            else:
                other.append(word)
        words = other
        texts = [word.decode() for word in words]
        joined = [k for k, text in enumerate(texts) if self.between and self.between not in text]
        for k in set(range(len(texts))) - set(joined):
            self[words[k]] = np.array(self.tokenizer.encode(texts[k], add_special_tokens=False).ids, "<u4").tobytes()
        if joined:
            ids = np.array(self.tokenizer.encode(self.between.join(texts[k] for k in joined), add_special_tokens=False).ids, "<u4")
            ends = np.append(np.flatnonzero(ids == self.cut), len(ids)) * 4
            data, start = ids.tobytes(), 0
            for k, end in zip(joined, ends.tolist()):
                self[words[k]] = data[start:end]
                start = end + 4

    def encode(self, text: bytes) -> bytes:
        if b"<" not in text:  # which may begin a special token, where case counts
            text = text.lower()
        words = text.split()
        try:
            return b"".join(map(self.__getitem__, words))
        except KeyError:
            if self.size > CACHE_BYTES:
                self.clear()
                self.parts.clear()
                self.size = 0
            new = [word for word in dict.fromkeys(words) if word not in self]
            self.learn(new)
            self.size += sum(ENTRY_BYTES + len(word) + len(self[word]) for word in new)
            return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def _loaded(definition: str) -> WordIds:
    return WordIds(definition)


def _pieces(batches: Iterator[pa.RecordBatch], definition, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    words, end = _loaded(definition.value), end_id.to_bytes(4, "little")
    for batch in batches:
        rows = []
        for doc, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
            ids = words.encode(text or b"") + end
            total = len(ids) // 4
            rows += [(doc, start, min(capacity, total - start), zlib.crc32(ids[4 * start:4 * (start + capacity)]), total)
                     for start in range(0, total, capacity)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5,
                                         names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])


def pack_histogram(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """Patterns that hold all pieces of a length histogram: ``(sequences, ((length, pieces of it), ...))``.

    Lengths go longest first into the open patterns with the fewest tokens,
    as many times over as fit; what is left opens new patterns.
    """
    open_by_space: dict[int, list[tuple[int, tuple]]] = defaultdict(list)
    done = []
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            space = max(open_by_space, default=0)
            if space < length:
                space, patterns = capacity, [(left, ())]
            else:
                patterns = open_by_space.pop(space)
            number, pattern = patterns.pop()
            if patterns:
                open_by_space[space] = patterns
            # spread the pieces evenly, but never below one for each sequence used
            each = min(space // length, max(1, left // number))
            used = min(number, left // each)
            if used < number and pattern:
                open_by_space[space].append((number - used, pattern))
            left -= used * each
            filled = (used, (*pattern, (length, each)))
            if rest := space - each * length:
                open_by_space[rest].append(filled)
            else:
                done.append(filled)
    return done + [p for patterns in open_by_space.values() for p in patterns]


def _places(patterns: list, counts: dict[int, int]) -> np.ndarray:
    """For runs of pieces in order of length: first position, first sequence, offset, pieces in a sequence, length."""
    following = dict(zip(sorted(counts), np.cumsum([0, *(counts[n] for n in sorted(counts))]).tolist()))
    rows, sequence = [], 0
    for number, pattern in patterns:
        offset = 0
        for length, each in pattern:
            rows.append((following[length], sequence, offset, each, length))
            following[length] += number * each
            offset += each * length
        sequence += number
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def _placed(batches: Iterator[pa.RecordBatch], places: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        position = batch.column("position").to_numpy()
        first, sequence, offset, each, length = places[np.searchsorted(places[:, 0], position, side="right") - 1].T
        nth = position - first
        columns = batch.drop_columns(["position"])
        yield (columns.append_column("sequence_id", pa.array(sequence + nth // each))
               .append_column("offset", pa.array(offset + nth % each * length)))


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = 4096) -> DataFrame:
    """Place all token ids of ``docs`` in sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids_crc32``, ``doc_tokens`` (with the end token),
    ``sequence_id`` and ``offset`` in the sequence, which has no gaps.  A null
    or empty text is its end token alone.  Repeated rows are packed each.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        text = file.read()
    WordIds(text)  # refuses here what the tasks could not apply
    definition = docs.sparkSession.sparkContext.broadcast(text)
    pieces = fixed(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _pieces(batches, definition, end_id, capacity),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    places = _places(pack_histogram(counts, capacity), counts)
    # equal rows may swap places, which changes nothing
    ranked = with_global_position(pieces, [F.col(c) for c in ("length", "doc_id", "start", "ids_crc32")], name="position")
    return ranked.mapInArrow(
        lambda batches: _placed(batches, places),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
