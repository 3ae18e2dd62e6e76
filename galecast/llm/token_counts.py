"""Token counts of texts under a byte-level BPE vocabulary.

Only the number of tokens is wanted, so many words are merged at once.  The
pieces that a batch of texts is cut into are held as one ragged array of
symbols.  In each round every piece finds its pair of lowest merge rank, and
all places where such a pair stands are joined together; what is left of a
piece when nothing merges any more is its count.  Rounds are as many as the
longest piece needs, so pieces over LONG_PIECE bytes are merged alone, rank by
rank over a queue of the places where each rank occurs.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galecast.llm.byte_pairs import PIECE, RUN, byte_symbols, is_byte_level
from galecast.llm.text_arrays import CACHE_BYTES, ENTRY_BYTES

#: Characters of a text that are cut into words at once.
BLOCK_CHARS = 1 << 20
#: Bytes of a piece that is merged alone.
LONG_PIECE = 256
#: Characters of the longest word that is remembered.
LONGEST_KEPT = 32
#: Between a word and the white space after it a text can be cut without changing its tokens.
WORD_END = re.compile(r"(?<=[!-~])(?=[ \n])")

NO_RANK = np.iinfo(np.int32).max


class TokenCounter:
    """Counts tokens of texts; remembers the counts of short words."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        if not is_byte_level(spec):
            raise ValueError("expected a byte-level BPE definition with the usual word pattern and no normalizer")
        vocab = spec["model"]["vocab"]
        self.byte_ids = np.zeros(256, np.int64)
        for char, byte in byte_symbols().items():
            self.byte_ids[byte] = vocab[char]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        born = np.full(max(vocab.values()) + 1, -1)
        born[self.merged] = np.arange(len(merges))
        # only then can all places of a pair be joined at once
        if (born[self.merged] != np.arange(len(merges))).any() or \
                (np.maximum(born[pairs >> 32], born[pairs & 0xFFFFFFFF]) >= np.arange(len(merges))).any():
            raise ValueError("expected merges that each make a new token from earlier ones")
        marked = [re.escape(token["content"]) for token in spec["added_tokens"]]
        self.special = re.compile("|".join(sorted(marked, key=len, reverse=True))) if marked else None
        self.known: dict[str, int] = {}
        self.size = 0

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols; NO_RANK if they do not merge."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NO_RANK)

    def merge_all(self, pieces: list[bytes]) -> np.ndarray:
        """Number of tokens of each piece; none may be empty."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        counts = np.ones(len(pieces), np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), sizes)
        while len(symbols):
            # the last symbol of a piece has no pair
            rank = np.full(len(symbols), NO_RANK, np.int32)
            inner = np.flatnonzero(owner[1:] == owner[:-1])
            rank[inner] = self.pair_ranks(symbols[inner], symbols[inner + 1])
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(symbols)))
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == NO_RANK
            counts[owner[starts[done]]] = sizes[done]
            joins = _apart(np.flatnonzero((rank == np.repeat(lowest, sizes)) & (rank != NO_RANK)))
            symbols[joins] = self.merged[rank[joins]]
            stays = np.repeat(~done, sizes)
            stays[joins + 1] = False
            symbols, owner = symbols[stays], owner[stays]
        return counts

    def merge_long(self, piece: bytes) -> int:
        """Number of tokens of one long piece, in time that hardly grows faster than its length."""
        symbols = self.byte_ids[np.frombuffer(piece, np.uint8)]
        n = len(symbols)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        rank = np.full(n, NO_RANK, np.int32)
        waiting: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def rate(places: np.ndarray) -> None:
            rank[places] = NO_RANK
            places = places[after[places] < n]
            rank[places] = found = self.pair_ranks(symbols[places], symbols[after[places]])
            order = np.argsort(found, kind="stable")
            order = order[:np.searchsorted(found[order], NO_RANK)]
            for group in np.split(places[order], np.flatnonzero(np.diff(found[order])) + 1) if len(order) else ():
                r = int(rank[group[0]])
                if r not in waiting:
                    waiting[r] = []
                    heappush(queue, r)
                waiting[r].append(group)

        rate(np.arange(n))
        left = n
        while queue:
            r = heappop(queue)
            places = np.unique(np.concatenate(waiting.pop(r)))
            places = places[rank[places] == r]  # others have changed since
            joins = _apart(places, after)
            gone = after[joins]
            symbols[joins] = self.merged[r]
            rank[gone] = NO_RANK
            after[joins] = follows = after[gone]
            inside = follows < n
            before[follows[inside]] = joins[inside]
            left -= len(joins)
            rate(np.unique(np.concatenate([joins, before[joins][before[joins] >= 0]])))
        return left

    def learn(self, words: set[str]) -> None:
        """Add the counts of words not met before."""
        cut = [PIECE.findall(word) for word in words]
        pieces = {piece: piece.encode() for piece in set(chain.from_iterable(cut))}
        short = [piece for piece, data in pieces.items() if len(data) <= LONG_PIECE]
        counts = dict(zip(short, self.merge_all([pieces[piece] for piece in short]).tolist())) if short else {}
        counts |= {piece: self.merge_long(data) for piece, data in pieces.items() if len(data) > LONG_PIECE}
        self.known.update((word, sum(map(counts.__getitem__, own))) for word, own in zip(words, cut))

    def count(self, texts: Iterable[str]) -> list[int]:
        """Number of tokens of each text."""
        counts: list[int] = []
        held: list[tuple[int, list[str]]] = []
        size = 0
        for k, text in enumerate(texts):
            parts = self.special.split(text) if self.special else [text]
            counts.append(len(parts) - 1)
            for block in chain.from_iterable(map(_blocks, parts)):
                held.append((k, RUN.findall(block)))
                size += len(block)
                if size >= BLOCK_CHARS:
                    self._settle(held, counts)
                    held, size = [], 0
        self._settle(held, counts)
        return counts

    def _settle(self, held: list[tuple[int, list[str]]], counts: list[int]) -> None:
        """Add the tokens of words to the counts of their texts."""
        if self.size > CACHE_BYTES:
            self.known, self.size = {}, 0
        new = set(chain.from_iterable(words for _, words in held)).difference(self.known)
        if new:
            self.learn(new)
        for k, words in held:
            counts[k] += sum(map(self.known.__getitem__, words))
        for word in new:
            if len(word) > LONGEST_KEPT:
                del self.known[word]
            else:
                self.size += ENTRY_BYTES + len(word)


def _blocks(text: str) -> Iterator[str]:
    """A text in parts of about BLOCK_CHARS, cut after words."""
    at = 0
    while at < len(text):
        cut = WORD_END.search(text, at + BLOCK_CHARS)
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


def _apart(places: np.ndarray, after: np.ndarray | None = None) -> np.ndarray:
    """Of places of equal pairs, in order, those to join from the left: in a run of one symbol every other pair overlaps."""
    number = np.arange(len(places))
    follows = places + 1 if after is None else after[places]
    overlaps = np.append(False, follows[:-1] == places[1:])[:len(places)]
    return places[(number - np.maximum.accumulate(np.where(overlaps, 0, number))) % 2 == 0]


@lru_cache(maxsize=2)
def _loaded(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def _counted(batches: Iterator[pa.RecordBatch], definition) -> Iterator[pa.RecordBatch]:
    counter = _loaded(definition.value)
    for batch in batches:
        counts = counter.count(text or "" for text in batch.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                                         names=["doc_id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Bytes and tokens of each document under the vocabulary in a ``tokenizers`` JSON file.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id``, ``n_bytes`` (of the text in UTF-8) and
    ``n_tokens``.  A null text counts as empty and has neither.  Special tokens
    inside a text count one each, and none are added.  The file is read by the
    Spark driver only; one of another kind than byte-level BPE is refused.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        text = file.read()
    TokenCounter(text)  # refuses here what the tasks could not apply
    definition = docs.sparkSession.sparkContext.broadcast(text)
    return (docs.select(docs["doc_id"].cast("long"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
            .mapInArrow(lambda batches: _counted(batches, definition), "doc_id long, n_bytes long, n_tokens long"))
