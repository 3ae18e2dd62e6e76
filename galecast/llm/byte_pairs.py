"""Byte-pair encoding and decoding of texts.

A text is cut into pieces by the vocabulary's split pattern.  The bytes of a
piece form a doubly linked list of symbols; a priority queue of merge ranks
gives the next pair to join, leftmost first among equals, and entries whose
pair has changed meanwhile are skipped.  Decoding concatenates vocabulary
strings.  Words recur, alone and with punctuation, so each Python worker
remembers the ids of recent runs and pieces.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from galecast.llm.text_arrays import CACHE_BYTES, ENTRY_BYTES

PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Unicode white space
_WS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Coarser cuts at which every text is also cut by PIECE: a word with what adjoins it, or white space.
RUN = re.compile(f" ?[^{_WS}]+|[{_WS}]+(?![^{_WS}])|[{_WS}]+")


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in vocabulary strings.

    Printable Latin-1 characters stand for themselves, other bytes for the
    characters from U+0100 on, in order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


def is_byte_level(spec: dict) -> bool:
    """Whether a ``tokenizers`` definition cuts and merges texts as this module does."""
    model, cutter = spec["model"], spec.get("pre_tokenizer") or {}
    plain_tokens = all(not token[flag] for token in spec["added_tokens"] for flag in ("single_word", "lstrip", "rstrip", "normalized"))
    return (model.get("type", "BPE") == "BPE" and not spec.get("normalizer") and plain_tokens
            and cutter.get("type") == "ByteLevel" and not cutter.get("add_prefix_space") and cutter.get("use_regex", True)
            and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges")))


class BytePairs(dict):
    """Encoder and decoder of one vocabulary; as a dict, the ids of runs met so far."""

    def __init__(self, definition: str):
        super().__init__()
        self.pieces: dict[str, bytes] = {}
        self.size = 0
        spec = json.loads(definition)
        if not is_byte_level(spec):
            raise ValueError("expected a byte-level BPE definition with the usual word pattern and no normalizer")
        vocab = spec["model"]["vocab"]
        symbols = byte_symbols()
        self.strings = {i: bytes(symbols[c] for c in token) for token, i in vocab.items()}
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.strings |= {i: text.encode() for text, i in self.special.items()}
        self.marker = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.byte_ids = [vocab[c] for c, _ in sorted(symbols.items(), key=lambda x: x[1])]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merged = [vocab[a + b] for a, b in merges]
        self.ranks = {vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in enumerate(merges)}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece."""
        ids = [self.byte_ids[b] for b in piece]
        n, ranks, merged = len(ids), self.ranks, self.merged
        # the queue entry of each symbol and the one after it: rank, then place; -1 if they do not merge
        current = [ranks[pair] << 32 | k if (pair := a << 32 | b) in ranks else -1 for k, (a, b) in enumerate(zip(ids, ids[1:]))]
        current.append(-1)
        queue = [entry for entry in current if entry >= 0]
        heapify(queue)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while queue:
            entry = heappop(queue)
            k = entry & 0xFFFFFFFF
            if current[k] != entry:
                continue
            gone = after[k]
            ids[k] = new = merged[entry >> 32]
            ids[gone] = current[gone] = current[k] = -1
            after[k] = right = after[gone]
            if right < n:
                before[right] = k
                if (pair := new << 32 | ids[right]) in ranks:
                    current[k] = entry = ranks[pair] << 32 | k
                    heappush(queue, entry)
            left = before[k]
            if left >= 0:
                current[left] = -1
                if (pair := ids[left] << 32 | new) in ranks:
                    current[left] = entry = ranks[pair] << 32 | left
                    heappush(queue, entry)
        return [i for i in ids if i >= 0]

    def piece_ids(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            found = self.merge(piece.encode())
            self.pieces[piece] = ids = pack(f"<{len(found)}I", *found)
            self.size += ENTRY_BYTES + len(piece) + len(ids)
        return ids

    def __missing__(self, run: str) -> bytes:
        self[run] = ids = b"".join(map(self.piece_ids, PIECE.findall(run)))
        self.size += ENTRY_BYTES + len(run) + len(ids)
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if self.size > CACHE_BYTES:
            self.clear()
            self.pieces.clear()
            self.size = 0
        if self.marker is None or not self.marker.search(text):
            return b"".join(map(self.__getitem__, RUN.findall(text)))
        return b"".join(self.special[part].to_bytes(4, "little") if part in self.special
                        else b"".join(map(self.__getitem__, RUN.findall(part))) for part in self.marker.split(text))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _loaded(definition: str) -> BytePairs:
    return BytePairs(definition)


def _encode(batches: Iterator[pa.RecordBatch], definition) -> Iterator[pa.RecordBatch]:
    coder = _loaded(definition.value)
    for batch in batches:
        ids = [coder.encode(text or "") for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])


def _digest(batches: Iterator[pa.RecordBatch], definition) -> Iterator[pa.RecordBatch]:
    coder = _loaded(definition.value)
    digest = lambda data: hashlib.sha256(data).hexdigest()
    for batch in _encode(batches, definition):
        ids = batch.column("ids").to_pylist()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(map(digest, ids), pa.string()),
             pa.array((digest(coder.decode(x).encode()) for x in ids), pa.string())],
            names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def encode_documents(docs: DataFrame, tokenizer_path: str, digests: bool = False) -> DataFrame:
    """Token ids of each document under the vocabulary in a ``tokenizers`` JSON file.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id`` and ``ids`` (binary, little-endian
    unsigned 32-bit).  With ``digests`` it returns ``n_tokens``, ``ids_sha256``
    and ``decoded_sha256`` of the text decoded from the ids instead.  A null
    text counts as empty and has no ids.  The file is read by the driver only.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        text = file.read()
    BytePairs(text)  # refuses here what the tasks could not apply
    definition = docs.sparkSession.sparkContext.broadcast(text)
    docs = docs.select(docs["doc_id"].cast("long"), "text")
    if digests:
        return docs.mapInArrow(lambda batches: _digest(batches, definition),
                               "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return docs.mapInArrow(lambda batches: _encode(batches, definition), "doc_id long, ids binary")
