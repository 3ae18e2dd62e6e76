import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tests.llm.conftest import ODD_TEXTS, sentence
from tokenizers import Tokenizer

from galecast.llm import byte_pairs, packing
from galecast.llm.byte_pairs import encode_documents
from galecast.llm.packing import pack_documents, pack_histogram


def texts_with_every_kind_of_character():
    rng = random.Random(5)
    some = [chr(c) for c in range(0x3100) if not 0xD800 <= c < 0xE000] + list("\U0001f600\U00010400가中")
    mixed = ["".join(rng.choice(some + [" "] * 4000 + list("ab1'\n") * 300) for _ in range(400)) for _ in range(40)]
    return ODD_TEXTS + mixed + [" ".join(sentence(rng, 200)) for _ in range(5)]


def test_ids_and_decoded_text_match_the_tokenizer(docs_of, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    model, texts = Tokenizer.from_file(path), texts_with_every_kind_of_character()
    expected = {}
    for i, text in enumerate(texts):
        ids = model.encode(text or "", add_special_tokens=False).ids
        expected[i] = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                       hashlib.sha256(model.decode(ids, skip_special_tokens=False).encode()).hexdigest())
    got = {r.doc_id: tuple(r)[1:] for r in encode_documents(docs_of(texts), path, digests=True).collect()}
    assert got == expected
    assert encode_documents(docs_of([]), path).collect() == []


def test_pieces_hold_every_token_once_and_fill_sequences(docs_of, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    model, texts = Tokenizer.from_file(path), texts_with_every_kind_of_character() * 2
    capacity = 256
    rows = pack_documents(docs_of(texts), path, 2, capacity).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = model.encode(text or "", add_special_tokens=False).ids + [2]
        at = 0
        for r in sorted(by_doc[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    assert pack_documents(docs_of([]), path).collect() == []


def test_histogram_patterns_hold_all_pieces_with_little_padding():
    rng = random.Random(2)
    counts = {}
    for _ in range(20000):
        n = min(4096, int(rng.lognormvariate(6, 1.2)) + 1)
        counts[n] = counts.get(n, 0) + 1
    held, sequences = {}, 0
    for number, pattern in pack_histogram(counts, 4096):
        assert number > 0 and sum(length * each for length, each in pattern) <= 4096
        sequences += number
        for length, each in pattern:
            held[length] = held.get(length, 0) + number * each
    assert held == counts
    assert sum(n * c for n, c in counts.items()) / (4096 * sequences) > 0.99


def test_remembered_words_stay_within_their_memory(tokenizer_dir, monkeypatch):
    rng = random.Random(3)
    # Made-up texts of long words without spaces between them, as in Chinese.
    texts = [" ".join("".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(60)) for _ in range(20)) for _ in range(40)]
    for module, coder, name in ((packing, packing.WordIds, "word_bpe_49k.json"), (byte_pairs, byte_pairs.BytePairs, "byte_bpe_50k.json")):
        monkeypatch.setattr(module, "CACHE_BYTES", 50_000)
        with open(os.path.join(tokenizer_dir, name), encoding="utf-8") as file:
            words = coder(file.read())
        model = Tokenizer.from_file(os.path.join(tokenizer_dir, name))
        for text in texts:
            ids = words.encode(text.encode() if module is packing else text)
            assert np.frombuffer(ids, "<u4").tolist() == model.encode(text, add_special_tokens=False).ids
            held = sum(len(k) + len(v) for k, v in words.items())
            assert held < 50_000 + 2 * 5 * len(text.encode())


def test_definitions_of_another_kind_are_refused(docs_of, tokenizer_dir):
    with pytest.raises(ValueError, match="expected"):
        encode_documents(docs_of(["a"]), os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    with pytest.raises(ValueError, match="expected"):
        pack_documents(docs_of(["a"]), os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
