import random

import numpy as np
import pytest
from tests.llm.conftest import ODD_TEXTS, sentence

from galecast.llm.repeated_text import remove_repeated_text, sort_strings


def string_by_string(texts):
    """What stays of each text, found by remembering every string of 100 bytes."""
    seen, out = set(), []
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, dtype=bool)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(data[k:k + 100])
        starts = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out.append((i, bytes(b for b, g in zip(data, gone) if not g), starts))
    return out


@pytest.mark.parametrize("shard_bytes", [1 << 21, 4000])
def test_keeps_what_starts_first(docs_of, shard_bytes):
    rng = random.Random(8)
    passages = [" ".join(sentence(rng, n)) for n in (20, 30, 60, 400)]
    texts = list(ODD_TEXTS)
    for _ in range(60):
        parts = [" ".join(sentence(rng, rng.randint(1, 40))) for _ in range(3)]
        for p in rng.sample(passages, 2):
            cut = rng.randint(0, len(p) // 2)
            parts.insert(rng.randint(0, 3), p[cut:] if rng.random() < 0.5 else p)
        texts.append("".join(parts))
    texts += texts[20:30] + ["ab" * 300, "xab" + "ab" * 250, "é" * 200]
    rows = remove_repeated_text(docs_of(texts), shard_bytes).collect()
    assert sorted((r.doc_id, bytes(r.kept), len(r.removed)) for r in rows) == string_by_string(texts)


def test_repeated_rows_null_ids_and_empty_table(docs_of):
    text = " ".join(sentence(random.Random(1), 60))
    rows = remove_repeated_text(docs_of([text, text, text, text], [3, 3, None, 5])).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in rows) == [(3, text.encode())] * 2 + [(5, b"")]
    assert remove_repeated_text(docs_of([])).collect() == []


@pytest.mark.parametrize("shard_bytes", [1 << 21, 300])
def test_a_repeated_row_keeps_a_passage_that_a_later_document_shares(docs_of, shard_bytes):
    rng = random.Random(2)
    own = [" ".join(sentence(rng, 60)) for _ in range(4)]
    passage = " ".join(sentence(rng, 80))
    texts = [own[0] + passage + own[1], own[2] + passage + own[3]]
    rows = remove_repeated_text(docs_of([texts[0], texts[0], texts[1]], [0, 0, 1]), shard_bytes).collect()
    first, second = string_by_string(texts)
    assert sorted((r.doc_id, bytes(r.kept), len(r.removed)) for r in rows) == [first, first, second]


def test_order_of_strings():
    data = np.frombuffer(bytes(random.Random(4).choices(b"ab", k=3000)) * 2, np.uint8)
    order, rank = sort_strings(data, 100)
    strings = [data[k:k + 100].tobytes().ljust(100, b"\0") for k in range(len(data))]
    assert order.tolist() == sorted(range(len(data)), key=lambda k: (strings[k], k))
    assert all((rank[a] == rank[b]) == (strings[a] == strings[b]) for a, b in zip(order[1:], order[:-1]))
