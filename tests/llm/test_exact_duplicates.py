import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from tests.llm.conftest import ODD_TEXTS

from galecast.llm import exact_duplicates
from galecast.llm.exact_duplicates import build_filter, exact_duplicate_groups, merge_counts, read_filter


def by_text(texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(i)
    rows = []
    for text, members in groups.items():
        keep = min(members, key=lambda i: (-len(texts[i] or ""), i))
        rows += [(i, keep, len(members), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in members]
    return sorted(rows)


@pytest.mark.parametrize("bits", [64, 3])
def test_equal_texts_share_a_group_also_when_fingerprints_collide(docs_of, bits):
    texts = ODD_TEXTS + ["a b c", "abc", "ab\nc ", "abd", "é a", "éa", "éa"] * 3 + [f"text {i % 17}" for i in range(60)]
    got = exact_duplicate_groups(docs_of(texts), fingerprint_bits=bits)
    assert sorted(map(tuple, got.collect())) == by_text(texts)


def test_repeated_rows_null_ids_and_empty_table(docs_of):
    got = exact_duplicate_groups(docs_of(["a", "a", "b", "a"], [4, 4, None, 2])).select("doc_id", "keep_id", "group_size")
    assert sorted(map(tuple, got.collect())) == [(2, 2, 3), (4, 2, 3), (4, 2, 3)]
    assert exact_duplicate_groups(docs_of([])).collect() == []


def test_filters_merge_without_loss():
    rng = np.random.default_rng(1)
    marks = rng.integers(0, 2**60, 5000, dtype=np.uint64) | np.uint64(5 << 61)
    both = np.concatenate([marks, marks[:700], marks[:9]])
    read = [read_filter(build_filter(*np.unique(part, return_counts=True), 3), 5, 3) for part in np.array_split(both, [4000, 5100])]
    got = merge_counts(np.concatenate([r[0] for r in read]), np.concatenate([r[1] for r in read]))
    assert all((a == b).all() for a, b in zip(got, np.unique(both, return_counts=True)))


def test_frequent_texts_are_compared_in_several_tasks(docs_of, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "COMPARED_TOGETHER", 3)
    texts = ["one text", "one  text ", "another"] * 20 + ["alone"]
    # few bits, so that different texts share a fingerprint
    for bits in (64, 1):
        rows = {r.doc_id: (r.keep_id, r.group_size) for r in exact_duplicates.exact_duplicate_groups(docs_of(texts), bits).collect()}
        assert rows == {k: (60, 1) if k == 60 else (2, 20) if k % 3 == 2 else (1, 40) for k in range(61)}
