import random
import re
from collections import Counter

import pytest
from tests.llm.conftest import ODD_TEXTS, sentence

from galecast.llm import source_divergence as sd

DOCS = "doc_id long, text string, lang string, source string, n_chars long, term string, n long, value string, side int"


def terms_of(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", folded)


def brute_force(rows, least):
    """Every pair of sources and every term, with Python's whole numbers."""
    expected = []
    rows = [(text, lang or "", source or "") for text, lang, source in rows]
    for lang in {r[1] for r in rows}:
        own = [r for r in rows if r[1] == lang]
        in_docs = Counter(t for r in own for t in set(terms_of(r[0])))
        kept = sorted(t for t, n in in_docs.items() if n >= least)
        counts = {None: Counter(t for r in own for t in terms_of(r[0]))}
        for source in {r[2] for r in own}:
            counts[source] = Counter(t for r in own if r[2] == source for t in terms_of(r[0]))

        def share(source, term):
            total = sum(counts[source][t] for t in kept)
            return 1 + 10**9 * (counts[source][term] + 2) // (total + 2 * len(kept))

        def f(p, q):
            return (p - q) ** 2 // (p + q)

        for source in counts.keys() - {None}:
            pairs = [(sum(f(share(source, t), share(other, t)) for t in kept), other) for other in counts.keys() - {None, source}]
            apart = [(f(share(source, t), share(None, t)), t) for t in kept if counts[source][t] and share(source, t) > share(None, t)]
            for part, found, number in (("pair", pairs, None), ("term", apart, 10)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:number]
                expected += [(lang, source, part, item, value, k) for k, (value, item) in enumerate(ranked, 1)]
    return sorted(expected)


def made_up_rows(n_sources):
    rng = random.Random(4)
    words = [w.capitalize() if rng.random() < 0.2 else w for w in sentence(rng, 150)] + ["été", "ÉTÉ", "气象", "x1y", "a-b", "[z]"]
    rows = []
    for k in range(300):
        liked = words[k % n_sources * 5:][:30] + words[-9:]
        rows.append((" ".join(rng.choice(liked) for _ in range(rng.randint(0, 25))), rng.choice(["en", "en", "de", None]), f"s{k % n_sources}"))
    # repeated rows, odd texts, sources without common terms, and a language without any
    return rows + [rows[0]] * 12 + [(t, "en", None) for t in ODD_TEXTS] + [("unique", "en", "lone"), (None, "en", "empty"), ("q", "fr", "a"), ("", "fr", "b"), ("r", "it", "a")]


@pytest.mark.parametrize("sources, per_cell, terms, held", [(5, 16, 4096, 1 << 18), (12, 3, 8, 20)])
def test_matches_whole_numbers_over_all_pairs(spark, monkeypatch, sources, per_cell, terms, held):
    for name, value in {"SOURCES": per_cell, "TERMS": terms, "HELD_COUNTS": held}.items():
        monkeypatch.setattr(sd, name, value)
    rows = made_up_rows(sources)
    docs = spark.createDataFrame([(k, *r, 3, "t", 5, None, 1) for k, r in enumerate(rows)], DOCS)
    assert sorted(map(tuple, sd.source_divergence(docs).collect())) == brute_force(rows, 10)


def test_no_documents(spark):
    assert sd.source_divergence(spark.createDataFrame([], DOCS)).collect() == []


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(sd, "BLOCK_BYTES", 10)
    text = "The long-TEXT of été, cut 12 times;" * 9
    parts = list(sd.terms(text.encode()))
    assert len(parts) > 9 and [w.decode() for part in parts for w in part] == terms_of(text)


def test_shares_are_exact_beyond_64_bits(spark):
    row = spark.createDataFrame([(10**11, 3 * 10**11 + 1, 7)], "n long, total long, n_terms long")
    assert row.select(sd._share("n", "total")).first()[0] == 1 + 10**9 * (10**11 + 2) // (3 * 10**11 + 15)
