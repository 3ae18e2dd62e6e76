import random
import re

from tests.llm.conftest import ODD_TEXTS, sentence

from galecast.llm.components import connected_components
from galecast.llm.near_duplicates import near_duplicate_groups

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def every_pair(texts, size, percent):
    """Components and set sizes found by comparing all pairs."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        n = min(size, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    return [(i, len(s), r, i == r) for i, (s, r) in enumerate(zip(sets, root))]


def test_groups_of_edited_copies_match_all_pairs(docs_of):
    rng = random.Random(3)
    texts = list(ODD_TEXTS)
    for edits in (2, 12):
        model = sentence(rng, 150)
        for _ in range(120):
            words = list(model)
            for _ in range(rng.randint(0, edits)):
                words[rng.randrange(len(words))] = rng.choice(("new", "other", "WORD"))
            texts.append(" ".join(words))
    texts += [" ".join(sentence(rng, 40)) for _ in range(30)] + texts[20:30]
    got = near_duplicate_groups(docs_of(texts), 4, 80)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted(map(tuple, got.collect())) == every_pair(texts, 4, 80)


def test_repeated_rows_null_ids_and_empty_table(docs_of):
    text = "one two three four five six"
    got = near_duplicate_groups(docs_of([text, text, text, "seven"], [5, 5, None, 9]))
    assert sorted(map(tuple, got.collect())) == [(5, 2, 5, True), (5, 2, 5, True), (9, 1, 9, True)]
    assert near_duplicate_groups(docs_of([])).collect() == []


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (140, 100), (140, 100)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 10 for i in range(11, 41)} | {i: 100 for i in range(101, 141)}
