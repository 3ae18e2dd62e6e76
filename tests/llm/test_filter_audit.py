import random
import re
from itertools import permutations

from tests.llm.conftest import ODD_TEXTS, sentence

from galecast.llm.filter_audit import audit_filters

DOCS = "doc_id long, text string, lang string, source string, n_chars long, part string, mask int, digest string, words string"
LABELS = "doc_id long, quality int, toxic int, text string, mask int"


def failures(text, copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {letter for letter, fails in {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)), "E": copy}.items() if fails}


def brute_force(rows, labels):
    """Runs every order of filters over the documents."""
    failed, expected = [], {}
    for doc, text, lang in rows:
        copy = doc is not None and any(d is not None and d < doc and (t or "") == (text or "") for d, t, _ in rows)
        failed.append((lang or "", failures(text or "", copy), *labels.get(doc, (0, 0))))
    for part in {f[0] for f in failed}:
        removed_in_all = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [f for f in failed if f[0] == part]
            for step, letter in enumerate(order, 1):
                fails = [f for f in left if letter in f[1]]
                left = [f for f in left if letter not in f[1]]
                every = [f for f in failed if f[0] == part and letter in f[1]]
                removed_in_all[letter] += len(fails)
                expected[part, "".join(order), step] = [len(left), len(fails), len(every) - len(fails), sum(len(f[1]) == 1 for f in every),
                                                        sum(f[2] == 1 for f in fails), sum(f[3] == 1 for f in fails)]
        for (p, order, step), found in expected.items():
            if p == part:
                found.append(removed_in_all[order[step - 1]])
    return expected


def made_up_rows():
    rng = random.Random(8)
    texts = []
    for k in range(60):
        words = sentence(rng, rng.choice([5, 99, 100, 101, 150])) * rng.choice([1, 1, 2])
        text = rng.choice([" ", "\n", "\t "]).join(words)
        texts.append((text.upper() if k % 7 == 0 else text) + rng.choice(["", "", " #", "|", " é"]))
    texts += [*ODD_TEXTS, *rng.choices(texts, k=40), *[texts[3]] * 30]
    rows = [(k, text, rng.choice(["en", "de", None, ""])) for k, text in enumerate(texts)]
    # repeated rows, repeated ids and rows without an id
    rows += [rows[0], (0, texts[0], "de"), (None, texts[0], "en"), (None, None, None), (5, texts[3], "en")]
    rng.shuffle(rows)
    return rows


def test_steps_match_filters_run_in_every_order(spark):
    rows, rng = made_up_rows(), random.Random(1)
    labels = {k: (rng.choice([0, 1, None]), rng.choice([0, 1])) for k in range(0, 120, 2)}
    docs = spark.createDataFrame([(*r, None, 1, "x", 3, None, "w") for r in rows], DOCS)
    table = spark.createDataFrame([(k, *v, "t", 9) for k, v in labels.items()] + [(None, 1, 1, None, None)], LABELS)
    got = {tuple(r)[:3]: list(r)[3:] for r in audit_filters(docs, table).collect()}
    assert got == brute_force(rows, labels)


def test_no_documents_and_no_labels(spark):
    none = spark.createDataFrame([], LABELS)
    assert audit_filters(spark.createDataFrame([], DOCS), none).collect() == []
    one = spark.createDataFrame([(1, None, None, None, None, None, None, None, None)], DOCS)
    rows = audit_filters(one, none).collect()
    assert len(rows) == 600 and {r.part for r in rows} == {""}
    assert all(r.removed == (r.filter_order[r.step - 1] == "A") for r in rows)
