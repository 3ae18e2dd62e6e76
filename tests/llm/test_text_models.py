import random

import numpy as np
from pyspark.sql import functions as F
from tests.llm.conftest import ODD_TEXTS, sentence

from galecast.llm.fingerprints import compare_with_edits
from galecast.llm.languages import identify_languages, label_words, train_language_model
from galecast.llm.quality import score_quality, train_quality_model
from galecast.llm.url_filters import Rule, build_cascade, judge_urls


def test_quality_of_held_out_texts(spark, docs_of):
    rng = random.Random(2)
    texts = [" ".join(w + ("!!" if k % 2 else "") for w in sentence(rng, 40)) for k in range(300)]
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(200)] + [(None, 1), (5, None)], "doc_id long, label int")
    docs = docs_of(texts + ODD_TEXTS)
    rows = score_quality(docs, train_quality_model(docs, labels)).select("doc_id", "score").collect()
    assert len(rows) == len(texts) + len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in rows)
    assert all((r.score > 0.5) == (r.doc_id % 2 == 0) for r in rows if 200 <= r.doc_id < 300)
    assert train_quality_model(docs, labels.where("false")) is None


def test_language_spans_of_mixed_texts(spark, docs_of):
    one, two = "the cat sat on that mat with this hat ", "der hund liegt auf dem boden und schläft "
    train = spark.createDataFrame([(one * 5, "en"), (two * 5, "de"), ("кот сидит на окне " * 5, "ru"), (None, "en")], "text string, lang string")
    model = train_language_model(train)
    texts = [one, two, one * 2 + two, "кот", "12 !?", None, ""]
    odd = identify_languages(docs_of(["ｆｕｌｌ ｗｉｄｔｈ", "µ", "— 5 «»"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred in model.names for r in odd] == [True, True, False]
    got = {r.doc_id: (r.lang_pred, [s.lang for s in r.spans]) for r in identify_languages(docs_of(texts), model).collect()}
    assert got == {0: ("en", ["en"]), 1: ("de", ["de"]), 2: ("en", ["en", "de"]), 3: ("ru", ["ru"]), 4: ("und", []), 5: ("und", []), 6: ("und", [])}
    assert train_language_model(train.where("false")) is None


def test_viterbi_pays_for_switches():
    scores = np.array([[5, 0], [0, 3], [5, 0], [0, 9], [0, 9.0]])
    assert label_words(scores, np.array([0, 3, 5]), 4).tolist() == [0, 0, 0, 1, 1]


def test_cascade_and_rules(spark):
    keys = spark.range(20000).select(F.concat(F.lit("h"), F.col("id"), F.lit(".net")).alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    cascade = build_cascade(keys)
    assert keys.where(cascade.contains(F.col("key")) != F.col("listed")).count() == 0
    urls = ["http://A.h7.net", "x://h7.net/a?b#c", "http://h8.net", "https://w.ex.org/es/1", "https://ex.org/e", "https://ex.org", None, "h7.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [Rule("allow", "org", "/"), Rule("block", "ex.org", "/es/")]
    got = judge_urls(pages, rules, cascade).orderBy("page_id").select("host", "path", "rule", "verdict").collect()
    assert [tuple(r) for r in got][1:] == [("h7.net", "/a", None, "block"), ("h8.net", "", None, "allow"), ("w.ex.org", "/es/1", "ex.org/es/", "block"),
                                           ("ex.org", "/e", "org/", "allow"), ("ex.org", "", None, got[5].verdict), ("", "", None, got[6].verdict),
                                           ("", "", None, got[7].verdict)]


def test_hosts_of_a_list_too_long_for_filters(spark):
    keys = spark.range(2000).select(F.concat(F.lit("h"), F.col("id"), F.lit(".net")).alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    pages = keys.select("key", "listed", F.concat(F.lit("http://"), "key", F.lit("/a")).alias("url"))
    got = judge_urls(pages, [Rule("allow", "h7.net", "/")], build_cascade(keys, max_bytes=100))
    assert got.columns == ["key", "listed", "url", "host", "path", "rule", "verdict"]
    assert {r.key for r in got.collect() if r.verdict == "block"} == {f"h{k}.net" for k in range(0, 2000, 7) if k != 7}
    assert got.count() == 2000


def test_fingerprints_of_edited_texts(docs_of):
    rng = random.Random(9)
    texts = [" ".join(sentence(rng, 60)) for _ in range(30)] + ODD_TEXTS
    texts += texts[:3]
    rows = compare_with_edits(docs_of(texts)).collect()
    by_id = {r.doc_id: r for r in rows}
    assert len(by_id) == len(rows) == len(texts)
    assert all(by_id[k].fingerprint == by_id[len(texts) - 3 + k].fingerprint for k in range(3))
    assert sum(r.near_edited > r.near_next for r in rows) > 20 and all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)
    assert compare_with_edits(docs_of([])).collect() == []
