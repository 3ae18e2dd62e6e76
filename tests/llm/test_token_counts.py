import json
import os

import pytest
from tests.llm.test_tokens import texts_with_every_kind_of_character
from tokenizers import Tokenizer

from galecast.llm import token_counts
from galecast.llm.token_counts import TokenCounter, count_tokens


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def model(path):
    return Tokenizer.from_file(path)


def tokens(model, text):
    return len(model.encode(text or "", add_special_tokens=False).ids)


def test_counts_match_the_tokenizer(docs_of, path, model):
    texts = texts_with_every_kind_of_character() * 2
    ids = [*range(len(texts) - 1), 0]  # the last row repeats an id
    rows = count_tokens(docs_of(texts, ids), path).collect()
    assert [(r.doc_id, r.n_bytes, r.n_tokens) for r in rows] == [(i, len((t or "").encode()), tokens(model, t)) for i, t in zip(ids, texts)]
    assert count_tokens(docs_of([]), path).collect() == []


def test_long_words_and_small_caches(path, model, monkeypatch):
    monkeypatch.setattr(token_counts, "BLOCK_CHARS", 50)
    monkeypatch.setattr(token_counts, "CACHE_BYTES", 9000)
    with open(path, encoding="utf-8") as file:
        counter = TokenCounter(file.read())
    long = ["a" * 5001, "abab" * 700, "气象台预报明天有大雨" * 300, "anunbrokenwordthatnevercomestoanend" * 90, "aaab" * 300 + "aa"]
    texts = [*long, " ".join(long), *filter(None, texts_with_every_kind_of_character())]
    assert counter.count(texts) == [tokens(model, t) for t in texts]
    assert max(map(len, counter.known)) <= token_counts.LONGEST_KEPT


def test_other_kinds_of_definitions_are_refused(docs_of, path, tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(docs_of(["a"]), os.path.join(os.path.dirname(path), "word_bpe_49k.json"))
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    spec["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="earlier ones"):
        count_tokens(docs_of(["a"]), str(tmp_path / "reversed.json"))
