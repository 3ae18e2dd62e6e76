import random

import corpus_pipeline
from tests.llm.conftest import sentence


def packed_documents(spark, docs, folder):
    """Ids of the documents in the packed sequences, with their numbers of tokens."""
    docs.write.parquet(f"{folder}/documents.parquet")
    # without labels no text is rejected
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return sorted(((r.doc_id, r.doc_tokens) for r in corpus_pipeline.run(spark, str(folder)).where("start = 0").collect()), key=str)


def test_a_repeated_row_is_packed_once(spark, docs_of, tokenizer_dir, tmp_path):
    rng = random.Random(5)
    passage = " ".join(sentence(rng, 60))
    texts = [" ".join([*sentence(rng, 150), passage, *sentence(rng, 150)]) for _ in range(2)]
    once = packed_documents(spark, docs_of(texts, [1, 2]), tmp_path / "once")
    assert [doc for doc, _ in once] == [1, 2]
    assert packed_documents(spark, docs_of([texts[0], *texts], [1, 1, 2]), tmp_path / "twice") == once


def test_documents_without_an_id_are_packed(spark, docs_of, tokenizer_dir, tmp_path):
    rng = random.Random(6)
    texts = [" ".join(sentence(rng, n)) for n in (50, 60, 70)]
    assert [doc for doc, _ in packed_documents(spark, docs_of(texts, [None, 4, None]), tmp_path / "in")] == [4, None, None]
