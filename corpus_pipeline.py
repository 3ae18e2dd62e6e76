"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the input tables.  All but the last return documents again, with
the same columns.  Documents without a doc_id cannot be compared with others,
so only their quality decides whether they stay, and their texts stay whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.lake import Lake
from galecast.llm.exact_duplicates import exact_duplicate_groups
from galecast.llm.near_duplicates import near_duplicate_groups
from galecast.llm.packing import pack_documents
from galecast.llm.quality import score_quality, train_quality_model
from galecast.llm.repeated_text import remove_repeated_text

#: Documents below this quality score go.
LEAST_QUALITY = 0.7


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones does not reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs, train_quality_model(docs, labels))
    return scored.where(F.col("score") >= LEAST_QUALITY).select(docs.columns)


def _with_nameless(found: DataFrame, docs: DataFrame) -> DataFrame:
    """``found`` and the rows of ``docs`` that have no doc_id."""
    return found.select(docs.columns).union(docs.where("doc_id IS NULL"))


def _kept(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents that ``groups`` keep; of rows that repeat a doc_id and its text, one."""
    kept = docs.join(groups.where("kept").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return _with_nameless(kept, docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with the same text."""
    return _kept(docs, exact_duplicate_groups(docs))


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _kept(docs, near_duplicate_groups(docs))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has; what is left of a text stays, even if nothing is."""
    cut = remove_repeated_text(docs, as_text=True).select("doc_id", F.col("kept").alias("text")).dropDuplicates(["doc_id"])
    left = docs.drop("text", "n_chars").join(cut, "doc_id").withColumn("n_chars", F.char_length("text").cast("long"))
    return _with_nameless(left, docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All texts as token pieces placed in sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("quality", good_quality), ("exact duplicates", distinct_texts), ("near duplicates", distinct_contents),
          ("repeated passages", without_repeated_passages), ("packing", packed)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, writing each stage's result before the next one starts."""
    lake = Lake.for_run(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        table = name.replace(" ", "_")
        stage(spark, docs, folder).write.parquet(lake.path("corpus", table))
        docs = spark.read.parquet(lake.path("corpus", table))
    return docs
