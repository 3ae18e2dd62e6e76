"""Corpus queries: each applies one operator to a table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.llm.byte_pairs import encode_documents
from galecast.llm.exact_duplicates import exact_duplicate_groups
from galecast.llm.filter_audit import audit_filters
from galecast.llm.fingerprints import compare_with_edits
from galecast.llm.languages import identify_languages, train_language_model
from galecast.llm.near_duplicates import near_duplicate_groups
from galecast.llm.packing import pack_documents
from galecast.llm.quality import score_quality, train_quality_model
from galecast.llm.repeated_text import remove_repeated_text
from galecast.llm.source_divergence import source_divergence
from galecast.llm.token_counts import count_tokens
from galecast.llm.url_filters import Rule, build_cascade, judge_urls, url_host

URL_RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
             Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]
#: Query parameter of links that advertising campaigns hand out.
CAMPAIGN_LINK = r"^[^#?]*\?([^#]*&)?utm_[a-z]+="
#: Share of such links from which on a host is listed as living on promotion.
PROMOTED_SHARE = 0.5


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their 4-word shingles; the first of each group is kept."""
    return near_duplicate_groups(_documents(spark, folder), shingle_words=4, percent=80)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text, white space aside, and the one of each that stays."""
    return exact_duplicate_groups(_documents(spark, folder))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's byte-pair ids, and the digest of the text decoded from them."""
    return encode_documents(_documents(spark, folder), _tokenizer("byte_bpe_50k.json"), digests=True)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces placed in training sequences of 4096 tokens."""
    return pack_documents(_documents(spark, folder), _tokenizer("word_bpe_49k.json"), end_id=2, capacity=4096)


def _remainder(divisor: int) -> Column:
    """Splits documents for training and testing by a checksum of their id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, from labels of three quarters of the ids; the rest are held out."""
    docs = _documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    weights = train_quality_model(docs, labels.where(_remainder(4) != 2))
    return (score_quality(docs.select("doc_id", "text"), weights)
            .select("doc_id", (_remainder(4) == 2).alias("held_out"), "score",
                    F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from two thirds of the ids; the rest are held out."""
    docs = _documents(spark, folder)
    model = train_language_model(docs.where(_remainder(3) != 1))
    return (identify_languages(docs, model)
            .select("doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block each page, by rules for hosts and paths and a list of promoted hosts.

    A host is listed if at least half of its pages were found through links of
    advertising campaigns.  Pages without a host are never listed.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    promoted = F.avg(F.col("url").rlike(CAMPAIGN_LINK).cast("int")) >= PROMOTED_SHARE
    hosts = pages.groupBy(url_host(F.col("url")).alias("key")).agg(promoted.alias("promoted"))
    cascade = build_cascade(hosts.select("key", (F.col("promoted") & (F.col("key") != "")).alias("listed")))
    return judge_urls(pages, URL_RULES, cascade).select("page_id", "host", "path", "rule", "verdict")


def fingerprint_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document, compared with those of an edited text and of the next document."""
    return compare_with_edits(_documents(spark, folder))


def repeated_text_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document once passages that occur earlier in the corpus are cut."""
    return (remove_repeated_text(_documents(spark, folder))
            .select("doc_id", (F.length("kept") + F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]))
                    .cast("long").alias("n_bytes"),
                    F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]).alias("n_removed"),
                    F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more tokens than a training sequence of 1024."""
    return (count_tokens(_documents(spark, folder), _tokenizer("byte_bpe_50k.json"))
            .withColumn("over_limit", F.col("n_tokens") > 1024))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove at each step of each order, per language, and which good documents that costs."""
    return audit_filters(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def source_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the terms that set each source apart."""
    return source_divergence(_documents(spark, folder))
