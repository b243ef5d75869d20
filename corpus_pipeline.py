"""From raw documents to tokens for training: rejects poor texts, copies, near copies and leaked
benchmark passages, then encodes what is left.

Each stage is a function of the session, the documents so far and the folder of tables. Its result is
written to the shared checkpoint folder and read again as the next stage's documents, so a failure costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solstice.llm import byte_bpe, digest_index, leaks, near_copies, quality
from solstice.llm.queries import table, vocabulary
from solstice.llm.texts import saved


def reject_poor_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that a classifier, trained on trusted and on unlabelled texts, calls good."""
    return quality.keep_good(docs, quality.learn(docs, table(spark, root, "labels"), usable=F.lit(True)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of equal texts keep the one with the largest doc_id."""
    return digest_index.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents linked by 5-word shingles with a similarity of 0.8 or more keep one."""
    return near_copies.one_of_each_group(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark passage, changed slightly or not at all."""
    return leaks.without_leaks(docs, table(spark, root, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """doc_id and token_ids of every document, and each token's characters; each is decoded again as a check."""
    return byte_bpe.encode(docs, vocabulary()).select("doc_id", "token_ids", "token_starts", "token_ends")


STAGES = [
    ("quality classifier", reject_poor_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
