"""The text operators applied to a folder of tables, with the parameters used in production.

``documents`` has doc_id, text, lang and source; ``labels`` has doc_id and quality; ``conversations``
has conv_id, turn, role and text; ``benchmark`` has item_id and text. Vocabulary files are read from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solstice.llm import (byte_bpe, digest_index, importance, language, leaks, near_copies, personal, perspectives, quality, repeated_passages,
                          sentence_pieces, spelling, token_lengths)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans."""
    return personal.find_personal(table(spark, root, "documents"))


def dialogue_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every dialogue as a chat from each participant's point of view."""
    return perspectives.rotate(table(spark, root, "conversations"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 hundredths of their 4-word shingles."""
    return near_copies.group_near_copies(table(spark, root, "documents"), words=4, percent=85)


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without the passages of 200 bytes that occur more than once."""
    return repeated_passages.remove_repeated(table(spark, root, "documents"), length=200)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; one fold in five is never learned from."""
    docs = table(spark, root, "documents")
    out = fold(5) == 0
    found = language.identify(docs, learn=~out)
    return found.select("doc_id", F.coalesce(out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document; one fold in three is never learned from."""
    docs = table(spark, root, "documents")
    out = fold(3) == 1
    scorer = quality.learn(docs, table(spark, root, "labels"), usable=~out)
    return quality.score(docs, scorer).select("doc_id", F.coalesce(out, F.lit(False)).alias("held_out"), "score", "predicted")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to tokens and decoded again, as digests."""
    return byte_bpe.encode(table(spark, root, "documents"), vocabulary()).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def token_length_report(spark: SparkSession, root: str) -> DataFrame:
    """How many documents and tokens every context limit keeps."""
    return token_lengths.context_limits(token_lengths.length_histogram(table(spark, root, "documents"), vocabulary()))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in documents; a document without any has no row."""
    return leaks.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which of the documents with equal text stays."""
    return digest_index.deduplicate_once(table(spark, root, "documents"))


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every frequent word of the documents with its usual spelling. One occurrence in 97 loses a letter first, as a
    typing error would, so that there are variants to find."""
    return spelling.group_variants(spelling.count_words(table(spark, root, "documents"), typo_every=97))


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to SentencePiece tokens and decoded again, as digests."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentence_pieces.encode(table(spark, root, "documents"), model).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def target_sample(spark: SparkSession, root: str) -> DataFrame:
    """The five hundredths of the documents that look most like the benchmark's texts, drawn with noise."""
    return importance.resample(table(spark, root, "documents"), table(spark, root, "benchmark"))
