"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by SHA-256 digest, one row per text ever accepted.
A new batch is reduced to one row per text, anti-joined with the index by sort-merge (the index side
is neither shuffled nor read as text) and its new texts are appended. Only digests and ids are ever
shuffled; equal texts are counted before the shuffle, so one text may make up any share of a batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solstice.llm.texts import id_and_text, only_ids, saved
from solstice.sources.stores import remove_staged, staging_path

BUCKETS = 64


def open_index(spark: SparkSession, table: str, path: str, buckets: int = BUCKETS) -> str:
    """Register the index stored at ``path`` as ``table``; an absent one is created empty."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (digest STRING, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
    )
    return table


def digest_rows(docs: DataFrame) -> DataFrame:
    """(digest, doc_id, copies): how often each row of a text occurs; normally once per document."""
    rows = id_and_text(docs)
    return rows.groupBy(F.sha2("text", 256).alias("digest"), "doc_id").agg(F.count(F.lit(1)).alias("copies"))


def deduplicate(docs: DataFrame, table: str) -> DataFrame:
    """Add a batch to the index and say of each of its rows whether it stays.

    Returns doc_id, keep_id, group_size (rows of the batch with this text), kept and text_sha256, one
    row per input row. Of equal texts in a batch the row with the largest doc_id stays; a text that an
    earlier batch brought keeps the earlier row, and replaying a batch repeats its result. Null texts
    count as empty, and empty texts are equal. Rows repeated with text and id stay once. A null
    doc_id loses to any other; if all are null, one of the rows stays. An empty batch gives no row.
    """
    spark = docs.sparkSession
    rows = saved(digest_rows(docs), "digests")
    groups = rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    index = spark.table(table)
    new = groups.join(index.hint("merge"), "digest", "left_anti").select("digest", "keep_id")
    buckets = int(spark.sql(f"DESCRIBE FORMATTED {table}").filter("col_name = 'Num Buckets'").first()["data_type"])
    new.repartition(buckets, "digest").sortWithinPartitions("digest").write.insertInto(table)
    spark.catalog.refreshTable(table)
    keepers = saved(groups.drop("keep_id").join(spark.table(table).hint("merge"), "digest"), "keepers")
    # A text may own a large share of the rows: both sides are plain tables here, so that adaptive
    # execution can split such a digest over several tasks.
    return (
        rows.join(keepers, "digest")
        .select("doc_id", "keep_id", "group_size", "digest", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .select("doc_id", "keep_id", "group_size",
                (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                F.col("digest").alias("text_sha256"))
    )


def deduplicate_once(docs: DataFrame) -> DataFrame:
    """``deduplicate`` against an index made for this batch alone and removed again."""
    spark = docs.sparkSession
    path, name = staging_path(spark, "digest-index"), f"digest_index_{uuid.uuid4().hex}"
    table = open_index(spark, name, path)
    result = deduplicate(docs, table)
    spark.sql(f"DROP TABLE {table}")
    remove_staged(spark, path)
    return result


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose text no row with a larger doc_id repeats.

    Only ids are joined with the texts. Rows that repeat both id and text are reduced to one.
    """
    found = deduplicate_once(docs)
    dropped = saved(found.groupBy("doc_id").agg(F.count_if("kept").alias("kept"), F.count(F.lit(1)).alias("n")).filter("kept < n"), "dropped")
    repeated = dropped.filter("kept > 0")
    rest = only_ids(docs, dropped, "left_anti")
    kept_digests = found.filter("kept").select(F.col("doc_id").alias("__kept_id"), F.col("text_sha256").alias("__kept_digest"))
    digest = F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256)
    again = (
        only_ids(docs, repeated).withColumn("__digest", digest)
        .join(kept_digests, F.col("doc_id").eqNullSafe(F.col("__kept_id")) & (F.col("__digest") == F.col("__kept_digest")), "left_semi")
        .dropDuplicates(["doc_id", "__digest"]).drop("__digest")
    )
    return rest.unionByName(again)
