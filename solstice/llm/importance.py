"""Importance resampling: draw the documents that look most like a target text collection.

Runs of one to three words fall into a fixed number of buckets. How much more often a bucket occurs in the target
than in the documents gives it a gain, and a document weighs the sum of its buckets' gains. Random noise that
depends on the document's id alone is added, so that the highest scores are a sample without replacement in which a
document's chance follows its weight.

The documents drawn are those above an exact cutoff. It is found without a global sort: every partition names the
median of its scores that are still in question, the median of these medians weighted by their numbers splits all
of them, and at least a quarter falls away each time. Only the winners are sorted.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solstice.llm.texts import BLOCK_BYTES, id_and_text, saved

# On UTF-8 with A-Z in lower case: everything but ASCII signs and white space.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
BUCKETS = 10_000
SHIFTS = 64  # lengths for which checksums are put together by one look-up
REMEMBERED_WORDS = 100_000
# With so few scores in question the driver picks the cutoff itself.
FEW = 20_000


@lru_cache(maxsize=1)
def shift_tables() -> np.ndarray:
    """[length, byte, value]: what each byte of a CRC-32 becomes once ``length`` more bytes have gone through it."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, step >> 1 ^ np.uint32(0xEDB88320), step >> 1)
    tables = np.empty((SHIFTS + 1, 4, 256), np.uint32)
    tables[0] = np.arange(256, dtype=np.uint32) << (np.arange(4, dtype=np.uint32) * 8)[:, None]
    for i in range(SHIFTS):
        tables[i + 1] = tables[i] >> 8 ^ step[tables[i] & 255]
    return tables


def appended(crc: np.ndarray, more: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings put together, from that of each and the length of the second."""
    tables, left = shift_tables(), length.copy()
    while True:
        now = np.minimum(left, SHIFTS)
        crc = tables[now, 0, crc & 255] ^ tables[now, 1, crc >> 8 & 255] ^ tables[now, 2, crc >> 16 & 255] ^ tables[now, 3, crc >> 24]
        left -= now
        if not left.any():
            return crc ^ more


class Words(dict):
    """Numbers words as they come; ``alone`` and ``after`` are the checksums of each and of a space before it."""

    def __init__(self) -> None:
        self.alone, self.after, self.size = (np.zeros(1024, t) for t in (np.uint32, np.uint32, np.int64))

    def __missing__(self, word: bytes) -> int:
        i = len(self)
        if i == len(self.alone):
            self.alone, self.after, self.size = (np.concatenate([a, np.zeros_like(a)]) for a in (self.alone, self.after, self.size))
        self.alone[i], self.after[i], self.size[i] = zlib.crc32(word), zlib.crc32(b" " + word), len(word)
        self[word] = i
        return i


def word_numbers(text: str, words: Words) -> np.ndarray:
    """The numbers of a text's words, in order. A very long text is read in stretches, so that its words are never
    all held at once."""
    data, found, at = text.encode().lower(), [np.zeros(0, np.int64)], 0
    while at < len(data):
        stop = at + BLOCK_BYTES
        while stop < len(data) and WORD.match(data, stop):  # on to the end of the word
            stop = WORD.match(data, stop).end()
        stretch = WORD.findall(data[at:stop])
        found.append(np.fromiter(map(words.__getitem__, stretch), np.int64, len(stretch)))
        at = stop
    return np.concatenate(found)


def text_buckets(numbers: np.ndarray, words: Words, buckets: int) -> np.ndarray:
    """The bucket of every run of one to three words."""
    one, after, size = words.alone[numbers], words.after[numbers], words.size[numbers]
    two = appended(one[:-1], after[1:], size[1:] + 1) if len(one) > 1 else one[:0]
    three = appended(two[:-1], after[2:], size[2:] + 1) if len(one) > 2 else one[:0]
    return np.concatenate([one, two, three]) % np.uint32(buckets)


def _each_text(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[tuple[pa.RecordBatch, Iterator[tuple[int, np.ndarray]]]]:
    """Each batch with (number of words, buckets) of its texts."""
    words = Words()

    def read(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        nonlocal words
        for text in texts:
            if len(words) > REMEMBERED_WORDS:
                words = Words()
            numbers = word_numbers(text.as_py(), words)
            yield len(numbers), text_buckets(numbers, words, buckets)

    for batch in batches:
        yield batch, read(batch.column("text"))


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts; as long as there are buckets, however many texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, texts in _each_text(batches, buckets):
            for _, found in texts:
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in id_and_text(docs).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more frequent each bucket is in the target, one added to every count."""
    n, s, t = len(source), float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n)))) for a, b in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _each_text(batches, len(gain)):
            rows = np.array([(n, len(found), gain[found].sum()) for n, found in texts], np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(rows[:, i]) for i in range(3))], ["doc_id", "n_words", "n_features", "weight"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def noise(seed: int) -> Column:
    """Gumbel noise in thousandths, the same for a document whatever else is in the table."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def _ahead(score: np.ndarray, doc: np.ndarray, cut: tuple[int, int]) -> np.ndarray:
    return (score > cut[0]) | ((score == cut[0]) & (doc <= cut[1]))


def _medians(keys: DataFrame, low: tuple[int, int] | None, high: tuple[int, int] | None, cut: tuple[int, int] | None) -> list:
    """Per partition, and side of ``cut``, the number and the median of the keys after ``low`` up to ``high``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[], []]
        for batch in batches:
            score, doc = (batch.column(c).to_numpy() for c in ("score", "doc_id"))
            asked = np.ones(len(score), bool)
            if low:
                asked &= ~_ahead(score, doc, low)
            if high:
                asked &= _ahead(score, doc, high)
            first = _ahead(score, doc, cut) if cut else asked
            for side, rows in enumerate((asked & first, asked & ~first)):
                held[side].append((score[rows], doc[rows]))
        out = []
        for side, parts in enumerate(held):
            score, doc = (np.concatenate([np.zeros(0, np.int64), *(p[i] for p in parts)]) for i in range(2))
            if len(score):
                middle = np.lexsort((doc, -score))[(len(score) - 1) // 2]
                out.append((side, len(score), score[middle], doc[middle]))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out, strict=True) if out else ([],) * 4)], ["side", "n", "score", "doc_id"])

    return keys.mapInArrow(run, "side long, n long, score long, doc_id long").collect()


def cutoff(keys: DataFrame, count: int) -> tuple[int, int] | None:
    """The ``count``-th key (score, doc_id) of ``keys``, higher scores first and then smaller ids; None for none.

    Each pass over the keys brings one row per partition and side to the driver. ``keys`` should be written down.
    """
    if count <= 0:
        return None
    low = high = cut = None
    while True:
        found = _medians(keys, low, high, cut)
        sizes = [sum(r["n"] for r in found if r["side"] == side) for side in (0, 1)]
        if cut:
            if count <= sizes[0]:
                side, high = 0, cut
            else:
                side, low, count = 1, cut, count - sizes[0]
        else:
            side = 0
        medians = sorted((-r["score"], r["doc_id"], r["n"]) for r in found if r["side"] == side)
        if sizes[side] <= FEW:
            break
        half, before = sizes[side] / 2, 0
        for minus, doc, n in medians:
            before += n
            if before >= half:
                break
        if (-minus, doc) == high:  # everything in question up to here is one repeated key
            return high
        cut = (-minus, doc)
    rest = keys
    for edge, keep in ((low, False), (high, True)):
        if edge:
            ahead = (F.col("score") > edge[0]) | ((F.col("score") == edge[0]) & (F.col("doc_id") <= edge[1]))
            rest = rest.filter(ahead if keep else ~ahead)
    left = sorted((-r["score"], r["doc_id"]) for r in rest.select("score", "doc_id").collect())
    return -left[count - 1][0], left[count - 1][1]


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, buckets: int = BUCKETS) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every row; rank is 1, 2, 3 ... for those drawn, else null.

    Of the N rows with at least ``least_words`` words the ``percent`` hundredths of N with the highest scores are
    drawn, ties going to the smaller doc_id. Null and empty texts have no features and weigh 0. Rows without a
    doc_id are scored but never drawn; of rows that repeat a doc_id at the cutoff only as many are drawn as fit.
    """
    gain = gains(bucket_counts(docs, buckets), bucket_counts(target.select(F.lit(0).alias("doc_id"), "text"), buckets))
    scored = saved(weigh(docs, gain).withColumn("score", F.col("weight") + noise(seed)), "scores")
    asked = scored.filter((F.col("n_words") >= least_words) & F.col("doc_id").isNotNull())
    count = percent * asked.count() // 100
    cut = cutoff(asked.select("score", "doc_id"), count)
    columns = ["doc_id", "n_features", "weight", "score"]
    if cut is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    ahead = (F.col("score") > cut[0]) | ((F.col("score") == cut[0]) & (F.col("doc_id") <= cut[1]))
    drawn = F.coalesce((F.col("n_words") >= least_words) & ahead, F.lit(False))
    ranked = ranks(scored.filter(drawn).select(*columns)).withColumn("rank", F.when(F.col("rank") <= count, F.col("rank")))
    return scored.filter(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")).unionByName(ranked)


def ranks(winners: DataFrame) -> DataFrame:
    """Adds ``rank`` in the order of score and doc_id: sorted in ranges, each numbered from where the last ended."""
    order = [F.desc("score"), F.asc("doc_id")]
    ranges = saved(winners.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "winners")
    sizes = {r["range"]: r["n"] for r in ranges.groupBy("range").agg(F.count(F.lit(1)).alias("n")).collect()}
    starts, total = [], 0
    for r in sorted(sizes):
        starts.append((r, total))
        total += sizes[r]
    first = winners.sparkSession.createDataFrame(starts, "range int, start long")
    within = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return ranges.withColumn("rank", within).join(F.broadcast(first), "range").withColumn("rank", F.col("rank") + F.col("start")).drop("range", "start")
