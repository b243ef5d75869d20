"""Text quality by positive-unlabelled learning.

Trusted good texts are the positives; ordinary web text is unlabelled, a mixture of good and bad. A
small network on measures of form (symbols, capitals, repetition, word lengths) minimises the
non-negative unbiased estimate of the classification risk, which needs the share of good texts among
the unlabelled: the class prior, itself estimated from the two samples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solstice.llm.texts import RollingHash, blocks, byte_values, id_and_text, only_ids, saved

# Bound of each of the two training samples, in texts.
SAMPLE = 6000
HIDDEN = 16
STEPS = 1500

MEASURES = ["log_bytes", "capitals", "digits", "blanks", "ends_of_line", "sentence_marks", "other_symbols", "symbols_after_letters",
            "non_ascii", "word_bytes", "log_words", "distinct_words", "repeated_neighbours", "distinct_lines", "empty"]


def measures(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of ``MEASURES`` per text; ``ends`` are the texts' offsets in ``data``. Empty texts give
    zeros and a one for ``empty``."""
    n = len(ends) - 1
    size = np.diff(ends)
    per_byte = 1 / np.maximum(size, 1)

    def total(flags: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[ends[1:]] - sums[ends[:-1]]

    kind = np.full(256, 5, np.uint8)  # 5: other symbols
    kind[128:] = 0
    kind[97:123] = 0
    kind[65:91] = 1
    kind[48:58] = 2
    kind[[9, 11, 12, 13, 32]] = 3
    kind[10] = 6
    kind[[ord(c) for c in ".,;:'-?\"()"]] = 4
    kinds = kind[data]
    blank = (kinds == 3) | (kinds == 6)
    letters = kinds <= 1
    after = np.zeros(len(data), bool)
    after[1:] = (kinds[1:] == 5) & letters[:-1]

    def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and texts of the stretches where ``inside`` holds, cut where texts meet."""
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        meeting = ends[1:-1][ends[1:-1] < len(data)]
        begins[meeting] = inside[meeting]
        at = np.flatnonzero(begins)
        stops[:-1] &= ~inside[1:] | begins[1:]
        return at, np.flatnonzero(stops) + 1, np.searchsorted(ends, at, "right") - 1

    hashes = RollingHash(data, byte_values())

    def distinct(start: np.ndarray, stop: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stretches, different stretches, and stretches equal to the one before, per text."""
        h = hashes.of(start, stop)
        same = np.zeros(len(h), bool)
        same[1:] = (h[1:] == h[:-1]) & (text[1:] == text[:-1])
        key = np.sort((text.astype(np.uint64) << np.uint64(44)) | (h >> np.uint64(20)))
        first = np.ones(len(key), bool)
        first[1:] = key[1:] != key[:-1]
        return (np.bincount(text, minlength=n), np.bincount((key[first] >> np.uint64(44)).astype(np.int64), minlength=n),
                np.bincount(text[same], minlength=n))

    words, different, repeated = distinct(*runs(~blank))
    lines, different_lines, _ = distinct(*runs(kinds != 6))
    letter_count = np.maximum(total(letters), 1)
    return np.column_stack([
        np.log1p(size), total(kinds == 1) / letter_count, total(kinds == 2) * per_byte, total(kinds == 3) * per_byte,
        total(kinds == 6) * per_byte, total(kinds == 4) * per_byte, total(kinds == 5) * per_byte,
        total(after) / np.maximum(words, 1), total(data >= 128) * per_byte, (size - total(blank)) / np.maximum(words, 1),
        np.log1p(words), different / np.maximum(words, 1), repeated / np.maximum(words, 1),
        different_lines / np.maximum(lines, 1), size == 0,
    ]).astype(np.float32)


@dataclass
class Scorer:
    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def logit(self, rows: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh(np.clip((rows - self.centre) / self.scale, -8, 8) @ w1 + b1) @ w2 + b2[0]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability that a text is good."""
        return 1 / (1 + np.exp(-np.clip(self.logit(rows), -40, 40)))


def fit(good: np.ndarray, mixed: np.ndarray, prior: float | None, steps: int = STEPS, seed: int = 3) -> Scorer:
    """Minimise the non-negative unbiased risk of good against bad texts.

    With a share ``prior`` of good texts in ``mixed``, the risk on bad texts is that of calling
    everything mixed bad, less ``prior`` times that of calling good texts bad. Where this difference
    falls below zero the network has begun to learn the sample by heart, and the step goes back up. A
    prior of None tells the samples themselves apart, which estimates the prior.
    """
    rng = np.random.default_rng(seed)
    both = np.concatenate([good, mixed]).astype(np.float64)
    scorer = Scorer(both.mean(axis=0), both.std(axis=0) + 1e-6, [
        rng.normal(0, 0.3, (both.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, HIDDEN), np.zeros(1)])
    x = np.clip((both - scorer.centre) / scorer.scale, -8, 8)
    is_good = np.arange(len(x)) < len(good)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in scorer.weights]
    for step in range(1, steps + 1):
        w1, b1, w2, b2 = scorer.weights
        hidden = np.tanh(x @ w1 + b1)
        p = 1 / (1 + np.exp(-np.clip(hidden @ w2 + b2[0], -40, 40)))
        call_good, call_bad = p - 1, p  # slopes of the logistic loss for either label
        if prior is None:
            slope = np.where(is_good, call_good / len(good), call_bad / len(mixed))
        else:
            losses = -np.log(np.maximum(1 - p, 1e-12))
            on_bad = losses[~is_good].mean() - prior * losses[is_good].mean()
            bad_part = np.where(is_good, -prior * call_bad / len(good), call_bad / len(mixed))
            slope = np.where(is_good, prior * call_good / len(good), 0) + bad_part if on_bad >= 0 else -bad_part
        back = np.outer(slope, w2) * (1 - hidden**2)
        grads = [x.T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ slope + 1e-4 * w2, np.array([slope.sum()])]
        for w, g, (m, v) in zip(scorer.weights, grads, moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.02 * (1 - 0.9 * step / steps) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return scorer


def counts_above(docs: DataFrame, ranker: Scorer, cuts: np.ndarray) -> tuple[np.ndarray, int]:
    """How many of all texts rank at or above each of the ascending ``cuts``, and how many there are."""
    shared = docs.sparkSession.sparkContext.broadcast((ranker, cuts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranker, cuts = shared.value
        counts = np.zeros(len(cuts) + 1, np.int64)
        for _, data, ends in blocks(batches):
            passed = np.searchsorted(cuts, ranker.logit(measures(data, ends)), "right")
            counts += np.bincount(passed, minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["passed", "n"])

    histogram = id_and_text(docs).mapInArrow(run, "passed long, n long").groupBy("passed").agg(F.sum("n").alias("n"))
    counts = np.zeros(len(cuts) + 1, np.int64)
    for row in histogram.collect():  # one row for each cut
        counts[row["passed"]] = row["n"]
    return counts[::-1].cumsum()[::-1][1:], int(counts.sum())


def estimate_prior(of_good: np.ndarray, cuts: np.ndarray, above: np.ndarray, total: int) -> float:
    """Share of good texts among the ``total`` unlabelled ones, ``above`` of which rank at or above each cut.

    Among the texts that look best, nearly all are good; there the unlabelled texts are as dense as the
    good ones, times the prior. The estimate is the lowest such ratio over all cuts of the ranking,
    with an allowance for chance that grows as a cut leaves fewer texts.
    """
    share_good = 1 - np.searchsorted(np.sort(of_good), cuts) / len(of_good)
    share_mixed = above / total
    chance = np.sqrt(np.log(200) / 2) * (len(of_good) ** -0.5 + total ** -0.5)
    best = np.argmin((share_mixed + chance) / share_good)
    return float(np.clip(share_mixed[best] / share_good[best], 0.02, 0.98))


def measured(docs: DataFrame) -> DataFrame:
    """doc_id and the measures of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, ends in blocks(batches):
            rows = measures(data, ends)
            flat = pa.array(rows.ravel(), pa.float32())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), flat)],
                ["doc_id", "measures"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, measures array<float>")


def learn(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = SAMPLE) -> Scorer | None:
    """Fit a scorer on up to ``sample`` good texts and as many unlabelled ones, picked by a hash of the id.

    The share of good texts is estimated from all usable texts but those that taught the ranking.
    ``labels`` has doc_id and quality (1 for good). ``usable`` is a condition on doc_id: rows outside
    it are neither learned from nor seen. None if there is no good or no other text.
    """
    graded = labels.filter(usable & (F.col("quality") == 1)).select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    trusted = graded.join(docs.filter(usable).select(F.col("doc_id").cast("long").alias("doc_id")).distinct(), "doc_id")
    good = trusted.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    web = docs.filter(usable & F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    mixed = web.orderBy(F.xxhash64(F.lit("web"), F.col("doc_id")), "doc_id").limit(sample)
    picked = saved(good.withColumn("good", F.lit(True)).unionByName(mixed.withColumn("good", F.lit(False))), "quality-sample")
    rows = measured(only_ids(docs, picked.select("doc_id").distinct())).join(F.broadcast(picked), "doc_id")
    found = sorted((r["good"], r["doc_id"], r["measures"]) for r in rows.collect())
    good_rows = np.array([m for g, _, m in found if g], np.float64)
    mixed_ids, mixed_rows = [i for g, i, _ in found if not g], np.array([m for g, _, m in found if not g], np.float64)
    if len(good_rows) < 2 or len(mixed_rows) < 2:
        return None
    half_good, half_mixed = len(good_rows) // 2, len(mixed_rows) // 2
    ranker = fit(good_rows[:half_good], mixed_rows[:half_mixed], None, STEPS // 3)
    of_good = ranker.logit(good_rows[half_good:])
    cuts = np.quantile(of_good, np.linspace(0, 0.95, 96))
    taught = picked.filter(~F.col("good") & (F.col("doc_id") < mixed_ids[half_mixed]))
    rest = only_ids(docs.filter(usable & F.col("doc_id").isNotNull()), taught, "left_anti")
    return fit(good_rows, mixed_rows, estimate_prior(of_good, cuts, *counts_above(rest, ranker, cuts)))


def score(docs: DataFrame, scorer: Scorer | None) -> DataFrame:
    """doc_id, score and predicted (1 from a score of one half) for every row.

    Only the text counts. Null texts are empty texts, which are scored like any other; without a
    scorer every text scores one half.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value
        for part, data, ends in blocks(batches):
            p = np.full(len(ends) - 1, 0.5) if scorer is None else scorer.score(measures(data, ends))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(p, pa.float64())], ["doc_id", "score"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, scorer: Scorer | None) -> DataFrame:
    """The rows of ``docs``, all columns, that score at least one half; all of them without a scorer."""
    if scorer is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, ends in blocks(batches):
            yield part.filter(pa.array(shared.value.score(measures(data, ends)) >= 0.5))

    return docs.mapInArrow(run, docs.schema)
