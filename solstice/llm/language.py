"""Language identification by a bidirectional gated recurrent network over bytes.

Two small recurrent layers read each window of a text from both ends; every byte gets its own
distribution over languages and a text's probabilities are the mean over its bytes. The network is
trained here, in numpy, by backpropagation through time on a bounded sample of labelled texts; texts
are then labelled whole, in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solstice.llm.texts import blocks, id_and_text, only_ids, saved

UNKNOWN = "und"
# Bytes read in one go; the state starts anew in each window, so a text of any length is many short rows.
WINDOW = 64
UNITS = 8
# Bounds of the training sample: texts per language, and characters of an excerpt from each.
TEXTS_PER_LANGUAGE = 400
EXCERPT_CHARS = 1000
STEPS = 400
BATCH = 192


@dataclass
class Network:
    """Weights of the recurrent layers, first by part (update gate, reset gate, candidate state), then
    by reading direction: a table with a row per byte and a recurrent matrix. Then the output layer."""

    languages: list[str]
    table: np.ndarray
    recurrent: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.table, self.recurrent, self.out, self.bias]


def fresh_network(languages: list[str], units: int, seed: int) -> Network:
    rng = np.random.default_rng(seed)

    def normal(*shape: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    return Network(languages, normal(3, 2, 256, units, scale=0.3), normal(3, 2, units, units, scale=units**-0.5),
                   normal(2, units, len(languages), scale=units**-0.5), np.zeros(len(languages), np.float32))


def logistic(x: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(-x)), in place."""
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def reading_order(windows: np.ndarray) -> np.ndarray:
    """Bytes by time and direction; the second reader starts at the end."""
    return np.stack([windows.T, windows.T[::-1]], axis=1).astype(np.intp)


def forward(net: Network, windows: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """States after every byte read, shape (time, direction, windows, units).

    ``windows`` holds bytes, shape (windows, time). With ``keep`` the values that the gradient needs
    are returned too.
    """
    n, time = windows.shape
    read = reading_order(windows)
    states = np.empty((time, 2, n, net.recurrent.shape[-1]), net.table.dtype)
    h = np.zeros_like(states[0])
    tape = []
    for t in range(time):
        gates = np.matmul(h, net.recurrent[:2])
        candidate = np.empty_like(h)
        for d in (0, 1):
            for gate in (0, 1):
                gates[gate, d] += net.table[gate, d].take(read[t, d], axis=0)
            net.table[2, d].take(read[t, d], axis=0, out=candidate[d], mode="clip")
        update, reset = logistic(gates)
        held = reset * h
        candidate += np.matmul(held, net.recurrent[2])
        candidate *= 2  # tanh(x) is 2 / (1 + exp(-2x)) - 1, which numpy computes faster
        logistic(candidate)
        candidate *= 2
        candidate -= 1
        if keep:
            tape.append((h, update, reset, held, candidate))
        np.subtract(candidate, h, out=states[t])
        states[t] *= update
        states[t] += h
        h = states[t]
    return states, tape


def byte_probabilities(net: Network, states: np.ndarray) -> np.ndarray:
    """Distribution over languages at every byte, shape (languages, time, windows)."""
    time, _, n, units = states.shape
    ahead, back = (np.ascontiguousarray(x).reshape(-1, units) for x in (states[:, 0], states[::-1, 1]))
    logits = net.out[0].T @ ahead.T + net.out[1].T @ back.T + net.bias[:, None]
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=0)
    return logits.reshape(-1, time, n)


def gradients(net: Network, windows: np.ndarray, target: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean cross-entropy over all bytes and its gradient, by backpropagation through time."""
    n, time = windows.shape
    states, tape = forward(net, windows, keep=True)
    delta = byte_probabilities(net, states).transpose(1, 2, 0).copy()
    loss = float(-np.log(delta[:, np.arange(n), target] + 1e-9).mean())
    delta[:, np.arange(n), target] -= 1
    delta /= n * time
    table, recurrent, out, bias = (np.zeros_like(w) for w in net.weights())
    out[0] = np.tensordot(states[:, 0], delta, ((0, 1), (0, 1)))
    out[1] = np.tensordot(states[::-1, 1], delta, ((0, 1), (0, 1)))
    bias[:] = delta.sum(axis=(0, 1))
    from_out = np.stack([delta @ net.out[0].T, (delta @ net.out[1].T)[::-1]], axis=1)
    read = reading_order(windows)
    later = np.zeros_like(states[0])
    back = net.recurrent.transpose(0, 1, 3, 2)
    for t in range(time - 1, -1, -1):
        h, update, reset, held, candidate = tape[t]
        dh = later + from_out[t]
        inner = np.empty((3, *h.shape), h.dtype)
        inner[2] = dh * update * (1 - candidate * candidate)
        dheld = np.matmul(inner[2], back[2])
        inner[0] = dh * (candidate - h) * update * (1 - update)
        inner[1] = dheld * h * reset * (1 - reset)
        later = dh * (1 - update) + dheld * reset + np.matmul(inner[:2], back[:2]).sum(axis=0)
        recurrent[:2] += np.matmul(h.transpose(0, 2, 1), inner[:2])
        recurrent[2] += np.matmul(held.transpose(0, 2, 1), inner[2])
        for d in (0, 1):
            seen = np.zeros((256, n), h.dtype)
            seen[read[t, d], np.arange(n)] = 1
            table[:, d] += seen @ inner[:, d]
    return loss, [table, recurrent, out, bias]


def train(texts: list[bytes], labels: list[str], units: int = UNITS, steps: int = STEPS, seed: int = 7) -> Network:
    """Fit a network by Adam on random windows, every language equally often."""
    languages = sorted(set(labels))
    net = fresh_network(languages, units, seed)
    rng = np.random.default_rng(seed + 1)
    pools = []
    for language in languages:
        joined = np.frombuffer(b" ".join(t for t, k in zip(texts, labels, strict=True) if k == language), np.uint8)
        pools.append(np.resize(joined, max(len(joined), WINDOW + 1)))
    first, second = [np.zeros_like(w) for w in net.weights()], [np.zeros_like(w) for w in net.weights()]
    for step in range(1, steps + 1):
        target = rng.integers(0, len(languages), BATCH)
        at = [int(rng.integers(0, len(pools[k]) - WINDOW)) for k in target]
        windows = np.stack([pools[k][a: a + WINDOW] for k, a in zip(target, at, strict=True)])
        _, g = gradients(net, windows, target)
        norm = np.sqrt(sum(float((x * x).sum()) for x in g))
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, x, m, v in zip(net.weights(), g, first, second, strict=True):
            x *= min(1.0, 1.0 / (norm + 1e-9))
            m += 0.1 * (x - m)
            v += 0.01 * (x * x - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return net


def text_probabilities(net: Network, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mean distribution over the bytes of each text; ``ends`` are the texts' offsets in ``data``.

    Every byte is labelled once. Texts are cut into windows; the last window of a text is filled up
    with blanks, which are not counted.
    """
    lengths = np.diff(ends)
    counts = -(-lengths // WINDOW)
    text = np.repeat(np.arange(len(lengths)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = ends[:-1][text] + nth * WINDOW
    left = np.minimum(ends[1:][text] - start, WINDOW)
    sums = np.zeros((len(lengths), len(net.languages)))
    padded = np.concatenate([data, np.full(WINDOW, 32, np.uint8)])
    position = np.arange(WINDOW)
    for i in range(0, len(text), 1024):
        part = slice(i, i + 1024)
        counted = position < left[part, None]
        windows = np.where(counted, padded[start[part, None] + position], 32).astype(np.uint8)
        p = byte_probabilities(net, forward(net, windows)[0])
        np.add.at(sums, text[part], np.einsum("ktn,nt->nk", p, counted.astype(np.float32)))
    return sums / np.maximum(lengths, 1)[:, None]


def training_sample(docs: DataFrame, learn: Column, texts_per_language: int) -> tuple[list[bytes], list[str]]:
    """Excerpts of up to ``texts_per_language`` labelled texts of each language, picked by a hash of the id."""
    labelled = docs.filter(learn & F.col("lang").isNotNull()).select("doc_id", F.col("lang").cast("string").alias("lang"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = labelled.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= texts_per_language).select("doc_id")
    chosen = only_ids(docs.filter(learn & F.col("lang").isNotNull()), saved(picked.distinct(), "language-sample"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.char_length(text) - EXCERPT_CHARS, F.lit(1))) + 1
    rows = chosen.select(F.substring(text, start, F.lit(EXCERPT_CHARS)).alias("text"), F.col("lang").cast("string").alias("lang"))
    rows = sorted((r["lang"], r["text"].encode()) for r in rows.filter("text <> ''").collect())
    return [t for _, t in rows], [k for k, _ in rows]


def identify(docs: DataFrame, learn: Column, texts_per_language: int = TEXTS_PER_LANGUAGE) -> DataFrame:
    """doc_id, lang_pred and score for every row of ``docs``.

    ``learn`` marks rows whose ``lang`` may be learned from. Predictions read the text alone. A null or
    empty text, or one without a letter, is "und" with score 0; so is every text if nothing can be
    learned. Long texts count whole. Repeated rows get equal results.
    """
    texts, labels = training_sample(docs, learn, texts_per_language)
    net = train(texts, labels) if texts else None
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for part, data, ends in blocks(batches):
            letters = part.column("has_letter").to_numpy(zero_copy_only=False)
            if net is None:
                best, score, names = np.zeros(len(letters), int), np.zeros(len(letters)), [UNKNOWN]
            else:
                p = text_probabilities(net, data, ends)
                best, score, names = p.argmax(axis=1), p.max(axis=1), net.languages
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"),
                pa.array([names[k] if ok else UNKNOWN for k, ok in zip(best, letters, strict=True)], pa.string()),
                pa.array(np.where(letters, np.clip(score, 0, 1), 0.0), pa.float64()),
            ], ["doc_id", "lang_pred", "score"])

    rows = id_and_text(docs).withColumn("has_letter", F.col("text").rlike(r"\p{L}"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")
