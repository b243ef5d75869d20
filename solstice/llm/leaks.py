"""Benchmark passages that leaked into documents, exactly or with small changes.

Benchmark items are cut into overlapping probes. A probe that occurs in a text with at most e edits
shares at least (length - q + 1 - q * e) of its q-grams with it, all on neighbouring diagonals (place in
the text less place in the probe). Each task counts shared q-grams in overlapping bands of diagonals,
keeps the bands that reach this bound, and settles them by a banded alignment. Nothing of the documents
is shuffled; the index of probes is broadcast in parts of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solstice.llm.texts import RollingHash, blocks, id_and_text, mix

Q = 10
# Items up to this length are one probe. In longer ones the probes start so close together that any 80
# characters of an item differ from some probe by three characters at an end, within the edits allowed.
PROBE = 80
STEP = 7
# Stretches of one item that are at most this far apart in a text are one leak.
JOINED = 40
# Share of a probe's characters that may be edited.
EDITS = 0.08
# By default, items below this length are too short to tell a leak from chance, and match nothing. From Q
# characters on, items can be searched; up to twice that length they only match exactly.
SHORTEST = 20
# Characters of benchmark text indexed at once. The index takes about 160 bytes for each, and six times as
# much while it is built.
INDEXED_CHARS = 400_000

FOLDED = np.array([ord(low) if len(low := chr(c).lower()) == 1 else c for c in range(0x10000)], np.uint32)
FOLDED[[9, 10, 11, 12, 13, 0xA0]] = 32
GRAM_VALUES = mix(np.arange(1, 0x10001, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


def characters(texts: list[str], apart: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case characters of all texts in one array, with ``apart`` zeros after each, and each text's
    start in it (one more than texts). Characters beyond the basic plane are told apart by 16 bits."""
    gap = "\0" * apart
    codes = np.frombuffer(gap.join([*texts, ""]).encode("utf-32-le", "replace"), np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(t) + apart for t in texts])]).astype(np.int64)
    return FOLDED[codes & 0xFFFF], starts


@dataclass
class Index:
    """Probes and where each of their q-grams occurs."""

    items: np.ndarray
    probes: np.ndarray
    lengths: np.ndarray
    edits: np.ndarray
    seen: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    probe: np.ndarray
    offset: np.ndarray

    @property
    def step(self) -> int:
        return int(self.edits.max()) + 1


def build_index(items: list[tuple[int, str]], shortest: int = SHORTEST) -> Index | None:
    if shortest < Q:
        raise ValueError(f"items below {Q} characters have no q-gram to be found by")
    owners, texts = [], []
    for item, text in items:
        if len(text) < shortest:
            continue
        last = max(0, len(text) - PROBE)
        for start in dict.fromkeys([*range(0, last, STEP), last]):
            owners.append(item)
            texts.append(text[start: start + PROBE])
    if not texts:
        return None
    codes, starts = characters(texts, 0)
    lengths = np.diff(starts)
    probes = np.zeros((len(texts), PROBE), np.uint32)
    inside = np.arange(PROBE) < lengths[:, None]
    probes[inside] = codes
    at = np.flatnonzero(np.arange(len(codes)) + Q <= np.repeat(starts[1:], lengths))
    owner = np.searchsorted(starts, at, "right") - 1
    grams = RollingHash(codes, GRAM_VALUES).of(at, at + Q)
    order = np.argsort(grams, kind="stable")
    different, first = np.unique(grams[order], return_index=True)
    bits = max(16, int(len(different) * 16).bit_length())
    seen = np.zeros(1 << bits, bool)
    seen[different >> np.uint64(64 - bits)] = True
    return Index(np.array(owners), probes, lengths, np.minimum((lengths * EDITS).astype(int), (lengths - Q) // Q), seen, different,
                 np.append(first, len(order)), owner[order].astype(np.int32), (at - starts[owner])[order].astype(np.int32))


def candidate_bands(index: Index, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(probe, lowest diagonal) of every band with enough shared q-grams; a band spans two steps."""
    if len(codes) < Q:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begin = np.arange(len(codes) - Q + 1)
    grams = RollingHash(codes, GRAM_VALUES).of(slice(0, len(begin)), slice(Q, len(codes) + 1))
    bits = len(index.seen).bit_length() - 1
    at = begin[index.seen[grams >> np.uint64(64 - bits)]]
    place = np.minimum(np.searchsorted(index.grams, grams[at]), len(index.grams) - 1)
    hit = index.grams[place] == grams[at]
    at, place = at[hit], place[hit]
    times = index.first[place + 1] - index.first[place]
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    entry = np.repeat(index.first[place], times) + nth
    probe = index.probe[entry].astype(np.int64)
    band = (np.repeat(at, times) - index.offset[entry] + PROBE) // index.step
    span = (len(codes) + 2 * PROBE) // index.step + 2
    keys, counts = np.unique(np.concatenate([probe * span + band + 1, probe * span + band]), return_counts=True)
    probe, band = keys // span, keys % span - 1
    enough = counts >= np.maximum(index.lengths[probe] - Q + 1 - Q * index.edits[probe], 1)
    return probe[enough], band[enough] * index.step - PROBE


def align(index: Index, codes: np.ndarray, probe: np.ndarray, lowest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits that turn each probe into a stretch of the text near its band, and where that ends."""
    width = 2 * index.step + 2 * int(index.edits.max()) + 1
    left = lowest - int(index.edits.max())
    diagonal = np.arange(width)
    cost = np.zeros((len(probe), width), np.int32)
    best, end = np.full(len(probe), 1 << 20), np.zeros(len(probe), np.int64)
    for i in range(PROBE):
        place = left[:, None] + diagonal + i
        text = np.where((place >= 0) & (place < len(codes)), codes[np.clip(place, 0, len(codes) - 1)], 0)
        step = cost + (text != index.probes[probe, i][:, None])
        step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(step - diagonal, axis=1) + diagonal
        done = index.lengths[probe] == i + 1
        best[done] = cost[done].min(axis=1)
        end[done] = left[done] + cost[done].argmin(axis=1) + i + 1
    return best, end


def find_in_texts(index: Index, texts: list[str]) -> list[tuple[int, int, int, int, int]]:
    """(text, item, start, end, edits) of every leaked stretch; touching stretches of one item are joined."""
    codes, starts = characters(texts, index.step)
    probe, lowest = candidate_bands(index, codes)
    found = []
    for part in range(0, len(probe), 4096):
        own = slice(part, part + 4096)
        edits, end = align(index, codes, probe[own], lowest[own])
        good = edits <= index.edits[probe[own]]
        p, end = probe[own][good], end[good]
        begin = np.maximum(end - index.lengths[p], 0)
        text = np.searchsorted(starts, (begin + end) // 2, "right") - 1
        size = starts[text + 1] - starts[text] - index.step
        found += zip(text.tolist(), index.items[p].tolist(), np.maximum(begin - starts[text], 0).tolist(),
                     np.minimum(end - starts[text], size).tolist(), edits[good].tolist(), strict=True)
    joined: list[list[int]] = []
    for text, item, start, end, edits in sorted(found):
        if joined and joined[-1][:2] == [text, item] and start <= joined[-1][3] + JOINED:
            joined[-1][3:] = [max(joined[-1][3], end), max(joined[-1][4], edits)]
        else:
            joined.append([text, item, start, end, edits])
    return [tuple(j) for j in joined]


def indexes(benchmark: DataFrame, indexed_chars: int, shortest: int) -> Iterator[Index]:
    """Indexes of parts of the benchmark, each of about ``indexed_chars`` characters at most."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).filter("text IS NOT NULL").distinct()
    total = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    parts = -(-total // indexed_chars)
    for k in range(parts):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k)
        index = build_index(sorted((-1 if r["item_id"] is None else r["item_id"], r["text"]) for r in own.collect()), shortest)
        if index is not None:
            yield index


def find_leaks(docs: DataFrame, benchmark: DataFrame, indexed_chars: int = INDEXED_CHARS, shortest: int = SHORTEST) -> DataFrame:
    """doc_id, item_id, start, end (characters, end exclusive) and edits of every leaked passage.

    A document without a leak gives no row. ``edits`` is the most found in one probe. Case and kind of
    white space do not matter. Null and empty texts on either side match nothing; repeated rows give
    repeated results; without items there is no result; an item without id is -1. A benchmark beyond
    ``indexed_chars`` characters is searched in parts, each by its own pass over the documents. Items with
    fewer than ``shortest`` characters are not searched for.
    """
    schema = "doc_id long, item_id long, start int, end int, edits int"
    out = docs.sparkSession.createDataFrame([], schema)
    for index in indexes(benchmark, indexed_chars, shortest):
        out = out.unionAll(_search(docs, index, schema))
    return out


def _search(docs: DataFrame, index: Index, schema: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, _ in blocks(batches):
            ids = part.column("doc_id").to_pylist()
            rows = find_in_texts(shared.value, part.column("text").to_pylist())
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[t] for t in columns[0]], pa.int64()), pa.array(columns[1], pa.int64()), *(pa.array(c, pa.int32()) for c in columns[2:])],
                ["doc_id", "item_id", "start", "end", "edits"])

    return id_and_text(docs).mapInArrow(run, schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame, indexed_chars: int = INDEXED_CHARS, shortest: int = SHORTEST) -> DataFrame:
    """The rows of ``docs``, all columns, that hold no benchmark passage."""
    for index in indexes(benchmark, indexed_chars, shortest):
        docs = _clean_rows(docs, index)
    return docs


def _clean_rows(docs: DataFrame, index: Index) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, _ in blocks(batches):
            found = find_in_texts(shared.value, [t or "" for t in part.column("text").to_pylist()])
            clean = np.ones(part.num_rows, bool)
            clean[[text for text, *_ in found]] = False
            yield part.filter(pa.array(clean))

    return docs.mapInArrow(run, docs.schema)
