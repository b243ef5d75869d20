"""Documents whose sets of word n-grams are nearly equal, found by parity sketches.

A set of n-grams has a sketch: every n-gram flips one bit of a long row of bits. Each element in which
two sets differ changes at most one bit, so the Hamming distance of two sketches never exceeds the
number of differing elements. Sets that are similar enough differ in at most d elements, which follows
from their sizes; with their sketches cut into more than d blocks, at least one block is equal. So the
documents of each band of sizes are joined on (band, block, content of the block), and the pairs found
are verified on the sets themselves. A block's content travels as one 64-bit value, the combined keys of
its set bits.

Equal sets are one class from the start. Within a group that shares a block only the pairs with its
first document are looked at first; once their links have formed components, the pairs of the group that
are still apart follow, compared by their sketches inside tiles of bounded size. So no link between
different components is lost, large groups of near copies cost one comparison per document, and
documents that merely share a passage never leave their tile as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solstice.llm.components import components
from solstice.llm.texts import RollingHash, blocks, byte_values, id_and_text, mix, only_ids, saved

# Ratio of the largest to the smallest size of the smaller set in a band: wider bands have more blocks,
# narrower ones put a document into more bands.
BAND = 1.4
# The lowest bits of a key tell its band.
BAND_BITS = np.uint64(63)
# Documents compared with each other at once.
TILE = 4096
# How many of a document's preceding keys travel with it, to tell pairs that another key has brought already.
EARLIER = 8
BLANKS = np.zeros(256, bool)
BLANKS[[9, 10, 11, 12, 13, 32]] = True
PLACES = mix(np.arange(1, 65, dtype=np.uint64))


def word_sets(data: np.ndarray, ends: np.ndarray, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``words``-grams; ``ends`` are the texts' offsets in ``data``.

    Words are what white space separates, with A-Z in lower case. A text of fewer words is one n-gram, one
    without words an empty set.
    """
    inside = ~BLANKS[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    meeting = ends[1:-1][ends[1:-1] < len(data)]
    begins[meeting] = inside[meeting]
    stops[:-1] &= ~inside[1:] | begins[1:]
    start, stop = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = RollingHash(data, byte_values(fold_case=True)).of(start, stop)
    first = np.searchsorted(start, ends)
    grams = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        grams += hashes[k: k + len(grams)] * PLACES[k]
    grams = mix(grams)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= words:
            own = np.sort(grams[a: b - words + 1])
            out.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif b > a:
            out.append(mix((hashes[a:b] * PLACES[: b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def bands(size: int, percent: int) -> list[tuple[int, int]]:
    """(band, greatest difference) of every band in which a set of ``size`` may meet a similar one.

    Bands are ranges of the size of the smaller set, numbered upwards. Sets with a similarity of at
    least ``percent`` have sizes a <= b with percent * b <= 100 * a, and differ in at most
    a * (100 - percent) / percent elements.
    """
    found, low, band = [], 1, 0
    while low <= size:
        high = max(low, int(low * BAND))
        if percent * size <= 100 * high and (most := high * (100 - percent) // percent):
            found.append((band, most))
        low, band = high + 1, band + 1
    return found


def block_keys(elements: np.ndarray, percent: int) -> np.ndarray:
    """The join keys of one set (sorted distinct hashes): one per band and block of its sketch.

    Blocks with fewer than two elements would join unrelated sets. So there are ``spare`` more blocks
    than needed: with at most that many such weak blocks, one of the equal blocks is strong, and the
    weak ones are left out. A set with more of them has keys for all its blocks.
    """
    keys = []
    bits = mix(elements & np.uint64(0xFFFFFFFF))
    flips = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(bits)]) if len(bits) else np.zeros(1, np.uint64)
    for band, most in bands(len(elements), percent):
        spare = 2 + most // 12
        count = most + 1 + spare
        edges = (np.arange(count + 1, dtype=np.uint64) * np.uint64((1 << 64) // count)) if count > 1 else np.zeros(2, np.uint64)
        cut = np.searchsorted(elements, edges)
        cut[0], cut[-1] = 0, len(elements)
        strong = np.diff(cut) > 1
        content = flips[cut[1:]] ^ flips[cut[:-1]]
        name = mix(np.uint64(band << 24) + np.arange(count, dtype=np.uint64) + np.uint64(1))
        key = mix(content ^ name) & ~BAND_BITS | np.uint64(band)
        keys.append(key[strong] if count - strong.sum() <= spare else key)
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def short_sketch(elements: np.ndarray, most: int) -> bytes:
    """A parity sketch written out, with eight bits per element that may differ."""
    size = 64 * (1 + most // 8)
    return np.packbits(np.bincount((mix(elements) % np.uint64(size)).astype(np.int64), minlength=size) & 1).tobytes()


def may_be_similar(size_a: np.ndarray, size_b: np.ndarray, distance: np.ndarray, percent: int) -> np.ndarray:
    """False where sizes or the distance of sketches rule out a similarity of ``percent`` hundredths."""
    both = size_a + size_b
    return (percent * np.maximum(size_a, size_b) <= 100 * np.minimum(size_a, size_b)) & ((100 + percent) * distance <= (100 - percent) * both)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)))


def set_sizes(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles and a 128-bit fingerprint of the set, for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, ends in blocks(batches):
            sets = word_sets(data, ends, words)
            prints = np.array([(s.sum(), mix(s ^ PLACES[9]).sum()) for s in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1])],
                ["doc_id", "n_shingles", "print1", "print2"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_shingles long, print1 long, print2 long")


def sketch_blocks(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id and key, one row per band and block of every document's sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, ends in blocks(batches):
            keys = [block_keys(s, percent) for s in word_sets(data, ends, words)]
            ids = np.repeat(part.column("doc_id").to_numpy(), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(ids)], ["key", "doc_id"])

    return id_and_text(docs).filter("doc_id IS NOT NULL").mapInArrow(run, "key long, doc_id long")


def shared_blocks(keys: DataFrame) -> DataFrame:
    """key, leader and doc_id of each key that several documents have; the leader is the smallest of them.

    Each partition is sorted and read as a stream, so a key may have any number of documents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_id, leader = None, None, None
        for batch in batches:
            key, doc = batch.column("key").to_numpy(), batch.column("doc_id").to_numpy()
            if not len(key):
                continue
            opens = np.ones(len(key), bool)
            opens[1:] = key[1:] != key[:-1]
            opens[0] = key[0] != last_key if last_key is not None else True
            again = np.zeros(len(key), bool)
            again[1:] = doc[1:] == doc[:-1]
            again[0] = doc[0] == last_id
            at = np.maximum.accumulate(np.where(opens, np.arange(len(key)), -1))
            leaders = np.where(at >= 0, doc[at], doc[0] if leader is None else leader)
            follows = ~opens & ~(again & ~opens)
            last_key, last_id, leader = key[-1], doc[-1], leaders[-1]
            yield pa.RecordBatch.from_arrays([pa.array(key[follows]), pa.array(leaders[follows]), pa.array(doc[follows])], ["key", "leader", "doc_id"])

    return keys.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(run, "key long, leader long, doc_id long")


def sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, band, size and sketch, one row per band that a document belongs to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, ends in blocks(batches):
            rows = [(i, band, len(s), short_sketch(s, most)) for i, s in zip(part.column("doc_id").to_pylist(), word_sets(data, ends, words), strict=True)
                    for band, most in bands(len(s), percent)]
            i, band, size, sketch = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int64()), pa.array(band, pa.int32()), pa.array(size, pa.int32()), pa.array(sketch, pa.binary())],
                                             ["doc_id", "band", "size", "sketch"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, band int, size int, sketch binary")


def likely_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of one tile, in different components, that sizes and sketches do not rule out.

    ``rows`` has key, tile, part, earlier, doc_id, component, size and sketch. Near copies share many keys:
    a pair that also shares one of the keys in ``earlier`` is left to that key, where it passes as well if it
    is a link. Documents of one part are compared in the tile of that part alone.
    """

    def compare(ids: np.ndarray, component: np.ndarray, size: np.ndarray, part: np.ndarray, earlier: np.ndarray,
                sketch: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        one_part = (part == part[0]).all()
        for i in range(len(ids) - 1):
            distance = np.bitwise_count(sketch[i + 1:] ^ sketch[i]).sum(axis=1, dtype=np.int64)
            good = i + 1 + np.flatnonzero(may_be_similar(size[i + 1:], size[i], distance, percent) & (component[i + 1:] != component[i])
                                          & (one_part | (part[i + 1:] != part[i])))
            known = earlier[i][earlier[i] != 0]
            if len(known) and len(good):
                good = good[~np.isin(earlier[good], known).any(axis=1)]
            if len(good):
                yield np.minimum(ids[i], ids[good]), np.maximum(ids[i], ids[good])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in chain(batches, [None]):
            parts = [*(held.to_batches() if held else []), *([batch] if batch else [])]
            if not parts:
                continue
            table = pa.Table.from_batches(parts)
            key, tile = table.column("key").to_numpy(), table.column("tile").to_numpy()
            cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]) | (tile[1:] != tile[:-1])) + 1).tolist(), len(key)]
            if batch is not None:  # the last tile may go on in the next batch
                held = table.slice(cuts[-2]).combine_chunks()
                cuts.pop()
            ids, component, size, part = (table.column(c).to_numpy() for c in ("doc_id", "component", "size", "part"))
            earlier = table.column("earlier").combine_chunks().flatten().to_numpy().reshape(-1, EARLIER)
            sketch = table.column("sketch").to_pylist()
            found = [pair for a, b in zip(cuts[:-1], cuts[1:], strict=True)
                     for pair in compare(ids[a:b], component[a:b], size[a:b].astype(np.int64), part[a:b], earlier[a:b],
                                         np.frombuffer(b"".join(sketch[a:b]), np.uint64).reshape(b - a, -1))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*found, strict=True)], ["a", "b"])

    return rows.repartition("key", "tile").sortWithinPartitions("key", "tile").mapInArrow(run, "a long, b long").distinct()


def verified(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets have a similarity of at least ``percent`` hundredths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, ends in blocks(batches):
            sets = word_sets(data, ends, words)
            offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            elements = pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), elements)], ["doc_id", "elements"])

    ids = saved(pairs.select(F.col("a").alias("doc_id")).unionAll(pairs.select("b")).distinct(), "compared")
    sets = id_and_text(only_ids(docs, ids)).mapInArrow(run, "doc_id long, elements array<long>")
    left, right = sets.toDF("a", "of_a"), sets.toDF("b", "of_b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(left, "a").join(right, "b").withColumn("common", common)
        .filter(100 * F.col("common") >= percent * (F.size("of_a") + F.size("of_b") - F.col("common")))
        .select("a", "b")
    )


def group_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every row.

    Two documents link if their sets of ``words``-grams have a Jaccard similarity of at least ``percent``
    hundredths; component_id is the smallest doc_id that links reach, itself included. Texts without
    words (null and empty ones too) have an empty set and link with nothing. Rows of one doc_id share
    their links. A row without doc_id has no component.
    """
    sizes = saved(set_sizes(docs, words), "set-sizes")
    named = sizes.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = saved(named.groupBy("print1", "print2").agg(F.min("doc_id").alias("first_id")), "set-classes")
    member = saved(named.join(classes, ["print1", "print2"]).select("doc_id", "first_id").distinct(), "set-members")
    copies = member.filter("doc_id <> first_id")
    single = only_ids(docs, copies.select("doc_id").distinct(), "left_anti")

    shared = saved(shared_blocks(sketch_blocks(single, words, percent)), "shared-blocks")
    ids = saved(shared.select("doc_id").unionAll(shared.select("leader")).distinct(), "sketched")
    sketched = saved(sketches(only_ids(single, ids), words, percent), "sketches")
    # With the first document of each shared block: every pair is a tile of its own.
    first = shared.groupBy("leader", "doc_id").agg(F.min("key").alias("key")).select(
        "key", F.xxhash64("leader", "doc_id").alias("tile"), F.explode(F.array("leader", "doc_id")).alias("doc_id"),
        F.lit(0).cast("long").alias("part"), F.array_repeat(F.lit(0).cast("long"), EARLIER).alias("earlier"))
    likely = likely_pairs(_with_sketch(first.withColumn("component", F.col("doc_id")), sketched), percent)
    links = saved(verified(single, saved(likely, "pairs"), words, percent), "links")
    apart = _with_sketch(_tiles(_still_apart(shared, saved(components(links), "components"))), sketched)
    links = links.unionAll(verified(single, saved(likely_pairs(apart, percent), "pairs"), words, percent))
    # Copies with the same set hang on the class's first document.
    reached = components(links.unionAll(copies.select(F.col("first_id").alias("a"), F.col("doc_id").alias("b"))))
    reached = reached.select(F.col("node").alias("__node"), "component")
    return sizes.join(reached, F.col("doc_id") == F.col("__node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _with_sketch(rows: DataFrame, sketched: DataFrame) -> DataFrame:
    of = sketched.select(F.col("doc_id").alias("__id"), F.col("band").alias("__band"), "size", "sketch")
    band = F.col("key").bitwiseAND(F.lit(int(BAND_BITS)))
    return rows.join(of, (F.col("doc_id") == F.col("__id")) & (band == F.col("__band"))).drop("__id", "__band")


def _still_apart(shared: DataFrame, found: DataFrame) -> DataFrame:
    """key, n, doc_id, component and the document's keys before this one (0: none), of every key whose ``n``
    documents are not all in one component yet."""
    members = shared.select("key", "doc_id").unionAll(shared.select("key", "leader").distinct())
    of = found.select(F.col("node").alias("__node"), "component")
    rows = saved(members.join(of, F.col("doc_id") == F.col("__node"), "left").select("key", "doc_id", F.coalesce("component", "doc_id").alias("component")), "block-components")
    mixed = rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("doc_id").orderBy("key")
    earlier = F.array(*[F.lag("key", k, 0).over(order) for k in range(1, EARLIER + 1)])
    return rows.join(mixed.filter("low < high AND n > 2").select("key", "n"), "key").withColumn("earlier", earlier)


def _tiles(rows: DataFrame) -> DataFrame:
    """Each key's ``n`` documents dealt into parts, and every two parts put together once as a tile."""
    parts = F.ceil(F.col("n") / (TILE // 2))
    part = F.pmod(F.xxhash64("doc_id"), parts)
    other = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    dealt = rows.withColumns({"parts": parts, "part": part}).withColumn("other", other)
    return dealt.withColumn("tile", F.least("part", "other") * F.col("parts") + F.greatest("part", "other")).drop("n", "parts", "other")


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns, less all but the smallest doc_id of each group of near copies."""
    groups = group_near_copies(docs, words, percent)
    return only_ids(docs, saved(groups.filter("doc_id <> component_id").select("doc_id").distinct(), "near-copies"), "left_anti")
