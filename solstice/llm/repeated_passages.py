"""Removal of every long string of bytes that occurs more than once in a corpus.

Comparing all suffixes of a corpus with each other would mean sorting all of it, so equal strings are
first brought together. Every string of the given length has an anchor: its short substring with the
smallest hash. Equal strings have equal anchors, and neighbouring strings mostly share theirs, so a text
is covered by a few stretches, one per anchor. Anchors that occur once are done with. A stretch that
occurs twice as a whole is repeated throughout. What is left are stretches that share an anchor but not
all of their text, mostly at the ends of repeated passages: these are dealt into shards by anchor, and
each shard finds its repeated strings by a suffix array and the common prefixes of neighbours. An anchor
with very many different stretches is spread over several shards, whose different strings are merged
by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solstice.llm.suffix_arrays import common_prefixes, suffix_array
from solstice.llm.texts import SHIPPED_BYTES, RollingHash, blocks, byte_values, id_and_text, mix, saved
from solstice.sources.tables import bounded_broadcast

LENGTH = 200
ANCHOR = 32
# Different stretches of one anchor in a shard, and bytes of stretches sorted at once.
SHARD_STRETCHES = 2048
SORTED_BYTES = 1 << 20
# Tasks among which the repeats of an anchor within one block of texts are spread.
PARTS = 1024
# Tables of lists grow most when they are read into memory.
NESTED_BYTES = SHIPPED_BYTES // 8
PLACE_BITS = np.uint64(28)


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, in constant time each."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1: width - 1 + count])


def stretches(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, anchor, print, start, strings) of every stretch: ``strings`` strings of ``length`` bytes begin
    from ``start`` on and have the same anchor; ``print`` stands for the stretch's whole text and the
    anchor's place in it."""
    none = tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64))
    if len(data) < length:
        return none
    hashes = RollingHash(data, byte_values())
    grams = hashes.of(slice(0, len(data) - ANCHOR + 1), slice(ANCHOR, len(data) + 1))
    places = np.arange(len(grams), dtype=np.uint64)
    low = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    best = (smallest_in_windows((grams & ~low) | places, length - ANCHOR + 1) & low).astype(np.int64)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[: len(best)]
    whole = np.arange(len(best)) + length <= ends[1:][text]
    start = np.flatnonzero(whole)
    if not len(start):
        return none
    opens = np.ones(len(start), bool)
    opens[1:] = (best[start[1:]] != best[start[:-1]]) | (text[start[1:]] != text[start[:-1]])
    begin = start[opens]
    strings = np.diff(np.append(np.flatnonzero(opens), len(start)))
    anchor = best[begin]
    name = hashes.of(begin, begin + strings - 1 + length) ^ mix((anchor - begin).astype(np.uint64) << np.uint64(32) | strings.astype(np.uint64))
    return text[begin], grams[anchor], name, begin - ends[:-1][text[begin]], strings


def with_row(docs: DataFrame) -> DataFrame:
    """id_and_text, with a fingerprint of both that names the row."""
    return id_and_text(docs).withColumn("row", F.xxhash64("doc_id", "text"))


def anchored(docs: DataFrame, length: int) -> DataFrame:
    """The stretches of every text. Where a block of texts has an anchor several times, ``again`` is set
    and all but the first get a ``part`` above zero, which lets them go to different tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, ends in blocks(batches):
            text, anchor, name, start, strings = stretches(data, ends, length)
            _, first, group, times = np.unique(anchor, return_index=True, return_inverse=True, return_counts=True)
            place = np.arange(len(anchor))
            part_of = np.where(place == first[group], 0, 1 + place % PARTS) if len(anchor) else place
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(name.view(np.int64)), part.column("row").take(pa.array(text)),
                 pa.array(start.astype(np.int32)), pa.array(strings.astype(np.int32)), pa.array(part_of.astype(np.int32)), pa.array(times[group] > 1)],
                ["anchor", "print", "row", "start", "strings", "part", "again"])

    return with_row(docs).mapInArrow(run, "anchor long, print long, row long, start int, strings int, part int, again boolean")


def repeated_only(rows: DataFrame) -> DataFrame:
    """Rows of ``anchored`` whose anchor occurs more than once, found in sorted streams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_equal = None, False  # the last row, and whether the one before it has its anchor
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([held, batch] if held is not None else [batch]).combine_chunks().to_batches()[0]
            anchor = table.column("anchor").to_numpy()
            same = anchor[1:] == anchor[:-1]
            before = np.append(held_equal, same) | table.column("again").to_numpy(zero_copy_only=False)
            yield table.slice(0, len(anchor) - 1).filter(pa.array(before[:-1] | same))
            held, held_equal = table.slice(len(anchor) - 1), bool(before[-1])
        if held is not None and held_equal:
            yield held

    return rows.repartition("anchor", "part").sortWithinPartitions("anchor").mapInArrow(run, rows.schema).drop("part", "again")


def texts_of(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of stretches: ``wanted`` has anchor, print, shard, copies, row, start and strings."""
    per_row = saved(wanted.groupBy(F.col("row").alias("__row")).agg(F.collect_list(F.struct("anchor", "shard", "print", "copies", "start", "strings")).alias("wanted")), "wanted")
    texts = with_row(docs).select("row", F.encode("text", "UTF-8").alias("data"))
    one = texts.join(bounded_broadcast(per_row, NESTED_BYTES), F.col("row") == F.col("__row")).select("data", F.explode("wanted").alias("w"))
    return one.select("w.*", F.expr(f"substring(data, w.start + 1, w.strings - 1 + {length})").alias("bytes"))


def repeated_starts(pieces: list[bytes], strings: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece and offset of every string of ``length`` bytes that begins at one of the first ``strings``
    offsets of a piece and also at another such place."""
    # A different mark ends each piece, so that no common prefix goes beyond it.
    marks = mix(np.arange(1, len(pieces) + 1, dtype=np.uint64))
    data = np.frombuffer(b"".join(chain.from_iterable((p, m.tobytes()) for p, m in zip(pieces, marks, strict=True))), np.uint8)
    begin = np.cumsum([0, *(len(p) + 8 for p in pieces)])[:-1]
    is_start = np.zeros(len(data), bool)
    owner = np.repeat(np.arange(len(pieces)), strings)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    is_start[begin[owner] + offset] = True
    order = suffix_array(data, length)
    prefix = common_prefixes(data, order, max(map(len, pieces)) + 16)
    group = np.cumsum(prefix < length)
    starts = is_start[order]
    several = np.bincount(group[starts], minlength=group[-1] + 1) > 1
    repeated = np.zeros(len(data), bool)
    repeated[order[starts & several[group]]] = True
    hit = repeated[begin[owner] + offset]
    return owner[hit], offset[hit]


def runs_of(owner: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(owner, first, last) of the runs of neighbouring offsets; both arrays are sorted."""
    opens = np.ones(len(owner), bool)
    opens[1:] = (owner[1:] != owner[:-1]) | (offset[1:] != offset[:-1] + 1)
    at = np.flatnonzero(opens)
    return owner[at], offset[at], offset[np.append(at[1:], len(owner)) - 1] if len(at) else offset[at]


def compare_in_shards(texts: DataFrame, length: int) -> DataFrame:
    """print, first, last, string: runs of repeated strings of every stretch (string null), and, for
    anchors spread over several shards, one place of each different string in a shard (string its hash)."""

    def sort_shards(table: pa.Table) -> pa.RecordBatch:
        pieces, strings = table.column("bytes").to_pylist(), table.column("strings").to_numpy()
        names, spread = table.column("print").to_numpy(), table.column("shard").to_numpy() >= 0
        owner, offset = repeated_starts(pieces, strings, length)
        piece, first, last = runs_of(owner, offset)
        columns = [names[piece], first, last]
        hashes = np.zeros(0, np.uint64)
        if spread.any():
            every = np.repeat(np.flatnonzero(spread), strings[spread])
            at = np.concatenate([np.arange(s) for s in strings[spread]])
            ends = np.cumsum([0, *map(len, pieces)])
            rolling = RollingHash(np.frombuffer(b"".join(pieces), np.uint8), byte_values())
            # A string repeated here goes along once, as the only copy in another shard needs its partner.
            hashes, one = np.unique(rolling.of(ends[every] + at, ends[every] + at + length), return_index=True)
            every, at = every[one], at[one]
            columns = [np.concatenate([a, b]) for a, b in zip(columns, (names[every], at, at), strict=True)]
        string = pa.array(np.concatenate([np.zeros(len(piece), np.uint64), hashes]).view(np.int64), mask=np.arange(len(piece) + len(hashes)) < len(piece))
        return pa.RecordBatch.from_arrays([pa.array(columns[0]), pa.array(columns[1].astype(np.int32)), pa.array(columns[2].astype(np.int32)), string],
                                          ["print", "first", "last", "string"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            for row in range(0, batch.num_rows, 1024):
                held.append(batch.slice(row, 1024))
                size += int(held[-1].column("strings").to_numpy().sum()) + length * held[-1].num_rows
                if size < SORTED_BYTES:
                    continue
                table = pa.Table.from_batches(held)
                anchor, shard = table.column("anchor").to_numpy(), table.column("shard").to_numpy()
                cut = np.flatnonzero((anchor != anchor[-1]) | (shard != shard[-1]))
                if len(cut):  # the last shard may go on in the next rows
                    yield sort_shards(table.slice(0, cut[-1] + 1))
                    held, size = table.slice(cut[-1] + 1).to_batches(), 0
        if held:
            yield sort_shards(pa.Table.from_batches(held))

    return texts.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard").mapInArrow(run, "print long, first int, last int, string long")


def merge_shards(rows: DataFrame) -> DataFrame:
    """Of the different strings of every shard, those that another shard has too: each sorted part is
    searched for its own strings, and those found more than once are repeated."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        strings = table.column("string").to_numpy()
        merged = np.sort(strings)
        again = np.searchsorted(merged, strings, "right") - np.searchsorted(merged, strings, "left") > 1
        yield from table.filter(pa.array(again)).select(["print", "first", "last"]).to_batches()

    return rows.repartition("string").mapInArrow(run, "print long, first int, last int")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """row and its repeated bytes as (start, end), in any order and overlapping."""
    shared = saved(repeated_only(anchored(docs, length)), "anchored")
    place = F.min(F.struct("row", "start", "strings")).alias("place")
    kinds = saved(shared.groupBy("anchor", "print").agg(F.count(F.lit(1)).alias("copies"), place), "stretches")
    several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("copies").alias("fewest")).filter("kinds > 1 AND fewest = 1")
    shards = F.ceil(F.col("kinds") / SHARD_STRETCHES)
    shard = F.when(shards > 1, F.pmod(F.col("print"), shards)).otherwise(-1).cast("int").alias("shard")
    open_kinds = kinds.join(several, "anchor").select("anchor", "print", shard, "copies", "place.*")
    compared = saved(compare_in_shards(texts_of(docs, open_kinds, length), length), "compared")
    runs = compared.filter("string IS NULL").select("print", "first", "last").unionAll(merge_shards(compared.filter("string IS NOT NULL")))
    once = kinds.filter("copies = 1").select("print", "place.*").join(runs, "print").select(
        "row", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + length).alias("end"))
    twice = shared.join(kinds.filter("copies > 1").select("anchor", "print"), ["anchor", "print"], "left_semi").select(
        "row", "start", (F.col("start") + F.col("strings") - 1 + length).alias("end"))
    return once.unionAll(twice)


def remove_repeated(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and removed (start and end of each run) of every row.

    A byte goes if any string of ``length`` bytes that covers it also begins anywhere else, in the same
    text or another; all copies go. Strings do not cross texts and are judged on the input. Positions
    are bytes of UTF-8, end exclusive. Null texts are empty; texts shorter than ``length`` stay whole. A
    row repeated in full repeats its text, and so loses it.
    """
    spans = saved(
        repeated_spans(docs, length).groupBy(F.col("row").alias("__row")).agg(F.collect_set(F.struct("start", "end")).alias("found")), "repeated-spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, ends in blocks(batches):
            sizes, removed, digests = np.diff(ends), [], []
            for k, found in enumerate(part.column("found").to_pylist()):
                own = data[ends[k]: ends[k + 1]]
                runs: list[list[int]] = []
                for start, end in sorted((s["start"], s["end"]) for s in found or ()):
                    if runs and start <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], end)
                    else:
                        runs.append([start, end])
                kept = hashlib.sha256()
                at = 0
                for start, end in [*runs, [len(own), len(own)]]:
                    kept.update(own[at:start].tobytes())
                    at = end
                removed.append([{"start": a, "end": b} for a, b in runs])
                digests.append(kept.hexdigest())
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(sizes), pa.array([sum(r["end"] - r["start"] for r in rs) for rs in removed], pa.int64()),
                pa.array([len(rs) for rs in removed], pa.int64()), pa.array(digests, pa.string()),
                pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            ], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"])

    joined = with_row(docs).join(bounded_broadcast(spans, NESTED_BYTES), F.col("row") == F.col("__row"), "left").select("doc_id", "text", "found")
    return joined.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<struct<start:int,end:int>>")
