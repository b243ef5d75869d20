"""Spelling variants: words one letter apart, found by signatures of their letters.

A word's letters, counted, are a vector of bits: one for its first e, one for its second, and so on. Words that
differ by one inserted, deleted or replaced letter have vectors at most two bits apart. The bits are dealt into
parts; two differing bits touch at most two parts, so some choice of all parts but two is equal in both words. Each
word has one signature per such choice, equal signatures are joined, and the words themselves are compared.

Short words leave little in the remaining parts, so many unrelated ones would share a signature. The words also
have a common beginning or a common end: the one edit lies in the first half or in the second. That half belongs
to the signature, which keeps the groups small however large the vocabulary grows.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solstice.llm.texts import id_and_text, saved

RUN = re.compile("[A-Za-zÀ-ÿ]+")
PARTS = 4
PRIME = (1 << 61) - 1
# Words counted in a task before they are handed on.
COUNTED = 200_000


def count_words(docs: DataFrame, typo_every: int | None = None, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """word and n (occurrences) of every word of Latin letters, with A-Z in lower case.

    Words with fewer letters or occurrences are left out. With ``typo_every`` about one occurrence in that many
    loses a letter, chosen by a checksum of document and word: made-up typing errors, for measuring how well
    variants are found. A null text has no words; repeated rows count as often as they occur.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def hand_on() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                # Lower-casing bytes changes A-Z alone.
                found = Counter(RUN.findall(text.encode().lower().decode()))
                if typo_every:
                    start = zlib.crc32(f"{doc}:".encode())
                    for word, n in list(found.items()):
                        h = zlib.crc32(word.encode(), start)
                        if h % typo_every == 0:
                            del found[word]
                            at = h % len(word)
                            counts[word[:at] + word[at + 1:]] += n
                counts.update(found)
                if len(counts) > COUNTED:
                    yield hand_on()
        yield hand_on()

    words = id_and_text(docs).mapInArrow(run, "word string, n long").filter(F.length("word") >= least_length)
    return words.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


@lru_cache(maxsize=None)
def letter_bit(letter: str, occurrence: int) -> tuple[int, int]:
    """The part that a bit of the letter vector belongs to, and its random value there.

    There are as many as letters times occurrences within a word, some hundreds.
    """
    name = f"{letter}{occurrence}".encode()
    return zlib.crc32(name) % PARTS, (zlib.crc32(name, 1) << 32 | zlib.crc32(name, 2)) % PRIME


# The parts that stay when one or two of them may differ.
KEPT = {changed: list(combinations(range(PARTS), PARTS - changed)) for changed in (1, 2)}


def signatures(word: str) -> list[int]:
    """Signatures of a word: for each half of it, each length of partner and each choice of parts.

    A replaced letter may change two parts, an inserted or deleted one changes a single part.
    """
    seen: dict[str, int] = {}
    parts = [0] * PARTS
    for letter in word:
        seen[letter] = seen.get(letter, 0) + 1
        part, value = letter_bit(letter, seen[letter])
        parts[part] ^= value
    kept = {changed: [hash_of(*(parts[p] for p in choice), i) for i, choice in enumerate(choices)] for changed, choices in KEPT.items()}
    data, n, out = word.encode("latin-1"), len(word), []
    # Partners as long as this word, longer by one, and shorter by one; the halves are those of the shorter word.
    for shorter, longer, changed in ((n, n, 2), (n, n + 1, 1), (n - 1, n, 1)):
        half = shorter // 2
        begin = hash_of(int.from_bytes(data[:half]), 2 * shorter, longer)
        end = hash_of(int.from_bytes(data[n - shorter + half:]), 2 * shorter + 1, longer)
        for k in kept[changed]:
            out += (k ^ begin, k ^ end)
    return out


def hash_of(*numbers: int) -> int:
    found = 1
    for number in numbers:
        found = (found * 0x2545F4914F6CDD1D + number + 1) * 0x9E3779B97F4A7C15 % PRIME
    return found


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (a, b), each once and a before b, of words that differ by exactly one letter inserted, deleted or
    replaced. ``words`` has distinct values in ``word``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("word")
            found = [signatures(w) for w in column.to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            keys = np.array([k for f in found for k in f], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), column.take(pa.array(rows))], ["signature", "word"])

    signed = saved(words.select("word").mapInArrow(run, "signature long, word string"), "word-signatures")
    left, right = signed.toDF("signature", "a"), signed.toDF("signature", "b")
    return left.join(right, "signature").filter("a < b AND abs(length(a) - length(b)) <= 1 AND levenshtein(a, b) = 1").select("a", "b").distinct()


def group_variants(words: DataFrame) -> DataFrame:
    """Each word with its usual form: word, n, n_near, form, form_n and root.

    ``words`` has word and n. Of the words one letter away (n_near of them) the most frequent is its form, if it
    occurs at least twice as often; among equally frequent ones the first in code-point order. ``root`` is where
    the forms lead in the end, the word itself if it has none.
    """
    words = saved(words.select("word", "n"), "words")
    pairs = saved(near_words(words), "near-words")
    both = pairs.unionAll(pairs.select("b", "a")).toDF("word", "near")
    counted = both.join(words.toDF("near", "near_n"), "near")
    # The greatest count and then the smallest word: the least of (-count, word).
    best = counted.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    usual = -F.col("best.minus_n") >= 2 * F.col("n")
    formed = saved(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.minus_n")).alias("form_n")), "word-forms")
    # Counts at least double from form to form, so chains are short; each round halves what is left of them.
    roots = saved(formed.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = roots.toDF("root", "next")
        on = roots.join(onward, "root").select("word", F.col("next").alias("root"))
        if on.isEmpty():
            break
        roots = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return formed.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
