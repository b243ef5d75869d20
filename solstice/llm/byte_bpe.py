"""Byte-level BPE encoding and decoding of whole texts with a public vocabulary.

The vocabulary is a rank file: one token's bytes and its rank per line. The tokenizers library works
on characters, so each byte stands for a visible character while merging. A text is first cut by the
vocabulary's split pattern; as pieces are encoded independently and repeat heavily, each task
encodes a distinct piece once and reuses its tokens.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models

from solstice.llm.texts import blocks, id_and_text

# The split pattern that belongs to the public rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Distinct pieces a task remembers, the first ones it meets, and the length up to which it does: some 30 MB.
REMEMBERED_PIECES, REMEMBERED_LENGTH = 200_000, 40


def byte_characters() -> list[str]:
    """The visible character standing for each byte: itself where printable, else the next free one
    from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(free)) for b in range(256)]


def parse_ranks(lines: Iterable[str]) -> tuple[bytes, ...]:
    """Token bytes in order of rank."""
    pairs = (line.split() for line in lines if line.strip())
    by_rank = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return tuple(by_rank[i] for i in range(len(by_rank)))


class ByteBpe:
    """Encoder and decoder of one vocabulary, made once per Python worker."""

    def __init__(self, tokens: tuple[bytes, ...], pattern: str = PATTERN):
        # Spark runs one task per core; the library's own threads would compete with them.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokens = tokens
        self.split = regex.compile(pattern)
        self.characters = dict(enumerate(byte_characters()))
        ranks = {t: i for i, t in enumerate(tokens)}
        shown = [self.show(t) for t in tokens]
        # Every way to join two tokens into a third, in order of the third's rank.
        merges = [(self.show(t[:i]), self.show(t[i:])) for t in tokens for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.model = Tokenizer(models.BPE(vocab={s: i for i, s in enumerate(shown)}, merges=merges, ignore_merges=True))
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.decimal = [str(i) for i in range(len(tokens))]
        self.known: dict[str, bytes] = {}

    def show(self, data: bytes) -> str:
        return data.decode("latin-1").translate(self.characters)

    def encode_many(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text. Pieces new to this task are encoded together."""
        cut = [self.split.findall(t) for t in texts]
        new = [p for p in set(chain.from_iterable(cut)) if p not in self.known]
        found = self.model.encode_batch_fast([self.show(p.encode()) for p in new], add_special_tokens=False)
        learnt = {piece: np.array(e.ids, np.int32).tobytes() for piece, e in zip(new, found, strict=True)}
        room = max(0, REMEMBERED_PIECES - len(self.known))
        self.known |= learnt
        for pieces in cut:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.int32)
        for i, piece in enumerate(new):
            if i >= room or len(piece) > REMEMBERED_LENGTH:
                del self.known[piece]

    def forget(self) -> None:
        """Free the memory of remembered pieces: the worker outlives its task, and other stages need it."""
        self.known = {}

    def encode(self, text: str) -> list[int]:
        return next(self.encode_many([text])).tolist()

    def offsets(self, data: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last character (exclusive) of each token in a text, given as its UTF-8 bytes.

        A token that holds only some bytes of a character covers that whole character, so tokens of a
        split character overlap in it.
        """
        character = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)
        ends = np.cumsum(self.sizes[ids])
        return character[ends - self.sizes[ids]] - 1, character[ends - 1]

    def decode_bytes(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def decode(self, ids: Iterable[int]) -> str:
        """Text of the ids; a character of which only some bytes are present becomes U+FFFD."""
        return self.decode_bytes(ids).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def coder(tokens: tuple[bytes, ...], pattern: str) -> ByteBpe:
    return ByteBpe(tokens, pattern)


def read_ranks(path: str) -> tuple[bytes, ...]:
    """The vocabulary of a rank file (a megabyte or so), read on the driver."""
    with open(path) as lines:
        return parse_ranks(lines)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    values = np.concatenate([np.zeros(0, np.int32), *rows]).astype(np.int32, copy=False)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]).astype(np.int32)), pa.array(values))


def encode(docs: DataFrame, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """doc_id, token_ids and the characters of each token, token_starts and token_ends (exclusive), of every text.

    Every text's ids are decoded again, and anything but the same text is an error. n_tokens and two digests come
    with them, so that two encoders or two runs can be compared without storing tokens: ids_sha256 of the decimal
    ids joined by commas and decoded_sha256 of the decoded bytes. Null and empty texts have no tokens; one row per
    input row, repeated or without id alike.
    """
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(tokens.value, pattern)
        for part, data, ends in blocks(batches):
            ids, begins, stops, of_ids, of_text = [], [], [], [], []
            for found, a, b in zip(bpe.encode_many(part.column("text").to_pylist()), ends[:-1], ends[1:], strict=True):
                numbers = found.tolist()
                decoded = bpe.decode_bytes(numbers)
                if decoded != data[a:b].tobytes():
                    raise ValueError("token ids do not decode to their text")
                begin, stop = bpe.offsets(data[a:b], found)
                ids.append(found)
                begins.append(begin)
                stops.append(stop)
                of_ids.append(hashlib.sha256(",".join(map(bpe.decimal.__getitem__, numbers)).encode()).hexdigest())
                of_text.append(hashlib.sha256(decoded).hexdigest())
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "token_ids": _lists(ids), "token_starts": _lists(begins), "token_ends": _lists(stops),
                "n_tokens": pa.array([len(i) for i in ids], pa.int64()), "ids_sha256": pa.array(of_ids, pa.string()),
                "decoded_sha256": pa.array(of_text, pa.string())})
        bpe.forget()

    return id_and_text(docs).mapInArrow(run, "doc_id long, token_ids array<int>, token_starts array<int>, token_ends array<int>, "
                                             "n_tokens long, ids_sha256 string, decoded_sha256 string")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id and text from doc_id and token_ids."""
    tokens = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = tokens.value
        for batch in batches:
            texts = [b"".join(table[i] for i in ids or ()).decode("utf-8", "replace") for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, text string")


def encoded_lengths(docs: DataFrame, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """doc_id and n_tokens of every text."""
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(tokens.value, pattern)
        for part, _, _ in blocks(batches):
            counts = [len(ids) for ids in bpe.encode_many(part.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])
        bpe.forget()

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_tokens long")
