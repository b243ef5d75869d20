"""SentencePiece encoding and decoding of whole texts with a public BPE model.

A merge-type vocabulary has a useful property: two neighbouring tokens belong to the encoding of a text exactly
if they are the encoding of their own two strings put together. So each prefix of a text has one possible last
token: of all tokens that end there, the one that goes together with the last token of the prefix before it. An
automaton finds the tokens that end at each character, a table keeps the last token of every prefix, and the ids
are read off it backwards. No queue of merges over the text is needed.

Merges never cross places at which no piece goes on, such as the end of a word. So a text is cut there, words met
before are looked up, and the tables of all new words are filled together, one character at a time.
"""

from __future__ import annotations

import hashlib
import pickle
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from solstice.llm.texts import blocks, id_and_text

SPACE = "▁"  # stands for a space inside pieces
# Words that a task remembers, the first ones it meets, and the length up to which it does: some 40 MB.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 200_000, 40
# Characters of new words whose tables are filled together.
TOGETHER = 1 << 19
NEVER = np.int64(1) << 40


class Merges:
    """How a vocabulary's tokens come about, and which of them can stand next to each other.

    ``tokens`` are its ordinary pieces, and single characters that occur only inside pieces. ``rank`` orders
    merges: the smallest goes first, and among equal ones the leftmost.
    """

    def __init__(self, scores: dict[str, float]):
        self.order = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        self.ranks = {piece: self.order[s] for piece, s in scores.items()}
        self.tokens = [*scores, *sorted(set(chain.from_iterable(scores)) - set(scores))]
        self.index = {t: i for i, t in enumerate(self.tokens)}
        n = len(self.tokens)
        # Rank of the merge that made a token (-1: a single character), and its two parts.
        self.made = np.array([self.ranks[t] if len(t) > 1 else -1 for t in self.tokens], np.int64)
        self.left, self.right = np.arange(n), np.arange(n)
        self.reachable, self.plain = np.ones(n, bool), np.ones(n, bool)
        for i, token in enumerate(self.tokens):
            if len(token) > 1:
                parts, last = self.merge(token)
                self.reachable[i] = len(parts) == 1
                if self.reachable[i]:
                    self.left[i], self.right[i] = self.index[last[0]], self.index[last[1]]
        # Tokens all of whose parts are made strictly before them; the few others are compared by definition.
        for i in sorted(range(n), key=lambda i: len(self.tokens[i])):
            a, b = self.left[i], self.right[i]
            if self.made[i] >= 0 and self.reachable[i]:
                self.plain[i] = self.plain[a] and self.plain[b] and max(self.made[a], self.made[b]) < self.made[i]
        pairs = {(self.index[t[:k]], self.index[t[k:]]): self.ranks[t]
                 for t in scores for k in range(1, len(t)) if t[:k] in self.index and t[k:] in self.index}
        keys = np.array([a * n + b for a, b in pairs], np.int64)
        by_key = np.argsort(keys)
        self.pair_keys = np.append(keys[by_key], np.iinfo(np.int64).max)
        self.pair_ranks = np.append(np.array(list(pairs.values()), np.int64)[by_key], NEVER)
        # Most pairs never join: a table of bits tells so without a search.
        self.may_join = np.zeros(1 << 21, bool)
        self.may_join[self.slot(keys)] = True

    @staticmethod
    def slot(keys: np.ndarray) -> np.ndarray:
        return (keys * np.int64(0x2545F4914F6CDD1D)) >> np.int64(43) & np.int64((1 << 21) - 1)

    def joined(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge of each two tokens, ``NEVER`` if there is none."""
        keys, ranks = a * len(self.tokens) + b, np.full(len(a), NEVER)
        maybe = np.flatnonzero(self.may_join[self.slot(keys)])
        place = np.searchsorted(self.pair_keys, keys[maybe])
        ranks[maybe] = np.where(self.pair_keys[place] == keys[maybe], self.pair_ranks[place], NEVER)
        return ranks

    def merge(self, text: str) -> tuple[list[str], tuple[str, str] | None]:
        """The encoding of ``text`` by its definition, and the two tokens joined last."""
        parts, last = list(text), None
        while True:
            found = [(self.ranks[both], i) for i in range(len(parts) - 1) if (both := parts[i] + parts[i + 1]) in self.ranks]
            if not found:
                return parts, last
            i = min(found)[1]
            last = parts[i], parts[i + 1]
            parts[i: i + 2] = ["".join(last)]

    def compatible(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """For each pair of tokens, whether merging their characters gives those two again.

        Goes back in time from the finished pair, taking back the later of the two last merges, and looks
        whether the tokens that then touched would have been joined first. ``before`` may be -1 for none.
        """
        good = self.reachable[after].copy()
        odd = good & (before >= 0) & ~(self.plain[before] & self.plain[after])
        for i in np.flatnonzero(odd):
            pair = [self.tokens[before[i]], self.tokens[after[i]]]
            good[i] = self.merge("".join(pair))[0] == pair
        at = np.flatnonzero(good & ~odd & (before >= 0))
        a, b, limit = before[at].astype(np.int64), after[at].astype(np.int64), np.full(len(at), 2 * NEVER)
        while len(at):
            blocked = 2 * self.joined(a, b) < limit
            good[at[blocked]] = False
            made_a, made_b = self.made[a], self.made[b]
            on = ~blocked & ((made_a >= 0) | (made_b >= 0))
            at, a, b, made_a, made_b = at[on], a[on], b[on], made_a[on], made_b[on]
            first = made_a > made_b
            # On equal ranks the merge farther left goes first.
            limit = np.where(first, 2 * made_a, 2 * made_b + 1)
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
        return good


class PieceBpe:
    """Encoder and decoder of one model, made once per Python worker."""

    def __init__(self, model: bytes, merges: Merges | None = None):
        self.library = SentencePieceProcessor(model_proto=model)
        self.merges = merges or Merges(piece_scores(self.library))
        self.begin, self.end = self.library.bos_id(), self.library.eos_id()
        tokens = self.merges.tokens
        self.sizes = np.array([len(t) for t in tokens])
        # Ids of each token, one after another: one, or the bytes of a character that occurs only inside pieces.
        ids = [[self.library.piece_to_id(t)] if t in self.merges.ranks else self.character_ids(t) for t in tokens]
        self.ids, self.id_ends = np.array(list(chain.from_iterable(ids)), "<u4"), np.cumsum([len(i) for i in ids])
        self.automaton = ahocorasick.Automaton()
        for i, token in enumerate(tokens):
            if len(token) > 1:
                self.automaton.add_word(token, i)
        self.automaton.make_automaton()
        self.single = np.full(0x110000, -1, np.int32)
        for i, token in enumerate(tokens):
            if len(token) == 1:
                self.single[ord(token)] = i
        self.words = word_pattern(tokens)
        self.known: dict[str, bytes] = {}

    def character_ids(self, character: str) -> list[int]:
        """A character without a piece becomes its bytes, or the unknown id if the model has none for them."""
        found = [self.library.piece_to_id(f"<0x{b:02X}>") for b in character.encode()]
        return found if all(map(self.library.is_byte, found)) else [self.library.unk_id()]

    def last_tokens(self, text: str, starts: np.ndarray) -> np.ndarray:
        """The last token of every prefix of every word; ``text`` holds the words one after another.

        -1 stands at a character that no token holds. Tokens reaching over a start are ignored.
        """
        found = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64).reshape(-1, 2)
        alone = self.single[np.frombuffer(text.encode("utf-32-le"), np.uint32)].astype(np.int64)
        known = np.flatnonzero(alone >= 0)
        end, token = np.concatenate([known, found[:, 0]]), np.concatenate([alone[known], found[:, 1]])
        word_start = np.repeat(starts, np.diff(np.append(starts, len(text))))
        begin = end + 1 - self.sizes[token]
        inside = begin >= word_start[end]
        end, token, begin = end[inside], token[inside], begin[inside]
        # All words advance together: first every prefix of one character, then of two, and so on.
        depth = end - word_start[end]
        order = np.argsort(depth, kind="stable")
        end, token, begin, depth = end[order], token[order], begin[order], depth[order]
        last = np.full(len(text) + 1, -1)  # last[i + 1] belongs to the prefix that ends with character i
        cuts = np.flatnonzero(np.diff(depth, prepend=-1, append=-1))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            before = np.where(begin[a:b] == word_start[end[a:b]], -1, last[begin[a:b]])
            fits = self.merges.compatible(before, token[a:b])
            last[end[a:b][fits] + 1] = token[a:b][fits]
        return last[1:]

    def learn(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each word, as little-endian 32-bit integers."""
        text = "".join(words)
        ends = np.cumsum([len(w) for w in words])
        starts = np.concatenate([[0], ends[:-1]])
        last = self.last_tokens(text, starts)
        # All words are walked back together: where a token ends, the one before it begins.
        at, start, places = ends.copy(), starts, []
        while len(at):
            places.append(at - 1)
            token = last[at - 1]
            at = at - np.where(token >= 0, self.sizes[token], 1)
            at, start = at[at > start], start[at > start]
        place = np.sort(np.concatenate(places))
        token = last[place]
        # Characters that no token holds get numbers after the tokens.
        foreign = {c: len(self.sizes) + i for i, c in enumerate(sorted({text[i] for i in place[token < 0]}))}
        token[token < 0] = [foreign[text[i]] for i in place[token < 0]]
        table, table_ends = self.ids, self.id_ends
        for character in foreign:
            table = np.append(table, np.array(self.character_ids(character), "<u4"))
            table_ends = np.append(table_ends, len(table))
        counts = np.diff(table_ends, prepend=0)[token]
        stop = np.cumsum(counts)
        ids = table[np.arange(stop[-1]) + np.repeat(table_ends[token] - stop, counts)]
        data = ids.tobytes()
        cuts = 4 * np.append(0, stop)[np.searchsorted(place, ends)]
        return {w: data[a:b] for w, a, b in zip(words, [0, *cuts[:-1].tolist()], cuts.tolist(), strict=True)}

    def encode_many(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text, with the begin and end ids."""
        begin, end = (np.uint32(i).tobytes() for i in (self.begin, self.end))
        cut = [self.words.findall(self.library.normalize(t)) for t in texts]
        new = [w for w in set(chain.from_iterable(cut)) if w not in self.known]
        held, size, learnt = [], 0, {}
        for word in new:
            held.append(word)
            size += len(word)
            if size > TOGETHER:
                learnt |= self.learn(held)
                held, size = [], 0
        if held:
            learnt |= self.learn(held)
        room = max(0, REMEMBERED_WORDS - len(self.known))
        self.known |= learnt
        for words in cut:
            yield np.frombuffer(b"".join([begin, *map(self.known.__getitem__, words), end]), "<u4")
        for i, word in enumerate(new):
            if i >= room or len(word) > REMEMBERED_LENGTH:
                del self.known[word]

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


def piece_scores(library: SentencePieceProcessor) -> dict[str, float]:
    """The ordinary pieces of a model, those that texts can merge into."""
    ids = range(library.vocab_size())
    if any(library.is_unused(i) for i in ids):
        raise ValueError("models with unused pieces are not supported")
    return {library.id_to_piece(i): library.get_score(i) for i in ids
            if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))}


def word_pattern(tokens: list[str]) -> re.Pattern:
    """A pattern that cuts texts only where no token goes on: between words and, if the tokens allow it, between
    letters, digits and signs as well."""
    signs: set[str] = set()  # characters that count as letters to a pattern but stand among signs in tokens
    for _ in range(2):
        odd = re.escape("".join(sorted(signs)))
        sign = f"(?:[^{SPACE}\\w]|[{odd}])" if odd else f"[^{SPACE}\\w]"
        fine = re.compile(f"{SPACE}*[^{SPACE}\\W\\d{odd}]+|{SPACE}*{sign}+|\\d+|{SPACE}+")
        cut = [t for t in tokens if fine.findall(t) != [t]]
        if not cut:
            return fine
        signs |= {c for t in cut for c in t if c != SPACE and re.match(r"[^\W\d]", c)}
    if any(re.search(f"[^{SPACE}]{SPACE}", t) for t in tokens):
        return re.compile(".+", re.DOTALL)
    return re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


@lru_cache(maxsize=1)
def coder(model: bytes, merges: bytes) -> PieceBpe:
    return PieceBpe(model, pickle.loads(merges))


def read_model(docs: DataFrame, path: str) -> Broadcast:
    """The model file (half a megabyte or so) and its merges, worked out once on the driver, for every task."""
    with open(path, "rb") as file:
        model = file.read()
    merges = Merges(piece_scores(SentencePieceProcessor(model_proto=model)))
    return docs.sparkSession.sparkContext.broadcast((model, pickle.dumps(merges)))


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id and token_ids of every text, with the begin and end ids, and what they decode to, as digests.

    n_tokens counts all ids. ids_sha256 is that of the ids as little-endian 32-bit integers, decoded_sha256 that of
    the decoded text in UTF-8, so that two runs can be compared without storing tokens. Null and empty texts have
    the begin and end ids only; one row per input row, repeated or without id alike.
    """
    model = read_model(docs, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(*model.value)
        for part, _, _ in blocks(batches):
            ids = list(bpe.encode_many(part.column("text").to_pylist()))
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"),
                "token_ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).view(np.int32))),
                "n_tokens": pa.array(np.diff(ends).astype(np.int64)),
                "ids_sha256": pa.array([hashlib.sha256(i).hexdigest() for i in ids]),
                "decoded_sha256": pa.array([hashlib.sha256(bpe.decode(i).encode()).hexdigest() for i in ids]),
            })
        bpe.known = {}  # the worker lives on, and other stages need its memory

    return id_and_text(docs).mapInArrow(run, "doc_id long, token_ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """doc_id and text from doc_id and token_ids; null ids give an empty text."""
    model = read_model(encoded, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = coder(*model.value).library
        for batch in batches:
            texts = [library.decode(ids or []) for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, text string")
