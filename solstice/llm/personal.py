"""Personal data in texts: exact patterns, and a semi-Markov random field for looser spellings.

The patterns of ``personal_rules`` find what has an exact form. People also write "ann (at) example dot
org", or a phone number without its plus sign. Such spellings are found by a conditional random field
over segments: it scores whole candidate spans, by their digits, separators, checksums and neighbours,
and dynamic programming over segments of bounded length chooses boundaries and kinds together. It
learns from spans the patterns found in a sample of the corpus, many of them respelled.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solstice.llm.personal_rules import KINDS, digit_groups, digits_of, find_all, is_octet, passes_luhn
from solstice.llm.texts import blocks, id_and_text, only_ids, saved

OTHER = len(KINDS)
# Most tokens in one entity, and tokens of context read on both sides of a place worth a look.
LONGEST = 16
CONTEXT = 4
# Tokens after an "at" among which a "dot" makes it the sign of an address.
AHEAD = 8
# Start tokens whose segments are scored at once, which bounds memory in a stretch of any length.
SCORED = 400
# Bounds of the training sample: texts searched for spans, and spans learned from per kind.
SAMPLE_TEXTS = 20_000
SPANS_PER_KIND = 60
ROUNDS = 8

WORD = re.compile(r"[^\W\d_]+|[0-9]+|\S")
# Signs of a respelled address, in any case and also where two share a blank; all other places worth a look
# hold an at sign or seven digits.
SPELLED = re.compile(r"(?=(\(at\)|\[at\]| at ))", re.IGNORECASE)
# Texts without any of these, in lower case, have no respelled address.
SPELLED_HINTS = (" dot ", "(dot)", "[dot]", "[.]", "(at)", "[at]")


@dataclass
class Field:
    """Weights of span features by kind (rows of ``spans``) and of a kind following another."""

    spans: np.ndarray
    follows: np.ndarray


def bucket(n: int, edges: tuple[int, ...]) -> int:
    return sum(n >= e for e in edges)


FEATURES = 48


def span_features(text: str, tokens: list[tuple[int, int]], i: int, j: int) -> np.ndarray:
    """What tells whether tokens i to j (exclusive) are one entity, as numbers between 0 and 1."""
    f = np.zeros(FEATURES, np.float32)
    f[0] = 1
    start, end = tokens[i][0], tokens[j - 1][1]
    span = text[start:end]
    words = [text[a:b].lower() for a, b in tokens[i:j]]
    groups = [w for w in words if w[0] in "0123456789"]
    digits = "".join(groups)
    first, last = words[0], words[-1]
    f[1 + bucket(len(digits), (1, 4, 7, 9, 12, 16, 17, 20))] = 1
    f[10 + bucket(len(groups), (1, 2, 3, 4, 5))] = 1
    letters = sum(w[0].isalpha() for w in words)
    f[16 + bucket(letters, (1, 2, 3, 4))] = 1
    at = [k for k, w in enumerate(words) if w == "@" or w == "at"]
    f[21] = len(at) == 1
    f[22] = len(at) == 1 and any(w in (".", "dot") for w in words[at[0]:])
    f[23] = len(at) == 1 and 0 < at[0] < len(words) - 3 and last.isalpha() and 2 <= len(last) <= 6 and words[-1] != "dot"
    f[24] = 12 <= len(digits) <= 19 and letters == 0 and passes_luhn(digits)
    f[25] = 12 <= len(digits) <= 19 and not f[24]
    f[26] = len(groups) == 4 and letters == 0 and all(map(is_octet, groups))
    f[27] = f[26] == 1 and "." in words
    f[28] = first == "+" or span.startswith("00")
    f[29] = first == "("
    f[30] = first[0] in "0123456789"
    f[31] = last[0] in "0123456789"
    f[32] = not (first[0].isalnum() or first in "+(")
    f[33] = not last[0].isalnum()
    before, after = text[start - 1: start], text[end: end + 1]
    f[34] = before.isalnum() or before in ("_", "=") and before != ""
    f[35] = after.isalnum() or after == "_" and after != ""
    near = text[max(0, start - 3): start].strip()
    f[36] = near[-1:] in "0123456789.-+(@" and near != ""
    beyond = text[end: end + 3].strip()
    f[37] = beyond[:1] in "0123456789-@" and beyond != ""
    f[38] = bool(re.fullmatch(r"[0-9]{2,4}", groups[-1])) if groups else 0
    f[39] = len(set(map(len, groups))) == 1 and len(groups) > 1
    f[40] = 9 <= len(digits) <= 15 and 3 <= len(groups) <= 5 and letters == 0 and f[26] == 0
    joins = {"at", "dot", "@", ".", "(", ")", "[", "]", "-"}
    f[41] = any(tokens[k][1] < tokens[k + 1][0] and not joins & {words[k - i], words[k - i + 1]} for k in range(i, j - 1)) and letters > 0
    f[42] = "  " in span
    f[43] = len(words) == 1
    f[44] = any(w in "$%&#*|!?;,\"'" for w in words)
    f[45] = "/" in words
    f[46] = letters > 0 and not at
    f[47] = f[22] * f[23]
    return f


def candidates(text: str, tokens: list[tuple[int, int]], first: int = 0, count: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start token, end token and features of every segment: each single token, and each longer stretch
    up to ``LONGEST`` tokens that could be an entity. With ``count`` only those that start at one of so many
    tokens from ``first`` on."""
    starts, ends, rows = [], [], []
    words = [text[a:b].lower() for a, b in tokens]
    strong = [w[0] in "0123456789@" or w == "at" and (words[max(0, k - 1)] in ("(", "[") or "dot" in words[k: k + AHEAD]) for k, w in enumerate(words)]
    for i in range(first, len(tokens) if count is None else min(first + count, len(tokens))):
        head = text[tokens[i][0]]
        opens = head.isalnum() or head in "+("
        for j in range(i + 1, min(i + LONGEST, len(tokens)) + 1):
            if j == i + 1 or opens and text[tokens[j - 1][0]].isalnum() and any(strong[i:j]):
                starts.append(i)
                ends.append(j)
                rows.append(span_features(text, tokens, i, j))
    return np.array(starts), np.array(ends), np.array(rows, np.float32).reshape(-1, FEATURES)


def candidate_parts(text: str, tokens: list[tuple[int, int]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The same segments as ``candidates`` gives, those of ``SCORED`` start tokens at a time."""
    for first in range(0, len(tokens), SCORED):
        low = max(0, first - 1)
        starts, ends, rows = candidates(text, tokens[low: first + SCORED + LONGEST + AHEAD], first - low, SCORED)
        yield starts + low, ends + low, rows


def segment_scores(field: Field, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Score of every segment as each kind; what is no entity is cut into single tokens."""
    scores = rows @ field.spans.T
    scores[ends - starts > 1, OTHER] = -np.inf
    return scores


def best_path(field: Field, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> list[tuple[int, int, int]]:
    """The most likely segmentation, as (start token, end token, kind) of its entities."""
    return best_path_of_parts(field, int(ends.max()), [(starts, ends, rows)]) if len(starts) else []


def best_path_of_parts(field: Field, length: int, parts: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> list[tuple[int, int, int]]:
    """``best_path`` through ``length`` tokens whose segments come in parts, by start token."""
    best = np.full((length + 1, OTHER + 1), -np.inf)
    best[0, OTHER] = 0
    back = np.zeros((length + 1, OTHER + 1, 2), np.int32)
    for starts, ends, rows in parts:
        scores = segment_scores(field, starts, ends, rows)
        for s in np.argsort(starts, kind="stable"):
            i, j = int(starts[s]), int(ends[s])
            through = best[i][:, None] + field.follows
            previous = through.argmax(axis=0)
            reached = through.max(axis=0) + scores[s]
            for kind in np.flatnonzero(reached > best[j]):
                best[j, kind] = reached[kind]
                back[j, kind] = i, previous[kind]
    at, kind, found = length, int(best[length].argmax()), []
    while at > 0:
        i, previous = back[at, kind].tolist()
        if kind != OTHER:
            found.append((i, at, kind))
        at, kind = i, previous
    return found[::-1]


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = np.maximum(x.max(axis=axis, keepdims=True), -1e30)
    return np.log(np.exp(x - top).sum(axis=axis) + 1e-300) + top.squeeze(axis)


def expectations(field: Field, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log of the sum over all segmentations, the probability of every segment as each kind, and the
    expected number of times each kind follows another: the forward-backward recursions over segments."""
    scores = segment_scores(field, starts, ends, rows)
    length = int(ends.max())
    ahead = np.full((length + 1, OTHER + 1), -np.inf)
    behind = np.full((length + 1, OTHER + 1), -np.inf)
    ahead[0, OTHER] = 0
    behind[length] = 0
    for j in range(1, length + 1):
        own = np.flatnonzero(ends == j)
        entering = log_sum(ahead[starts[own]][:, :, None] + field.follows, 1)
        ahead[j] = log_sum(entering + scores[own], 0)
    for i in range(length - 1, -1, -1):
        own = np.flatnonzero(starts == i)
        leaving = log_sum(scores[own] + behind[ends[own]], 0)
        behind[i] = log_sum(field.follows + leaving, 1)
    total = float(log_sum(ahead[length], 0))
    entering = ahead[starts][:, :, None] + field.follows
    pairs = np.exp(entering + (scores + behind[ends])[:, None, :] - total)
    return total, pairs.sum(axis=1), pairs.sum(axis=0)


def train(examples: list[tuple[str, list[tuple[int, int, int]]]], rounds: int = ROUNDS, seed: int = 5) -> Field:
    """Fit the field to texts with their entities (start, end, kind) by maximum likelihood."""
    field = Field(np.zeros((OTHER + 1, FEATURES)), np.zeros((OTHER + 1, OTHER + 1)))
    prepared = []
    for text, entities in examples:
        tokens = [m.span() for m in WORD.finditer(text)]
        starts, ends, rows = candidates(text, tokens)
        first = {a: k for k, (a, _) in enumerate(tokens)}
        last = {b: k + 1 for k, (_, b) in enumerate(tokens)}
        wanted = {(first[a], last[b]): kind for a, b, kind in entities if a in first and b in last}
        covered = {t for i, j in wanted for t in range(i, j)}
        gold = np.zeros((len(starts), OTHER + 1))
        for s, (i, j) in enumerate(zip(starts.tolist(), ends.tolist(), strict=True)):
            if (i, j) in wanted:
                gold[s, wanted[i, j]] = 1
            elif j == i + 1 and i not in covered:
                gold[s, OTHER] = 1
        if len(wanted) < len(entities) or gold[:, :OTHER].sum() < len(wanted):
            continue  # an entity that no candidate matches
        order = [int(gold[s].argmax()) for s in np.flatnonzero(gold.sum(axis=1))]
        steps = np.zeros((OTHER + 1, OTHER + 1))
        np.add.at(steps, ([OTHER, *order[:-1]], order), 1)
        prepared.append((starts, ends, rows, gold, steps))
    rng = np.random.default_rng(seed)
    squares = [np.full_like(w, 1e-3) for w in (field.spans, field.follows)]
    for _ in range(rounds):
        for k in rng.permutation(len(prepared)):
            starts, ends, rows, gold, steps = prepared[k]
            _, segment, follow = expectations(field, starts, ends, rows)
            slopes = (gold - segment).T @ rows - 1e-3 * field.spans, steps - follow - 1e-3 * field.follows
            for w, g, q in zip((field.spans, field.follows), slopes, squares, strict=True):
                q += g * g
                w += 0.3 * g / np.sqrt(q)
    return field


def respelled(span: str, kind: int, rng: np.random.Generator) -> str:
    """The same data in a spelling that the exact patterns miss, or unchanged."""
    digits, way = digits_of(span), int(rng.integers(0, 4))
    if kind == 0:
        name, host = span.split("@")
        at = (" (at) ", " [at] ", " at ", "(at)")[way]
        return name + at + host.replace(".", (" dot ", ".", " dot ", " (dot) ")[way])
    if kind == 1:
        return span.replace(".", ("[.]", " . ", "[.]", " . ")[way])
    if kind == 2:
        return (".", "/", " - ", " . ")[way].join(digits[i: i + 4] for i in range(0, len(digits), 4))
    area, middle, rest = digits[-10:-7], digits[-7:-4], digits[-4:]
    return (f"({area}) {middle}-{rest}", f"{area}.{middle}.{rest}", f"00{digits[:-10]} {area} {middle} {rest}", f"{area}/{middle}-{rest}")[way]


def lookalike(span: str, kind: int, rng: np.random.Generator) -> str:
    """Something near the data that is none: a broken checksum, too large a number, a date, a price."""
    digits = digits_of(span) or "7"
    if kind == 2:
        wrong = digits[:-1] + str((int(digits[-1]) + 1 + int(rng.integers(0, 8))) % 10)
        return wrong if rng.random() < 0.5 else " - ".join(wrong[i: i + 4] for i in range(0, len(wrong), 4))
    a, b, c = (int(x) for x in rng.integers(1, 28, 3))
    return (f"20{b:02}-{a % 12 + 1:02}-{c:02} {a:02}:{b:02}:{c:02}", f"{a}.{b}.{c}", f"at {a} or {b} dots", f"{a * 37},{b * 41 + 100}.{c}",
            f"{300 + a}.{400 + b}.{c}.{a}", hashlib.sha1(span.encode()).hexdigest())[int(rng.integers(0, 6))]


def examples_from(found: list[tuple[str, str, str, int]], seed: int = 11) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Training texts from (text before, span, text after, kind): each span as found, respelled, and
    replaced by a lookalike that is no entity."""
    rng = np.random.default_rng(seed)
    out = []
    for before, span, after, kind in found:
        for form, is_entity in ((span, True), (respelled(span, kind, rng), True), (respelled(span, kind, rng), True), (lookalike(span, kind, rng), False)):
            text = f"{before} {form} {after}"
            start = len(before) + 1
            stop = start + len(form)
            others = [(a, b, KINDS.index(k)) for a, k, b in find_all(text) if b <= start or a >= stop]
            out.append((text, others + [(start, stop, kind)] if is_entity else others))
    return out


def places(text: str, groups: list[tuple[int, int, str]], base: list[tuple[int, str, int]]) -> list[tuple[int, int]]:
    """Stretches of ``text`` that might hold an entity the patterns missed, with context, not overlapping."""
    marks = []
    near: tuple[int, int, int] | None = None
    for a, b, digits in groups:  # groups a few characters apart count as one number
        near = (near[0], b, near[2] + len(digits)) if near and a - near[1] <= 4 else (a, b, len(digits))
        if near[2] >= 7 or near[1] - near[0] >= 7:
            marks.append(near[:2])
    if "@" in text:
        marks += [m.span() for m in re.finditer("@", text)]
    lower = text.lower()  # its positions may differ from those of the text
    if any(hint in lower for hint in SPELLED_HINTS):
        marks += [m.span(1) for m in SPELLED.finditer(text)]
    out: list[tuple[int, int]] = []
    known = sorted((a, b) for a, _, b in base)
    k = 0
    for a, b in sorted(marks):
        while k < len(known) and known[k][1] <= a:
            k += 1
        if k < len(known) and known[k][0] <= a and b <= known[k][1]:
            continue
        a, b = max(0, a - 40), min(len(text), b + 40)
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def added_spans(field: Field, text: str, groups: list[tuple[int, int, str]], base: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """Entities of the field that touch none of the patterns' matches."""
    taken = sorted((a, b) for a, _, b in base)
    found = []
    for a, b in places(text, groups, base):
        tokens = [(a + m.start(), a + m.end()) for m in WORD.finditer(text[a:b])]
        for i, j, kind in best_path_of_parts(field, len(tokens), candidate_parts(text, tokens)):
            start, end = tokens[i][0], tokens[j - 1][1]
            if not any(start < q and p < end for p, q in taken):
                found.append((start, KINDS[kind], end))
    return found


def joined(spans: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, kind, b in spans)


def training_spans(docs: DataFrame, texts: int, per_kind: int) -> list[tuple[str, str, str, int]]:
    """Spans found by the patterns in up to ``texts`` documents, with a few words around each."""
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).filter("doc_id IS NOT NULL").distinct()
    picked = saved(ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts), "personal-sample")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: Counter = Counter()
        for part, _, _ in blocks(batches):
            rows = []
            for text in part.column("text").to_pylist():
                for a, kind, b in find_all(text):
                    if kept[kind] < per_kind and b - a < 80:
                        kept[kind] += 1
                        rows.append((" ".join(text[max(0, a - 40): a].split()[-CONTEXT:]), text[a:b], " ".join(text[b: b + 40].split()[:CONTEXT]), KINDS.index(kind)))
            yield pa.RecordBatch.from_pylist([dict(zip("abck", r, strict=True)) for r in rows], pa.schema([("a", pa.string()), ("b", pa.string()), ("c", pa.string()), ("k", pa.int32())]))

    found = id_and_text(only_ids(docs, picked)).mapInArrow(run, "a string, b string, c string, k int").distinct()
    out = []
    for k in range(len(KINDS)):
        rows = found.filter(F.col("k") == k).orderBy(F.xxhash64("b", "a"), "b", "a", "c").limit(per_kind)
        out += [(r["a"], r["b"], r["c"], k) for r in rows.collect()]
    return out


def find_personal(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS, spans_per_kind: int = SPANS_PER_KIND) -> DataFrame:
    """doc_id, counts per kind, base_sha256, spans and n_added of every row.

    The counts and base_sha256 (of kind:start:end, comma-joined, by start) describe the exact
    patterns' matches; spans lists these and what the field adds, in the same form. Positions are
    characters, end exclusive. Null and empty texts have no spans. If the sample holds no span to learn
    from, the patterns stand alone. Texts are read whole, whatever their length.
    """
    found = training_spans(docs, sample_texts, spans_per_kind)
    shared = docs.sparkSession.sparkContext.broadcast(train(examples_from(found)) if found else None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        for part, _, _ in blocks(batches):
            counts, digests, spans, added = [], [], [], []
            for text in part.column("text").to_pylist():
                groups = digit_groups(text)
                base = find_all(text, groups)
                more = added_spans(field, text, groups, base) if field else []
                kinds = Counter(kind for _, kind, _ in base)
                counts.append([kinds[k] for k in KINDS])
                digests.append(hashlib.sha256(joined(base).encode()).hexdigest())
                spans.append(joined(sorted(base + more, key=lambda s: (s[0], KINDS.index(s[1])))))
                added.append(len(more))
            columns = [pa.array([c[k] for c in counts], pa.int64()) for k in range(len(KINDS))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *columns, pa.array(digests, pa.string()), pa.array(spans, pa.string()), pa.array(added, pa.int64())],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_added"])

    return id_and_text(docs).mapInArrow(
        run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_added long")
