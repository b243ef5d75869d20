"""Spelling variants, SentencePiece tokens and importance resampling against brute-force versions on made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from solstice.llm import importance, sentence_pieces, spelling

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of few letters, so that words are close to each other, with empty, null, odd and long ones."""
    rng = random.Random(11)
    words = ["".join(rng.choice("abeÉé") for _ in range(rng.randint(3, 8))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, [1 / (k + 1) for k in range(400)], k=rng.choice([0, 3, 19, 20, 60, 200]))) for _ in range(150)]
    texts += ["", None, "  \n\t ", "x", "ÀÈ×÷ß ABEBE abebe, 12 34.5 中国🙂 ▁▁ <s> \x00", "ab " * 30000, "é" * 3000, texts[5], None]
    return [(i, t, "en", "made up", None) for i, t in enumerate(texts)] + [(3, texts[3], "en", "made up", None), (None, texts[6], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumns({"n": F.lit(1), "word": F.lit("clash"), "score": F.lit(2.5), "range": F.lit(7)}).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def one_letter_apart(word):
    letters = "abeÉéxÀÈ×÷ß"
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return found - {word}


@pytest.mark.parametrize("typo_every", [None, 7])
def test_spelling_variants_equal_brute_force(docs, rows, typo_every):
    counts = Counter()
    for i, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{run}".encode())
            if typo_every and h % typo_every == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, want = {}, {}
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in one_letter_apart(word) if w in counts)
        forms[word] = near[0][1] if near and -near[0][0] >= 2 * n else None
        want[word] = [n, len(near), forms[word], counts.get(forms[word])]
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        want[word].append(root)
    got = spelling.group_variants(spelling.count_words(docs, typo_every)).collect()
    assert len(got) == len(want) and {r["word"]: [r["n"], r["n_near"], r["form"], r["form_n"], r["root"]] for r in got} == want
    assert sum(f is not None for f in forms.values()) > 10


def test_pieces_equal_the_library(docs, rows, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    want = Counter()
    for i, text, *_ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        want[i, tuple(ids), len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(library.decode(ids).encode()).hexdigest()] += 1
    encoded = sentence_pieces.encode(docs, model)
    assert Counter((r["doc_id"], tuple(r["token_ids"]), r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) for r in encoded.collect()) == want
    back = Counter(map(tuple, sentence_pieces.decode(encoded, model).collect()))
    assert back == Counter((i, (text or "").replace("▁", " ")) for i, text, *_ in rows)  # that sign is a space to the model


def test_pieces_of_random_strings_equal_the_library(model):
    with open(model, "rb") as file:
        bpe = sentence_pieces.PieceBpe(file.read())
    rng = random.Random(3)
    letters = "ab  ▁▁  eéàth ings\n\t12._,²中国梦ж🙂\x00̀"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(5000)] + [" " * k + "the" for k in range(40)]
    for text, ids in zip(texts, bpe.encode_many(texts), strict=True):
        assert ids.tolist() == bpe.library.encode(text, add_bos=True, add_eos=True), repr(text)


def test_texts_are_cut_only_where_no_token_goes_on():
    assert sentence_pieces.word_pattern(["a", "▁a", ".", "▁("]).findall("▁ab,▁(12") == ["▁ab", ",", "▁(", "12"]
    assert sentence_pieces.word_pattern(["a", "b.c", "x"]).findall("▁ab.cd▁e") == ["▁a", "b.c", "d", "▁e"]
    assert sentence_pieces.word_pattern(["ab", "b.c", "x"]).findall("▁ab.cd▁e") == ["▁ab.cd", "▁e"]
    assert sentence_pieces.word_pattern(["a", "b▁c"]).findall("▁ab▁cd") == ["▁ab▁cd"]


def features(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i: i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def test_importance_sample_equals_brute_force(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(importance, "FEW", 3)  # so that medians of medians do the work
    target = spark.createDataFrame([("i1", "abebe eba abe " * 9), ("i2", None), ("i3", "éé ab")], "item_id string, text string")
    bucket = lambda f: zlib.crc32(f.encode()) % 10000
    source, wanted = Counter(), Counter()
    for _, text, *_ in rows:
        source.update(map(bucket, features(text)[1]))
    for text in ("abebe eba abe " * 9, "éé ab"):
        wanted.update(map(bucket, features(text)[1]))
    s, t = sum(source.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((source[b] + 1) * (t + 10000)))) for b in range(10000)]
    want, asked = [], []
    for i, text, *_ in rows:
        n, found = features(text)
        weight = sum(gain[bucket(f)] for f in found)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        want.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
        if n >= 20 and i is not None:
            asked.append((-want[-1][3], i))
    got = importance.resample(docs, target, percent=30).collect()
    assert Counter((r["doc_id"], r["n_features"], r["weight"], r["score"]) for r in got) == Counter(want)
    drawn = sorted((r["rank"], -r["score"], r["doc_id"]) for r in got if r["rank"])
    assert drawn == [(k + 1, *key) for k, key in enumerate(sorted(asked)[: 30 * len(asked) // 100])] and len(drawn) > 20


def test_the_cutoff_is_exact_whatever_the_partitions(spark, monkeypatch):
    monkeypatch.setattr(importance, "FEW", 2)
    rng = random.Random(2)
    keys = [(rng.randint(0, 6), rng.randint(0, 500)) for _ in range(300)] + [(9, 9)] * 50
    df = spark.createDataFrame(keys, "score long, doc_id long")
    order = sorted((-s, d) for s, d in keys)
    for parts, count in ((1, 1), (7, 20), (7, 60), (3, 350), (5, 123)):
        score, doc = importance.cutoff(df.repartition(parts), count)
        assert (-score, doc) == order[count - 1]
    assert importance.cutoff(df, 0) is None


def test_empty_tables_give_empty_results(nothing, model):
    assert spelling.group_variants(spelling.count_words(nothing)).count() == 0
    assert sentence_pieces.encode(nothing, model).count() == 0
    assert importance.resample(nothing, nothing).count() == 0
