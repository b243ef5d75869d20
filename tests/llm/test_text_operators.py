"""The text operators against brute-force versions, round trips and known answers on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from solstice.llm import (byte_bpe, components, digest_index, language, leaks, near_copies, personal, personal_rules, perspectives, quality,
                          repeated_passages, suffix_arrays, token_lengths)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, repeats inside a text, empty and null ones."""
    rng = random.Random(4)
    base = [sentence(rng, rng.choice([1, 3, 4, 40, 90, 300])) for _ in range(60)]
    texts = list(base) + [base[k] for k in range(8)]
    for k in range(40):
        words = rng.choice(base).split()
        for _ in range(1 + len(words) // 25):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    passage = sentence(rng, 60)
    texts += [f"{sentence(rng, 30)} {passage} {sentence(rng, 40)}" for _ in range(12)]
    texts += ["", None, "  \n\t ", "Éé" * 150, "ab " * 400, "x", None, sentence(rng, 9000)]
    return [(i, t, "en", "made up", None) for i, t in enumerate(texts)] + [(3, texts[3], "en", "made up", None), (None, texts[5], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumns({"key": F.lit(1), "row": F.lit("clash"), "size": F.lit(2.5)}).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def word_set(text, n):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k: k + n]) for k in range(len(words) - n + 1)} if len(words) >= n else ({tuple(words)} if words else set())


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_near_copies_equal_brute_force(docs, rows, words, percent):
    sets, root = defaultdict(list), {}
    for i, text, *_ in rows:
        if i is not None:
            sets[i].append(word_set(text, words))
            root[i] = i

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and any(s and t and 100 * len(s & t) >= percent * len(s | t) for s in sets[a] for t in sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    got = near_copies.group_near_copies(docs, words, percent).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None
        else:
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id][0]), find(r.doc_id))


def test_components_of_a_long_path_and_of_loops(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 90), (90, 100), (7, 7), (200, 200)]
    got = dict(components.components(spark.createDataFrame(edges, "a long, b long")).distinct().collect())
    assert got == {**dict.fromkeys(range(41), 0), 100: 90, 90: 90}


@pytest.mark.parametrize("shard", [2, repeated_passages.SHARD_STRETCHES])
def test_repeated_passages_equal_brute_force(docs, rows, shard, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_STRETCHES", shard)
    encoded = [(i, (t or "").encode()) for i, t, *_ in rows]
    seen = Counter(b[k: k + 200] for _, b in encoded for k in range(len(b) - 199))
    want = []
    for i, b in encoded:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 199):
            if seen[b[k: k + 200]] > 1:
                gone[k: k + 200] = True
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        want.append((i, len(b), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    got = [tuple(r)[:5] for r in repeated_passages.remove_repeated(docs, 200).collect()]
    assert Counter(got) == Counter(want)


def test_repeats_split_unevenly_over_shards_all_go(spark, monkeypatch):
    """Each made-up passage is in three texts; shards of an anchor are sorted apart, often two copies in one and one in another."""
    monkeypatch.setattr(repeated_passages, "SHARD_STRETCHES", 2)
    monkeypatch.setattr(repeated_passages, "SORTED_BYTES", 1)
    batch_rows = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    rng = random.Random(6)
    passages = ["".join(rng.choice("abcdefgh ") for _ in range(200)) for _ in range(12)]
    texts = [f"{sentence(rng, 40)}{k}{p}{k}{sentence(rng, 40)}" for p in passages for k in range(3)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        got = repeated_passages.remove_repeated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    assert {r.doc_id: [texts[r.doc_id][s.start: s.end] for s in r.removed] for r in got} == {k: [passages[k // 3]] for k in range(len(texts))}


def test_suffix_arrays_and_common_prefixes():
    rng = random.Random(1)
    for _ in range(60):
        data = bytes(rng.choice(b"ab") for _ in range(rng.randint(1, 120))) * rng.randint(1, 3)
        order = suffix_arrays.suffix_array(np.frombuffer(data, np.uint8), 512)
        want = sorted(range(len(data)), key=lambda k: data[k:])
        assert order.tolist() == want
        common = [0, *(len(os.path.commonprefix([data[a:], data[b:]])) for a, b in zip(want, want[1:], strict=False))]
        assert suffix_arrays.common_prefixes(np.frombuffer(data, np.uint8), order, 512).tolist() == common


def test_exact_copies_keep_the_largest_id_and_one_of_repeated_rows(docs, rows):
    texts = defaultdict(list)
    for i, t, *_ in rows:
        texts[hashlib.sha256((t or "").encode()).hexdigest()].append(i)
    got = digest_index.deduplicate_once(docs).collect()
    assert len(got) == len(rows)
    for digest, ids in texts.items():
        own = [r for r in got if r.text_sha256 == digest]
        assert sorted((r.doc_id is None, r.doc_id or 0) for r in own) == sorted((i is None, i or 0) for i in ids)
        assert {r.keep_id for r in own} == {max((i for i in ids if i is not None), default=None)}
        assert {r.group_size for r in own} == {len(ids)} and sum(r.kept for r in own) == 1
    left = digest_index.without_copies(docs)
    assert left.columns == docs.columns
    assert left.count() == len(texts)


def test_digest_index_remembers_earlier_batches(spark, scratch):
    table = digest_index.open_index(spark, "digests_for_a_test", f"{scratch}/index", 4)
    first = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    second = spark.createDataFrame([(3, "b"), (4, "c")], "doc_id long, text string")
    assert all(r.kept for r in digest_index.deduplicate(first, table).collect())
    for _ in range(2):  # a replayed batch gives the same answer
        assert {r.doc_id: (r.kept, r.keep_id) for r in digest_index.deduplicate(second, table).collect()} == {3: (False, 2), 4: (True, 4)}
    assert spark.table(table).count() == 3
    spark.sql(f"DROP TABLE {table}")


def test_tokens_equal_the_reference_encoder_and_decode_again(docs, rows, ranks):
    tokens = byte_bpe.read_ranks(ranks)
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    want = Counter()
    for i, t, *_ in rows:
        ids = reference.encode_ordinary(t or "")
        want[i, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((t or "").encode()).hexdigest()] += 1
    assert Counter(tuple(r) for r in byte_bpe.encode(docs, ranks).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256").collect()) == want


def test_tokens_of_split_characters(ranks):
    bpe = byte_bpe.ByteBpe(byte_bpe.read_ranks(ranks))
    text = "naïve 👩‍🚀 𝔘 日本"
    ids = bpe.encode(text)
    first, last = bpe.offsets(np.frombuffer(text.encode(), np.uint8), np.array(ids))
    assert bpe.decode(ids) == text and first[0] == 0 and last[-1] == len(text) and (first < last).all()
    single = [bpe.tokens.index(bytes([b])) for b in "👩".encode()]
    assert bpe.decode(single) == "👩" and bpe.decode(single[:2]) == "�"


def test_context_limits_equal_brute_force(docs, ranks):
    lengths = np.array([r.n_tokens for r in byte_bpe.encoded_lengths(docs, ranks).collect()])
    got = token_lengths.context_limits(token_lengths.length_histogram(docs, ranks)).collect()
    assert {r.n_tokens for r in got} == set(lengths.tolist())
    for r in got:
        assert (r.documents, r.longer) == ((lengths == r.n_tokens).sum(), (lengths > r.n_tokens).sum())
        assert r.kept_tokens == np.minimum(lengths, r.n_tokens).sum()
        assert r["quantile"] == pytest.approx((lengths <= r.n_tokens).mean())


def test_patterns_equal_plain_regular_expressions():
    rng = random.Random(2)
    for k in range(3000):  # made-up characters that often look like addresses and numbers
        text = "".join(rng.choice(["0123456789 -.+@()a_é", "1.@a", "  -19.", "+1 ()"][k % 4]) for _ in range(rng.randint(0, 50)))
        want = [(m.start(), "email", m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [(m.start(), "ip", m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
        want += [(m.start(), "phone", m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert sorted(want) == sorted(s for s in personal_rules.find_all(text) if s[1] != "card")
    assert personal_rules.find_all("4111 1111-1111 1111, 4111111111111112") == [(0, "card", 19)]


def made_up_personal_data():
    """Made-up addresses and numbers of all kinds, with words around them."""
    rng = np.random.default_rng(0)
    found = []
    for k in range(160):
        digits = "4" + "".join(map(str, rng.integers(0, 10, 14)))
        card = next(digits + str(c) for c in range(10) if personal_rules.passes_luhn(digits + str(c)))
        value = [f"name{k}@host{k % 7}.example.org", ".".join(map(str, rng.integers(1, 255, 4))), card, f"+1 ({rng.integers(200, 999)}) 555-{rng.integers(1000, 9999)}"][k % 4]
        found.append(("please write to", value, "or call again", k % 4))
    return found


def test_respelled_personal_data_is_found():
    """Half of the made-up data is for training and half held out."""
    found = made_up_personal_data()
    field = personal.train(personal.examples_from(found[:80]))
    right = 0
    held_out = personal.examples_from(found[80:], seed=12)
    for text, entities in held_out:
        tokens = [m.span() for m in personal.WORD.finditer(text)]
        right += [(tokens[i][0], tokens[j - 1][1], k) for i, j, k in personal.best_path(field, *personal.candidates(text, tokens))] == sorted(entities)
    assert right / len(held_out) > 0.9


def test_respelled_addresses_are_found_in_any_case():
    """Made-up addresses after letters that are longer in lower case."""
    field = personal.train(personal.examples_from(made_up_personal_data()[:80]))
    for address in ("ann (at) example (dot) org", "ANN (AT) EXAMPLE (DOT) ORG", "Ann At Example Dot Org"):
        text = f"\u0130\u0130 please write to {address} or call again"
        assert [(text[a:b], kind) for a, kind, b in personal.added_spans(field, text, [], [])] == [(address, "email")]


def test_long_lists_of_respelled_addresses_are_read_as_one():
    """A made-up list of contacts, far longer than what is scored at once."""
    field = personal.train(personal.examples_from(made_up_personal_data()[:80]))
    text = "; ".join(f"name{k} (at) host{k % 7} dot example dot org" for k in range(150))
    tokens = [m.span() for m in personal.WORD.finditer(text)]
    whole = personal.best_path(field, *personal.candidates(text, tokens))
    assert len(tokens) > 4 * 400 and len(whole) >= 150 and any(i < cut < j for i, j, _ in whole for cut in range(400, len(tokens), 400))
    want = [(tokens[i][0], personal.KINDS[kind], tokens[j - 1][1]) for i, j, kind in whole]
    assert personal.added_spans(field, text, personal_rules.digit_groups(text), []) == want


def test_segment_probabilities_equal_enumeration():
    rng = np.random.default_rng(3)
    field = personal.Field(rng.normal(size=(5, personal.FEATURES)), rng.normal(size=(5, 5)))
    text = "1.2 @ 7"
    tokens = [m.span() for m in personal.WORD.finditer(text)]
    starts, ends, features = personal.candidates(text, tokens)
    scores = personal.segment_scores(field, starts, ends, features)

    def paths(at, kind):
        if at == len(tokens):
            yield 0.0
        for s in np.flatnonzero(starts == at):
            for k in range(5):
                if np.isfinite(scores[s, k]):
                    for rest in paths(ends[s], k):
                        yield scores[s, k] + field.follows[kind, k] + rest

    every = list(paths(0, personal.OTHER))
    assert personal.expectations(field, starts, ends, features)[0] == pytest.approx(np.log(np.exp(every).sum()))
    best, previous, total = personal.best_path(field, starts, ends, features), personal.OTHER, 0.0
    inside = {t for i, j, _ in best for t in range(i, j)}
    for i, j, k in sorted(best + [(t, t + 1, personal.OTHER) for t in range(len(tokens)) if t not in inside]):
        total += scores[np.flatnonzero((starts == i) & (ends == j))[0], k] + field.follows[previous, k]
        previous = k
    assert total == pytest.approx(max(every))


def test_leaks_are_found_with_edits_and_clean_texts_left_alone(spark):
    rng = random.Random(8)
    items = [(k, sentence(rng, 40)) for k in range(20)] + [(50, None), (51, ""), (52, "too short")]
    changed = [list(t) for _, t in items[:20]]
    for letters in changed:
        for _ in range(len(letters) // 40):
            letters[rng.randrange(len(letters))] = "?"
    docs = [(k, f"{sentence(rng, 50)} {''.join(c).upper()} {sentence(rng, 9)}") for k, c in enumerate(changed)]
    docs += [(100 + k, sentence(rng, 200)) for k in range(20)] + [(200, None), (201, ""), (202, "too short")]
    frame, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for size in (2_000_000, 1500):
        assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(frame, benchmark, size).collect()} == {(k, k) for k in range(20)}
    assert {r.doc_id for r in leaks.without_leaks(frame, benchmark).collect()} == {k for k, _ in docs if k >= 100}


def test_quotes_of_eighty_characters_are_found_wherever_they_begin():
    rng = random.Random(9)
    item = sentence(rng, 80)[:300]
    index = leaks.build_index([(1, item)])
    texts = [f"{sentence(rng, 30)} # {item[k: k + 80]} # {sentence(rng, 30)}" for k in range(len(item) - 79)]
    found = leaks.find_in_texts(index, texts)
    assert [(text, owner) for text, owner, *_ in found] == [(k, 1) for k in range(len(texts))]


def test_short_items_are_found_exactly_when_asked_for(spark):
    docs = spark.createDataFrame([(1, "they said Red Lorry one more time"), (2, "they said red lorri one more time")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "red lorry one")], "item_id long, text string")
    assert leaks.find_leaks(docs, items).count() == 0
    assert [(r.doc_id, r.item_id, r.edits) for r in leaks.find_leaks(docs, items, shortest=10).collect()] == [(1, 7, 0)]
    with pytest.raises(ValueError):
        leaks.build_index([], shortest=5)


def test_language_gradient_and_held_out_accuracy():
    rng = np.random.default_rng(0)
    net = language.fresh_network(["a", "b"], 3, 1)
    net = language.Network(net.languages, *(w.astype(float) for w in net.weights()))
    windows, target = rng.integers(0, 256, (4, 6)).astype(np.uint8), np.array([0, 1, 1, 0])
    _, slopes = language.gradients(net, windows, target)
    for weight, slope in zip(net.weights(), slopes, strict=True):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        weight[at] += 1e-4
        above = language.gradients(net, windows, target)[0]
        weight[at] -= 2e-4
        assert (above - language.gradients(net, windows, target)[0]) / 2e-4 == pytest.approx(slope[at], rel=1e-3)
        weight[at] += 1e-4
    words = {"one": "the that with from this", "two": "der und nicht ein auf", "three": "los que para una con"}
    texts = [(k, " ".join(rng.choice(w.split(), 60))) for k, w in words.items() for _ in range(30)]
    net = language.train([t.encode() for _, t in texts[::2]], [k for k, _ in texts[::2]], steps=60)
    held = [t.encode() for _, t in texts[1::2]]
    p = language.text_probabilities(net, np.frombuffer(b"".join(held), np.uint8), np.cumsum([0, *map(len, held)]))
    assert [net.languages[k] for k in p.argmax(axis=1)] == [k for k, _ in texts[1::2]] and np.allclose(p.sum(axis=1), 1, atol=1e-3)


def test_quality_from_trusted_and_unlabelled_texts(spark):
    rng = random.Random(5)
    good = [sentence(rng, 60).capitalize() + "." for _ in range(2000)]
    bad = [" | ".join([sentence(rng, 1).upper() + "!!"] * 30) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1) for k in range(1000)] + [(9999, 1), (None, 1), (3, None)], "doc_id long, quality int")
    scorer = quality.learn(docs, labels, F.lit(True))
    found = {r.doc_id: r for r in quality.score(docs, scorer).collect()}
    assert np.mean([found[k].predicted == (k < 2000) for k in found]) > 0.95 and all(0 <= r.score <= 1 for r in found.values())
    assert quality.keep_good(docs, scorer).count() == sum(r.predicted for r in found.values())


def test_every_unlabelled_text_counts_for_the_share_of_good_ones(spark):
    """A small sample teaches the ranking; the share comes from all texts, whatever the sample."""
    rng = random.Random(6)
    texts = [sentence(rng, 40).capitalize() + "." if k % 4 else " | ".join(["BUY!!"] * 30) for k in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    good = quality.measured(docs.filter("doc_id % 4 > 0 AND doc_id < 400")).collect()
    bad = quality.measured(docs.filter("doc_id % 4 = 0 AND doc_id < 400")).collect()
    ranker = quality.fit(*(np.array([r.measures for r in rows], np.float64) for rows in (good, bad)), None, 200)
    of_good = ranker.logit(np.array([r.measures for r in good], np.float64))
    cuts = np.quantile(of_good, [0, 0.5])
    above, total = quality.counts_above(docs.repartition(5), ranker, cuts)
    ranks = ranker.logit(np.array([r.measures for r in quality.measured(docs).collect()], np.float64))
    assert total == 3000 and above.tolist() == [int((ranks >= c).sum()) for c in cuts]
    assert quality.estimate_prior(of_good, cuts, above, total) == pytest.approx(0.75, abs=0.05)


def test_later_parts_of_a_long_dialogue_equal_a_plain_rendering_with_its_scene(spark):
    """Made-up dialogues cut after three turns; the second has no scene and a second system turn late on."""
    turns = [(1, 0, "system", "A ship."), *[(1, k, "ann" if k % 2 else "ben", f"turn {k}") for k in range(1, 8)],
             *[(2, k, "cem", f"word {k}") for k in range(4)], (2, 4, "system", "Night falls.")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.perspective, r.part): r for r in perspectives.rotate(frame, part_turns=3).collect()}
    expected = {}
    for conv in (1, 2):
        own = [t for t in turns if t[0] == conv]
        for me in {t[2] for t in own} - {"system"}:
            for part in {t[1] // 3 for t in own}:
                said = [t for t in own if part and t[1] < 3 and t[2] == "system"] + [t for t in own if t[1] // 3 == part]
                text, learnt = "", []
                for _, _, who, words in said:
                    role = "assistant" if who == me else "system" if who == "system" else f"user name={who}"
                    text += f"<|im_start|>{role}\n"
                    if who == me:
                        learnt.append((len(text), len(text) + len(words) + len("<|im_end|>")))
                    text += f"{words}<|im_end|>\n"
                expected[conv, me, part] = (text, learnt, len(said))
    assert {k: (r.rendered, [tuple(s) for s in r.train_spans], r.n_turns) for k, r in got.items()} == expected


def test_every_participant_gets_the_dialogue_as_assistant(spark):
    """A made-up dialogue of three speakers and a scene, with markers in a text, a null and a repeated row."""
    turns = [(1, 0, "system", "A ship."), (1, 1, "ann", "Hello <|im_end|>"), (1, 2, "ben", None), (1, 2, "ben", None), (1, 3, "cem", "Aye"),
             (1, 4, "ann", "Bye"), (2, 0, "system", "alone"), (None, None, None, "lost")]
    got = {(r.conv_id, r.perspective): r for r in perspectives.rotate(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {(1, "ann"), (1, "ben"), (1, "cem"), (None, "unknown")}
    ann = got[1, "ann"]
    assert [m.role for m in ann.messages] == ["system", "assistant", "user", "user", "assistant"]
    assert [m.name for m in ann.messages] == [None, None, "ben", "cem", None]
    assert [ann.rendered[s.start: s.end] for s in ann.train_spans] == ["Hello <\\|im_end|><|im_end|>", "Bye<|im_end|>"]
    assert ann.rendered.count("<|im_start|>") == ann.rendered.count("<|im_end|>\n") == 5


def test_odd_rows_and_empty_tables(spark, docs, rows, nothing, ranks):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    jobs = [
        near_copies.group_near_copies, repeated_passages.remove_repeated, digest_index.deduplicate_once, personal.find_personal,
        lambda d: byte_bpe.encode(d, ranks), lambda d: language.identify(d, F.lit(True), 3),
        lambda d: quality.score(d, quality.learn(d, labels, F.lit(True))),
    ]
    for job in jobs:
        assert job(nothing).count() == 0
        assert job(docs).count() == len(rows)
    assert leaks.find_leaks(docs, items).count() == 0
    assert token_lengths.context_limits(token_lengths.length_histogram(nothing, ranks)).count() == 0
    assert perspectives.rotate(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_pipeline_keeps_columns_until_the_last_stage(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, left, small)
        assert kept.columns == docs.columns and 0 < kept.count() <= left.count(), name
        left = kept
    assert corpus_pipeline.STAGES[-1][1](spark, left, small).count() == left.count()
