"""Each document operator against brute force, a round trip or held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from itertools import combinations

import numpy as np
import pytest

from quillstream.llm import (embedding_dedup, fingerprints, language_id, minhash_dedup, mixing, pieces, quality, sharding,
                             substring_dedup, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, component string, n long"


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    base = words(rng, 60)
    texts = [base, base, base.replace(" ", "  "), base + " more", " ".join(base.split()[:30]), None, "", " \n\t", "one two",
             "One TWO", "ü" * 3, words(rng, 4000)]
    texts += [" ".join(w if rng.random() > 0.02 else "x" for w in base.split()) for _ in range(20)]
    texts += [words(rng, rng.randint(1, 80)) for _ in range(30)]
    return [(i * 3, t, "en", f"s{i % 3}" if i % 7 else None, "clash", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    sets = {}
    for doc_id, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = minhash_dedup.near_duplicates(docs, min_percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert minhash_dedup.near_duplicates(empty).count() == 0


def test_mix_reaches_targets(docs, rows, empty):
    mixed = mixing.mix_to_weights(docs).toPandas()
    assert len(mixed) == len(rows) and mixed.copies.between(0, 2).all()
    taken = (mixed.copies * mixed["size"]).groupby(mixed.source.fillna("")).sum()
    target = mixed.groupby(mixed.source.fillna("")).target.first()
    assert target.sum() == pytest.approx(1.5 * mixed["size"].sum())
    longest = mixed["size"].groupby(mixed.source.fillna("")).max()
    assert (abs(taken - target) <= longest).all()
    assert mixing.mix_to_weights(docs).toPandas().sort_values("doc_id").copies.tolist() == mixed.sort_values("doc_id").copies.tolist()
    assert mixing.mix_to_weights(empty).count() == 0


def test_budget_fit_is_the_best_sum():
    rng = np.random.default_rng(2)
    for _ in range(30):
        lengths = np.unique(rng.integers(1, 40, 6))
        counts = rng.integers(1, 4, len(lengths))
        sums = {0}
        for length in np.repeat(lengths, counts).tolist():
            sums |= {s + length for s in sums}
        budget = int(rng.integers(0, max(sums) + 5))
        taken = mixing._knapsack(lengths, counts, budget)
        assert (taken <= counts).all() and (taken * lengths).sum() == max(s for s in sums if s <= budget)


def test_shards_hold_every_row_once(docs, rows, empty, tmp_path):
    shards = sharding.write_shuffled_shards(docs, f"{tmp_path}/shards", 5, bucket_bytes=4000).toPandas()
    assert sorted(shards.doc_id) == [r[0] for r in rows]
    assert dict(zip(shards.doc_id, shards.text)) == {r[0]: r[1] for r in rows}
    slots = shards.groupby("shard").slot.apply(sorted)
    assert len(slots) == 5 and all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert sharding.write_shuffled_shards(empty, f"{tmp_path}/none", 5).count() == 0


def test_fingerprints(docs, rows, empty):
    found = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    assert len(found) == len(rows) and found[0].fingerprint == found[3].fingerprint != found[12].fingerprint
    assert found[3].near_next == 1 and found[0].n_chars == len(rows[0][1]) and found[15].fingerprint == ""
    assert fingerprints.likeness(fingerprints.fingerprint("a b c" * 50), fingerprints.fingerprint("a b c" * 50)) == 1
    assert fingerprints.fingerprint_documents(empty).count() == 0


def test_passages_stay_once(spark, empty):
    rng = random.Random(8)
    passage = ". ".join(words(rng, 9) for _ in range(6)) + "."
    texts = [f"{words(rng, 20)}. {passage} {words(rng, 20)}." for _ in range(4)] + [passage, None, "", words(rng, 90)]
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, removed_sentences string")
    found = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(table).collect()}
    assert found[0].text == texts[0] and all(found[i].text == texts[i] for i in (5, 6, 7))
    assert all(passage[30:-1] not in found[i].text and found[i].removed_sentences == 6 for i in (1, 2, 3, 4))
    assert found[4].text == ""
    assert substring_dedup.remove_repeated_passages(empty).count() == 0


def test_passages_inside_sentences_and_short_last_sentences_go(spark):
    rng = random.Random(12)
    passages = [words(rng, 50) for _ in range(20)]
    texts = [f"{words(rng, 30)} {p} {words(rng, 30)}" for p in passages * 2]
    whole = f"{words(rng, 9)}. {words(rng, 9)}. {words(rng, 3)}."
    table = spark.createDataFrame(list(enumerate([*texts, whole, whole])), "doc_id long, text string")
    found = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(table).collect()}
    assert all(found[i].text == texts[i] for i in range(20)) and found[40].text == whole and found[41].text == ""
    for i in range(20, 40):
        before, after = texts[i].split(passages[i - 20])
        assert found[i].text.startswith(before) and found[i].text.endswith(after) and found[i].removed_sentences == 1
        assert len(found[i].text.split()) <= 60 + 2 * 11


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 32))
    vectors[100:200] = vectors[0] + 0.12 * rng.normal(size=(100, 32))
    vectors[200:220] = vectors[5]
    table = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32)]
    found = {r.vec_id: r for r in embedding_dedup.near_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    got = np.array([found[i].n_links for i in range(300)])
    assert (got <= links).all() and got.sum() >= 0.9 * links.sum()
    assert all(found[i].n_links == 0 and found[i].kept for i in (900, 901, 902))
    assert all(found[i].component_id == 5 for i in range(200, 220))


def test_pieces_equal_the_library():
    import sentencepiece
    with open(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    library, codec = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceCodec(model)
    rng = random.Random(3)
    texts = ["", " ", "  a  b ", "x\n\ny", "日本 😀 é", "<s> </s>", "ab" * 300, " " * 40, *(
        "".join(rng.choices("ab the<s>▁ \n\t12é😀.,'", k=rng.randint(1, 200))) for _ in range(300))]
    for text, (ids, spans) in zip(texts, codec.encode_all([t.encode() for t in texts])):
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
        assert codec.decode(ids.tolist()) == library.decode(ids.tolist())
        assert spans[0, 0] == 0 and spans[-1, 1] == len(text.encode()) and (spans[1:, 0] == spans[:-1, 1]).all()


def test_learned_scores_hold_on_unseen_texts(spark, empty):
    rng = random.Random(4)
    made = []
    for i in range(600):
        lang = "xx" if i % 2 else "yy"
        text = words(rng, 30, "abcde" if i % 2 else "mnopq")
        bad = i % 5 == 0
        made.append((i, f"{text} {'w0rthl3ss' if i % 10 else 'worthless'} {words(rng, 5)}" if bad else text, lang, int(bad)))
    table = spark.createDataFrame([*made, (900, None, None, None), (901, "12 !", None, None), (902, "", "xx", 0)],
                                  "doc_id long, text string, lang string, toxic int")
    train = table.filter("doc_id < 400")
    tagged = {r.doc_id: r for r in language_id.identify_languages(table, language_id.train_tagger(train)).collect()}
    assert np.mean([tagged[i].lang_pred == lang for i, _, lang, _ in made[400:]]) > 0.95
    assert all(tagged[i].lang_pred == "und" for i in (900, 901, 902))
    scored = {r.doc_id: r.score for r in toxicity.score_toxicity(table, toxicity.train_toxicity(table, train)).collect()}
    assert np.mean([(scored[i] >= 0.5) == bool(bad) for i, _, _, bad in made[400:]]) > 0.95
    assert scored[900] == scored[902] < 0.5
    assert language_id.identify_languages(empty, language_id.train_tagger(empty)).count() == 0


def test_quality_tells_form(spark, empty):
    rng = random.Random(6)
    good = [(i, ". ".join(words(rng, 8).capitalize() for _ in range(6)) + ".") for i in range(200)]
    bad = [(1000 + i, " ".join(w + "%%%" for w in words(rng, 50).split())) for i in range(40)]
    table = spark.createDataFrame([*good, *bad, (5000, None)], "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in quality.score_quality(table, quality.train_quality(table)).collect()}
    assert np.mean([kept[i] for i, _ in good]) > 0.97 and not any(kept[i] for i, _ in bad) and not kept[5000]
    assert quality.score_quality(empty, quality.train_quality(empty)).count() == 0


def test_a_useless_labeller_loses_its_weight():
    rng = np.random.default_rng(7)
    good = rng.random(100_000) < quality.GOOD_SHARE
    right = rng.random((len(good), 4)) < 0.9
    given = np.where(right == good[:, None], 1, -1) * (rng.random(right.shape) < 0.8)
    noise = -(rng.random((len(good), 1)) < 0.05).astype(int)     # calls any document bad, whatever it is
    counts = np.bincount(quality.pattern_number(np.hstack([given, noise])), minlength=3 ** 5)
    posteriors = quality.pattern_posteriors(counts, 5)
    alone = quality.pattern_number(np.array([[0, 0, 0, 0, -1], [-1, 0, 0, 0, 0]]))
    assert posteriors[alone[0]] > 0.5 > posteriors[alone[1]]


def test_few_toxic_examples_are_enough(spark):
    rng = random.Random(9)
    texts = [words(rng, 30) + (" worthless" if i % 50 == 0 else "") for i in range(600)]
    table = spark.createDataFrame([(i, t, int(i % 50 == 0)) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    for sample_docs in (8000, 100):      # all labelled texts, and a sample that holds two toxic ones if drawn evenly
        model = toxicity.train_toxicity(table, table.filter("doc_id < 300"), sample_docs=sample_docs)
        found = toxicity.score_toxicity(table, model).filter("score >= 0.5").collect()
        assert {r.doc_id for r in found} == set(range(0, 600, 50))


def test_look_alikes_at_the_end_of_a_word_are_read():
    text = "the idiot said it is a worthless pass and the idiot is worthless as a pass " * 50
    triples = np.zeros((27, 27, 27))
    code = toxicity.LETTER[np.frombuffer(text.encode(), np.uint8)]
    np.add.at(triples, (code[:-2], code[1:-1], code[2:]), 1)
    channel = toxicity.Channel(triples)
    # Disguised words made up for the test.
    for word, plain in {"idi07": "idiot", "1d107": "idiot", "idi07!": "idiot", "worthle55": "worthless", "p455": "pass"}.items():
        data = np.frombuffer(f"it {word} is".encode(), np.uint8)
        assert plain in channel.restore(data, np.array([0, len(data)]))[0].tobytes().decode().split()
    data = np.frombuffer(b"the idiot! 2024 is", np.uint8)
    assert {"idiot!", "2024"} <= set(channel.restore(data, np.array([0, len(data)]))[0].tobytes().decode().split())


def test_two_near_vectors_are_linked(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0, 0.1]), (2, [1.0, 0.1, 0.0])], "vec_id long, embedding array<double>")
    found = embedding_dedup.near_vectors(table).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in found) == [(1, 1, 1, True), (2, 1, 1, False)]


def test_a_rare_language_is_learned(spark):
    rng = random.Random(10)
    made = [(i, words(rng, 20, "mnopq" if i % 200 == 0 else "abcde"), "rare" if i % 200 == 0 else "usual") for i in range(2000)]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = language_id.train_tagger(table, sample_docs=5)
    assert model.labels == ["rare", "usual"]
    found = language_id.identify_languages(table, model).filter("lang_pred = 'rare'").collect()
    assert {r.doc_id for r in found} == set(range(0, 2000, 200))


def test_short_texts_have_fingerprints():
    rng = random.Random(11)
    texts = ["".join(rng.choices("abcdefgh", k=rng.randint(12, 17))) for _ in range(200)]
    marks = [fingerprints.fingerprint(t) for t in texts]
    assert all(len(m) for m in marks)
    assert all(fingerprints.likeness(a, b) < 1 for a, b in combinations(marks, 2))
    assert fingerprints.likeness(marks[0], fingerprints.fingerprint("")) == 0
