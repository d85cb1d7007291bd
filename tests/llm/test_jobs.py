"""Jobs over small tables against plain Python versions of what they return.

All texts, pages and vectors are made up for the tests, odd rows included.
"""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from quillstream.llm import fingerprints, jobs, language_id, pieces, ranked_search, web_archive, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(21)
    vocabulary = [f"{a}{b}" for a in ("stone", "river", "Über", "x", "日本") for b in ("", "s", "9", "ing")]
    made = [" ".join(rng.choices(vocabulary, weights=range(1, 21), k=rng.randint(1, 90))) + rng.choice(["", ".", "\n"]) for _ in range(150)]
    return [*made, *made[:12], None, "", " \t", "...", "lone-word", "ab", "STONE stone"]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(3 * i, t, ("en", "de", None)[i % 3], ("web", "news", "", None)[i % 4], -1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score long").write.parquet(f"{path}/documents.parquet")
    asked = [(1, texts[0]), (2, "river RIVER unseen"), (3, texts[5]), (4, ""), (5, None), (6, "!?"), (7, "日本ing stone x")]
    spark.createDataFrame(asked, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    pages = [(i, f"https://www.site{i % 5}.example.org:443/p/{i % 9}?q={i % 2}#top", ("same", "", None, f"<p>é {i}</p>\r\n\r\n")[i % 4]) for i in range(70)]
    pages += [(90, None, "no address"), (91, "odd url\r\nX: y", "same"), (92, "http://" + "long/" * 300, "\0")]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4).write.parquet(f"{path}/pages.parquet")
    rng = np.random.default_rng(3)
    vectors = [(i, v) for i, v in enumerate((rng.normal(size=(300, 12)) * np.arange(1, 13) / 12 + 0.3).tolist())]
    vectors += [(300 + i, v) for i, v in enumerate([None, [], [0.0] * 12, [float("nan")] * 12, [None, *[1.0] * 11], [float("inf")] * 12, [1.0] * 5, *[vectors[0][1]] * 9])]
    spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(5).write.parquet(f"{path}/embeddings.parquet")
    return path


@pytest.fixture(scope="module")
def documents(texts):
    return {3 * i: t or "" for i, t in enumerate(texts)}


def test_mix_targets(spark, folder, documents):
    source = {i: ("web", "news", "", None)[i // 3 % 4] for i in documents}
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for i, t in documents.items()}
    total = Counter()
    for i, n in size.items():
        total[source[i]] += n
    weight = dict(zip(["", "news", "web", None], [3, 1, 2, 3]))
    target, free, left = {}, set(total), 1.5 * sum(total.values())
    while over := {s for s in free if left * weight[s] / sum(weight[f] for f in free) > 2 * total[s]}:
        for s in over:
            target[s] = 2 * total[s]
        left, free = left - sum(target[s] for s in over), free - over
    target |= {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
    found = jobs.mix_sources(spark, folder).collect()
    assert {r.doc_id: (r.size, r.source_size) for r in found} == {i: (n, total[source[i]]) for i, n in size.items()}
    assert all(r.target == pytest.approx(target[source[r.doc_id]]) and 0 <= r.taken <= 2 * r.size for r in found)


def test_piece_digests(spark, folder, documents):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=f"{os.environ['TOKENIZER_DIR']}/{jobs.MODEL_FILE}")
    for r in jobs.encode_pieces(spark, folder).collect():
        ids = library.encode(documents[r.doc_id], add_bos=True, add_eos=True)
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


@pytest.mark.parametrize("trim", [False, True])
def test_pieces_with_a_character_map(trim):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2
    with open(f"{os.environ['TOKENIZER_DIR']}/{jobs.MODEL_FILE}", "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc_cf").serialized_model_proto()
    model.normalizer_spec.precompiled_charsmap = sentencepiece_model_pb2.ModelProto.FromString(rules).normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = trim
    library, codec = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString()), pieces.PieceCodec(model.SerializeToString())
    rng = random.Random(6)
    for _ in range(500):
        text = "".join(rng.choices("abc  ﬁＡ①㌀　\t\né½ß한…\U0001f600", k=rng.randint(0, 30)))
        ids, spans = codec.encode(text.encode())
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True) and codec.decode(ids.tolist()) == library.decode(ids.tolist())
        assert (spans[:, 0] <= spans[:, 1]).all() and spans.max(initial=0) <= len(text.encode())
    del model.pieces[3:259]
    with pytest.raises(ValueError, match="bytes"):
        pieces.PieceCodec(model.SerializeToString())


def test_shards_list_every_document(spark, folder, documents):
    found = jobs.shuffle_into_shards(spark, folder).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in found} == {i: (len(t.encode()) + 8, zlib.crc32(t.encode())) for i, t in documents.items()}
    slots = Counter(r.shard for r in found)
    assert {(r.shard, r.slot) for r in found} == {(s, i) for s, n in slots.items() for i in range(n)} and len(slots) == jobs.SHARDS
    assert max(slots.values()) - min(slots.values()) <= 1 and {(r.law, r.grown_shard) for r in found} == {("rows", None)}


def test_learned_jobs_hold_out_by_checksum(spark, folder, documents):
    found = {r.doc_id: r for r in jobs.predict_languages(spark, folder).collect()}
    assert {i: r.held_out for i, r in found.items()} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in documents}
    assert all((r.lang_pred == "und") == (not re.search(r"[^\W\d_]", documents[i])) and 0 <= r.score <= 1 for i, r in found.items())


def test_gradients_follow_the_loss():
    rng = np.random.default_rng(5)
    model = language_id.ByteTagger.fresh(["a", "b", "c"], rng)
    windows, truth = rng.integers(0, 256, (4, 6)).astype(np.uint8), np.array([0, 2, 1, 2])
    weights = [model.inputs, model.states, model.outputs, model.bias]

    def loss():
        return -np.log(model.read(windows)[np.arange(4), :, truth].astype(np.float64)).mean()
    for weight, gradient in zip(weights, model.gradients(windows, truth)):
        step = np.sign(gradient) * np.float32(2e-3 / max(np.sqrt(np.count_nonzero(gradient)), 1))
        weight += step
        after = loss()
        weight -= 2 * step
        before = loss()
        weight += step
        assert (after - before) / 2 == pytest.approx(float((gradient * step).sum()), rel=0.05)


def test_syncmers_have_their_least_part_at_an_edge():
    text = "".join(random.Random(9).choices("abcdef ü", k=400))
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    k, s = fingerprints.K, fingerprints.S
    step = int(fingerprints._STEP)

    def value(part):
        total = 0
        for c in part:
            total = (total * step + ord(c)) % 2 ** 64
        return int(fingerprints.mix(np.array([total], np.uint64))[0])
    expected = []
    for at in range(len(text) - k + 1):
        inner = [value(text[at + i:at + i + s]) for i in range(k - s + 1)]
        if min(inner) in (inner[0], inner[-1]):
            expected.append(at)
    hashes, at = fingerprints.syncmers(codes)
    assert at.tolist() == expected and 0 < len(at) < len(text) / 2
    by_text = {text[i:i + k]: h for i, h in zip(at, hashes.tolist())}
    assert len(set(by_text.values())) == len(by_text) and all(by_text[text[i:i + k]] == h for i, h in zip(at, hashes.tolist()))
    assert len(fingerprints.fingerprint(text, None)) == len(by_text) > len(fingerprints.fingerprint(text, 10)) == 10


def test_edited_texts_end_in_the_next_document(spark, folder, documents):
    found = {r.doc_id: r for r in jobs.fingerprint_edits(spark, folder).collect()}
    ids = sorted(documents, reverse=True)
    for i, following in zip(ids, [*ids[1:], ids[0]]):
        text, half = documents[i], len(documents[i]) // 2
        edited = text[:len(text) - half] + documents[following][:half]
        marks = [fingerprints.fingerprint(t) for t in (text, edited, documents[following])]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert found[i].fingerprint == marks[0].tobytes().hex() and found[i].edited_fingerprint == marks[1].tobytes().hex()
        assert (found[i].near_edited, found[i].near_next) == tuple(fingerprints.likeness(marks[0], m) for m in marks[1:])


def test_whitened_components(spark, folder):
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    kept = {r.vec_id: r.embedding for r in table.collect() if r.embedding and len(r.embedding) == 12 and all(
        c is not None and math.isfinite(c) for c in r.embedding)}
    ids, x = sorted(kept), np.floor(1024 * np.array([kept[i] for i in sorted(kept)])).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    apart = n * x - sums
    values, axes = np.linalg.eigh((apart / n).T @ (apart / n) / n)
    exact = (apart / n @ axes[:, ::-1] / np.sqrt(values[::-1]))[:, :8]
    found = {(r.vec_id, r.component): r for r in jobs.whiten_embeddings(spark, folder).collect()}
    assert found.keys() == {(i, c) for i in ids for c in range(1, 9)}
    got = np.array([[found[i, c].whitened for c in range(1, 9)] for i in ids])
    assert np.abs(got * np.sign((got * exact).sum(axis=0)) - exact).max() < 1e-9
    assert [found[i, 1].deviation for i in ids] == [sum(int(c) ** 2 for c in row) for row in apart]
    assert [found[ids[0], c].explained for c in range(1, 9)] == pytest.approx((values[::-1] / values.sum())[:8].tolist(), rel=1e-9)
    assert {r.n for r in found.values()} == {n} and max(r.identity_error for r in found.values()) < 1e-9


def test_whitening_without_variance(spark):
    made = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<double>")
    assert [list(r.whitened) for r in whitening.whiten(made).collect()] == [[]] * 3
    assert whitening.whiten(made.limit(0)).count() == 0 and whitening.whiten(made.selectExpr("vec_id", "array(embedding[0], double(vec_id)) embedding")).first().explained == [1.0]
    huge = made.selectExpr("vec_id", "array(double(vec_id * 1099511627776)) embedding")
    assert sorted(int(r.deviation) for r in whitening.whiten(huge).collect()) == [0, (3 << 50) ** 2, (3 << 50) ** 2]


@pytest.mark.parametrize("width", [1, 3, 40])
def test_rank_one_updates_keep_the_decomposition(width):
    rng = np.random.default_rng(width)
    values, basis, scatter = np.zeros(width), np.eye(width), np.zeros((width, width))
    row = np.zeros(width)
    for step in range(200):
        if step % 5:        # every fifth row repeats the one before
            row = rng.normal(size=width) * rng.choice([1e-4, 1, 1e3]) * (rng.random(width) < 0.7)
        scatter += np.outer(row, row)
        values, basis = whitening.rank_one_update(values, basis, row)
        assert np.abs(basis * values @ basis.T - scatter).max() <= 1e-12 * max(scatter.max(), 1e-300)
        assert np.abs(basis.T @ basis - np.eye(width)).max() < 1e-12 and (np.diff(values) >= 0).all()


def test_archived_pages_are_read_back(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    found = {r.page_id: tuple(r)[1:5] for r in jobs.archive_pages(spark, folder).collect()}
    assert found == {i: (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), *(("response", None) if first[p] == i else ("revisit", first[p])))
                     for i, p in pages.items()}


def test_index_finds_only_what_was_asked_for(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 7)
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    captures = web_archive.write_archives(pages, f"file://{tmp_path}/archives", revisit_from=5)
    directory = web_archive.build_index(captures, f"file://{tmp_path}/index")
    assert directory.count() >= 10
    asked = spark.createDataFrame([("http://WWW.site1.example.org/p/1?q=1",), ("https://site1.example.org/p/1?q=1",), ("odd url\r\nX: y",), ("x",)], "url string")
    records = web_archive.read_records(web_archive.look_up(directory, asked)).collect()
    wanted = {web_archive.url_key(u) for u in ("http://www.site1.example.org/p/1?q=1", "odd url\r\nX: y")}
    assert {r.page_id for r in records} == {r.page_id for r in pages.collect() if web_archive.url_key(r.url) in wanted} and len(records) > 1
    html = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    assert all(r.record_type == "response" and bytes(r.payload) == html[r.page_id] for r in records)      # none has 5 bytes in common
    assert web_archive.look_up(web_archive.build_index(captures.limit(0), f"file://{tmp_path}/none"), asked).count() == 0


def test_search_ranks_like_scoring_every_document(spark, folder, documents, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK", 4)
    held = {i: Counter(TERM.findall(lower(t))) for i, t in documents.items()}
    lengths = {i: sum(c.values()) for i, c in held.items()}
    n_docs, total = sum(n > 0 for n in lengths.values()), sum(lengths.values())
    holding = Counter(t for c in held.values() for t in c)
    expected = set()
    for item, text in ((r.item_id, r.text or "") for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()):
        scores = {}
        for i, c in held.items():
            norm = 25 + 75 * lengths[i] * n_docs // total
            scores[i] = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * norm))
                            for t in TERM.findall(lower(text)) if c[t])
        ranked = sorted((-s, i) for i, s in scores.items() if s > 0)[:10]
        expected |= {(item, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1)}
    assert {tuple(r) for r in jobs.rank_benchmark_matches(spark, folder).collect()} == expected


def test_blocks_are_skipped_and_nothing_is_missed():
    rng = np.random.default_rng(8)
    topic = rng.integers(0, 20, 3000)
    of_topic = (np.arange(60) - 3 * topic[:, None]) % 60 < 4       # the fourth term is the next topic's first
    impacts = np.where(of_topic, rng.integers(500, 1000, (3000, 60)), 0).astype(np.int32)
    ids = rng.permutation(3000)
    piece = ranked_search.Piece(ids, impacts, [np.arange(60)] * 60)
    touched = []
    for topic_terms in range(20):
        terms, weights = np.arange(3 * topic_terms, 3 * topic_terms + 3), np.array([3, 2, 1])
        scores = impacts[:, terms] @ weights
        exact = np.lexsort((ids, -scores))[:10]
        found, found_scores = piece.best(terms, weights, 10)
        assert found.tolist() == ids[exact].tolist() and found_scores.tolist() == scores[exact].tolist()
        docs, starts, summaries = piece.blocks(terms[0])
        ends = np.append(starts[1:], len(docs))
        assert all((summaries[b] == impacts[docs[s:e]].max(axis=0)).all() for b, (s, e) in enumerate(zip(starts, ends)))
        touched.append(np.repeat(summaries[:, terms] @ weights >= found_scores[-1], ends - starts).mean())
    assert np.mean(touched) < 0.7
