"""Near copies among merely similar rows, embeddings with a common direction, and rows that share keys.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillstream.llm import embedding_dedup, language_id, minhash_dedup, quality, sharding, substring_dedup, toxicity


def words(rng, n):
    return [f"{rng.choice('bcdfgh')}{rng.randrange(10 ** 6)}" for _ in range(n)]


def test_texts_with_a_common_template_are_not_compared_in_full(spark):
    rng = random.Random(8)
    template = words(rng, 200)
    texts = [" ".join(template + words(rng, 200)) for _ in range(600)]       # any two are a third alike
    copies = [f"{text} and more" for text in texts[:20]]
    docs = spark.createDataFrame(list(enumerate(texts + copies)), "doc_id long, text string")
    signed = minhash_dedup.sign(docs, 5).withColumnRenamed("doc_id", "rep")
    keys = signed.select("rep", F.explode(F.array(*minhash_dedup.chunk_keys("signature"))).alias("key"))
    assert keys.groupBy("key").count().agg(F.max("count")).first()[0] > 20     # many of them share keys
    groups = minhash_dedup.candidate_groups(signed, 80).groupBy("group").count().collect()
    assert len(groups) == 20 and all(r["count"] == 2 for r in groups)
    found = minhash_dedup.near_duplicates(docs)
    assert {r.doc_id: r.component_id for r in found.filter("not kept").collect()} == {600 + i: i for i in range(20)}


def test_runs_of_keys_are_linked_across_batches(spark):
    rng = np.random.default_rng(4)
    codes = rng.integers(1, 255, (5, minhash_dedup.CODES), dtype=np.uint8)
    rows = [(run, 100 * run + i, codes[i % (1 + run % 3)].tobytes()) for run in range(30) for i in range(2 + run)]
    placed = spark.createDataFrame(rows, "run long, rep long, codes binary").coalesce(1).sortWithinPartitions("run")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        links = minhash_dedup.close_classes(placed, 80).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    group = {rep: rep for _, rep, _ in rows}
    for _ in range(3):
        for a, b in links + links[::-1]:
            group[a] = group[b] = min(group[a], group[b])
    assert group == {100 * run + i: 100 * run + i % (1 + run % 3) for run in range(30) for i in range(2 + run)}


@pytest.mark.parametrize("common", [0.0, 0.85])
def test_vectors_with_a_common_direction_name_many_pivots(spark, common):
    rng = np.random.default_rng(6)
    own = rng.normal(size=(1000, 32))
    own *= np.sqrt(1 - common) / np.linalg.norm(own, axis=1, keepdims=True)
    own[:, 0] += np.sqrt(common)
    vectors = np.concatenate([own, own + rng.normal(size=own.shape) * rng.uniform(0, 0.08, (1000, 1)) * np.sqrt(1 - common)])
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    _, pivots = embedding_dedup.choose_pivots(table.toDF("rep", "vector"), 120, 5)
    assert len(pivots) >= 60
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = ((unit @ unit.T >= 0.95).sum(axis=1) - 1)
    found = {exact: np.array([r.n_links for r in embedding_dedup.near_vectors(table, exact=exact).orderBy("vec_id").collect()])
             for exact in (False, True)}
    assert (found[True] == links).all()
    assert (found[False] <= links).all() and found[False].sum() >= 0.9 * links.sum() > 0


def test_null_and_repeated_ids_are_spread_over_buckets(spark, tmp_path):
    rows = [(None if i % 2 else i % 4, f"text {i} " * 20, "kept", f"b{i}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bucket string, `order` string")
    order = []
    for run in range(2):
        shards = sharding.write_shuffled_shards(docs.repartition(3 + run), f"{tmp_path}/{run}", 7, bucket_bytes=20_000)
        assert shards.columns == ["doc_id", "text", "bucket", "order", "slot", "shard"]
        order.append([tuple(r) for r in shards.orderBy("shard", "slot").collect()])
    assert order[0] == order[1]
    assert sorted(map(repr, (r[:4] for r in order[0]))) == sorted(map(repr, rows))
    sizes = np.bincount([r[5] for r in order[0]])
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 1
    nulls = np.bincount([r[5] for r in order[0] if r[0] is None])
    assert nulls.min() > 200        # a third of a shard or more would be missing if they lay together


def test_columns_of_any_name_are_kept_or_ignored(spark):
    rng = random.Random(3)
    passage = " ".join(words(rng, 60))
    docs = spark.createDataFrame([(i, passage + " " + " ".join(words(rng, 30)), "en", i, i, i) for i in range(12)],
                                 "doc_id long, text string, lang string, _id long, _runs long, _doc long")
    cut = substring_dedup.remove_repeated_passages(docs)
    assert cut.columns == [*docs.columns, "removed_sentences"] and cut.filter("_runs = doc_id and _doc = doc_id").count() == 12
    assert cut.filter("removed_sentences > 0").count() == 11
    assert quality.score_quality(docs, quality.train_quality(docs)).count() == 12
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    assert toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).count() == 12


def test_language_sample_takes_the_smallest_hashes_of_each_language(spark, monkeypatch):
    drawn = {}
    monkeypatch.setattr(language_id, "fit_tagger", lambda texts, langs, seed: drawn.update(zip(texts, langs)))
    docs = spark.createDataFrame([(i, f"text {i}", "rare" if i % 100 == 0 else "common") for i in range(3000)],
                                 "doc_id long, text string, lang string")
    language_id.train_tagger(docs, sample_docs=50)
    expected = {}
    hashed = docs.select("text", "lang", F.xxhash64(F.lit(3), "doc_id").alias("h")).orderBy("h").collect()
    for lang in ("rare", "common"):
        expected |= {r.text.encode(): lang for r in [r for r in hashed if r.lang == lang][:50]}
    assert drawn == expected and len(drawn) == 80
