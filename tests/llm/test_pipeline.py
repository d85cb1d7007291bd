"""The pipeline's stages on odd tables.  All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quillstream.llm.materialize import written

# The last columns are none of the pipeline's, but have names that its operators use themselves.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "copies string, copy string, removed_sentences string, component_id string, score string")
EXTRA = ("a", "b", "c", "d", "e")


def prose(rng, letters, sentences=8):
    return " ".join(" ".join("".join(rng.choices(letters, k=5)) for _ in range(9)).capitalize() + "." for _ in range(sentences))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    shared = prose(rng, "abcde", 5)
    made = [(i, prose(rng, "abcde" if i % 2 else "mnopq"), "xx" if i % 2 else "yy", f"s{i % 3}") for i in range(90)]
    made += [(100 + i, f"{prose(rng, 'abcde')} {shared} {prose(rng, 'abcde')}", "xx", None) for i in range(3)]
    made += [(200, made[5][1], "xx", "s1"), (201, made[7][1] + " abc", None, "s2"), (202, shared, "xx", "s0"),
             (203, None, None, None), (204, "", "xx", "s0"), (None, prose(rng, "mnopq"), "yy", "s1"), made[9], made[9]]
    return [(*row, None if row[1] is None else len(row[1]), *EXTRA) for row in made]


def apply(spark, stage, docs):
    return written(dict(corpus_pipeline.STAGES)[stage](spark, docs, ""), "stage_test")


@pytest.fixture(scope="module")
def docs(spark, rows):
    return written(spark.createDataFrame(rows, SCHEMA), "odd_documents")


def test_language_drops_only_what_has_no_letters(spark, docs, rows):
    kept = apply(spark, "language", docs)
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter(row for row in rows if row[1])


def test_without_known_languages_all_texts_with_letters_stay(spark, docs, rows):
    kept = apply(spark, "language", docs.withColumn("lang", F.lit(None).cast("string")))
    assert Counter(r.doc_id for r in kept.collect()) == Counter(row[0] for row in rows if row[1])


def test_one_of_each_group_of_near_copies_stays(spark, docs, rows):
    kept = apply(spark, "near duplicates", docs)
    assert Counter(map(tuple, kept.collect())) == Counter(row for row in rows if row[0] not in (200, 201))


def test_shared_passages_stay_once(spark, docs, rows):
    kept = apply(spark, "repeated passages", docs)
    found = {r.doc_id: r for r in kept.collect()}
    given = {row[0]: row for row in rows}
    assert kept.columns == docs.columns and set(given) - set(found) == {200, 202}
    assert tuple(found[100]) == given[100] and all(r[5:] == EXTRA for r in found.values())
    assert all(found[i].n_chars == len(found[i].text) < given[i][4] - 200 for i in (101, 102))


def test_mixing_repeats_whole_rows(spark, docs, rows):
    mixed = Counter(map(tuple, apply(spark, "mixing", docs).collect()))
    given = Counter(rows)
    assert set(mixed) <= set(given) and all(n <= 2 * given[row] for row, n in mixed.items())
    words = sum(n * len((row[1] or "").split()) for row, n in mixed.items())
    assert words == pytest.approx(1.5 * sum(len((row[1] or "").split()) for row in rows), rel=0.1)


def test_no_documents_give_no_tokens(spark, docs):
    left = docs.limit(0)
    for name, _ in corpus_pipeline.STAGES:
        left = apply(spark, name, left)
    assert left.count() == 0 and left.columns == ["doc_id", "ids", "spans"]
