"""Order-dependent operators against brute-force Python results."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quillstream.operators import keyed, ordering


def test_with_position_numbers_rows_in_order_with_a_hot_file(spark):
    rng = random.Random(7)
    # One source file holds most rows, as a landed file that arrived twice might.
    rows = [("big.csv", i) for i in range(3000)] + [(f"f{rng.randrange(20):02d}.csv", rng.randrange(500)) for _ in range(700)]
    rows += rows[:50]
    df = spark.createDataFrame(rows, "source_file string, line_no long").repartition(9)
    got = sorted((r["position"], r["source_file"], r["line_no"]) for r in
                 ordering.with_position(df, ["source_file", "line_no"]).collect())
    expected = [(i + 1, *row) for i, row in enumerate(sorted(rows))]
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    assert [g[1:] for g in got] == [e[1:] for e in expected]


def test_first_and_last_per_key_with_a_hot_key(spark):
    rng = random.Random(11)
    rows = [("hot", rng.randrange(10**6), f"v{i}") for i in range(3000)]
    rows += [(f"k{rng.randrange(300)}", rng.randrange(10**6), f"w{i}") for i in range(6000)]
    df = spark.createDataFrame(rows, "k string, seq long, v string").repartition(8)
    firsts = {r["k"]: (r["seq"], r["v"]) for r in keyed.first_per_key(df, ["k"], ["seq", "v"]).collect()}
    lasts = {r["k"]: (r["seq"], r["v"]) for r in keyed.last_per_key(df, ["k"], ["seq", "v"]).collect()}
    brute_first, brute_last = {}, {}
    for k, seq, v in rows:
        brute_first[k] = min(brute_first.get(k, (seq, v)), (seq, v))
        brute_last[k] = max(brute_last.get(k, (seq, v)), (seq, v))
    assert firsts == brute_first and lasts == brute_last


def test_top_rows_ranks_newest_first(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(100)], "p int, o long")
    top = ordering.top_rows(df, [F.col("o").desc(), F.col("p").desc()], 5).collect()
    assert [(r["rank"], r["o"]) for r in top] == [(1, 99), (2, 98), (3, 97), (4, 96), (5, 95)]
