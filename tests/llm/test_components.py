"""Components against a union-find over random graphs."""

from __future__ import annotations

import random

import pytest

from quillstream.llm.components import connected_components


def brute_force(links):
    root = {n: n for link in links for n in link}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        x, y = find(a), find(b)
        root[max(x, y)] = min(x, y)
    return {n: find(n) for link in links if link[0] != link[1] for n in link if find(n) != n}


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(40)],
    [(0, i) for i in range(1, 50)] + [(99, i) for i in range(1, 50, 7)],
    [
        (random.Random(i).randrange(120), random.Random(i + 1000).randrange(120)) for i in range(110)],
    [(5, 5)],
])
def test_components_match_union_find(spark, links):
    table = spark.createDataFrame(links, "a long, b long")
    assert {r.node: r.component for r in connected_components(table).collect()} == brute_force(links)
