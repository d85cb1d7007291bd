"""Label rules against straightforward Python versions on random text."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quillstream import profiles
from quillstream.functions import labels

PIECES = ["broken", "BAD", "Error", "iSSue", "bug", "CRASH", "terrible", "help", "PLEASE", "question", "Support",
          "ba", "d", "hel", "p", " ", "\t", "é", "Kelvin", "broKen", "İssue", "ß", "\U0001F60A",
          "x", "ok", "badge", "Helpful", " ", ",", "\u212a", "BRO\u212aEN", "\u0130SSUE", "bro", "en"]


def ascii_lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def keyword_priority(text):
    if text is None:
        return None
    low = ascii_lower(text)
    if any(w in low for w in profiles.KEYWORDS_HIGH):
        return "HIGH"
    if any(w in low for w in profiles.KEYWORDS_MEDIUM):
        return "MEDIUM"
    return "NORMAL"


def like_priority(text):
    if text is None:
        return "NORMAL"
    if any(w in text for w in profiles.LIKE_HIGH):
        return "HIGH"
    if any(w in text for w in profiles.LIKE_MEDIUM):
        return "MEDIUM"
    return "NORMAL"


def modulo_company(author):
    if author is None:
        return None
    stripped = author.strip(" \t\n\r\f\v")
    body = stripped[1:] if stripped.startswith("-") else stripped
    if not body or not body.isascii() or not body.isdigit():
        return None
    value = int(stripped)
    if not -(2 ** 63) <= value < 2 ** 63:
        return None
    rem = abs(value) % 4 * (1 if value >= 0 else -1)
    return {0: "Apple", 1: "Google", 2: "Microsoft"}.get(rem, "Amazon")


def test_priorities_match_python(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randrange(0, 8))) for _ in range(3000)] + [None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select("i", labels.priority_keyword(F.col("t")).alias("k"), labels.priority_like(F.col("t")).alias("l")).collect()
    wrong = [(texts[r["i"]], r["k"], r["l"]) for r in got
             if r["k"] != keyword_priority(texts[r["i"]]) or r["l"] != like_priority(texts[r["i"]])]
    assert wrong == []


def test_modulo_company_matches_python(spark):
    rng = random.Random(9)
    authors = []
    for _ in range(2000):
        n = rng.choice([rng.randrange(-10**6, 10**6), rng.randrange(-2**63, 2**63), 2**63 + rng.randrange(10)])
        text = str(n)
        text = rng.choice(["", " ", "  ", "\t"]) + rng.choice([text, "0" + text.lstrip("-"), text + ".0",
                                                              "care_" + text, "+" + text]) + rng.choice(["", " "])
        authors.append(text)
    authors += [None, "", "-", "- 5", "5 5"]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(authors)], "i int, a string")
    got = df.select("i", labels.company_by_modulo(F.col("a")).alias("c")).collect()
    wrong = [(authors[r["i"]], r["c"], modulo_company(authors[r["i"]])) for r in got
             if r["c"] != modulo_company(authors[r["i"]])]
    assert wrong == []
