from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tillflow.llm import divergence

DOCS = "doc_id bigint, text string, lang string, source string, value string"


def plain_report(rows: list[tuple], least: int, top: int) -> list[tuple]:
    """The whole report in Python integers."""
    rows = [(text or "", lang or "", source or "") for _, text, lang, source, _ in rows]
    out = []
    for lang in {r[1] for r in rows}:
        docs = [
            (source, re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)))
            for text, at, source in rows
            if at == lang
        ]
        documents = Counter(t for _, terms in docs for t in set(terms))
        kept = {t for t, n in documents.items() if n >= least}
        counts = {s: Counter(t for at, terms in docs for t in terms if at == s and t in kept) for s, _ in docs}
        whole = sum(counts.values(), Counter())

        def share(count, term):
            return 1 + 10**9 * (count[term] + 2) // (count.total() + 2 * len(kept))

        def differ(a, b, term):
            p, q = share(a, term), share(b, term)
            return (p - q) ** 2 // (p + q)

        for s, count in counts.items():
            pairs = [(-sum(differ(count, other, t) for t in kept), name) for name, other in counts.items() if name != s]
            terms = [(-differ(count, whole, t), t) for t in kept if count[t] and share(count, t) > share(whole, t)]
            for part, items in (("pair", sorted(pairs, key=lambda x: (x[0], x[1].encode()))), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(out)


@pytest.mark.parametrize("held", [3, 500_000])
def test_report_equals_plain_python(spark, monkeypatch, held):
    monkeypatch.setattr(divergence, "HELD_COUNTS", held)
    monkeypatch.setattr(divergence, "COMPARED_SHARES", 7)
    rng = random.Random(2)
    words = ["the", "The", "é", "É", "x_y", "don't", "東京", "a1b", "@", " ", *(f"w{chr(97 + i)}" for i in range(26))]
    rows = [
        (i, rng.choice([None, "", " ".join(rng.choices(words, k=rng.randint(1, 40)))]), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "", None, "é"]), "x")
        for i in range(300)
    ]
    rows += [(1000, "rare", "fr", "s1", "x"), (1001, None, "fr", "s2", "x"), (1002, "alone", "it", "s1", "x"), (1002, "alone", "it", "s1", "x")]
    got = divergence.source_divergences(spark.createDataFrame(rows, DOCS).repartition(5), least_documents=10, top=4)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == plain_report(rows, 10, 4)


def test_shares_of_very_large_counts_are_exact():
    counts, total = np.array([0, 1, 7 * 10**14, 5 * 10**15]), 6 * 10**15
    want = [1 + 10**9 * (c + 2) // (total + 2 * 10**6) for c in counts.tolist()]
    assert divergence.shares(counts, total, 10**6).tolist() == want


def test_report_of_no_documents(spark):
    assert divergence.source_divergences(spark.createDataFrame([], DOCS)).count() == 0
