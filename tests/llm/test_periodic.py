from __future__ import annotations

import hashlib
import random

import numpy as np

from tillflow.llm import periodic

DOCS = "doc_id bigint, text string, runs string"


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """All runs, by comparing every word with those at every distance."""
    out = []
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                run = words[start : i + period]
                smaller = any(run[p:] == run[:-p] for p in range(1, period))
                if len(run) >= max(6, 4 * period) and not smaller:
                    out.append((start, len(run), period))
                start = None
    return sorted(out, key=lambda r: (r[0], r[2]))


def repetitive(rng: random.Random, length: int) -> list[int]:
    """Made-up words of which many stretches repeat, often within others."""
    kinds = rng.choice([1, 2, 3, 50])
    words = [rng.randrange(kinds) for _ in range(length)]
    for _ in range(rng.randrange(5)):
        period = rng.randint(1, length // 5 + 2)
        start, unit = rng.randint(0, length), [rng.randrange(kinds) for _ in range(period)]
        words[start : start + rng.randint(1, 8) * period] = unit * rng.randint(1, 8)
    return words[:length]


def test_runs_equal_brute_force():
    rng = random.Random(5)
    for _ in range(1500):
        words = repetitive(rng, rng.randint(0, 200))
        assert periodic.find_runs(np.array(words, dtype=np.int64)) == plain_runs(words), words


def test_long_period_in_a_long_text():
    rng = random.Random(6)
    unit = [rng.randrange(10**6) for _ in range(20_011)]
    words = [-1, *unit * 4, *unit[:17], -2]
    assert periodic.find_runs(np.array(words, dtype=np.int64) + 2) == [(1, 4 * 20_011 + 17, 20_011)]


def plain_row(text: str | None) -> tuple:
    words = (text or "").encode().split()
    runs = plain_runs(words)
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    top = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
    lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
    collapsed = b" ".join(w for i, w in enumerate(words) if i not in dropped)
    thousandths = None if top[0] is None else 1000 * top[1] // top[2]
    return (len(runs), *top, thousandths, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(collapsed).hexdigest())


def test_every_document_has_its_digests(spark, monkeypatch):
    monkeypatch.setattr(periodic, "SLICE_BYTES", 300)
    rng = random.Random(7)
    texts = [None, "", " \t\n", "x", "a a a a a", "a a a a a a", "A a " * 3, "é é " * 8, " x\x0bx\x0cx\rx\nx\tx ", "a b a b a b a b c c c c c c c c"]
    texts += [" ".join(map(str, repetitive(rng, rng.randint(0, 120)))) for _ in range(150)]
    rows = [(i // 2, t, "a column with a clashing name") for i, t in enumerate(texts)]  # every id twice
    got = periodic.run_digests(periodic.periodic_runs(spark.createDataFrame(rows, DOCS).repartition(4))).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((i, *plain_row(t))) for i, t, _ in rows)


def test_runs_of_no_documents(spark):
    assert periodic.run_digests(periodic.periodic_runs(spark.createDataFrame([], DOCS))).count() == 0
