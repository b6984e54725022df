"""Periodic runs against a brute-force search. All texts are made up for the tests."""

import random

import numpy as np

from civicframe.llm.periodic import periodic_runs, runs


def brute_force(words, repeats=4, least=6):
    """Every longest stretch with a period, tried period by period."""
    smallest = {}
    for period in range(1, len(words) // repeats + 1):
        i = 0
        while i < len(words) - period:
            j = i
            while j < len(words) - period and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            if length >= max(least, repeats * period):
                smallest.setdefault((i, length), period)
            i = max(i, j) + 1
    return sorted((start, length, period) for (start, length), period in smallest.items())


def collapsed(words, found):
    dropped = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def random_words(random, length, letters):
    words = [random.choice("abcdefgh"[:letters]) for _ in range(length)]
    if length and random.random() < 0.6:
        start = random.randrange(length)
        period = 1 + (length - start) // random.randint(3, 10)
        words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
    return words


def test_runs_equal_brute_force():
    source = random.Random(5)
    for _ in range(1500):
        words = random_words(source, source.choice([0, 1, 3, 6, 10, 30, 60]), source.choice([1, 2, 3, 5]))
        for repeats, least in ((4, 6), (2, 2), (3, 10)):
            found = runs(np.array([ord(w) for w in words], np.uint64), repeats, least)
            assert [tuple(r) for r in found.tolist()] == brute_force(words, repeats, least), words


def test_texts_collapse_to_one_period(spark):
    source = random.Random(6)
    texts = [None, "", " \t\n", "one", "la " * 6, "la\n" * 5, "é è " * 9 + "end", "x " * 70_000, "nospace" * 200_000]
    texts += [" ".join(random_words(source, 50, 3)) for _ in range(100)]
    rows = [(i // 2, t, "other") for i, t in enumerate(texts + texts[:8])]
    out = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").coalesce(1)).collect()
    assert [r.doc_id for r in out] == [r[0] for r in rows]
    for row, (_, text, _) in zip(out, rows, strict=True):
        words = (text or "").split()
        want = [(0, 70_000, 1)] if len(words) == 70_000 else brute_force(words)
        assert [tuple(r) for r in row.runs] == want
        assert row.collapsed == collapsed(words, want)
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
