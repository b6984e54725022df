"""Collocations against plain counting. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from civicframe.llm.phrases import collocations


def brute_force(rows, first, longest, least):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for length in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + length]) for i in range(len(words) - length + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {
            p[i : i + n] for p, a in found.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 2 * a >= f[p[i : i + n]]
        }
        ranked = []
        for p, a in found.items():
            if p not in inside:
                score, cut = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:first], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize(("longest", "least"), [(2, 3), (3, 3), (4, 2)])
def test_phrases_equal_plain_counting(spark, longest, least):
    source = random.Random(longest)
    words = ["The", "the", "new", "york", "times", "é", "Ça", "a b", "x\0y"]
    gaps = [" "] * 9 + ["  ", "\t", ", ", ".", "\n", " ; ", "\r\n"]
    rows = [("en", None), ("en", ""), ("en", " .,\n"), (None, "new york " * 4), ("und", "new york"), ("de", "once upon a time")]
    for lang in ["en"] * 60 + ["fr", None] * 10:
        text = "".join(source.choice(words) + source.choice(gaps) for _ in range(source.randrange(60)))
        rows.append((lang, text.strip() if source.random() < 0.5 else text))
    rows += rows[-5:] * 3
    documents = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int")
    found = collocations(documents, 20, longest, least)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, 20, longest, least)


def test_long_text_and_empty_table(spark):
    text = "to be or not to be " * 100_000
    documents = spark.createDataFrame([("en", text)], "lang string, text string")
    assert sorted(tuple(r) for r in collocations(documents, 5).collect()) == brute_force([("en", text)], 5, 3, 10)
    assert collocations(documents.limit(0), 5).collect() == []
