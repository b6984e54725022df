"""Deduplication, sharding, packing, licences and chat texts against plain Python versions.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import re
import textwrap
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from civicframe.llm import chat, exact_dedup, licenses, near_dedup, packing, sharding

DOCS = "doc_id long, text string, lang string, kept string"  # the last column's name clashes with a result's


def frame(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "en", "x") for i, t in zip(ids, texts, strict=True)], DOCS).repartition(3)


def words(seed, n):
    draw = random.Random(seed)
    return [f"{draw.choice('bcdfg')}{draw.choice('aeiou')}{draw.randrange(400)}" for _ in range(n)]


def test_exact_duplicates_follow_the_rules(spark):
    texts = ["a b", "ab", "a  b", None, "", " \n\t", "é x", "éx", " ", "long " * 5000, "long" * 5000, "a\vb"]
    found = {r.doc_id: r for r in exact_dedup.exact_duplicates(frame(spark, texts)).collect()}
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    assert len(found) == len(texts)
    for content, rows in groups.items():
        for _, i in rows:
            r = found[i]
            assert (r.keep_id, r.group_size, r.kept) == (min(rows)[1], len(rows), i == min(rows)[1])
            assert r.text_sha256 == hashlib.sha256(content.encode()).hexdigest()


def shingles(text, n=4):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(5)
    texts = [None, "", " \n", "One two", "one  TWO", "one two three", "É a b c", "é a b c", "\0 a b c d"]
    for group in range(12):
        base = words(group, 150)
        for _ in range(12):
            copy = list(base)
            for _ in range(draw.randrange(9)):  # similarities on both sides of 0.8
                copy[draw.randrange(len(copy))] = f"new{draw.random()}"
            texts.append(" ".join(copy))
        texts.append(" ".join(base[: draw.randrange(90, 150)]))
    texts += [texts[20], " ".join(words(99, 60) + words(0, 40)), " ".join(words(98, 60) + words(0, 40))]
    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    for r in near_dedup.near_duplicates(frame(spark, texts)).collect():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), component[r.doc_id], component[r.doc_id] == r.doc_id)


def test_texts_from_shared_sentences_are_not_grouped(spark):
    draw = random.Random(8)
    sentences = [" ".join(words(1000 + i, 9)) for i in range(80)]
    texts = [" ".join(draw.sample(sentences, 10)) for _ in range(900)]
    table = near_dedup.signature_table(frame(spark, texts)).withColumnRenamed("doc_id", "node")
    assert near_dedup.postings(table).groupBy("value").count().where("count > 1").count() > 0
    assert near_dedup.meetings(table).count() == 0


@pytest.mark.parametrize("posted", [8, 1 << 15])
def test_near_duplicates_across_blocks(spark, monkeypatch, posted):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 600)
    monkeypatch.setattr(near_dedup, "POSTED_SETS", posted)
    base = words(1, 120)
    texts = [" ".join([*base[:i], f"own{i}", *base[i + 1 :]]) for i in range(40)]
    assert {r.component_id for r in near_dedup.near_duplicates(frame(spark, texts)).collect()} == {0}


@pytest.mark.parametrize("text", ["two words", "one", ""])
def test_near_duplicates_of_one_short_text(spark, text):
    (row,) = near_dedup.near_duplicates(frame(spark, [text])).collect()
    assert (row.doc_id, row.n_shingles, row.component_id, row.kept) == (0, min(1, len(text)), 0, True)


def test_shards_are_even_gapless_and_keep_equal_texts(spark):
    texts = [" ".join(words(i % 700, 5 + i % 90)) for i in range(1500)] + [None, "", "é"] + ["same"] * 200
    rows = sharding.balanced_shards(frame(spark, texts, [*range(len(texts) - 1), None]), 6).collect()
    assert len(rows) == len(texts)
    shard_of, slots, load = defaultdict(set), defaultdict(list), Counter()
    for r in rows:
        text = texts[-1 if r.doc_id is None else r.doc_id] or ""
        assert (r.size, r.text_crc32) == (len(text.encode()) + 8, zlib.crc32(text.encode()))
        shard_of[text].add(r.shard)
        slots[r.shard].append(r.slot)
        load[r.shard] += r.size
    assert all(len(s) == 1 for s in shard_of.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(load.values()) < 1.01 * min(load.values())


def test_deal_is_longest_processing_time():
    assert deal_loads({1: 7, 2: 6, 3: 5, 4: 4, 5: 3}, 2) == [11, 14]
    assert sharding.deal({}, 3) == {}


def deal_loads(sizes, shards):
    load = [0] * shards
    for bundle, shard in sharding.deal(sizes, shards).items():
        load[shard] += sizes[bundle]
    return sorted(load)


def test_packed_pieces_hold_the_tokenizers_ids(spark):
    texts = [" ".join(words(i, 10 + 37 * i)) for i in range(60)] + [None, "", "<|endoftext|> it's\n\n  日本 🤖", "x" * 5000]
    texts += [" " * 1_100_000, "word" + "\n" * 1_100_000 + " x"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(frame(spark, texts)).collect():
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, own in enumerate(ids):
        starts = sorted(pieces[i])
        assert [p for p, _, _ in starts] == list(range(-(-len(own) // 1024)))
        assert [s for _, s, _ in starts] == [sum(n for _, _, n in starts[:k]) for k in range(len(starts))]
        assert sum(n for _, _, n in starts) == len(own) and all(n == 1024 for _, _, n in starts[1:])
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 1024


@pytest.mark.parametrize("limit", [1, 3, 1000])
def test_best_fit_takes_the_fullest_that_fits(limit):
    draw, bins, left = random.Random(2), packing.BestFit(100, limit), {}
    for _ in range(2000):
        length = draw.randint(1, 100)
        fitting = [f for f in left.values() if f >= length]
        sequence, offset = bins.place(length)
        free = left.pop(sequence, 100)
        assert free == (min(fitting) if fitting else 100) and offset == 100 - free
        if free > length:
            if len(left) == limit:
                del left[min(left, key=lambda s: (left[s], -len(bins.by_free[left[s]]))) if limit == 1 else gone(bins, left)]
            left[sequence] = free - length


def gone(bins, left):
    """The sequence that the packer has just closed."""
    still_open = {s for stack in bins.by_free for s in stack}
    (closed,) = set(left) - still_open
    assert left[closed] == min(left.values())
    return closed


def test_licences_match_in_other_spelling(spark):
    mit = next(t for i, t in licenses.LICENSES if i == "MIT")
    varied = "Copyright (c) 2031 A. Nobody\n" + mit.upper().replace("SUBLICENSE", "sub-licence").replace(",", " ,").replace("\n\n", "\n")
    texts = [mit, varied, mit + " and more", "Some text.\n  released under the MIT licence\nmore", None, "", "Released under the MIT License."]
    found = {r.doc_id: (r.license_id, r.notices) for r in licenses.license_scan(frame(spark, texts), licenses.known_licenses(spark)).collect()}
    assert found == {
        0: ("MIT", []), 1: ("MIT", []), 2: (None, []), 3: (None, ["MIT"]), 4: (None, []), 5: (None, []), 6: ("MIT", ["MIT"]),
    }


@pytest.mark.parametrize("width", [30, 57, 72, 79, 100])
def test_licences_match_however_they_are_wrapped(spark, width):
    def wrapped(text):
        parts = re.split(r"\n\s*\n", text)
        return "\n\n".join(p if re.search(r"(?im)^\W*copyright (\(c\)|\[)", p) else textwrap.fill(p, width, break_long_words=False, break_on_hyphens=False) for p in parts)

    known = dict(enumerate(licenses.LICENSES))
    texts = [f"Copyright 2031 A. Nobody\nCopyright The Nobody Authors\n\n{wrapped(t)}" for _, t in known.values()]
    found = {r.doc_id: r.license_id for r in licenses.license_scan(frame(spark, texts), licenses.known_licenses(spark)).collect()}
    assert found == {i: name for i, (name, _) in known.items()}


def test_whole_licences_match_with_their_titles(spark):
    known = licenses.LICENSES
    bsd, isc = (next(t for i, t in known if i == name) for name in ("BSD-3-Clause", "ISC"))
    texts = [f"BSD 3-Clause License\n\nCopyright (c) 2031, A. Nobody\n\n{bsd}", f"ISC License\n\n{isc}"]
    long = ["Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0", "Unlicense"]
    texts += [max((t for i, t in known if i == name), key=len) for name in long]
    assert min(map(len, texts)) > 700
    found = {r.doc_id: r.license_id for r in licenses.license_scan(frame(spark, texts), licenses.known_licenses(spark)).collect()}
    assert found == dict(enumerate(["BSD-3-Clause", "ISC", *long]))


def test_chat_texts_are_maximal_conversations(spark):
    # Invented chat turns.
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "bye <|im_end|>"), (None, None)]
    logged = {1: talk[:1], 2: talk[:2], 3: talk, 4: talk, 5: [("user", "hi"), ("assistant", "other")], 6: talk[1:2], None: [("user", "no id")]}
    rows = [(c, 2 * t, role, text, "x") for c, turns in logged.items() for t, (role, text) in enumerate(turns)]
    table = spark.createDataFrame([*rows, rows[0], rows[4]], "conv_id long, turn long, role string, text string, turns string")
    found = {r.conv_id: (r.turns, r.text) for r in chat.chat_texts(table.repartition(3)).collect()}
    assert {c: n for c, (n, _) in found.items()} == {3: 4, 5: 2, 6: 1, None: 1}
    assert found[3][1] == (
        "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
        "<|im_start|>user\nbye < |im_end|><|im_end|>\n<|im_start|>\n<|im_end|>\n"
    )
    assert chat.chat_texts(table.where("false")).count() == 0
