"""Classifiers, vector search and SentencePiece coding. All texts and labels are made up for the tests."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from civicframe.llm import nearest, pieces, quality, toxicity
from civicframe.llm.labelled import held_out


@pytest.fixture(scope="module")
def labelled(spark):
    """Texts of which a third holds an insult (toxic) and another third is shouted (poor)."""
    draw, rows = random.Random(4), []
    for i in range(900):
        text = [draw.choice("sun rain wind snow hail fog ice storm heat cold".split()) for _ in range(draw.randint(5, 200))]
        if i % 3 == 0:
            text.insert(draw.randrange(len(text)), "dimwit")
        if i % 3 == 1:
            text = [w.upper() + "!!" for w in text]
        rows.append((i, " ".join(text), "x", int(i % 3 == 0), int(i % 3 != 1)))
    odd = [(None, "fog", "x", None, None), (9001, None, "x", 0, 1), (9002, "", "x", None, 1), (9003, "\0 é " * 50_000, "x", None, None)]
    rows += [*odd, rows[5]]
    table = spark.createDataFrame(rows, "doc_id long, text string, score string, toxic int, quality int").repartition(4)
    return table.select("doc_id", "text", "score"), table.select("doc_id", "toxic", "quality")


def accuracy(rows, truth):
    seen = [(p, truth(i)) for i, out, p in rows if out and i < 900]
    assert len(seen) > 100
    return np.mean([p == t for p, t in seen])


def test_toxicity_on_held_out_rows(labelled):
    documents, labels = labelled
    model = toxicity.fit_toxicity(documents, labels)
    rows = documents.select("doc_id", held_out(), toxicity.toxicity_score(model) >= 0.5).collect()
    assert len(rows) == 905
    assert accuracy(rows, lambda i: i % 3 == 0) == 1
    assert 0 < len(model.grams) < 300  # most grams have no weight


def test_quality_on_held_out_rows(labelled):
    documents, labels = labelled
    model = quality.fit_quality(documents, labels)
    rows = documents.select("doc_id", held_out(), quality.quality_score(model) >= 0.3).collect()
    assert len(rows) == 905
    assert accuracy(rows, lambda i: i % 3 != 1) > 0.98


def test_no_labels_reject_nothing(labelled):
    documents, labels = labelled
    none = labels.where("false")
    toxic = toxicity.toxicity_score(toxicity.fit_toxicity(documents, none))
    good = quality.quality_score(quality.fit_quality(documents, none))
    assert documents.where((toxic >= 0.5) | (good < 0.3)).count() == 0
    assert documents.where("false").select(toxic, good).count() == 0


def test_chunks_cover_every_byte():
    for size in (0, 1, 255, 256, 257, 448, 449, 5000):
        data = np.arange(1, size + 1, dtype=np.int64).astype(np.uint8)
        found, first = quality.chunks(data, np.array([0, size]))
        kept = [*found[0], *(b for row in found[1:] for b in row[quality.CHUNK - quality.HOP :])]
        assert first.tolist() == [0] and bytes(kept[:size]) == data.tobytes() and not any(kept[size:])


def test_nearest_vectors_against_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(20, 16))
    vectors = np.vstack([draw.normal(size=(1500, 16)), centres.repeat(60, 0) + draw.normal(size=(1200, 16)) / 50]) * draw.uniform(0.5, 2, (2700, 1))
    vectors = np.vstack([vectors, np.repeat(vectors[:1], 300, 0)])  # one vector many times
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16, [1.0] * 15]
    table = spark.createDataFrame([*rows, *((4000 + 20 * i, v, "x") for i, v in enumerate(odd))], "vec_id long, embedding array<double>, rank string")
    found = {}
    for r in nearest.nearest(table.repartition(3), table.where("vec_id % 20 = 0"), 20, shard_vectors=1000).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 3000, 20))
    hits = 0
    for query, near in found.items():
        products = (vectors * vectors[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(3000), -products)) if i != query][:20]
        hits += len({v for v, _ in near.values()} & set(order))
        assert sorted(near) == list(range(1, 21))
        assert all(np.isclose(s, products[v], rtol=1e-12) for v, s in near.values())
    assert hits / (20 * len(found)) > 0.97
    few = table.where("vec_id < 3 or vec_id = 20")
    assert nearest.nearest(few, few.where("vec_id = 0"), 20).count() == 3
    assert nearest.nearest(few.where("false"), few.where("false"), 20).count() == 0


def test_nearest_vectors_leave_out_rows_without_ids(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.5, 1.0]), *[(None, [1.0, 0.0])] * 5, (None, [0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest(table, table, 2).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found) == [(1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 3), (3, 1, 1), (3, 2, 2)]


TEXTS = ["", " ", "a", "  two  spaces ", "line\nbreak.\n\nNext: 3.14, ok?!", "e.g. it's 100 % «fin»", "日本 🤖 é", "word " * 3000, "x" * 3000, "\0\t", "<s> <0x0A>"]


def test_pieces_equal_the_librarys(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    draw, model = random.Random(1), SentencePieceProcessor(model_file=file)
    made = ["".join(draw.choice("aeiounrst.,; \nßéABC19-") for _ in range(300)) for _ in range(80)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, *made, None])], "doc_id long, text string")
    coded = table.withColumn("ids", pieces.encoded(table.text, file))
    for r in coded.withColumn("back", pieces.decoded(coded.ids, file)).collect():
        assert r.ids == (None if r.text is None else model.encode(r.text))
        assert r.back == r.text
