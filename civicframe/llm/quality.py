"""Quality scores from a small convolutional network that reads bytes.

A text is cut into overlapping chunks that cover all of it. Learned filters
slide over each chunk, each filter keeps its strongest response, a hidden
layer judges the chunk from these responses, and the strongest judgement over
all chunks gives one probability. Since filters respond to bytes, the network
needs no tokenizer and treats every language alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicframe.llm.blocks import text_blocks
from civicframe.llm.labelled import labelled_sample

#: Labelled rows that training may use.
MAX_TRAINING_ROWS = 6_000
#: Score from which a text counts as good. It is low, so that doubtful texts stay.
GOOD_FROM = 0.3

WIDTH, STEP = 8, 4  # bytes a filter sees, and how far it moves
CHUNK, HOP = 256, 192  # bytes of a chunk, and from one chunk's start to the next
FILTERS, HIDDEN = 16, 16

Params = dict[str, np.ndarray]


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping chunks of every text, padded with zero bytes, and each text's first chunk.

    The last chunk of a text starts less than ``HOP`` bytes before its end; an
    empty text has one chunk of zeros.
    """
    sizes = np.diff(offsets)
    count = np.maximum(1, -(-(sizes - (CHUNK - HOP)) // HOP))
    first = np.cumsum(count) - count
    text = np.repeat(np.arange(len(sizes)), count)
    start = offsets[text] + (np.arange(len(text)) - first[text]) * HOP
    place = start[:, None] + np.arange(CHUNK)
    padded = np.append(data, np.uint8(0))
    inside = place < offsets[text + 1][:, None]
    return padded[np.where(inside, place, len(data))], first


def _responses(p: Params, x: np.ndarray) -> np.ndarray:
    """Every filter at every position: a table per filter byte stands for the product with one-hot bytes."""
    last = CHUNK - WIDTH + 1
    total = np.take(p["filters"][0], x[:, 0:last:STEP], axis=0)
    for k in range(1, WIDTH):
        total += np.take(p["filters"][k], x[:, k : k + last : STEP], axis=0)
    return total


def _judge(p: Params, responses: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    pooled = np.maximum(responses.max(axis=1) + p["shift"], 0)
    hidden = np.maximum(pooled @ p["mix"] + p["mix_shift"], 0)
    strongest = np.maximum.reduceat(hidden, first, axis=0)
    margin = strongest @ p["out"] + p["out_shift"][0]
    return pooled, hidden, strongest, 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def predict(p: Params, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability per text."""
    x, first = chunks(data, offsets)
    # Responses of a few hundred chunks at a time fit the processor's cache.
    most = [_responses(p, x[i : i + 256]).max(axis=1, keepdims=True) for i in range(0, len(x), 256)]
    return _judge(p, np.concatenate(most), first)[-1]


def _gradients(p: Params, x: np.ndarray, first: np.ndarray, labels: np.ndarray) -> Params:
    responses = _responses(p, x)
    pooled, hidden, strongest, score = _judge(p, responses, first)
    error = ((score - labels) / len(labels)).astype(np.float32)
    text = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
    won = (hidden == strongest[text]) & (hidden > 0)
    to_hidden = won * (error[:, None] * p["out"])[text]
    to_pooled = (to_hidden @ p["mix"].T) * (pooled > 0)
    at = responses.argmax(axis=1) * STEP
    filters = np.empty_like(p["filters"])
    columns = np.broadcast_to(np.arange(FILTERS), at.shape)
    for k in range(WIDTH):
        seen = x[np.arange(len(x))[:, None], at + k].astype(np.int64) * FILTERS + columns
        filters[k] = np.bincount(seen.ravel(), to_pooled.ravel(), 256 * FILTERS).reshape(256, FILTERS)
    return {
        "filters": filters,
        "shift": to_pooled.sum(axis=0),
        "mix": pooled.T @ to_hidden,
        "mix_shift": to_hidden.sum(axis=0),
        "out": strongest.T @ error,
        "out_shift": error.sum(keepdims=True),
    }


def fit_network(
    texts: list[np.ndarray], labels: np.ndarray, epochs: int = 8, batch: int = 48, rate: float = 0.01, seed: int = 7
) -> Params:
    """Train by Adam on whole texts given as byte arrays.

    Without examples every text scores 0.9, which rejects none.
    """
    draw = np.random.default_rng(seed)
    prior = (labels.sum() + 0.9) / (len(labels) + 1)
    p = {
        "filters": draw.normal(0, 0.3, (WIDTH, 256, FILTERS)),
        "shift": np.zeros(FILTERS),
        "mix": draw.normal(0, 0.3, (FILTERS, HIDDEN)),
        "mix_shift": np.full(HIDDEN, 0.1),
        "out": draw.normal(0, 0.3, HIDDEN) if len(labels) else np.zeros(HIDDEN),
        "out_shift": np.array([np.log(prior / (1 - prior))]),
    }
    p = {k: v.astype(np.float32) for k, v in p.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    # Small samples are read more often, so that each gets a few hundred steps.
    epochs = max(epochs, min(60, 400 * batch // max(1, len(texts))))
    steps, total = 0, epochs * -(-len(texts) // batch)
    for _ in range(epochs):
        order = draw.permutation(len(texts))
        for lo in range(0, len(order), batch):
            rows = order[lo : lo + batch]
            offsets = np.cumsum([0, *(len(texts[i]) for i in rows)])
            x, first = chunks(np.concatenate([texts[i] for i in rows]), offsets)
            found = _gradients(p, x, first, labels[rows])
            steps += 1
            pace = rate * (1 - steps / (total + 1))
            for k, g in found.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                scale = np.sqrt(square[k] / (1 - 0.99**steps)) + 1e-7
                p[k] -= (pace * mean[k] / (1 - 0.9**steps) / scale).astype(np.float32)
    return p


def _fit_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for batch in batches:
        texts = [
            data[a:b].copy()
            for data, offsets in text_blocks(batch["text"])
            for a, b in zip(offsets[:-1], offsets[1:], strict=True)
        ]
        rows += zip(batch["pick"].to_pylist(), batch["label"].to_pylist(), texts, strict=True)
    rows.sort(key=lambda r: (r[0], len(r[2])))
    fitted = fit_network([r[2] for r in rows], np.array([r[1] for r in rows], np.float32))
    shapes = pa.array([v.shape for v in fitted.values()], pa.list_(pa.int32()))
    yield pa.RecordBatch.from_pydict({"name": list(fitted), "shape": shapes, "data": [v.tobytes() for v in fitted.values()]})


def fit_quality(
    documents: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = MAX_TRAINING_ROWS
) -> Params:
    """Train on a bounded sample of labelled texts, in one task; the network has some 33,000 numbers."""
    sample = labelled_sample(documents, labels, label, max_rows).repartition(1)
    fitted = sample.mapInArrow(_fit_task, "name string, shape array<int>, data binary").collect()
    if not fitted:  # no labelled rows, so no task ran
        return fit_network([], np.zeros(0, np.float32))
    return {r["name"]: np.frombuffer(r["data"], np.float32).reshape(r["shape"]) for r in fitted}


def quality_score(model: Params, text: str = "text") -> Column:
    """Probability from 0 to 1 that a text is good; NULL counts as the empty text."""

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            found = [predict(model, data, offsets) for data, offsets in text_blocks(column)]
            yield pa.array(np.concatenate([*found, np.zeros(0)]), pa.float64())

    return score(F.col(text))
