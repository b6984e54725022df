"""Toxicity scores from a linear model over hashed word n-grams.

Features are the distinct words, word pairs and pairs that skip one word of a
text, hashed to 32 bits. Weights are learned by follow-the-regularised-leader
(FTRL-proximal) logistic regression: every coordinate has its own learning
rate, and the L1 term keeps a weight at exactly zero until the evidence for it
is strong. The few weights that remain are a small array that every task holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicframe.llm.blocks import WordHasher, mixed, text_blocks
from civicframe.llm.labelled import labelled_sample

#: Labelled rows that training may use; more change the weights little and one task holds their features.
MAX_TRAINING_ROWS = 16_000
#: Score from which a text counts as toxic.
TOXIC_FROM = 0.5

# Words are runs of digits, letters (texts are lower-cased first) and bytes of other characters.
_WORD_BYTES = np.arange(256, dtype=np.uint64)
_WORD_BYTES[[*range(48), *range(58, 97), *range(123, 128)]] = 0


class GramHasher:
    """Hashes words, word pairs and pairs around one skipped word."""

    def __init__(self) -> None:
        self._words = WordHasher(_WORD_BYTES)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text number and 32-bit hash of every gram of a block, repeats included."""
        text, words = self._words(data, offsets)
        grams, owners = [words], [text]
        for gap, salt in ((1, 0xA0761D6478BD642F), (2, 0xE7037ED1A0B428DB)):
            same = text[gap:] == text[:-gap]
            grams.append(mixed(words[:-gap] * np.uint64(salt) + words[gap:])[same])
            owners.append(text[gap:][same])
        return np.concatenate(owners), (np.concatenate(grams) >> np.uint64(32)).astype(np.uint32)


@dataclass(frozen=True)
class LinearModel:
    """Weights other than zero by gram hash, in rising order of the hash."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = GramHasher()
        # One bit of the hash space in 2^10 says whether a gram can have a weight; most have none.
        maybe = np.zeros(1 << 22, bool)
        maybe[self.grams >> np.uint32(10)] = True
        for column in texts:
            found = []
            for data, offsets in text_blocks(column):
                text, gram = hasher(data, offsets)
                hit = maybe[gram >> np.uint32(10)]
                text, gram = text[hit], gram[hit]
                at = np.searchsorted(self.grams, gram)
                at[at == len(self.grams)] = 0
                hit = self.grams[at] == gram if len(self.grams) else np.zeros(len(gram), bool)
                pairs = np.unique(text[hit] * (len(self.grams) + 1) + at[hit])
                text, at = np.divmod(pairs, len(self.grams) + 1)
                found.append(self.bias + np.bincount(text, self.weights[at], len(offsets) - 1))
            margin = np.concatenate(found) if found else np.zeros(0)
            yield pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))), pa.float64())


def fit_ftrl(
    examples: list[np.ndarray],
    labels: np.ndarray,
    alpha: float = 2.0,
    beta: float = 1.0,
    l1: float = 5.0,
    l2: float = 1.0,
    epochs: int = 3,
    least_texts: int = 3,
) -> LinearModel:
    """Learn from each text's distinct gram hashes. Grams in fewer than ``least_texts`` texts get no weight.

    Without examples the model scores every text 0.1, which calls none toxic.
    """
    prior = (labels.sum() + 0.1) / (len(labels) + 1)
    bias = float(np.log(prior / (1 - prior)))
    grams, counts = np.unique(np.concatenate([*examples, np.zeros(0, np.uint32)]), return_counts=True)
    grams = grams[counts >= least_texts]
    if not len(grams):
        return LinearModel(np.zeros(0, np.uint32), np.zeros(0), bias)
    rows = []
    for x in examples:
        at = np.minimum(np.searchsorted(grams, x), len(grams) - 1)
        rows.append(at[grams[at] == x].astype(np.int32))
    z, n = np.zeros(len(grams)), np.zeros(len(grams))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha + l2)

    for _ in range(epochs):
        for row, label in zip(rows, labels, strict=True):
            zr, nr = z[row], n[row]
            w = weights(zr, nr)
            error = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -30, 30))) - label
            z[row] = zr + error - (np.sqrt(nr + error * error) - np.sqrt(nr)) / alpha * w
            n[row] = nr + error * error
    w = weights(z, n)
    return LinearModel(grams[w != 0], w[w != 0], bias)


def _fit_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher, picks, labels, examples = GramHasher(), [], [], []
    for batch in batches:
        picks += batch["pick"].to_pylist()
        labels += batch["label"].to_pylist()
        for data, offsets in text_blocks(batch["text"]):
            text, gram = hasher(data, offsets)
            pairs = np.unique((text.astype(np.uint64) << np.uint64(32)) | gram)
            ends = np.searchsorted(pairs >> np.uint64(32), np.arange(1, len(offsets) - 1))
            examples += np.split(pairs.astype(np.uint32), ends)
    order = sorted(range(len(picks)), key=lambda i: (picks[i], len(examples[i])))
    model = fit_ftrl([examples[i] for i in order], np.array([labels[i] for i in order], float))
    yield pa.RecordBatch.from_pydict(
        {"grams": [model.grams.tobytes()], "weights": [model.weights.tobytes()], "bias": [model.bias]}
    )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = MAX_TRAINING_ROWS
) -> LinearModel:
    """Train on a bounded sample of labelled texts, in one task; only the weights reach the driver."""
    sample = labelled_sample(documents, labels, label, max_rows)
    sample = sample.withColumn("text", F.lower("text")).repartition(1)
    fitted = sample.mapInArrow(_fit_task, "grams binary, weights binary, bias double").first()
    if fitted is None:  # no labelled rows, so no task ran
        return fit_ftrl([], np.zeros(0))
    return LinearModel(np.frombuffer(fitted[0], np.uint32), np.frombuffer(fitted[1]), fitted[2])


def toxicity_score(model: LinearModel, text: str = "text") -> Column:
    """Probability from 0 to 1 that a text is toxic; NULL and empty texts get the model's base rate."""

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return model.scores(texts)

    return score(F.lower(F.col(text)))
