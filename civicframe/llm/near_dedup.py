"""Near-duplicate documents by MinHash signatures and an inverted join on their coordinates.

Two documents whose word shingles overlap by a share of s agree in about that
share of signature coordinates, so a link needs a least number of agreeing
coordinates. Documents are posted under their coordinate-value pairs. Taken in
order of rarity, two documents that agree often enough must meet under one of
their first pairs, so the common rest is never posted. Where documents meet,
their agreeing coordinates are counted. Only those above the threshold are
grouped and compared by their whole shingle sets, in bounded blocks. Two
documents already linked through others are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicframe.llm.blocks import WordHasher, mixed, text_blocks
from civicframe.llm.components import connected_components
from civicframe.session import materialize

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 80
COORDINATES = 48
#: Agreeing coordinates a pair needs. At a similarity of 0.8 a pair has fewer once in 15,000 times.
LEAST_MATCHES = 27
#: Shingles compared in one task at most (two blocks of half as many), but for a single longer text.
BLOCK_SHINGLES = 1 << 21
#: Signatures compared in one task at most.
POSTED_SETS = 1 << 15

_WORDS = np.arange(256, dtype=np.uint64)
_WORDS[65:91] += 32
_WORDS[[9, 10, 11, 12, 13, 32]] = 0
_WORDS[0] = 256  # the zero byte is part of a word
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Shingler:
    """Distinct hashed word shingles per text. Words are split at white space, and A to Z are lower-cased."""

    def __init__(self, words: int = SHINGLE_WORDS) -> None:
        self.words, self.hasher = words, WordHasher(_WORDS)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Sorted hashes. A text with fewer words than a shingle has one, of all its words."""
        text, words = self.hasher(data, offsets)
        ends = np.searchsorted(text, np.arange(len(offsets) - 1), side="right")
        starts = np.append(0, ends[:-1])
        joined = words.copy()
        for k in range(1, min(self.words, len(words))):
            joined[: len(words) - k] = joined[: len(words) - k] * _STEP + words[k:]
        joined = mixed(joined)
        out = []
        for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
            if b - a >= self.words:
                out.append(np.unique(joined[a : b - self.words + 1]))
            else:
                out.append(np.frombuffer(blake2b(words[a:b].tobytes(), digest_size=8).digest(), np.uint64)[: b - a])
        return out


def _signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """MinHash values, one row per set that isn't empty."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    every = np.concatenate(sets)
    factors = mixed(np.arange(1, coordinates + 1, dtype=np.uint64) * _STEP) | np.uint64(1)
    return np.stack([np.minimum.reduceat((every * f) >> np.uint64(32), starts) for f in factors], axis=1).astype(np.uint32)


def signature_table(documents: DataFrame, coordinates: int = COORDINATES, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, set_id, signature``; both of the latter are NULL for texts without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            counts, ids, signatures = [], [], []
            for data, offsets in text_blocks(batch["text"]):
                sets = shingler(data, offsets)
                filled = [s for s in sets if len(s)]
                values = iter(_signatures(filled, coordinates) if filled else ())
                for s in sets:
                    counts.append(len(s))
                    ids.append(blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                    signatures.append(next(values).view(np.int32) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids, pa.binary()), pa.array(signatures, pa.list_(pa.int32()))],
                ["doc_id", "n_shingles", "set_id", "signature"],
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(sign, "doc_id long, n_shingles long, set_id binary, signature array<int>")


def postings(sets: DataFrame, least_matches: int = LEAST_MATCHES) -> DataFrame:
    """``value, node``: the coordinate values under which a set must meet every set with enough equal coordinates.

    A set with r coordinate values that others share needs only its
    r - least_matches + 1 rarest ones.
    """
    posted = sets.select("node", F.posexplode("signature").alias("place", "value"))
    posted = posted.select("node", (F.shiftleft(F.col("place").cast("long"), 32) + F.col("value").cast("long")).alias("value"))
    shared = posted.groupBy("value").agg(F.count("*").alias("sets")).where("sets > 1")
    by_rarity = Window.partitionBy("node").orderBy("sets", "value")
    found = posted.join(shared, "value").withColumn("place", F.row_number().over(by_rarity))
    found = found.withColumn("shared", F.count("*").over(Window.partitionBy("node")))
    return found.where(F.col("place") <= F.col("shared") - least_matches + 1).select("value", "node")


def _reached(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all similar items, found breadth-first: each item is compared with those not yet reached only."""
    unseen, links = np.arange(count), []
    while len(unseen):
        reached, unseen = [int(unseen[0])], unseen[1:]
        while reached and len(unseen):
            one = reached.pop()
            found = near(one, unseen)
            if len(found):
                links += [(one, i) for i in found.tolist()]
                reached += found.tolist()
                unseen = np.setdiff1d(unseen, found, assume_unique=True)
    return links


def _agree(signatures: np.ndarray, sizes: np.ndarray, one: int | np.ndarray, others: np.ndarray, least_matches: int, percent: int) -> np.ndarray:
    """Whether sets may be similar, by their equal coordinates and their sizes."""
    enough = (signatures[others] == signatures[one]).sum(axis=1) >= least_matches
    return enough & (100 * np.minimum(sizes[others], sizes[one]) >= percent * np.maximum(sizes[others], sizes[one]))


def agreeing_pairs(
    values: np.ndarray, nodes: np.ndarray, signatures: np.ndarray, sizes: np.ndarray, least_matches: int, percent: int
) -> np.ndarray:
    """Links, as rows of two nodes, that connect the sets of every posting whose signatures agree often enough.

    All sets are first compared with the first of their posting. That settles
    postings of near copies; only postings with other sets are searched further.
    """
    order = np.lexsort((nodes, values))
    values, nodes, signatures, sizes = values[order], nodes[order], signatures[order], sizes[order]
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    lengths = np.diff(np.append(starts, len(values)))
    first, every = np.repeat(starts, lengths), np.arange(len(values))
    close = _agree(signatures, sizes, first, every, least_matches, percent)
    settled = np.logical_and.reduceat(close, starts)
    linked = np.repeat(settled, lengths) & (first != every)
    links = [np.stack([nodes[first[linked]], nodes[linked]], axis=1)]
    for start, length in zip(starts[~settled].tolist(), lengths[~settled].tolist(), strict=True):
        if length > 2:
            part = slice(start, start + length)
            own, counts = signatures[part], sizes[part]
            found = _reached(length, lambda one, rest, own=own, counts=counts: rest[_agree(own, counts, one, rest, least_matches, percent)])
            links.append(nodes[part][np.array(found, np.int64).reshape(-1, 2)])
    return np.unique(np.concatenate(links), axis=0)


def meetings(sets: DataFrame, least_matches: int = LEAST_MATCHES, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Links ``one, two`` that connect any two of ``sets`` with enough equal coordinates.

    Coordinates are counted within each posting, so texts that merely share a
    passage are not linked. Many small postings share a task; a posting with more
    than ``POSTED_SETS`` sets is split into pairs of blocks.
    """
    posted = materialize(postings(sets, least_matches), "postings")
    tasks = posted.count() // POSTED_SETS + 1
    sizes = posted.groupBy("value").agg(F.count("*").alias("sets")).where("sets > 1")
    blocks = F.when(F.col("sets") > POSTED_SETS, F.ceil(2 * F.col("sets") / POSTED_SETS)).otherwise(1).cast("int")
    task = F.when(F.col("sets") > POSTED_SETS, F.col("value")).otherwise(F.pmod(F.xxhash64("value"), F.lit(tasks)))
    members = posted.join(sizes.select("value", blocks.alias("blocks"), task.alias("task")), "value")
    members = in_block_pairs(members, "value", "task", "blocks").join(sets.select("node", "signature", "n_shingles"), "node")

    def compare(block: pa.Table) -> pa.Table:
        signatures = block["signature"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
        columns = (block[c].to_numpy() for c in ("value", "node"))
        links = agreeing_pairs(*columns, signatures, block["n_shingles"].to_numpy(), least_matches, percent)
        return pa.table([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["one", "two"])

    return members.groupBy("task", "blocks", "a", "b").applyInArrow(compare, "one long, two long")


def in_block_pairs(members: DataFrame, *columns: str) -> DataFrame:
    """``node``, the given columns, ``a`` and ``b``: each node once for every pair of blocks that its own block is in."""
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = members.select("node", *columns, own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return members.select("node", *columns, F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))


def linked_pairs(nodes: np.ndarray, signatures: np.ndarray, sets: list[np.ndarray], least_matches: int, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a block, decided on whole sets: ``100 * intersection >= percent * union``."""
    sizes = np.array([len(s) for s in sets])

    def near(one: int, others: np.ndarray) -> np.ndarray:
        others = others[_agree(signatures, sizes, one, others, least_matches, percent)]
        if not len(others):
            return others
        every = np.concatenate([sets[i] for i in others])
        at = np.minimum(np.searchsorted(sets[one], every), sizes[one] - 1)
        common = np.add.reduceat((sets[one][at] == every).astype(np.int64), np.cumsum(sizes[others]) - sizes[others])
        return others[100 * common >= percent * (sizes[others] + sizes[one] - common)]

    return [(int(nodes[i]), int(nodes[j])) for i, j in _reached(len(sets), near)]


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents``.

    Texts are compared by their shingles of ``words`` words; longer shingles
    tell apart texts that differ in single words.
    ``component_id`` is the smallest ``doc_id`` that can be reached over
    links, and ``kept`` marks the row that has it. Rows that repeat a
    ``doc_id`` count as one document. Texts without words are linked with
    nothing. A row without ``doc_id`` is always kept, since none can be named for it.
    """
    table = materialize(signature_table(documents, words=words), "signatures")
    # Equal sets are one node, so thousands of copies cost one comparison.
    sets = table.where("set_id is not null and doc_id is not null").groupBy("set_id")
    sets = materialize(sets.agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles")), "sets")
    groups = materialize(connected_components(meetings(sets)).withColumnRenamed("component", "group"), "groups")

    members = groups.join(sets.select("node", "signature", "n_shingles"), "node")
    sizes = members.groupBy("group").agg(F.ceil(2 * F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = members.join(sizes.withColumn("blocks", F.when(F.col("blocks") <= 2, 1).otherwise(F.col("blocks"))), "group")
    members = in_block_pairs(members, "group", "signature")
    texts = documents.select(F.col("doc_id").cast("long").alias("node"), "text").join(members, "node")

    def compare(block: pa.Table) -> pa.Table:
        shingler = Shingler(words)
        text = block["text"].combine_chunks()
        found = [s for data, offsets in text_blocks(text) for s in shingler(data, offsets)]
        rows = [i for i, s in enumerate(found) if len(s)]
        signatures = np.stack([np.asarray(x) for x in block["signature"].to_pylist()])[rows]
        links = linked_pairs(block["node"].to_numpy()[rows], signatures, [found[i] for i in rows], LEAST_MATCHES, SIMILAR_PERCENT)
        return pa.table([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["one", "two"])

    links = texts.groupBy("group", "a", "b").applyInArrow(compare, "one long, two long")
    reached = connected_components(links)
    classes = sets.join(reached, "node", "left").select("set_id", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return table.join(classes, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )
