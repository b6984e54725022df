"""Fixed-length training sequences from documents of any length.

Documents become token pieces no longer than a sequence; pieces are packed by
bounded-space online best-fit. A task keeps a fixed number of sequences open
and puts each piece where it leaves the least room. When too many are open,
the fullest is closed. Open sequences hang on their free space, and a bit set
of the free spaces in use finds the best one in a few machine operations.
"""

from __future__ import annotations

import base64
import math
import os
import re
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicframe.session import materialize

SEQUENCE_TOKENS = 1024
OPEN_SEQUENCES = 4096
#: Pieces that one task packs. Each task leaves some sequences part-filled, so tasks are few and long.
TASK_PIECES = 100_000
END_OF_TEXT = 2

# How the byte-level vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


#: White space as the split pattern sees it, in runs so long that the pattern matcher may run out of memory.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{100000,}")


class ByteBPE:
    """The encoder of ``byte_bpe_50k`` in ``folder``, read from its rank file: same ids as the JSON file, sooner."""

    def __init__(self, folder: str) -> None:
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            self._ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._split = self._encoding(SPLIT_PATTERN)

    def _encoding(self, pattern: str):
        import tiktoken

        special = {"<|endoftext|>": len(self._ranks)}
        return tiktoken.Encoding("byte_bpe_50k", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens=special)

    @cached_property
    def _unsplit(self):
        return self._encoding("(?s:.+)")

    def encode(self, text: str) -> list[int]:
        if len(text) < 100_000:
            return self._split.encode(text, allowed_special="all")
        ids, done = [], 0
        for run in _LONG_SPACE.finditer(text):
            # The pattern leaves the last white space before a word to that word.
            end = run.end() - (run.end() < len(text))
            ids += self._split.encode(text[done : run.start()], allowed_special="all")
            ids += self._unsplit.encode(text[run.start() : end])
            done = end
        return ids + self._split.encode(text[done:], allowed_special="all")


def cut(tokens: int, longest: int = SEQUENCE_TOKENS) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: all full but the first, which takes the rest."""
    starts = [0, *range(tokens % longest or longest, tokens, longest)]
    return [(a, b - a) for a, b in zip(starts, [*starts[1:], tokens], strict=True)]


def token_pieces(documents: DataFrame, tokenizer_dir: str | None = None, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` for the token ids of every text and its end mark.

    A NULL or empty text is a single piece that holds the end mark alone.
    ``tokenizer_dir`` must exist on every machine; by default it is ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteBPE(folder)
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.array([*encoder.encode(text.as_py() or ""), END_OF_TEXT], "<u4")
                for piece, (start, length) in enumerate(cut(len(ids), longest)):
                    out.append((doc_id, piece, start, length, zlib.crc32(ids[start : start + length])))
            columns = zip(*out, strict=True) if out else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, _PIECES)


class BestFit:
    """Places pieces one after another; sequences are numbered from ``first``."""

    def __init__(self, capacity: int, open_limit: int, first: int = 0) -> None:
        self.capacity, self.open_limit, self.next = capacity, open_limit, first
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.free_spaces = 0  # bit f is set while an open sequence has f tokens of room
        self.open = 0

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_spaces ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence of a piece and its offset there."""
        fitting = self.free_spaces >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.next
            self.next += 1
        left = free - length
        if left:
            if self.open == self.open_limit:
                self._take((self.free_spaces & -self.free_spaces).bit_length() - 1)
            self.by_free[left].append(sequence)
            self.free_spaces |= 1 << left
            self.open += 1
        return sequence, self.capacity - free


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, open_limit: int = OPEN_SEQUENCES, task_pieces: int = TASK_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    The rows are counted first, so ``pieces`` should be a stored table.
    """
    tasks = max(1, math.ceil(pieces.count() / task_pieces))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = BestFit(capacity, open_limit, TaskContext.get().partitionId() << 40)
        for batch in batches:
            placed = [bins.place(n) for n in batch["length"].to_pylist()]
            sequence, offset = zip(*placed, strict=True) if placed else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
                [*batch.schema.names, "sequence_id", "offset"],
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.repartition(tasks).mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token pieces of all documents with their places in sequences of ``SEQUENCE_TOKENS``."""
    return pack(materialize(token_pieces(documents, tokenizer_dir), "token-pieces"))
