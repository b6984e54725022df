"""Stretches of text that repeat a passage again and again, found with an enhanced suffix array.

Where a passage of d words is repeated back to back for the last time, two
suffixes d words apart share exactly d words. They hang under one interval of
the LCP array, in different children. So it is enough to look, for every
member of the smaller child, whether the suffix d words before or after lies in
the other child. Moving such a square to the left while the words agree gives
the whole run. Suffixes are never compared across texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from civicframe.llm.blocks import WordHasher, mixed, text_blocks

#: A run repeats its passage at least so often and has at least so many words.
LEAST_REPEATS = 4
LEAST_WORDS = 6
#: Interval members looked at in one step.
STEP_MEMBERS = 1 << 21

_WORDS = np.arange(1, 257, dtype=np.uint64)
_WORDS[[9, 10, 11, 12, 13, 32]] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)


class SuffixArray:
    """Sorted suffixes of a row of symbols. ``ranks[k]`` orders positions by their first 2**k symbols."""

    def __init__(self, symbols: np.ndarray) -> None:
        order = np.argsort(symbols, kind="stable")
        new = np.append(True, symbols[order[1:]] != symbols[order[:-1]])
        slots = np.arange(len(symbols), dtype=np.int32)
        rank = np.empty(len(symbols), np.int32)
        rank[order] = np.maximum.accumulate(np.where(new, slots, 0))
        self.ranks = [rank]
        #: How many entries of ``ranks`` a suffix shares with the one before it in order.
        self.shared = np.where(new, 0, 127).astype(np.int8)
        tied = order[~(new & np.append(new[1:], True))]
        while len(tied):
            rank, ahead = self.ranks[-1], tied + (1 << len(self.ranks) - 1)
            after = np.where(ahead < len(rank), rank[np.minimum(ahead, len(rank) - 1)].astype(np.int64) + 1, 0)
            key = (rank[tied].astype(np.int64) << 32) | after
            order = np.argsort(key, kind="stable")
            tied, key = tied[order], key[order]
            group = rank[tied]
            first = np.append(True, group[1:] != group[:-1])
            new = np.append(True, key[1:] != key[:-1])
            places = np.arange(len(tied))
            slot = group + places - np.maximum.accumulate(np.where(first, places, 0))
            self.shared[slot[new & ~first]] = len(self.ranks)
            rank = rank.copy()
            rank[tied] = slot[np.maximum.accumulate(np.where(new, places, 0))]
            self.ranks.append(rank)
            tied = tied[~(new & np.append(new[1:], True))]
        self.places = self.ranks[-1]
        self.suffixes = np.empty(len(symbols), np.int32)
        self.suffixes[self.places] = slots

    def common(self) -> np.ndarray:
        """LCP array: symbols that each suffix shares with the one before it in order."""
        length = np.zeros(len(self.suffixes), np.int32)
        for k in range(len(self.ranks) - 2, -1, -1):
            some = np.flatnonzero(self.shared > k)
            a, b = self.suffixes[some - 1] + length[some], self.suffixes[some] + length[some]
            inside = np.maximum(a, b) < len(self.suffixes)
            some, a, b = some[inside], a[inside], b[inside]
            length[some[self.ranks[k][a] == self.ranks[k][b]]] += 1 << k
        return length

    def agreeing_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols right before positions ``a`` and ``b`` (``a < b``) agree."""
        length = np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 2, -1, -1):
            left = a - length - (1 << k)
            same = self.ranks[k][np.maximum(left, 0)] == self.ranks[k][np.maximum(left + b - a, 0)]
            length += np.where(same & (left >= 0), 1 << k, 0)
        return length


def _nearest_below(values: np.ndarray, at: np.ndarray, or_equal: bool) -> np.ndarray:
    """For places ``at``, the last place before them with a smaller (or equal) value. ``values[0]`` is the smallest."""
    found = np.arange(-1, len(values) - 1)
    found[0] = 0
    left = at
    while len(left):
        there = values[found[left]]
        left = left[(there > values[left]) | ((there == values[left]) & (not or_equal) & (found[left] > 0))]
        found[left] = found[found[left]]
    return found[at]


def squares(array: SuffixArray, least_members: int) -> tuple[np.ndarray, np.ndarray]:
    """``start, period`` of passages that stand twice in a row and aren't followed by their own first word.

    Passages that occur fewer than ``least_members`` times are left out.
    """
    common = array.common()
    depth = np.append(common, 0)
    at = np.flatnonzero(common)
    left = _nearest_below(depth, at, False)
    right = len(common) - _nearest_below(np.append(-1, depth[::-1])[1:], len(common) - at, True)
    many = right - left >= least_members
    at, left, right = at[many], left[many], right[many]
    small_left = at - left <= right - at
    first, size = np.where(small_left, left, at), np.where(small_left, at - left, right - at)
    other, other_end = np.where(small_left, at, left), np.where(small_left, right, at)
    starts, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    ends = np.cumsum(size)
    done = 0
    while done < len(at):
        stop = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + STEP_MEMBERS, side="right")))
        sizes = size[done:stop]
        which = np.repeat(np.arange(done, stop), sizes)
        member = array.suffixes[np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[which]].astype(np.int64)
        period = common[at[which]].astype(np.int64)
        for partner in (member + period, member - period):
            inside = (partner >= 0) & (partner < len(common))
            place = array.places[np.where(inside, partner, 0)]
            hit = inside & (place >= other[which]) & (place < other_end[which])
            starts.append(np.minimum(member, partner)[hit])
            periods.append(period[hit])
        done = stop
    return np.concatenate(starts), np.concatenate(periods)


def runs(symbols: np.ndarray, least_repeats: int = LEAST_REPEATS, least_length: int = LEAST_WORDS) -> np.ndarray:
    """Rows ``start, length, period`` of all runs in order, each with its smallest period."""
    if not len(symbols):
        return np.zeros((0, 3), np.int64)
    array = SuffixArray(symbols)
    start, period = squares(array, least_repeats)
    before = array.agreeing_before(start, start + period)
    start, length = start - before, before + 2 * period
    long = length >= np.maximum(least_length, least_repeats * period)
    found = np.stack([start[long], length[long], period[long]], axis=1)
    found = found[np.lexsort(found.T[::-1])]
    # A run of a short passage is also one of twice that passage.
    return found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))[: len(found)]]


def _repeating(text: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """Numbers of the texts that hold some ``length`` words in a row twice. Others have no run."""
    if len(words) <= length:
        return np.zeros(0, np.int64)
    joined = words + mixed(text.astype(np.uint64) + _STEP)
    count = len(words) - length + 1
    for k in range(1, length):
        joined[:count] = joined[:count] * _STEP + words[k : k + count]
    joined = joined[:count][text[:count] == text[length - 1 :]]
    whole = np.flatnonzero(text[:count] == text[length - 1 :])
    order = np.argsort(joined)
    again = joined[order[1:]] == joined[order[:-1]]
    return np.unique(text[whole[order[1:][again]]])


def text_runs(hasher: WordHasher, data: np.ndarray, offsets: np.ndarray, least_repeats: int, least_words: int) -> dict[int, np.ndarray]:
    """``runs`` of the words of each text that has any, with starts counted from the text's first word."""
    text, words = hasher(data, offsets)
    # Words shared by two suffixes one period apart, at the least.
    shared = min(max(least_words, least_repeats * q) - q for q in range(1, least_words + 1))
    chosen = np.flatnonzero(np.isin(text, _repeating(text, words, shared)))
    text, words = text[chosen], words[chosen]
    # A word of one text is another symbol than the same word of the next.
    found = runs(mixed(words + mixed(text.astype(np.uint64) + _STEP)), least_repeats, least_words)
    owner = text[found[:, 0]]
    found[:, 0] -= np.searchsorted(text, owner)
    return {int(t): found[owner == t] for t in np.unique(owner)}


def _collapsed(words: list[bytes], found: np.ndarray) -> list[bytes]:
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, found[:, 0] + found[:, 2], 1)
    np.add.at(change, found[:, 0] + found[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def periodic_runs(documents: DataFrame, least_repeats: int = LEAST_REPEATS, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, its ``runs`` (``start, length, period`` in words) and its ``collapsed`` text, for every row.

    A run is a longest stretch whose words recur every ``period`` words, at
    least ``least_repeats`` times and over at least ``least_words`` words.
    ``collapsed`` keeps the first period of each run and joins the words by one
    space. Words are split at ASCII white space. NULL, empty and blank texts
    have no runs and collapse to an empty text. Repeated rows stay, and columns
    other than ``doc_id`` and ``text`` are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(_WORDS)
        for batch in batches:
            spans, collapsed = [], []
            for data, offsets in text_blocks(batch["text"]):
                found = text_runs(hasher, data, offsets, least_repeats, least_words)
                for number, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                    words = data[a:b].tobytes().split()
                    own = found.get(number)
                    spans.append([] if own is None else [dict(zip(("start", "length", "period"), r, strict=True)) for r in own.tolist()])
                    collapsed.append(b" ".join(words if own is None else _collapsed(words, own)))
            kinds = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            columns = [batch["doc_id"], pa.array(spans, kinds), pa.array(collapsed, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return documents.select("doc_id", "text").mapInArrow(find, schema)
