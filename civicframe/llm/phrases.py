"""Collocations: phrases whose words stand together more often than their parts would by chance.

Texts are cut by their own content: a chunk begins wherever the next words hash
to a trigger, so repeated passages give the same chunks wherever they stand.
Equal chunks are stored once with their number, and phrases are counted inside
the distinct chunks, weighted by it. A chunk ends with the first words of the
next one, so every phrase lies whole in some chunk; it is counted only where it
begins before that overlap.

Longer phrases are looked for only where their parts are frequent. Frequent
parts are marked in a bit map of fixed size, whatever the corpus. A false mark
costs time, never a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicframe.llm.blocks import WordHasher, mixed, owners, slices, text_blocks, utf8
from civicframe.session import materialize

LONGEST = 3
LEAST_COUNT = 10
#: Distinct words after which a chunk begins, on average.
CHUNK_WORDS = 16
#: Bytes of chunks whose phrases are combined before Spark sees them.
COMBINED_BYTES = 1 << 24
#: The bit map of frequent parts has 2**27 bits, 16 MB.
MAP_BITS = 27

_WORDS = np.arange(1, 257, dtype=np.uint64)
_WORDS[65:91] += 32
_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_WORDS[_BREAKS] = 0
_WORDS[[9, 32]] = 0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _chunks(hasher: WordHasher, data: np.ndarray, offsets: np.ndarray, longest: int) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Text number, wording and whether it ends in an overlap, for all chunks of a block of texts.

    Words are lower-cased and followed by a space, or by a line feed where a phrase can't go on.
    """
    starts, ends, words = hasher.words(data, offsets)
    text = owners(starts, offsets)
    piece = np.searchsorted(np.flatnonzero(_BREAKS[data]), starts)
    joined = np.append((piece[1:] == piece[:-1]) & (text[1:] == text[:-1]), False)[: len(words)]
    follows = ends < offsets[text + 1]
    plain, keep = _LOWER[data], _WORDS[data] > 0
    plain[ends[follows]] = np.where(joined[follows], 32, 10)
    keep[ends[follows]] = True
    plain, lengths = plain[keep], ends - starts
    starts = np.cumsum(lengths + follows) - lengths - follows
    ends = starts + lengths

    overlap = longest - 1
    begins = np.append(True, text[1:] != text[:-1])[: len(words)]
    if len(words) >= overlap:
        count = len(words) - overlap + 1
        trigger = reduce(lambda h, k: h * _STEP + words[k : k + count], range(overlap), np.uint64(0))
        whole = text[:count] == text[overlap - 1 :]
        begins[:count] |= whole & (mixed(trigger + _STEP) % np.uint64(CHUNK_WORDS) == 0)
    first = np.flatnonzero(begins)
    after = np.append(first[1:], len(words))[: len(first)]
    closed = np.append(text[first[1:]] == text[first[:-1]], False)[: len(first)]
    last = np.where(closed, after + overlap, after) - 1
    return text[first], slices(plain, starts[first], ends[last]), closed


def chunk_dictionary(documents: DataFrame, longest: int = LONGEST) -> DataFrame:
    """Distinct chunks ``lang, chunk, closed`` of all texts and how often each occurs (``times``)."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(_WORDS)
        for batch in batches:
            done = 0
            for data, offsets in text_blocks(batch["text"]):
                text, chunks, closed = _chunks(hasher, data, offsets, longest)
                lang = batch["lang"].take(pa.array(text + done))
                yield pa.RecordBatch.from_arrays([lang, chunks.cast(pa.string()), pa.array(closed)], ["lang", "chunk", "closed"])
                done += len(offsets) - 1

    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    parsed = documents.select(lang, "text").mapInArrow(parse, "lang string, chunk string, closed boolean")
    return parsed.groupBy("lang", "chunk", "closed").agg(F.count("*").alias("times"))


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= COMBINED_BYTES:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _keys(words: np.ndarray, lang: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each place on, and of their language."""
    count = max(0, len(words) - length + 1)
    return mixed(reduce(lambda h, k: h * _STEP + words[k : k + count], range(length), lang[:count]))


def _seeds(langs: pa.DictionaryArray) -> np.ndarray:
    """A hash of every row's language."""
    seeds = [int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in langs.dictionary.to_pylist()]
    return np.array(seeds, np.uint64)[langs.indices.to_numpy()]


def phrase_counts(dictionary: DataFrame, length: int, longest: int, frequent: Broadcast | None = None) -> DataFrame:
    """``lang, phrase, f`` for phrases of ``length`` words.

    ``frequent`` is the bit map of frequent phrases that are one word shorter;
    phrases that hold another one are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(_WORDS)
        marks = np.frombuffer(frequent.value, np.uint8) if frequent else None
        for table in _combined(batches):
            data, offsets = utf8(table["chunk"].combine_chunks())
            starts, ends, words = hasher.words(data, offsets)
            row = owners(starts, offsets)
            lang = _seeds(table["lang"].combine_chunks().dictionary_encode())[row]
            # The last words of a chunk that ends in an overlap begin phrases of the next chunk.
            last = np.searchsorted(starts, offsets[1:])
            closed = table["closed"].to_numpy().astype(np.int64)
            place = np.arange(max(0, len(words) - length + 1))
            own = place < (last - closed * (longest - 1))[row[place]]
            own &= place + length <= last[row[place]]
            if length > 1:
                follows = data[np.minimum(ends, len(data) - 1)] == 32
                for k in range(length - 1):
                    own &= follows[place + k]
                shorter = _keys(words, lang, length - 1) >> np.uint64(64 - MAP_BITS)
                often = marks[shorter >> np.uint64(3)] >> (shorter & np.uint64(7)).astype(np.uint8) & 1 > 0
                own &= often[place] & often[place + 1]
            place = np.flatnonzero(own)
            keys = _keys(words, lang, length)[place]
            order = np.argsort(keys)
            new = np.flatnonzero(np.append(True, keys[order[1:]] != keys[order[:-1]])[: len(order)])
            times = table["times"].to_numpy()[row[place[order]]]
            f = np.add.reduceat(times, new) if len(new) else np.zeros(0, np.int64)
            one = place[order[new]]
            phrases = slices(data, starts[one], ends[one + length - 1]).cast(pa.string())
            arrays = [table["lang"].combine_chunks().take(pa.array(row[one])), phrases, pa.array(f)]
            yield pa.RecordBatch.from_arrays(arrays, ["lang", "phrase", "f"])

    counted = dictionary.mapInArrow(count, "lang string, phrase string, f long")
    return counted.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def bit_map(phrases: DataFrame, length: int) -> bytes:
    """Phrases (``lang, phrase``) of ``length`` words as a bit map of fixed size."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(_WORDS)
        for batch in batches:
            data, offsets = utf8(batch["phrase"])
            starts, _, words = hasher.words(data, offsets)
            lang = _seeds(batch["lang"].dictionary_encode())[owners(starts, offsets)]
            marks = _keys(words, lang, length)[::length] >> np.uint64(64 - MAP_BITS)
            # Spark counts the bits and parts of a bit map from 1.
            yield pa.RecordBatch.from_arrays([pa.array(marks.astype(np.int64) + 1)], ["mark"])

    marks = phrases.select("lang", "phrase").mapInArrow(mark, "mark long")
    parts = marks.groupBy(F.bitmap_bucket_number("mark").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("mark")))
    bits = bytearray(1 << MAP_BITS - 3)
    for part, own in parts.toLocalIterator():
        bits[(part - 1) * len(own) : part * len(own)] = own
    return bytes(bits)


def frequent_phrases(documents: DataFrame, longest: int = LONGEST, least_count: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """Stored tables ``lang, phrase, f, length`` of phrases up to ``longest`` words, and ``lang, n``, the words of a language."""
    dictionary = materialize(chunk_dictionary(documents, longest), "phrase-chunks")
    counts = materialize(phrase_counts(dictionary, 1, longest), "words")
    totals = counts.groupBy("lang").agg(F.sum("f").alias("n"))
    levels = [counts.where(F.col("f") >= least_count)]
    for length in range(2, longest + 1):
        frequent = documents.sparkSession.sparkContext.broadcast(bit_map(levels[-1], length - 1))
        longer = phrase_counts(dictionary, length, longest, frequent).where(F.col("f") >= least_count)
        levels.append(materialize(longer, "phrases"))
    found = [level.select("lang", "phrase", "f", F.lit(k).alias("length")) for k, level in enumerate(levels, 1)]
    return reduce(DataFrame.unionByName, found), totals


def _part(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def association(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` for phrases of two words and more, from a table that holds all their parts.

    ``score`` is a million times ``a * a / (l * r)``, rounded down, where the
    phrase occurs ``a`` times and the two parts of a cut ``l`` and ``r`` times.
    The cut with the lowest score counts, the first of several.
    """
    parts = phrases.select("lang", "phrase", "f")
    cuts = (
        phrases.where("length > 1")
        .select("lang", "phrase", F.col("f").alias("a"), "length", F.split("phrase", " ").alias("words"))
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
        .select("lang", "phrase", "a", "cut", _part(1, F.col("cut")).alias("left"), _part(F.col("cut") + 1, F.col("length")).alias("right"))
    )
    cuts = cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(parts.toDF("lang", "right", "r"), ["lang", "right"])
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in "alr")
    scored = cuts.withColumn("above", a * a * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("below", l * r)
    scored = scored.withColumn("score", F.expr("above div below"))
    return scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least")).select(
        "lang", "phrase", "a", "least.l", "least.r", "least.score"
    )


def _covered(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, covered``: the count of the most frequent longer phrase that holds a phrase."""
    first = F.explode(F.sequence(F.lit(1), F.col("length") - 1))
    inner = (
        phrases.where("length > 2")
        .select("lang", "f", "length", F.split("phrase", " ").alias("words"), first.alias("first"))
        .withColumn("count", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
        .where("first + count <= length + 1")
    )
    return inner.groupBy("lang", _part(F.col("first"), F.col("count")).alias("phrase")).agg(F.max("f").alias("covered"))


def collocations(
    documents: DataFrame, first: int, longest: int = LONGEST, least_count: int = LEAST_COUNT, covered_percent: int = 50
) -> DataFrame:
    """The ``first`` phrases of each language that hold together best: ``lang, rank, phrase, a, l, r, n, score``.

    Words are split at spaces and tabs, A to Z are lower-cased, and no phrase
    crosses a line break or one of ``.,;:!?``. Phrases have 2 to ``longest``
    words and occur at least ``least_count`` times. One that owes
    ``covered_percent`` of its occurrences or more to a single longer phrase is
    left out. For the score, see ``association``; ties go to the more frequent
    phrase, then by bytes. ``n`` counts the words of the language.

    A NULL language is called ``und``. NULL and empty texts add nothing, and a
    table without frequent phrases gives no row. Repeated rows count each time.
    """
    phrases, totals = frequent_phrases(documents, longest, least_count)
    scored = association(phrases).join(_covered(phrases), ["lang", "phrase"], "left")
    kept = scored.where(F.col("covered").isNull() | (100 * F.col("covered") < covered_percent * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= first)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
