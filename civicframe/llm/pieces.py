"""SentencePiece encoding and decoding over the distinct words of a batch.

Texts become words that carry their leading space as a mark. The distinct
words, sorted, are the depth-first order of a trie: each word shares its
longest prefix with the one before it, and the Viterbi states of that prefix
are kept. Only the letters after it are computed.

The vocabulary was built by merging pairs, so the best path isn't the one with
the largest sum of scores. A sequence of pieces is what merging gives exactly
when every two neighbours stay apart if merged on their own. That makes a
Viterbi step: the state of a prefix is its last piece, and a piece may follow
another if merging leaves the two as they are. One path remains.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from civicframe.llm.blocks import text_blocks

MARK = "▁"
#: Letters after which a Python worker starts a new memory; it keeps the last full one, so frequent words stay.
KNOWN_LETTERS = 6_000_000
#: What a known word takes beside its letters.
WORD_OVERHEAD = 16
#: Bytes of text whose words are told apart in one step.
STEP_BYTES = 1 << 23
_LETTER, _STOP = "a-zA-Zß-öø-ÿ", ".,;:!?\n"
_IS_STOP = np.isin(np.arange(256), list(_STOP.encode()))
_ASCII_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
# Second bytes of the other letters, which all begin with the byte C3.
_LATIN_LETTER = np.isin(np.arange(256), [chr(c).encode()[1] for c in (*range(0xDF, 0xF7), *range(0xF8, 0x100))])
_UNKNOWN = -1  # state after a character without a piece; its bytes are written


class PieceCodec:
    """Encodes and decodes with the merge vocabulary of a SentencePiece model file."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        every = range(len(model))
        self.pieces = [model.id_to_piece(i) for i in every]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in every]
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special[i] and not model.is_byte(i)}
        self.scores = [model.get_score(i) for i in every]
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.first_letters = self._letters()
        self.plain = [b"" if s else p.replace(MARK, " ").encode() for p, s in zip(self.pieces, special, strict=True)]
        for byte, i in enumerate(self.byte_ids):
            self.plain[i] = bytes([byte])
        joined = re.compile(f"[{_LETTER}][{_STOP}]")
        self.stops_join = any(map(joined.search, self.ids))
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.letters = 0
        self.ends = lru_cache(None)(self._ends)  # one entry per piece at most
        self.apart = lru_cache(1 << 19)(self._apart)

    def _letters(self) -> dict[str, tuple[int, dict]]:
        """All pieces letter by letter: the id of the piece that ends at a letter, or -1, and the letters after it."""
        parts = {p[:n]: -1 for p in self.ids for n in range(1, len(p))} | self.ids
        after: dict[str, dict] = {p: {} for p in ("", *parts)}
        for p, piece in parts.items():
            after[p[:-1]][p[-1]] = (piece, after[p])
        return after[""]

    def _ends(self, piece: int) -> tuple[list[tuple[str, float]], ...] | None:
        """The first and the last parts of a piece while merging builds it; None if merging ends elsewhere.

        Each part comes with the score of the merge that replaces it. Neighbours merge by
        score, the leftmost first among equals, until none can merge.
        """
        parts, first, last, reached = list(self.pieces[piece]), [], [], math.inf
        while len(parts) > 1:
            pairs = [(-self.scores[i], k) for k in range(len(parts) - 1) if (i := self.ids.get(parts[k] + parts[k + 1])) is not None]
            if not pairs:
                return None
            score, k = min(pairs)
            reached = min(reached, -score)
            if k == 0:
                first.append((parts[0], reached))
            if k == len(parts) - 2:
                last.append((parts[-1], reached))
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        whole = (parts[0], -math.inf)
        return [*first, whole], [*last, whole]

    def _apart(self, left: int, right: int) -> bool:
        """Whether merging leaves the two pieces as they are; ``left`` is unknown at a word's start.

        Both grow as they would alone, unless the parts that touch merge before either is replaced.
        """
        if left == _UNKNOWN or (ends := self.ends(right)) is None:
            return self.ends(right) is not None
        touching, after = iter(self.ends(left)[1]), iter(ends[0])
        (one, one_until), (two, two_until) = next(touching), next(after)
        while True:
            both = self.ids.get(one + two)
            if both is not None and self.scores[both] > one_until and self.scores[both] >= two_until:
                return False
            if one_until == two_until == -math.inf:
                return True
            if one_until >= two_until:
                one, one_until = next(touching)
            else:
                two, two_until = next(after)

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each distinct word with its ids as 32-bit integers."""
        # Per prefix its state, and the open parts at its end: the state before each and the letters that can continue it.
        states, open_parts, before = [_UNKNOWN], [[]], ""
        first, apart = self.first_letters, self.apart
        add_state, add_open = states.append, open_parts.append
        for word in sorted(words):
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del states[shared + 1 :], open_parts[shared + 1 :]
            state, still_open = states[-1], open_parts[-1]
            for letter in word[shared:]:
                parts, state, still_open = (*still_open, (state, first)), _UNKNOWN, []
                for left, letters in parts:
                    if letter in letters:
                        piece, letters = letters[letter]
                        if letters:
                            still_open.append((left, letters))
                        if state == _UNKNOWN and piece >= 0 and apart(left, piece):
                            state = piece
                add_state(state)
                add_open(still_open)
            before, end, found = word, len(word), []
            while end:
                piece = states[end]
                if piece == _UNKNOWN:
                    found += [self.byte_ids[b] for b in reversed(word[end - 1].encode())]
                    end -= 1
                else:
                    found.append(piece)
                    end -= len(self.pieces[piece])
            yield word, array("i", found[::-1]).tobytes()

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Words begin with texts and marks, and at a stop that follows a letter if no piece joins those two."""
        mark = np.zeros(len(data) + 3, bool)
        mark[3:-2] = (data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)
        starts = mark[3:] & ~mark[:-3]
        if not self.stops_join:
            letter = _ASCII_LETTER[data]
            letter[1:] |= (data[:-1] == 0xC3) & _LATIN_LETTER[data[1:]]
            starts[1:] |= _IS_STOP[data[1:]] & letter[:-1]
        starts[offsets[:-1][np.diff(offsets) > 0]] = True
        return np.flatnonzero(starts)

    def _word_ids(self, words: list[str]) -> Iterator[bytes]:
        """The ids of distinct words, from memory where they are known."""
        if self.letters > KNOWN_LETTERS:
            self.older, self.known, self.letters = self.known, {}, 0
        fresh = set(words).difference(self.known)
        again = fresh & self.older.keys()
        self.known.update(zip(again, map(self.older.__getitem__, again), strict=True))
        self.known.update(self.encode_words(fresh - again))
        self.letters += sum(map(len, fresh)) + WORD_OVERHEAD * len(fresh)
        return map(self.known.__getitem__, words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text. An empty text has none; NULL stays NULL."""
        space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
        marked = pc.replace_substring(pc.binary_join_element_wise(space, texts.cast(pa.large_string()), nothing), " ", MARK)
        lengths, parts = [], [np.zeros(0, np.int32)]
        for data, offsets in text_blocks(marked, STEP_BYTES):
            starts = self._word_starts(data, offsets)
            bounds = pa.py_buffer(np.append(starts, len(data)))
            words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, bounds, pa.py_buffer(data)]).dictionary_encode()
            ids = list(self._word_ids(words.dictionary.to_pylist()))
            ends = np.append(0, np.cumsum([len(x) // 4 for x in ids])).astype(np.int64)
            every = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32))).take(words.indices)
            # Ids before each text: those before its first word.
            before = np.append(0, np.cumsum(np.diff(ends)[words.indices.to_numpy()]))
            lengths.append(np.diff(before[np.searchsorted(starts, offsets)]))
            parts.append(every.flatten().to_numpy())
        lengths = np.concatenate([np.zeros(0, np.int64), *lengths])
        ids = np.concatenate(parts)
        # An empty text got a mark like any other.
        empty = pc.equal(pc.binary_length(texts), 0).fill_null(False).to_numpy(zero_copy_only=False)
        if empty.any():
            ids, lengths = ids[np.repeat(~empty, lengths)], np.where(empty, 0, lengths)
        ends = np.append(0, np.cumsum(lengths)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids), mask=texts.is_null())

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids. Control pieces write nothing; bytes that are no UTF-8 become U+FFFD."""
        text = b"".join(map(self.plain.__getitem__, ids)).decode(errors="replace")
        return text.removeprefix(" ")


@lru_cache(1)
def codec(model_file: str) -> PieceCodec:
    """One codec per Python worker, so that words stay known from task to task."""
    return PieceCodec(model_file)


def encoded(text: Column, model_file: str) -> Column:
    """Piece ids of a text column; the model file must exist on every machine.

    NULL stays NULL, and an empty text has no ids.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return codec(model_file).encode(texts)

    return encode(text)


def decoded(ids: Column, model_file: str) -> Column:
    """Text of a column of piece id arrays; NULL stays NULL."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        decode_one = codec(model_file).decode
        return pa.array([None if not r.is_valid else decode_one(r.values.to_numpy(zero_copy_only=False).tolist()) for r in rows], pa.string())

    return decode(ids)
