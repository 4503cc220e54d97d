"""Exact byte-pair encoding by longest matches with backtracking, and table-driven decoding.

Byte-pair encoding applies merges in the order of their rank, which is slow on long words.  The
same ids are found from left to right: an Aho-Corasick automaton gives the longest token at every
position, and a token may follow another only if merging their joined bytes would leave exactly
that pair.  A sequence in which every neighbouring pair is compatible is the encoding.  Where the
longest token does not fit, shorter ones are tried, then the previous token is taken back;
positions from which nothing fits are remembered, so the time is linear in the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import ahocorasick
import numpy as np

from chirpstream.llm.pieces import BYTE_LEVEL_SPLIT, PieceEncoder, byte_level_vocabulary


class BytePairEncoder:
    """Encodes single pieces (words) of a byte-level vocabulary."""

    def __init__(self, path: str):
        import regex

        vocabulary, merges, self.specials = byte_level_vocabulary(path)
        self.tokens = {i: token for token, i in vocabulary.items()}
        self.vocabulary = vocabulary
        self._merged = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        # How a token came about: its rank and its two parts.
        self._made = {vocabulary[a + b]: (rank, vocabulary[a], vocabulary[b]) for rank, (a, b) in reversed(list(enumerate(merges)))}
        self._automaton = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            self._automaton.add_word(token.decode("latin-1"), (len(token), i))
        self._automaton.make_automaton()
        self._shorter: dict[int, int | None] = {}
        self._fits: dict[int, bool] = {}
        self._split = regex.compile(BYTE_LEVEL_SPLIT)
        self._special_split = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives these two tokens again."""
        pair = left << 32 | right
        known = self._fits.get(pair)
        if known is None:
            if len(self._fits) > 1_000_000:
                self._fits.clear()
            known = self._fits[pair] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        # Undo merges from the latest to the earliest and look at the tokens that meet at the seam.
        # Had a merge across it come before one of them was merged further, it would have won; of
        # two equal merges the left one comes first.
        left_until = right_until = len(self._merged)
        none = (-1, 0, 0)
        while True:
            across = self._merged.get((left, right))
            if across is not None and across < left_until and across <= right_until:
                return False
            (left_rank, _, left_tail), (right_rank, right_head, _) = self._made.get(left, none), self._made.get(right, none)
            if left_rank < 0 and right_rank < 0:
                return True
            if left_rank > right_rank:
                left, left_until = left_tail, left_rank
            else:
                right, right_until = right_head, right_rank

    def shorter(self, token: int) -> int | None:
        """The longest token that is a proper beginning of ``token``."""
        if token not in self._shorter:
            text = self.tokens[token]
            self._shorter[token] = next((self.vocabulary[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.vocabulary), None)
        return self._shorter[token]

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one piece."""
        longest: list[tuple[int, int]] = [(0, -1)] * len(piece)
        for end, match in self._automaton.iter(piece.decode("latin-1")):
            start = end + 1 - match[0]
            if match > longest[start]:
                longest[start] = match
        ids: list[int] = []
        at, stuck, tokens = 0, set(), self.tokens
        token: int | None = longest[0][1]
        while at < len(piece):
            while token is not None and (
                at + len(tokens[token]) in stuck or (ids and not self.compatible(ids[-1], token))
            ):
                token = self.shorter(token)
            if token is None:
                stuck.add(at)
                token = ids.pop()
                at -= len(tokens[token])
                token = self.shorter(token)
            else:
                ids.append(token)
                at += len(tokens[token])
                token = longest[at][1] if at < len(piece) else None
        return ids

    def encode_text(self, text: str) -> list[int]:
        """The ids of a text; special strings in it have their own ids."""
        ids: list[int] = []
        for part in self._special_split.split(text) if self._special_split else [text]:
            if part in self.specials:
                ids.append(self.specials[part])
            else:
                for piece in self._split.findall(part):
                    ids += self.encode_piece(piece.encode())
        return ids

    def whole_texts(self) -> PieceEncoder:
        """An encoder for many texts that works on each distinct piece once."""
        return PieceEncoder(lambda texts: list(map(self.encode_text, texts)), list(self.specials))


@lru_cache(maxsize=1)
def byte_pair_encoder(path: str) -> tuple[BytePairEncoder, PieceEncoder]:
    """The encoder of a vocabulary for single pieces and for whole texts, kept between tasks."""
    single = BytePairEncoder(path)
    return single, single.whole_texts()


class OffsetTable:
    """A byte string for each id, kept end to end, so that many are joined by one array lookup."""

    def __init__(self, values: Sequence[bytes]):
        self._bytes = np.frombuffer(b"".join(values), dtype=np.uint8)
        self._ends = np.cumsum([len(value) for value in values], dtype=np.int64)
        self._lengths = np.diff(self._ends, prepend=0)

    def join(self, ids: np.ndarray) -> bytes:
        lengths = self._lengths[ids]
        ends = np.cumsum(lengths)
        shift = np.repeat(self._ends[ids] - ends, lengths)
        return self._bytes[np.arange(len(shift)) + shift].tobytes()


def decoder(encoder: BytePairEncoder) -> OffsetTable:
    """Joins the bytes of ids, special ones included."""
    tokens = encoder.tokens | {i: text.encode() for text, i in encoder.specials.items()}
    return OffsetTable([tokens.get(i, b"") for i in range(max(tokens) + 1)])


def decode(table: OffsetTable, ids: np.ndarray) -> str:
    """The text of ids; bytes that are not UTF-8 become replacement characters."""
    return table.join(ids).decode("utf-8", errors="replace")
