"""Encode whole texts with a subword tokenizer by encoding each distinct piece once.

Tokenizers split a text into words, runs of punctuation and white space before they apply their
merges, so the ids of a text are those of its pieces in a row.  Pieces repeat a great deal; they
are found and hashed with array operations and only new ones reach the tokenizer.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np

from chirpstream.llm.text import BYTE_CODES, span_hashes

#: How byte-level tokenizers of this kind split a text.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Encode = Callable[[list[str]], Sequence[Sequence[int]]]

_BREAK = 255  # stands between texts; never part of UTF-8
_OTHER, _LETTER, _MARK, _BLANK, _SPACE, _END = range(6)
_KIND = np.full(256, _OTHER, dtype=np.uint8)
_KIND[[*range(65, 91), *range(97, 123)]] = _LETTER
# An apostrophe can belong to the letters around it.
_KIND[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "'"]] = _MARK
_KIND[[9, 10, 11, 12, 13]] = _SPACE
_KIND[32] = _BLANK  # joins the word after it
_KIND[_BREAK] = _END

# Whether a piece starts at a byte, by the kinds of the byte before it and of itself.
_STARTS = np.zeros((8, 8), dtype=bool)
_STARTS[_END, :] = _STARTS[:, _END] = True
_STARTS[[_OTHER, _LETTER, _MARK], _BLANK] = _STARTS[[_OTHER, _LETTER, _MARK], _SPACE] = True
_STARTS[_SPACE, [_OTHER, _LETTER, _MARK]] = True
_STARTS[_LETTER, _MARK] = _STARTS[_MARK, _LETTER] = True
_STARTS = _STARTS.ravel()

# White space beyond ASCII; texts that hold it are encoded whole.
WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Positions at which texts, each followed by a break, can be cut without changing their ids."""
    kinds = _KIND[data]
    pairs = np.full(len(data), _END << 3, dtype=np.uint8)
    pairs[1:] = kinds[:-1] << 3
    pairs |= kinds
    starts = _STARTS[pairs]
    # The last of several white space characters stands apart unless the text ends there.
    space = (kinds == _BLANK) | (kinds == _SPACE)
    inner = np.flatnonzero(space[1:] & space[:-1]) + 1
    starts[inner[~space[inner + 1] & (data[inner + 1] != _BREAK)]] = True
    return np.flatnonzero(starts)


class PieceEncoder:
    """Encodes texts; ``encode`` gives the ids of strings, ``specials`` are strings with own ids.

    At most ``capacity`` pieces are remembered; beyond that the memory starts afresh, which costs
    time only.
    """

    def __init__(self, encode: Encode, specials: Sequence[str] = (), capacity: int = 250_000):
        self.encode, self.capacity = encode, capacity
        self.specials = [special.encode() for special in specials]
        self._reset()

    def _reset(self) -> None:
        self._known: dict[int, int] = {}
        self._ids, self._used = np.zeros(1 << 16, dtype=np.int32), 0
        self._begin, self._count = np.zeros(1 << 14, dtype=np.int64), np.zeros(1 << 14, dtype=np.int64)
        # The slots of recent pieces by the top bits of their hash, for lookups without a dictionary.
        self._recent, self._slots = np.zeros(1 << 20, dtype=np.uint64), np.zeros(1 << 20, dtype=np.int64)
        self._recent[0] = 1

    def _remember(self, keys: list[int], pieces: list[str]) -> None:
        found = self.encode(pieces)
        slots, counts = len(self._known), np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        ids = np.fromiter(chain.from_iterable(found), dtype=np.int32, count=int(counts.sum()))
        while self._used + len(ids) > len(self._ids):
            self._ids = np.resize(self._ids, 2 * len(self._ids))
        while slots + len(keys) > len(self._begin):
            self._begin, self._count = np.resize(self._begin, 2 * len(self._begin)), np.resize(self._count, 2 * len(self._count))
        self._ids[self._used : self._used + len(ids)] = ids
        self._begin[slots : slots + len(keys)] = self._used + np.cumsum(counts) - counts
        self._count[slots : slots + len(keys)] = counts
        self._used += len(ids)
        self._known.update(zip(keys, range(slots, slots + len(keys)), strict=True))

    def __call__(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """The ids of each text, as 32-bit integers."""
        whole = [
            i
            for i, text in enumerate(texts)
            if (not text.isascii() and WIDE_SPACE.search(text)) or any(special in text for special in self.specials)
        ]
        out: list[np.ndarray | None] = [None] * len(texts)
        for i in whole:
            out[i] = np.asarray(self.encode([texts[i].decode()])[0], dtype=np.int32)
        group, size = [], 0
        for i, text in enumerate(texts):
            if out[i] is None:
                group.append(i)
                size += len(text)
                if size > 1 << 20:
                    self._encode_group(texts, group, out)
                    group, size = [], 0
        self._encode_group(texts, group, out)
        return out

    def _encode_group(self, texts: Sequence[bytes], group: list[int], out: list) -> None:
        if not group:
            return
        joined = b"\xff".join(texts[i] for i in group) + b"\xff"
        data = np.frombuffer(joined, dtype=np.uint8)
        starts = piece_starts(data)
        hashes = span_hashes(BYTE_CODES[data], starts)
        where = (hashes >> np.uint64(44)).astype(np.int64)
        seen = self._recent[where] == hashes
        if len(self._known) + len(seen) - np.count_nonzero(seen) > self.capacity:
            self._reset()
            seen[:] = False
        slots = self._slots[where]
        rest = np.flatnonzero(~seen)
        distinct, first, which = np.unique(hashes[rest], return_index=True, return_inverse=True)
        keys, first = distinct.tolist(), rest[first]
        new = [k for k, key in enumerate(keys) if key not in self._known]
        ends = np.append(starts[1:], len(data))
        spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
        self._remember([keys[k] for k in new], [joined[a:b].decode(errors="ignore") for a, b in spans])
        slots[rest] = np.fromiter((self._known[key] for key in keys), dtype=np.int64, count=len(keys))[which]
        self._recent[where[rest]], self._slots[where[rest]] = hashes[rest], slots[rest]
        counts = self._count[slots]
        ends_at = np.cumsum(counts)
        take = np.arange(ends_at[-1]) + np.repeat(self._begin[slots] - ends_at + counts, counts)
        ids = self._ids[take]
        # Each text ends with a break, a piece of no ids.
        bounds = np.concatenate(([0], ends_at[data[starts] == _BREAK]))
        for k, i in enumerate(group):
            out[i] = ids[bounds[k] : bounds[k + 1]]


@lru_cache(maxsize=1)
def library_encoder(path: str) -> PieceEncoder:
    """An encoder for a ``tokenizers`` file, without added special tokens.

    Like the other encoders it is kept for the next task of the same Python worker, with the
    pieces it knows.
    """
    # Spark runs as many tasks as there are cores; threads of the library would compete with them.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    specials = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def encode(texts: list[str]) -> list[list[int]]:
        return [found.ids for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    return PieceEncoder(encode, specials, capacity=1_000_000)


def byte_alphabet() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for the 256 bytes.

    Printable Latin-1 characters stand for themselves, the rest for characters from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def byte_level_vocabulary(path: str) -> tuple[dict[bytes, int], list[tuple[bytes, bytes]], dict[str, int]]:
    """Token bytes with their ids, the merges in order, and the special strings of a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    alphabet = byte_alphabet()

    def read(token: str) -> bytes:
        return bytes(alphabet[c] for c in token)

    specials = {token["content"]: token["id"] for token in spec["added_tokens"]}
    vocabulary = {read(token): i for token, i in spec["model"]["vocab"].items() if token not in specials}
    return vocabulary, [(read(a), read(b)) for a, b in spec["model"]["merges"]], specials


@lru_cache(maxsize=1)
def byte_level_encoder(path: str) -> PieceEncoder:
    """As :func:`library_encoder` for byte-level files, with a faster library for the pieces."""
    import tiktoken

    vocabulary, _, specials = byte_level_vocabulary(path)
    encoding = tiktoken.Encoding(path, pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=vocabulary, special_tokens=specials)

    def encode(texts: list[str]) -> list[list[int]]:
        if len(texts) == 1:  # a whole text, which may hold special strings
            return [encoding.encode(texts[0], allowed_special="all")]
        return list(map(encoding.encode_ordinary, texts))

    return PieceEncoder(encode, list(specials))
