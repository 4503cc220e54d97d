"""Vectorised word and byte hashing shared by the corpus operators.

Texts are UTF-8 bytes.  Words are maximal runs of bytes other than the ASCII white space
characters (space and U+0009 to U+000D), so words of any script are found without decoding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one (the splitmix64 finaliser)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A fixed pseudo-random number for each byte, and the same with A-Z read as a-z.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
FOLDED_BYTE_CODES = BYTE_CODES.copy()
FOLDED_BYTE_CODES[65:91] = BYTE_CODES[97:123]

_powers = np.ones(1, dtype=np.uint64)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash multiplier, modulo 2**64."""
    global _powers
    if len(_powers) < n:
        grown = np.full(max(n, 2 * len(_powers)), _MULTIPLIER, dtype=np.uint64)
        grown[0] = 1
        _powers = np.multiply.accumulate(grown)
    return _powers[:n]


def span_hashes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each span of ``codes``; a span ends where the next one starts."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = np.diff(starts, append=len(codes))
    inside = np.arange(len(codes)) - np.repeat(starts, lengths)
    weights = powers(int(lengths.max()))[inside]
    return mix(np.add.reduceat(codes * weights, starts) + lengths.astype(np.uint64))


def word_hashes(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of every word of a text, in order; ``fold_case`` reads A-Z as a-z."""
    inside = ~IS_SPACE[data]
    if not inside.any():
        return np.empty(0, dtype=np.uint64)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    # Starts counted among the bytes that belong to words.
    starts = (np.cumsum(inside) - 1)[first]
    codes = (FOLDED_BYTE_CODES if fold_case else BYTE_CODES)[data[inside]]
    return span_hashes(codes, starts)


def run_hashes(items: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive items."""
    n = len(items) - size + 1
    total = np.zeros(max(n, 0), dtype=np.uint64)
    for k in range(size if n > 0 else 0):
        total += items[k : k + n] * powers(size + 1)[k + 1]
    return mix(total)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct hashes of the text's ``size``-word runs, sorted.

    A text with fewer words has one shingle, its whole sequence; without words it has none.
    """
    if not len(words):
        return np.empty(0, dtype=np.uint64)
    return np.unique(run_hashes(words, min(size, len(words))) ^ np.uint64(min(size, len(words))))


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column's values; null reads as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def as_array(text: bytes) -> np.ndarray:
    return np.frombuffer(text, dtype=np.uint8)


def frees_memory(
    task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Give back to the system what ``task`` no longer uses when it ends.

    Spark keeps Python workers for later tasks.  Between them, allocators would hold on to over a
    hundred megabytes in each, which the executor then lacks.
    """

    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()  # also what numpy and Python have freed

    return run


def in_slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a task works on few texts at a time.

    Long texts can make a batch of the usual number of rows very large; a slice holds about
    ``max_bytes`` or a single row.
    """
    for batch in batches:
        rows = max(1, int(batch.num_rows * max_bytes / max(batch.nbytes, 1)))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
