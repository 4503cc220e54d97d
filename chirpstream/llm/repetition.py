"""Find stretches of a text that repeat with a fixed period, and collapse them.

A run is a stretch of words in which words one period apart are equal, at least three periods long,
that cannot be made longer.  Two places from which the same words follow, with different words before
and after, form a maximal pair; if what they share is at least twice as long as the distance between
them, the pair is a run whose period is that distance.  The pairs are found by joining the intervals of
the suffix array from the longest common prefix down, each holding its places by the word before them.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from chirpstream.llm.text import IS_SPACE, as_array, as_bytes, in_slices, run_hashes, word_hashes

#: A run has at least so many words and so many periods.
MIN_WORDS = 24
MIN_PERIODS = 3

RUNS = ArrayType(StructType([StructField(name, LongType()) for name in ("start", "length", "period")]))


def least_shared() -> int:
    """The fewest words that the two places of a run share: what is left of it after one period."""
    return MIN_WORDS - MIN_WORDS // MIN_PERIODS


def suffix_order(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places sorted by the words that follow, and how many words each shares with the one before it.

    ``texts`` numbers the text of each word; places of different texts share nothing.  Ranks by the
    next 1, 2, 4, ... words are kept to read the shared lengths from, 4 bytes a word each.
    """
    n = len(words)
    distinct, rank = np.unique(words, return_inverse=True)
    _, rank = np.unique(texts * len(distinct) + rank, return_inverse=True)
    last = np.append(np.flatnonzero(np.diff(texts)), n - 1)
    end = np.repeat(last + 1, np.diff(np.append(-1, last)))
    levels, size = [rank.astype(np.int32)], 1
    while levels[-1].max(initial=0) < n - 1:
        at = np.arange(n) + size
        following = np.where(at < end, levels[-1][np.minimum(at, n - 1)].astype(np.int64) + 1, 0)
        _, rank = np.unique(levels[-1].astype(np.int64) * (n + 1) + following, return_inverse=True)
        levels.append(rank.astype(np.int32))
        size *= 2
    order = np.argsort(levels[-1])
    shared = np.zeros(n, dtype=np.int64)
    here, before = order[1:].copy(), order[:-1].copy()
    for k in range(len(levels) - 1, -1, -1):
        level = np.append(levels[k], -1)
        equal = (level[here] == level[before]) & (here < n) & (before < n)
        step = equal.astype(np.int64) << k
        shared[1:] += step
        here, before = np.minimum(here + step, n), np.minimum(before + step, n)
    return order, shared


class Interval:
    """Places from which the same words follow, sorted, by the word before them."""

    __slots__ = ("name", "size", "places")

    def __init__(self, place: int, word: int):
        self.name, self.size, self.places = place, 1, {word: [place]}


def maximal_pairs(order: list[int], shared: list[int], left: list[int]) -> dict[tuple[int, int], int]:
    """The runs among places in suffix order, as ``(start, end) -> period``.

    ``shared[i]`` belongs to ``order[i - 1]`` and ``order[i]``; ``left`` numbers the word before each
    place, differently for each text's first.  Only lengths from :func:`least_shared` on are joined.
    """
    least = least_shared()
    found: dict[tuple[int, int], int] = {}
    interval_of: dict[int, int] = {}

    def join(one: Interval, other: Interval, length: int) -> Interval:
        """Both intervals in one; each pair of places between them shares exactly ``length`` words."""
        if one.size < other.size:
            one, other = other, one
        reach = length // (MIN_PERIODS - 1)
        for word, places in other.places.items():
            for place in places:
                for partner in partners(one, place, word, reach):
                    start, period = min(place, partner), abs(place - partner)
                    if length + period >= MIN_WORDS:
                        # A multiple of the period gives the same stretch.
                        run = (start, start + period + length)
                        found[run] = min(period, found.get(run, period))
        for word, places in other.places.items():
            held = one.places.setdefault(word, [])
            for place in places:
                interval_of[place] = one.name
                insort(held, place)
        one.size += other.size
        return one

    def partners(one: Interval, place: int, word: int, reach: int) -> list[int]:
        """Places of the interval within ``reach`` that follow another word."""
        if len(one.places) > reach:  # fewer distances than words
            return [p for p in range(place - reach, place + reach + 1) if interval_of.get(p) == one.name and left[p] != word]
        near = []
        for before, held in one.places.items():
            if before != word:
                near += held[bisect_left(held, place - reach) : bisect_right(held, place + reach)]
        return near

    waiting: list[tuple[int, Interval]] = []
    current = None
    for place, length in zip(order, shared, strict=True):
        while waiting and waiting[-1][0] >= length:
            joined_at, before = waiting.pop()
            current = join(before, current, joined_at)
        if length >= least:
            waiting.append((length, current))
        current = Interval(place, left[place])
        interval_of[place] = place
    while waiting:
        joined_at, before = waiting.pop()
        current = join(before, current, joined_at)
    return found


def find_runs(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """``(start, length, period)`` of each run, by start, then period; starts count over all texts."""
    least = least_shared()
    if len(words) < MIN_WORDS:
        return np.empty((0, 3), dtype=np.int64)
    # Texts in which no stretch of the least length occurs twice have no runs.
    stretch = run_hashes(words, least)
    inside = texts[: len(stretch)] == texts[least - 1 :]
    stretch, of = (stretch ^ (texts[: len(stretch)].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))[inside], texts[: len(stretch)][inside]
    by_hash = np.argsort(stretch, kind="stable")
    again = np.flatnonzero(stretch[by_hash][1:] == stretch[by_hash][:-1])
    kept = np.flatnonzero(np.isin(texts, np.unique(of[by_hash[again]])))
    if not len(kept):
        return np.empty((0, 3), dtype=np.int64)
    words, texts = words[kept], texts[kept]
    order, shared = suffix_order(words, texts)
    first = np.append(True, texts[1:] != texts[:-1])
    _, left = np.unique(np.append(np.uint64(0), words[:-1]), return_inverse=True)
    left[first] = -1 - np.arange(np.count_nonzero(first))
    # Only places that share enough with a neighbour in this order matter.
    long = shared >= least
    near = long | np.append(long[1:], False)
    found = maximal_pairs(order[near].tolist(), np.where(long, shared, 0)[near].tolist(), left.tolist())
    if not found:
        return np.empty((0, 3), dtype=np.int64)
    runs = np.array([(kept[start], end - start, period) for (start, end), period in found.items()], dtype=np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each word."""
    solid = np.concatenate(([False], ~IS_SPACE[data], [False]))
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    return edges[::2], edges[1::2]


def collapse(text: bytes, runs: np.ndarray) -> bytes:
    """The words of ``text`` joined by one space, without those of a run after its first period."""
    begins, ends = word_bounds(as_array(text))
    gone = np.zeros(len(begins) + 1, dtype=np.int64)
    np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
    np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(gone[:-1]) == 0)
    return b" ".join([text[a:b] for a, b in zip(begins[kept].tolist(), ends[kept].tolist(), strict=True)])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        texts = as_bytes(batch.column("text"))
        hashes = [word_hashes(as_array(text)) for text in texts]
        bounds = np.cumsum([0, *map(len, hashes)])
        runs = find_runs(np.concatenate(hashes), np.repeat(np.arange(len(texts)), np.diff(bounds)))
        edges = np.searchsorted(runs[:, 0], bounds)
        runs[:, 0] -= np.repeat(bounds[:-1], np.diff(edges))
        collapsed = [collapse(text, runs[a:b]) for text, a, b in zip(texts, edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
        values = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in range(3)], names=RUNS.elementType.names)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), values), pa.array([c.decode() for c in collapsed], pa.string())],
            names=["doc_id", "runs", "collapsed"],
        )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for each document.

    ``runs`` lists ``start`` (number of the run's first word, from 0), ``length`` in words and
    ``period``, the smallest one, by start, then period.  ``collapsed`` is the text's words joined by one space, without
    those of a run after its first period.  Null, empty and blank texts have no runs and collapse to
    an empty text.  Repeated rows are documents of their own.  Other columns are not read.

    A text is searched as a whole; a task needs about 200 bytes a word of its longest text.
    """
    schema = StructType([docs.schema["doc_id"], StructField("runs", RUNS), StructField("collapsed", StringType())])
    return docs.select("doc_id", "text").mapInArrow(_describe, schema)
