"""Periodic runs, against a search that tries every period."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from chirpstream.llm import queries, repetition
from chirpstream.llm.text import as_array, word_hashes


def runs_of(words):
    """``(start, length, period)`` of each run by trying all periods from one on."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(rng):
    """Made-up words with repeated stretches, some cut short."""
    few, words = rng.choice([1, 2, 3, 5, 50]), []
    while len(words) < rng.randrange(150):
        part = [f"w{rng.randrange(few)}" for _ in range(rng.randrange(1, 12))]
        words += (part * rng.choice([1, 1, 3, 9]))[: rng.randrange(1, 90)]
    return words


def by_id(row):
    return -1 if row[0] is None else row[0], row[-1]


@pytest.mark.parametrize("seed", range(5))
def test_runs_equal_those_of_all_periods(seed):
    rng = random.Random(seed)
    for _ in range(60):
        texts = [repetitive(rng) for _ in range(rng.randrange(1, 5))]
        hashes = [word_hashes(as_array(" ".join(words).encode())) for words in texts]
        bounds = np.cumsum([0, *map(len, hashes)])
        runs = repetition.find_runs(np.concatenate(hashes), np.repeat(np.arange(len(texts)), np.diff(bounds)))
        for words, a, b in zip(texts, bounds[:-1], bounds[1:]):
            assert [(s - a, n, p) for s, n, p in runs.tolist() if a <= s < b] == runs_of(words)


@pytest.mark.parametrize(
    "words",
    [["a"] * 100_000, [str(i % 3000) for i in range(50_000)], [w for i in range(5000) for w in (f"{i}", *(f"w{k}" for k in range(20)))]],
    ids=["one word", "long period", "phrase between different words"],
)
def test_long_texts(words):
    hashes = word_hashes(as_array(" ".join(words).encode()))
    runs = repetition.find_runs(hashes, np.zeros(len(hashes), dtype=np.int64)).tolist()
    assert runs == ([] if words[0] == "0" and words[1] == "w0" else [[0, len(words), 1 if words[0] == "a" else 3000]])


def test_documents_are_described_and_collapsed(documents):
    rng = random.Random(8)
    rows = [(i, "  ".join(repetitive(rng)) + "\n") for i in range(80)]
    rows += [(200, None), (201, ""), (202, " \n "), (203, "é " * 30), (3, rows[3][1]), (None, "a b " * 20)]
    found = sorted(queries.run_summary(documents(*rows)).collect(), key=by_id)
    assert len(found) == len(rows)
    expected = []
    for doc_id, text in rows:
        words = (text or "").split()
        runs = runs_of(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        most = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])) if runs else (None,) * 3
        hashes = [
            hashlib.sha256(part.encode()).hexdigest()
            for part in ("".join(f"{s},{n},{p}\n" for s, n, p in runs), " ".join(w for k, w in enumerate(words) if k not in gone))
        ]
        expected.append((doc_id, len(runs), *most, 1000 * most[1] // most[2] if runs else None, *hashes))
    assert [tuple(r) for r in found] == sorted(expected, key=by_id)


def test_empty_table(documents):
    assert queries.run_summary(documents((1, "a")).where("doc_id > 1")).collect() == []
