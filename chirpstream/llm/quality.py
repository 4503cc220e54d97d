"""Quality rules for documents: simple counts and the divergence from a language's usual text.

Each text is described by two histograms, the classes of its characters and its share of each of
the language's most common words.  References are the same histograms over all documents of the
language, if there are enough of them.  A text whose Jensen-Shannon distance from its reference is large is not ordinary prose:
tables, boilerplate, shouting, symbols between words.  Short texts are not judged this way, as
their histograms say little.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpstream.llm.storage import Workspace
from chirpstream.llm.text import BYTE_CODES, IS_SPACE, as_array, as_bytes, in_slices, run_hashes, span_hashes

MIN_WORDS = 50
COMMON_WORDS = 100
#: Texts with fewer words are kept without a look at their histograms.
MIN_JUDGED_WORDS = 80
#: Distances (0 to 1) beyond which a text is rejected.
MAX_CHARACTER_DISTANCE = 0.27
MAX_WORD_DISTANCE = 0.52
#: Fewer words do not tell what is usual in a language; its texts are then judged by the counts alone.
MIN_LANGUAGE_WORDS = 10_000

CLASSES = ("lower", "upper", "digit", "space", "sentence", "symbol", "beyond_ascii")
_CLASS = np.full(256, CLASSES.index("symbol"), dtype=np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 0, 1, 2
_CLASS[IS_SPACE] = CLASSES.index("space")
_CLASS[[ord(c) for c in ".,'\"-"]] = CLASSES.index("sentence")
_CLASS[128:] = CLASSES.index("beyond_ascii")

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which bytes belong to words, and the hash and first byte of each word."""
    solid = ~IS_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    starts = (np.cumsum(solid) - 1)[first]
    return solid, span_hashes(BYTE_CODES[data[solid]], starts), np.flatnonzero(first)


def counts(text: bytes) -> tuple[dict[str, int], np.ndarray]:
    """The simple counts of a text, and the hashes of its words.

    ``word_chars`` are code points in words, ``n_dup_lines`` lines with a word that equal an
    earlier one, ``n_repeat_words`` words inside three-word windows that occur more than once.
    """
    data = as_array(text)
    if not len(data):
        return {"n_words": 0, "word_chars": 0, "n_symbols": 0, "n_dup_lines": 0, "n_repeat_words": 0}, np.empty(0, np.uint64)
    solid, words, _ = _words(data)
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\n\r\x0b\x0c")]
    repeated = np.zeros(len(words), dtype=bool)
    if len(words) > 3:
        _, which, times = np.unique(run_hashes(words, 3), return_inverse=True, return_counts=True)
        again = np.flatnonzero(times[which] > 1)
        for k in range(3):
            repeated[again + k] = True
    return {
        "n_words": len(words),
        "word_chars": int(np.count_nonzero(solid & ((data & 0xC0) != 0x80))),
        "n_symbols": int(np.count_nonzero(_SYMBOL[data])),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": int(repeated.sum()),
    }, words


def _characters(data: np.ndarray) -> np.ndarray:
    return np.bincount(_CLASS[data], minlength=len(CLASSES))


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of character classes and words by language; words are given by their hash.

    A class is written as its number with kind 0, a word with kind 1 and all words together with
    kind 2.
    """
    totals: Counter = Counter()
    pending: dict[str | None, list[np.ndarray]] = {}
    held = 0

    def flush() -> pa.RecordBatch:
        nonlocal held
        for lang, parts in pending.items():
            values, times = np.unique(np.concatenate(parts), return_counts=True)
            # A word seen once in a million is not among the most common ones of any language.
            for value, n in zip(values.view(np.int64).tolist(), times.tolist(), strict=True):
                totals[lang, 1, value] += n
        rows = [(lang, kind, item, n) for (lang, kind, item), n in totals.items()]
        totals.clear()
        pending.clear()
        held = 0
        columns = list(zip(*rows, strict=True)) or [[], [], [], []]
        types = (pa.string(), pa.int32(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["lang", "kind", "item", "n"])

    for batch in in_slices(batches):
        for lang, text in zip(batch.column("lang").to_pylist(), as_bytes(batch.column("text")), strict=True):
            data = as_array(text)
            if not len(data):
                continue
            for k, n in enumerate(_characters(data).tolist()):
                totals[lang, 0, k] += n
            words = _words(data)[1]
            totals[lang, 2, 0] += len(words)
            pending.setdefault(lang, []).append(words)
            held += len(words)
        if held > 2_000_000:
            yield flush()
    yield flush()


def distances(characters: np.ndarray, words: np.ndarray, usual_characters: np.ndarray, common: np.ndarray, usual: np.ndarray) -> tuple[float, float]:
    """Jensen-Shannon distances of a text's histograms from those of its language.

    ``common`` are the sorted hashes of the language's most common words; ``usual`` has how often
    each occurs, and at the end all other words.
    """
    words = words.view(np.int64)
    place = np.minimum(np.searchsorted(common, words), len(common) - 1)
    hits = np.bincount(place[common[place] == words], minlength=len(common))
    mine = np.append(hits, len(words) - hits.sum())
    return jensen_shannon(characters, usual_characters), jensen_shannon(mine, usual)


def jensen_shannon(a: np.ndarray, b: np.ndarray) -> float:
    """The distance between two histograms, from 0 (equal shares) to 1 (nothing in common)."""
    p, q = a / a.sum(), b / b.sum()
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(x > 0, x * np.log2(x / middle), 0.0).sum() for x in (p, q)]
    return float(np.sqrt(max(sum(parts) / 2, 0.0)))


def language_references(docs: DataFrame) -> DataFrame:
    """``(lang, characters, common, usual)``: the histograms of each language with enough words."""
    work = Workspace(docs, "language-profiles")
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    counted = docs.select(lang.alias("lang"), "text").mapInArrow(_profile, "lang string, kind int, item long, n long")
    profile = work.keep(counted.where("lang IS NOT NULL").groupBy("lang", "kind", "item").agg(F.sum("n").alias("n")))
    own = profile.where("kind = 2").where(F.col("n") >= MIN_LANGUAGE_WORDS).select("lang", F.col("n").alias("words"))
    # Ranked before the join, so that each task passes on its most common words only.
    ranked = profile.where("kind < 2").selectExpr("*", "row_number() OVER (PARTITION BY lang, kind ORDER BY n DESC, item) AS place")
    histograms = (
        ranked.where(F.col("place") <= COMMON_WORDS)
        .join(own, "lang")
        .groupBy("lang", "words")
        .agg(*(F.sort_array(F.collect_list(F.when(F.col("kind") == k, F.struct("item", "n")))).alias(f"kind_{k}") for k in range(2)))
        .selectExpr(
            "lang",
            "kind_0.n AS characters",
            "kind_1.item AS common",
            "array_append(kind_1.n, words - aggregate(kind_1.n, 0L, (a, b) -> a + b)) AS usual",
        )
    )
    return work.keep(histograms)


RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "character_distance double, word_distance double, kept boolean"
)


def judge(docs: DataFrame, references: DataFrame) -> DataFrame:
    """``doc_id``, the counts, the distances and whether the document is kept.

    A document fails outright with fewer than 50 words or with more than half of its words in
    repeated windows.  Distances are null for texts too short to judge and for those whose language has
no reference or is not known.  A null text is empty.
    """
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = []
            usual = [batch.column(name) for name in ("characters", "common", "usual")]
            bounds = [column.offsets.to_numpy() for column in usual]
            values = [column.values.to_numpy() for column in usual]
            for k, text in enumerate(as_bytes(batch.column("text"))):
                row, words = counts(text)
                failed = row["n_words"] < MIN_WORDS or 100 * row["n_repeat_words"] > 50 * row["n_words"]
                near = (None, None)
                if row["n_words"] >= MIN_JUDGED_WORDS and usual[0][k].is_valid:
                    near = distances(_characters(as_array(text)), words, *(v[b[k] : b[k + 1]] for v, b in zip(values, bounds, strict=True)))
                ordinary = near[0] is None or (near[0] <= MAX_CHARACTER_DISTANCE and near[1] <= MAX_WORD_DISTANCE)
                rows.append((*row.values(), failed, *near, not failed and ordinary))
            names = [part.split()[0] for part in RESULT.split(", ")]
            types = [{"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}[part.split()[1]] for part in RESULT.split(", ")]
            columns = list(zip(*rows, strict=True)) or [[] for _ in names]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names=["doc_id", *names]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    described = docs.select("doc_id", lang.alias("lang"), "text").join(references, "lang", "left")
    return described.select("doc_id", "text", *references.drop("lang").columns).mapInArrow(describe, f"doc_id {kind}, {RESULT}")
