"""Score texts for toxicity with a weighted pattern grammar.

Four small finite-state transducers run over a clause one after another.  The first reads words and
writes their kinds (insult, threat, target, negation, reported speech) with weights; the others
read that stream and change the weights: a negated or reported insult counts less, one aimed at
somebody counts more, and a threat counts when it is announced and has a target.  A text's score
grows with the total weight of its clauses, so isolated words matter only through the clause they
stand in.

The insults are learned from labelled texts; they may be whole words or stems, so that inflected
forms that were never labelled are found too.  Some mark a text only when they are repeated: each
occurrence then has a share of the weight that a text needs to count as toxic.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from chirpstream.llm.text import as_array, frees_memory, in_slices, shingles, word_hashes

#: At most about this many labelled texts are read to learn the insults.
TRAINING_TEXTS = 20_000
#: The share of texts with a learned term that are toxic, so that ordinary stems are left alone.
MIN_PRECISION = 0.93
#: Terms that ordinary texts hold too may still mark toxic ones by coming up to this many times.
MOST_REPEATS = 3
THRESHOLD = 0.3
# The weight with which a text just counts as toxic.
_ENOUGH = -math.log(1 - THRESHOLD) + 1e-6

_STEM_LENGTHS = range(4, 9)
_WORD = re.compile(r"[^\W\d_]+")
_CLAUSE = re.compile(r"[.!?;:\n]+")

#: Function words of the grammar in English, German, French and Spanish.
NEGATIONS = "not never no isn aren wasn don didn nicht nie kein keine jamais nunca jamás".split()
REPORTING = "said says wrote writes called quoted claimed alleged sagte schrieb nannte behauptete écrit déclaré affirmé dijo escribió llamó afirmó".split()
TARGETS = "you your he him she her they them du dich ihr euch er sie tu vous toi lui elle tú usted ustedes ellos ella".split()
ANNOUNCING = "will shall gonna must werde werden wirst vais va allons voy vamos".split()
VIOLENCE = "kill hurt destroy murder burn beat stab shoot töten umbringen verletzen schlagen tuer frapper détruire matar golpear destruir".split()

INSULT, VIOLENT, TARGET, NEGATION, REPORT, ANNOUNCE, OTHER = "IVTNRAo"


@dataclass(frozen=True)
class Transducer:
    """Reads symbols and scales the weight of each by the state it is read in.

    ``moves`` gives the next state for a state and symbol, ``factors`` the factor; a missing move
    leads to ``fallback`` of the state, a missing factor is 1.
    """

    moves: dict[tuple[int, str], int]
    factors: dict[tuple[int, str], float]
    fallback: dict[int, int] = field(default_factory=dict)

    def run(self, symbols: Iterable[tuple[str, float]]) -> Iterator[tuple[str, float]]:
        state = 0
        for symbol, weight in symbols:
            yield symbol, weight * self.factors.get((state, symbol), 1.0)
            state = self.moves.get((state, symbol), self.fallback.get(state, state))


def _within(opener: str, reach: int, factors: dict[str, float], outside: dict[str, float]) -> Transducer:
    """Apply ``factors`` to the ``reach`` symbols after an ``opener`` and ``outside`` elsewhere."""
    moves = {(state, opener): reach for state in range(reach + 1)}
    scale = {(0, s): f for s, f in outside.items()} | {(k, s): f for k in range(1, reach + 1) for s, f in factors.items()}
    return Transducer(moves, scale, {state: state - 1 for state in range(1, reach + 1)})


GRAMMAR = (
    # "will hurt": violence counts only when it is announced.
    _within(ANNOUNCE, 4, {}, {VIOLENT: 0.0}),
    # "you idiot"
    _within(TARGET, 4, {INSULT: 1.25}, {}),
    # "is not an idiot"
    _within(NEGATION, 3, {INSULT: 0.08, VIOLENT: 0.08}, {}),
    # "he said that she is an idiot": holds to the end of the clause
    Transducer({(0, REPORT): 1}, {(1, INSULT): 0.15, (1, VIOLENT): 0.15}),
)


class Grammar:
    """The composed transducers with a lexicon of insults and their weights."""

    def __init__(self, insults: dict[str, float]):
        self.words = {word.removesuffix("$"): weight for word, weight in insults.items() if word.endswith("$")}
        self.stems = {stem: weight for stem, weight in insults.items() if not stem.endswith("$")}
        kinds = ((NEGATIONS, NEGATION), (REPORTING, REPORT), (TARGETS, TARGET), (ANNOUNCING, ANNOUNCE), (VIOLENCE, VIOLENT))
        self._known = {word: (kind, 1.5 if kind == VIOLENT else 0.0) for words, kind in kinds for word in words}
        self._telling: dict[str, bool] = {}

    def read(self, word: str) -> tuple[str, float]:
        """The kind and weight of a lower-case word."""
        weight = self.words.get(word, 0.0)
        for n in _STEM_LENGTHS:
            weight = max(weight, self.stems.get(word[:n], 0.0)) if n <= len(word) else weight
        return (INSULT, weight) if weight else self._known.get(word, (OTHER, 0.0))

    def clause_weight(self, words: Iterable[str]) -> float:
        """The weight of one clause."""
        stream: Iterable[tuple[str, float]] = [self.read(word) for word in words]
        targets = sum(kind == TARGET for kind, _ in stream)
        for transducer in GRAMMAR:
            stream = transducer.run(stream)
        return sum(weight for kind, weight in stream if kind == INSULT or (kind == VIOLENT and targets))

    def _tells(self, word: str) -> bool:
        known = self._telling.get(word)
        if known is None:
            if len(self._telling) > 250_000:
                self._telling.clear()
            known = self._telling[word] = self.read(word)[0] in (INSULT, VIOLENT)
        return known

    def score(self, text: str | None) -> float:
        """From 0 to 1; texts without any insult or violence score 0."""
        lowered = (text or "").lower()
        if not any(map(self._tells, set(_WORD.findall(lowered)))):
            return 0.0
        clauses = (_WORD.findall(clause) for clause in _CLAUSE.split(lowered))
        return 1.0 - math.exp(-sum(self.clause_weight(words) for words in clauses if any(map(self._tells, words))))


def _term_counts(text: str) -> Counter[str]:
    """How often each word (ending in ``$``) and stem occurs in a text."""
    found: Counter[str] = Counter()
    for word, n in Counter(_WORD.findall(text.lower())).items():
        found[word + "$"] += n
        for length in _STEM_LENGTHS:
            if length <= len(word):
                found[word[:length]] += n
    return found


@frees_memory
def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts hold each term, by how often they do."""
    tallies: tuple[Counter, Counter] = (Counter(), Counter())

    def flush() -> pa.RecordBatch:
        found = list(tallies[0].keys() | tallies[1].keys())
        rows = [pa.array([term for term, _ in found], pa.string()), pa.array([times for _, times in found], pa.int32())]
        rows += [pa.array([tally[key] for key in found], pa.int64()) for tally in tallies]
        for tally in tallies:
            tally.clear()
        return pa.RecordBatch.from_arrays(rows, names=["term", "times", "toxic", "other"])

    for batch in in_slices(batches):
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
            tallies[0 if label else 1].update((term, min(n, MOST_REPEATS)) for term, n in _term_counts(text or "").items())
            if len(tallies[0]) + len(tallies[1]) > 100_000:
                yield flush()
    yield flush()


@F.pandas_udf(LongType())
def _smallest_shingle(texts: pd.Series) -> pd.Series:
    found = (shingles(word_hashes(as_array((text or "").encode())), 5) for text in texts)
    return pd.Series([int(items[:1].view("int64")[0]) if len(items) else 0 for items in found], dtype="int64")


def learn_insults(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> dict[str, float]:
    """Words (ending in ``$``) and stems that mark toxic texts, with their weights.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); of more than ``texts`` labelled documents a
    share is read, chosen by the hash of the id.  A term is kept if its excess in toxic texts is
    far beyond chance given how many terms there are.  Without toxic labels there are none.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    total = known.count()
    if not total:
        return {}
    share = min(1.0, texts / total)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # Bounded by the number of training texts, whatever the size of the corpus.
    training = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", F.col("label").cast("int").alias("label"), "text")
    # Near copies of one text would make all of its words look telling; most share this shingle.
    training = training.withColumn("copy", _smallest_shingle("text")).groupBy("copy").agg(F.min(F.struct("doc_id", "label", "text")).alias("first"))
    training = training.select("first.*")
    counted = training.mapInArrow(_count_terms, "term string, times int, toxic long, other long")
    at_least = [
        F.struct(F.lit(n).alias("times"), *(F.sum(F.when(F.col("times") >= n, F.col(c)).otherwise(0)).alias(c) for c in ("toxic", "other")))
        for n in range(1, MOST_REPEATS + 1)
    ]
    terms = counted.groupBy("term").agg(F.array(*at_least).alias("held")).select("term", F.inline("held")).where("toxic >= 3 AND toxic > other")
    counts = {row["label"]: row["count"] for row in chosen.groupBy("label").count().collect()}
    base = counts.get(1, 0) / max(sum(counts.values()), 1)
    if not 0 < base < 1:
        return {}
    precision = (F.col("toxic") + 0.5) / (F.col("toxic") + F.col("other") + 1.0)
    evidence = F.col("toxic") * F.log(precision / base) + F.col("other") * F.log((1 - precision) / (1 - base))
    # 14 is about the logarithm of a million terms, of which not one should pass by chance.
    found = terms.select("term", "times", precision.alias("precision"), evidence.alias("evidence")).where(
        (F.col("evidence") > 14) & (F.col("precision") >= MIN_PRECISION)
    )
    # The fewest occurrences that mark a text decide the weight of each.
    telling = found.groupBy("term").agg(F.min_by("precision", "times").alias("precision"), F.min("times").alias("times")).collect()
    insults: dict[str, float] = {}
    for row in sorted(telling, key=lambda row: (len(row["term"]), row["term"])):
        weight = min(-math.log(1 - row["precision"]), 3.0) if row["times"] == 1 else _ENOUGH / row["times"]
        shorter = (insults.get(row["term"][:n], 0.0) for n in range(_STEM_LENGTHS[0], len(row["term"])))
        if weight > max(shorter, default=0.0) + 0.1:
            insults[row["term"]] = weight
    return insults


def with_scores(docs: DataFrame, insults: dict[str, float], name: str = "score") -> DataFrame:
    """``(original, <name>)``: each row of ``docs`` and the toxicity of its text, from 0 to 1."""
    return docs.select(F.struct("*").alias("original"), _scorer(insults)(F.col("text")).alias(name))


def _scorer(insults: dict[str, float]):
    grammars: list[Grammar] = []

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not grammars:
            grammars.append(Grammar(insults))
        return pd.Series([grammars[0].score(text) for text in texts], dtype="float64")

    return score


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, kept from learning to measure the scores on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def drop_toxic(docs: DataFrame, insults: dict[str, float], threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score less than ``threshold``, with all their columns."""
    return with_scores(docs, insults).where(F.col("score") < threshold).select("original.*")
