"""Mixing sources to wanted shares."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from chirpstream.llm import mixing, queries

ROWS = "doc_id long, source string, words long, size string, copies string"


def shares(sizes, weights, most=3):
    """Targets by sharing again and again, in exact numbers."""
    full, total = {}, sum(sizes.values())
    while True:
        left = {s: w for s, w in weights.items() if s not in full}
        unit = Fraction(total - sum(full.values()), sum(left.values()) or 1)
        over = {s: most * sizes[s] for s, w in left.items() if w * unit > most * sizes[s]}
        if not over:
            return {s: float(full.get(s, weights[s] * unit)) for s in sizes}
        full |= over


@pytest.fixture
def sized(spark):
    return lambda rows: spark.createDataFrame([(i, s, w, "x", "y") for i, s, w in rows], ROWS)


def summary(mixed):
    return sorted(((-1 if r["original"]["doc_id"] is None else r["original"]["doc_id"], r["size"], r["source_size"], r["target"], r["copies"]) for r in mixed.collect()))


@pytest.mark.parametrize("group_rows", [10_000, 7])
def test_sources_reach_their_targets(sized, monkeypatch, group_rows):
    monkeypatch.setattr(mixing, "GROUP_ROWS", group_rows)  # 7: several rounds
    monkeypatch.setattr(mixing, "FAN_IN", 5)
    rng = random.Random(3)
    # One source holds most documents, one is too small for its share, one has a single document.
    rows = [(i, rng.choice(["b"] * 8 + ["c", "d", None]), int(rng.paretovariate(1.2) * 20)) for i in range(2000)]
    rows += [(5000 + i, "a", 3) for i in range(30)] + [(6000, "é", 50), (6001, "b", 0), (6002, "b", None)]
    docs = sized(rows)
    found = summary(mixing.mix_sources(docs, F.col("words")))
    assert len(found) == len(rows)
    source = {i: s for i, s, _ in rows}
    sizes = defaultdict(int)
    for _, s, w in rows:
        sizes[s] += w or 0
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    target = shares(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)})
    taken = Counter()
    for doc, size, source_size, wanted, copies in found:
        s = source[doc]
        assert source_size == sizes[s] and wanted == pytest.approx(target[s]) and 0 <= copies <= 3
        assert size == 0 or abs(copies - wanted / source_size) < 1
        taken[s] += size * copies
    for s in sizes:
        longest = max(w or 0 for _, t, w in rows if t == s)
        assert abs(taken[s] - target[s]) <= longest, s
    assert taken["a"] == 3 * sizes["a"]
    shuffled = docs.repartition(5, "words")
    assert summary(mixing.mix_sources(shuffled, F.col("words"))) == found


def test_each_document_keeps_its_probability(spark):
    # Many small groups whose ids decide the draws.
    rows = spark.range(40_000).selectExpr("id", "1 + id % 10 AS size", "1L AS rank", "id div 100 AS bucket", "0L AS copies", "0.3D AS share")
    rows = rows.withColumn("luck", F.pmod(F.xxhash64("id"), F.lit(1 << 52)) / float(1 << 52)).orderBy("bucket", F.desc("size"), "luck")
    taken = Counter()
    for batch in mixing._round_pairs(True)(iter(rows.toArrow().to_batches(max_chunksize=999))):
        for size, copies in zip(batch["size"].to_pylist(), batch["copies"].to_pylist()):
            taken[size] += copies
    assert all(abs(n / 4000 - 0.3) < 0.03 for n in taken.values()) and len(taken) == 10


def test_given_weights_repeated_rows_and_no_words(sized, spark):
    docs = sized([(1, "a", 10), (1, "a", 10), (None, "a", 10), (2, "b", 30), (3, "c", 0)])
    weights = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1)], "source string, weight int")
    found = mixing.mix_sources(docs, F.col("words"), weights)
    assert summary(found) == [(-1, 10, 30, 30.0, 1), (1, 10, 30, 30.0, 1), (1, 10, 30, 30.0, 1), (2, 30, 30, 30.0, 1), (3, 0, 0, 0.0, 0)]
    assert Counter(r["doc_id"] for r in mixing.take_copies(found).collect()) == {None: 1, 1: 2, 2: 1}
    assert mixing.take_copies(found).columns == docs.columns
    assert mixing.mix_sources(docs.where("doc_id > 9"), F.col("words")).collect() == []


def test_mixture_of_the_stored_documents(spark, small_dir):
    found = queries.source_mixture(spark, small_dir).collect()
    texts = {r["doc_id"]: r for r in queries.documents(spark, small_dir).collect()}
    assert all(r["size"] == len((texts[r["doc_id"]]["text"] or "").encode().split()) and r["taken"] <= 3 * r["size"] for r in found)
    assert len(found) == len(texts)
    of = defaultdict(list)
    for r in found:
        of[texts[r["doc_id"]]["source"]].append(r)
    for rows in of.values():
        assert abs(sum(r["taken"] for r in rows) - rows[0]["target"]) <= max(r["size"] for r in rows)
