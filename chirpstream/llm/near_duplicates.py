"""Groups of documents whose texts are nearly the same.

Two documents are linked when the Jaccard similarity of their sets of five-word shingles reaches a
threshold; groups are what links connect.  Candidates come from banded MinHash signatures.  Their
signatures are compared one batch of hashes after another, and a pair is given up as soon as the
posterior probability that it reaches the threshold falls below a chosen miss probability.  The
pairs that remain are confirmed on their full shingle sets.

Copies are collapsed before any comparison.  Then every document first meets the best connected one
of those it shares a bucket with, usually the original of its copies, which joins most of a large
group at once.  What remains are pairs that share a bucket but no group.  Tasks compare them in
blocks of bounded size and write links only, so the rows grow with the documents, not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpstream.llm.storage import Workspace
from chirpstream.llm.text import as_array, as_bytes, frees_memory, in_slices, mix, shingles, word_hashes


@dataclass(frozen=True)
class Similarity:
    """What counts as nearly the same, and how candidates are found.

    With 34 bands of 5 hashes, a pair at the threshold of 0.75 shares no band with a probability of
    0.0001; shorter bands would fill buckets with texts that merely share a common line.  ``miss`` bounds the posterior probability with which a candidate is given up early.
    """

    threshold_percent: int = 75
    words: int = 5
    bands: int = 34
    rows: int = 5
    batch: int = 17
    miss: float = 1e-4

    #: Documents, and shingles of these, on each side of a block of comparisons.
    block_rows: int = 512
    block_shingles: int = 1_000_000

    @property
    def hashes(self) -> int:
        return self.bands * self.rows

    def least_matches(self) -> list[tuple[int, int]]:
        """After so many hashes, how many must agree for a pair to stay a candidate.

        With a uniform prior, n hashes of which m agree leave the similarity a Beta(m+1, n-m+1)
        distribution; its tail above the threshold is a binomial sum.
        """
        t, bounds = self.threshold_percent / 100, []
        for n in range(self.batch, self.hashes + 1, self.batch):
            below = [comb(n + 1, k) * t**k * (1 - t) ** (n + 1 - k) for k in range(n + 2)]
            bounds.append((n, next(m for m in range(n + 1) if sum(below[: m + 1]) >= self.miss)))
        return bounds


def _signature(items: np.ndarray, hashes: int) -> np.ndarray:
    """The smallest of the items' values under each of ``hashes`` hash functions."""
    seeds = mix(np.arange(1, 2 * hashes + 1, dtype=np.uint64))
    factors, shifts = seeds[:hashes, None] | np.uint64(1), seeds[hashes:, None]
    least = np.full(hashes, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(items), 4096):
        np.minimum(least, (items[None, at : at + 4096] * factors + shifts).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _set_key(items: np.ndarray) -> int:
    """One 64-bit number for a set of shingles, given sorted."""
    return int(mix(np.array([mix(items + np.uint64(len(items))).sum()], dtype=np.uint64)).view(np.int64)[0])


def _sets(rule: Similarity):
    @frees_memory
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sizes, nodes, signatures = [], [], []
            for text in as_bytes(batch.column("text")):
                items = shingles(word_hashes(as_array(text), fold_case=True), rule.words)
                sizes.append(len(items))
                nodes.append(_set_key(items) if len(items) else None)
                signatures.append(_signature(items, rule.hashes) if len(items) else None)
            keys = batch.select(["doc_id", "text_key"])
            yield pa.RecordBatch.from_arrays(
                [*keys.columns, pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(signatures, pa.list_(pa.int32()))],
                names=["doc_id", "text_key", "n_shingles", "node", "signature"],
            )

    return describe


def _likely(signatures: tuple[np.ndarray, np.ndarray], i: np.ndarray, j: np.ndarray, bounds: list[tuple[int, int]]) -> np.ndarray:
    """Which of the pairs (i, j) of two signature tables stay candidates after every batch of hashes."""
    left, right = signatures
    alive, matches, done = np.arange(len(i)), np.zeros(len(i), dtype=np.int64), 0
    for n, least in bounds:
        matches[alive] += (left[i[alive], done:n] == right[j[alive], done:n]).sum(axis=1)
        alive, done = alive[matches[alive] >= least], n
    return alive


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _promising(rule: Similarity):
    bounds = rule.least_matches()

    @frees_memory
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.arange(batch.num_rows)
            signatures = _matrix(batch.column("sig_a"), rule.hashes), _matrix(batch.column("sig_b"), rule.hashes)
            yield batch.select(["a", "b"]).take(pa.array(_likely(signatures, rows, rows, bounds)))

    return compare


def _items(rule: Similarity):
    @frees_memory
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = [shingles(word_hashes(as_array(text), fold_case=True), rule.words).view(np.int64) for text in as_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.list_(pa.int64()))], names=["node", "items"])

    return describe


#: The sides of a block: documents outside the bucket's main group meet those inside and each other.
_OUTSIDE, _MAIN, _OTHER = 0, 1, 2
_BLOCK = ["bucket", "l", "r"]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of one block at a time, from batches sorted by block."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(name).to_numpy() for name in _BLOCK], axis=1)
        starts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        if rest and any(rest[-1].column(name)[-1] != batch.column(name)[0] for name in _BLOCK):
            yield pa.concat_batches(rest)
            rest = []
        for a, b in zip([0, *starts], [*starts, batch.num_rows], strict=True):
            rest.append(batch.slice(a, b - a))
            if b < batch.num_rows:
                yield pa.concat_batches(rest) if len(rest) > 1 else rest[0]
                rest = []
    if rest:
        yield pa.concat_batches(rest)


def _candidates(block: pa.RecordBatch, rule: Similarity, bounds: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a block that may be linked, in different groups; each pair occurs in one bucket only."""
    side, node, root, size = (block.column(name).to_numpy() for name in ("side", "node", "root", "n_shingles"))
    signatures, band = _matrix(block.column("signature"), rule.hashes), block.column("band")[0].as_py()
    left, right = np.flatnonzero(side == _OUTSIDE), np.flatnonzero(side != _OUTSIDE)
    found = [np.empty((2, 0), dtype=np.int64)]
    step = max(1, (1 << 18) // max(len(right), 1))
    for at in range(0, len(left), step):
        i, j = (x.ravel() for x in np.meshgrid(left[at : at + step], right, indexing="ij"))
        open_pairs = (root[i] != root[j]) & ((side[j] == _MAIN) | (node[i] < node[j]))
        open_pairs &= 100 * np.minimum(size[i], size[j]) >= rule.threshold_percent * np.maximum(size[i], size[j])
        i, j = i[open_pairs], j[open_pairs]
        alive = _likely((signatures, signatures), i, j, bounds)
        i, j = i[alive], j[alive]
        if len(i):
            equal = (signatures[i] == signatures[j]).reshape(len(i), rule.bands, rule.rows).all(axis=2)
            here = equal.argmax(axis=1) == band
            found.append(np.stack([i[here], j[here]]))
    i, j = np.concatenate(found, axis=1)
    return i, j


def _open_rows(rule: Similarity):
    """The rows of each block that have a candidate."""
    bounds = rule.least_matches()

    @frees_memory
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            rows = np.unique(np.concatenate(_candidates(block, rule, bounds)))
            if len(rows):
                yield block.take(pa.array(rows))

    return compare


def _links_across(rule: Similarity):
    """A link of each document to each other group in its block that it is linked with."""
    bounds = rule.least_matches()

    @frees_memory
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            node, root, links = block.column("node").to_numpy(), block.column("root").to_numpy(), []
            sets = block.column("items")
            left, right = _candidates(block, rule, bounds)
            for i in np.unique(left):
                ours, partners = sets[i].values.to_numpy(), right[left == i]
                mine = np.sort(ours)
                theirs = [sets[j].values.to_numpy() for j in partners]
                lengths = np.array([len(items) for items in theirs])
                every = np.concatenate(theirs)
                hits = mine[np.minimum(np.searchsorted(mine, every), len(mine) - 1)] == every
                shared = np.add.reduceat(hits.astype(np.int64), np.cumsum(lengths) - lengths)
                linked = partners[100 * shared >= rule.threshold_percent * (len(mine) + lengths - shared)]
                links += [(node[i], node[linked[k]]) for k in np.unique(root[linked], return_index=True)[1]]
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return compare


def _confirmed(rule: Similarity):
    @frees_memory
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, ours = None, None
        for batch in in_slices(batches):
            linked = []
            texts = zip(as_bytes(batch.column("text_a")), as_bytes(batch.column("text_b")), strict=True)
            for i, (a, (text, other)) in enumerate(zip(batch.column("a").to_pylist(), texts, strict=True)):
                if a != last:
                    last, ours = a, shingles(word_hashes(as_array(text), fold_case=True), rule.words)
                theirs = shingles(word_hashes(as_array(other), fold_case=True), rule.words)
                shared = len(np.intersect1d(ours, theirs, assume_unique=True))
                if 100 * shared >= rule.threshold_percent * (len(ours) + len(theirs) - shared):
                    linked.append(i)
            yield batch.select(["a", "b"]).take(pa.array(linked, pa.int64()))

    return compare


class _Corpus:
    """The distinct shingle sets of a corpus and the comparison of pairs of them."""

    def __init__(self, docs: DataFrame, rule: Similarity, work: Workspace):
        self.rule, self.work = rule, work
        self.texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
        self.sets = work.keep(
            self.texts.mapInArrow(
                _sets(rule), "doc_id long, text_key long, n_shingles long, node long, signature array<int>"
            )
        )
        # One row for each distinct set, with a document that has it.
        self.nodes = work.keep(self.sets.where("node IS NOT NULL").dropDuplicates(["node"]))

    def bands(self) -> DataFrame:
        rows = self.rule.rows
        keys = F.expr(f"transform(sequence(0, {self.rule.bands - 1}), b -> xxhash64(b, slice(signature, b * {rows} + 1, {rows})))")
        return self.nodes.select("node", "n_shingles", F.posexplode(keys).alias("band", "bucket"))

    def texts_of(self, nodes: DataFrame) -> DataFrame:
        """The text that stands for each of the sets; repeated rows of one document count once."""
        where = nodes.distinct().join(self.nodes.select("node", "doc_id", "text_key"), "node").toDF("node", "id", "key")
        return self.work.keep(
            self.texts.join(
                self.work.keep(where).hint("shuffle_hash"),
                F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")),
            )
            .select("node", "text")
            .dropDuplicates(["node"])
        )

    def links(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Those of the pairs ``(a, b)`` whose sets are similar enough; ``texts`` holds those of all sets in them."""
        signatures = self.nodes.select("node", "signature")
        promising = self.work.keep(
            pairs.join(signatures.toDF("a", "sig_a"), "a")
            .join(signatures.toDF("b", "sig_b"), "b")
            .mapInArrow(_promising(self.rule), "a long, b long")
        )
        needed = promising.select(F.explode(F.array("a", "b")).alias("node"))
        found = self.work.keep(texts.join(needed.distinct(), "node", "left_semi"))
        return self.work.keep(
            promising.join(found.toDF("b", "text_b"), "b")
            .join(found.toDF("a", "text_a"), "a")
            .select("a", "b", "text_a", "text_b")
            .mapInArrow(_confirmed(self.rule), "a long, b long")
        )

    def links_across(self, placed: DataFrame, texts: DataFrame) -> DataFrame:
        """Links between the groups in each bucket of ``placed(bucket, band, node, n_shingles, root, main)``.

        ``main`` is the group that most of the bucket belongs to.  Its documents are not compared
        with each other, and a bucket of any size is cut into blocks.
        """
        rule = self.rule
        blocks = "int(greatest(ceil(count_if({0}) / {1}), ceil(sum(if({0}, n_shingles, 0)) / {2})))"
        extent = placed.groupBy("bucket").agg(
            F.expr(blocks.format("root != main", rule.block_rows, rule.block_shingles)).alias("lefts"),
            F.expr(blocks.format("true", rule.block_rows, rule.block_shingles)).alias("rights"),
        )
        rows = placed.join(extent.where("lefts > 0"), "bucket").selectExpr(
            "bucket", "band", "node", "n_shingles", "root",
            f"""inline(concat(
                if(root = main, array(), transform(sequence(0, rights - 1),
                    r -> named_struct('l', int(pmod(xxhash64(node), lefts)), 'r', r, 'side', {_OUTSIDE}))),
                transform(sequence(0, lefts - 1),
                    l -> named_struct('l', l, 'r', int(pmod(xxhash64(node), rights)), 'side', if(root = main, {_MAIN}, {_OTHER})))))""",
        )
        columns = "bucket long, band int, node long, n_shingles long, root long, l int, r int, side int, signature array<int>"
        signatures = self.nodes.select("node", "signature")

        def in_blocks(rows: DataFrame) -> DataFrame:
            return rows.repartition(*_BLOCK).sortWithinPartitions(*_BLOCK)

        remaining = self.work.keep(
            in_blocks(rows.join(signatures, "node").select(*rows.columns, "signature")).mapInArrow(_open_rows(rule), columns)
        )
        items = self.work.keep(texts.join(remaining.select("node").distinct(), "node", "left_semi").mapInArrow(_items(rule), "node long, items array<long>"))
        return self.work.keep(
            in_blocks(remaining.join(items, "node")).mapInArrow(_links_across(rule), "a long, b long")
        )


def connected(links: DataFrame, work: Workspace) -> DataFrame:
    """``(node, root)`` for every node that occurs in ``links(a, b)``; roots are smallest nodes.

    Edges are turned towards smaller neighbours until each group is a star around its smallest
    node.  The number of rounds grows with the logarithm of the longest chain.
    """

    def closer(edges: DataFrame, larger_only: bool) -> DataFrame:
        """Connect neighbours of each node (all, or the smaller ones) to the smallest of them."""
        both = edges.select("a", "b") if larger_only else edges.select("a", "b").union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        joined = both.join(least, "a").withColumn("least", F.least("a", "least"))
        if larger_only:  # a > b everywhere: smaller neighbours and the node itself
            out = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(joined.select("a", "least"))
        else:
            out = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return out.where("a > b").distinct()

    edges = work.keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        edges = work.keep(closer(closer(edges, larger_only=False), larger_only=True))
    roots = edges.select("b").distinct()
    return work.keep(edges.toDF("node", "root").union(roots.select("b", "b")))


def _groups(corpus: _Corpus) -> DataFrame:
    """``(node, root)`` for every set that has a link."""
    work, bands = corpus.work, corpus.bands()
    shared = bands.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = work.keep(bands.join(shared, "bucket"))
    # Originals share more buckets with their copies than the copies with each other.
    weights = members.groupBy("node").agg(F.sum("size").alias("weight"))
    pivots = work.keep(members.join(weights, "node").groupBy("bucket").agg(F.max(F.struct("weight", "node")).alias("pivot")))
    nearest = members.join(pivots, "bucket").where("node != pivot.node").groupBy("node").agg(F.max("pivot").alias("pivot"))
    texts = corpus.texts_of(members.select("node"))
    links = corpus.links(nearest.selectExpr("pivot.node AS a", "node AS b"), texts)
    groups = connected(links, work)
    root = F.coalesce("root", "node")
    main = pivots.selectExpr("bucket", "pivot.node AS node").join(groups, "node", "left").select("bucket", root.alias("main"))
    placed = work.keep(members.join(groups, "node", "left").withColumn("root", root).join(main, "bucket"))
    return connected(links.union(corpus.links_across(placed, texts)), work)


def near_duplicates(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """``(doc_id, text_key, n_shingles, component_id, kept)`` for each document.

    ``component_id`` is the smallest id in the document's group and ``kept`` marks the document
    with that id.  ``text_key`` is ``xxhash64(text)``.  Texts without words (null, empty, blank)
    are groups of their own.  Ids that are null are ignored as long as a group has another; if it
    has none, its ``component_id`` is null and its documents are kept.
    """
    work = Workspace(docs, "near-duplicates")
    corpus = _Corpus(docs, rule, work)
    groups = _groups(corpus)
    ids = corpus.sets.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    rooted = work.keep(ids.join(groups, "node", "left").select("node", "first_id", F.coalesce("root", "node").alias("root")))
    smallest = work.keep(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    named = work.keep(rooted.join(smallest, "root").select("node", "component_id"))
    return corpus.sets.join(named, "node", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """The documents with one left of each group; all columns are kept, repeated rows are not."""
    kept = near_duplicates(docs, rule).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key"))
    keyed = docs.select(F.struct("*").alias("original"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"))
    rows = keyed.join(
        kept.distinct().hint("shuffle_hash"),
        F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("key") == F.col("kept_key")),
        "left_semi",
    )
    return rows.dropDuplicates(["id", "key"]).select("original.*")
