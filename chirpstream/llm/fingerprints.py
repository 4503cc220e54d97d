"""Similarity digests of documents made from their improbable byte windows.

How surprising a byte is after the one before it is measured over the whole corpus.  A text's
windows are ranked by their total surprise; a window that stands out in enough of its
neighbourhoods becomes a feature.  Features go, in the order of the text, into a chain of small
Bloom filters, a new one for every 128 features.  Two digests are compared by the bits that their
filters share beyond what chance would give.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpstream.llm.text import BYTE_CODES, as_array, as_bytes, in_slices, mix, powers

WINDOW = 24
NEIGHBOURHOOD = 32
#: In how many neighbourhoods a window must stand out to be a feature.
MIN_WINS = 8
FILTER_BITS = 2048
FILTER_FEATURES = 128
BITS_PER_FEATURE = 5

# The multiplier's inverse undoes its powers modulo 2**64.
_INVERSE = np.uint64(pow(int(powers(2)[1]), -1, 1 << 64))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte follows each other one."""
    totals = np.zeros(1 << 16, dtype=np.int64)
    for batch in in_slices(batches):
        for text in as_bytes(batch.column("text")):
            data = as_array(text).astype(np.int64)
            totals += np.bincount(data[:-1] << 8 | data[1:], minlength=1 << 16)
    seen = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(totals[seen])], names=["pair", "n"])


def byte_surprise(docs: DataFrame) -> np.ndarray:
    """Bits of surprise of each pair of bytes over all texts, in sixteenths; 65,536 numbers."""
    counted = docs.select("text").mapInArrow(_pairs, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = np.ones((256, 256))
    for row in counted.collect():
        counts[row["pair"] >> 8, row["pair"] & 255] += row["n"]
    return np.round(-16 * np.log2(counts / counts.sum(axis=1, keepdims=True))).astype(np.int64).ravel()


def _rolling_max(values: np.ndarray, size: int) -> np.ndarray:
    """The maximum of every ``size`` consecutive values."""
    padded = np.concatenate((values, np.full(-len(values) % size, values.min())))
    blocks = padded.reshape(-1, size)
    ahead = np.maximum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.maximum.accumulate(blocks, axis=1).ravel()
    n = len(values) - size + 1
    return np.maximum(ahead[:n], behind[size - 1 : size - 1 + n])


def features(text: bytes, surprise: np.ndarray) -> np.ndarray:
    """Hashes of the windows that stand out; a text shorter than a window is one feature."""
    data = as_array(text)
    n = len(data) - WINDOW + 1
    if n <= 1:
        return mix(np.array([(BYTE_CODES[data] * powers(len(data) + 1)[1:]).sum()], dtype=np.uint64)) if len(data) else np.empty(0, np.uint64)
    bits = np.concatenate(([0, 0], np.cumsum(surprise[data[:-1].astype(np.int64) << 8 | data[1:]])))
    scores = bits[WINDOW:] - bits[1 : n + 1]
    # Of equal scores the first wins; the position is kept in the lower digits.
    ranked = scores << 32 | (len(data) - np.arange(n))
    winners = len(data) - (_rolling_max(ranked, min(NEIGHBOURHOOD, n)) & 0xFFFFFFFF)
    chosen, wins = np.unique(winners, return_counts=True)
    chosen = chosen[wins >= min(MIN_WINS, len(winners))]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * powers(len(data)))))
    undo = np.full(len(data), _INVERSE, dtype=np.uint64)
    undo[0] = 1
    return mix((sums[chosen + WINDOW] - sums[chosen]) * np.multiply.accumulate(undo)[chosen])


def digest(text: bytes, surprise: np.ndarray) -> bytes:
    """The filters of a text, each after the number of its features."""
    found = features(text, surprise)
    out = []
    for at in range(0, len(found), FILTER_FEATURES):
        part = np.unique(found[at : at + FILTER_FEATURES])
        bits = np.zeros(FILTER_BITS, dtype=np.uint8)
        for k in range(BITS_PER_FEATURE):
            bits[(part >> np.uint64(11 * k)).astype(np.int64) & (FILTER_BITS - 1)] = 1
        out.append(struct.pack("<H", len(part)) + np.packbits(bits).tobytes())
    return b"".join(out)


def _filters(value: bytes) -> tuple[np.ndarray, np.ndarray]:
    rows = np.frombuffer(value, dtype=np.uint8).reshape(-1, 2 + FILTER_BITS // 8)
    return rows[:, 0].astype(np.int64) + (rows[:, 1].astype(np.int64) << 8), np.ascontiguousarray(rows[:, 2:]).view(np.uint64)


def likeness(a: bytes, b: bytes) -> float:
    """From 0 (no more in common than chance gives) to 1; two empty digests are alike."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    if len(a) > len(b):
        a, b = b, a
    (sizes, mine), (_, theirs) = _filters(a), _filters(b)
    ones, others = np.bitwise_count(mine).sum(axis=1, dtype=np.int64), np.bitwise_count(theirs).sum(axis=1, dtype=np.int64)
    best = np.zeros(len(mine))
    for i, bits in enumerate(mine):
        shared = np.bitwise_count(theirs & bits).sum(axis=1, dtype=np.int64)
        chance = ones[i] * others / FILTER_BITS
        most = np.minimum(ones[i], others)
        best[i] = np.max((shared - chance) / np.maximum(most - chance, 1e-9))
    return float(np.clip((best * sizes).sum() / sizes.sum(), 0.0, 1.0))


def fingerprint(docs: DataFrame, surprise: np.ndarray) -> DataFrame:
    """``(doc_id, fingerprint)``; equal texts have equal fingerprints, null and empty ones ``""``."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [base64.b64encode(digest(text, surprise)).decode() for text in as_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string())], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint string")


def with_next_text(docs: DataFrame) -> DataFrame:
    """Rows ``(doc_id, text, last)`` in which every document is followed by its successor.

    The successor has the next smaller ``doc_id``; that of the smallest is the largest.  Documents
    are dealt out in ranges of ids, and the first document of each range is repeated, marked
    ``last``, at the end of the range before it, so every range can be read by itself.  Rows that
    share an id follow each other in the order of their texts; null ids are the smallest.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"))
    bounds = ids.where("doc_id IS NOT NULL").approxQuantile("doc_id", [k / ranges for k in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    # Range k holds the ids from the k-th largest bound down; as many bounds as there are tasks.
    edges = sorted({int(bound) for bound in bounds}, reverse=True)
    place = f"int(size(filter(array({', '.join(f'{edge}L' for edge in edges)}), edge -> doc_id < edge)))" if edges else "0"
    number = F.when(F.col("doc_id").isNull(), F.lit(len(edges))).otherwise(F.expr(place))
    tops = {row["range"]: row["top"] for row in ids.groupBy(number.alias("range")).agg(F.max("doc_id").alias("top")).collect()}
    held = sorted(tops)
    before = {r: held[k - 1] for k, r in enumerate(held)}
    copies = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("range", number)
    if not held:
        return copies.select("doc_id", "text", "range", F.lit(False).alias("last"))
    table = F.create_map(*[F.lit(x) for r in held for x in (r, before[r])])
    tops_table = F.create_map(*[x for r in held for x in (F.lit(r), F.lit(tops[r]).cast("long"))])
    first = F.col("doc_id").eqNullSafe(tops_table[F.col("range")])
    own = F.struct(F.col("range").alias("range"), F.lit(False).alias("last"))
    ahead = F.struct(table[F.col("range")].alias("range"), F.lit(True).alias("last"))
    return (
        copies.withColumn("to", F.explode(F.when(first, F.array(own, ahead)).otherwise(F.array(own))))
        .select("doc_id", "text", "to.range", "to.last")
        .repartition(ranges, "range")
        .sortWithinPartitions("range", "last", F.desc("doc_id"), "text")
    )
