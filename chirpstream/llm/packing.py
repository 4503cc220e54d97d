"""Pack token sequences of documents into training windows of a fixed length.

Each document's ids are cut at multiples of the window; what remains at its end is shorter than a
window.  Remainders are packed by minimum bin slack: for one window after another, the multiset of
remaining lengths whose sum comes closest to the capacity is found by subset sums on a bit set and
read back as counts.  Only the number of remainders of each length matters for that, so the plan
depends on at most one count per length however large the corpus is, and one multiset usually
fills many windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpstream.llm.pieces import byte_level_encoder
from chirpstream.llm.storage import Workspace
from chirpstream.llm.text import as_bytes, frees_memory, in_slices

WINDOW = 2048
END_ID = 1


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length to take so that their sum is as near to ``capacity`` as possible.

    The longest length is always taken once, so that long pieces are not left to the end.
    Bit ``s`` of the reachable set says that some choice of the lengths so far sums to ``s``.
    """
    lengths = sorted((length for length, n in counts.items() if n), reverse=True)
    longest = lengths[0]
    room, reachable, steps = capacity - longest, 1, []
    within = (1 << (room + 1)) - 1
    for length in lengths:
        left, lot = min(counts[length] - (length == longest), room // length), 1
        while left:
            lot = min(lot, left)  # lots of 1, 2, 4, ... make up any number
            steps.append((length, lot, reachable))
            reachable |= (reachable << (length * lot)) & within
            left, lot = left - lot, lot * 2
        if reachable >> room & 1:
            break
    total, chosen = reachable.bit_length() - 1, {longest: 1}
    for length, lot, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + lot
            total -= length * lot
    return chosen


def plan_windows(counts: dict[int, int], capacity: int = WINDOW) -> dict[int, list[tuple[int, int, int, int]]]:
    """Fill windows until no piece is left; ``counts`` has the number of pieces of each length.

    Says for each length where its pieces go, by their rank among the pieces of that length: the
    first rank of each step, and for that step its first window, the number of such pieces in a window,
    and where in the window the first of them lies.
    """
    left = dict(counts)
    steps: dict[int, list[tuple[int, int, int, int]]] = {length: [] for length in counts}
    windows = 0
    while any(left.values()):
        chosen = fullest(left, capacity)
        times = min(left[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in chosen.items():
            steps[length].append((counts[length] - left[length], windows, n, offset))
            left[length] -= n * times
            offset += n * length
        windows += times
        left = {length: n for length, n in left.items() if n}
    return steps


def _pieces(tokenizer: str, window: int, end_id: int):
    @frees_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer)
        for batch in in_slices(batches, 2 << 20):  # ids take several times the bytes of their text
            rows, starts, pieces, totals = [], [], [], []
            for row, ids in enumerate(encoder(as_bytes(batch.column("text")))):
                ids = np.append(ids, np.int32(end_id))
                for start in range(0, len(ids), window):
                    rows.append(row)
                    starts.append(start)
                    pieces.append(ids[start : start + window])
                    totals.append(len(ids))
            lengths = [len(piece) for piece in pieces]
            bounds = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))).astype(np.int32)
            flat = np.concatenate(pieces) if pieces else np.empty(0, np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int32()),
                    pa.array(totals, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat)),
                ],
                names=["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    return cut


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """``(doc_id, start, length, doc_tokens, ids, sequence_id, offset)`` for each piece of a document.

    ``start`` counts the document's ids before the piece, ``offset`` the ids before it in its
    sequence.  Every document ends with ``end_id``; a null or empty text is that id alone.
    Sequences hold at most ``window`` ids.  ``tokenizer`` is a byte-level tokenizer file.
    """
    work = Workspace(docs, "packing")
    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = work.keep(
        docs.select("doc_id", "text").mapInArrow(
            _pieces(tokenizer, window, end_id), f"doc_id {kind}, start long, length int, doc_tokens long, ids array<int>"
        ),
        row_group_bytes=16 << 20,
    )
    # Pieces of one length are ranked in many shares, as one length can be that of most pieces.
    share = F.pmod(F.xxhash64("doc_id", "start"), F.lit(int(work.spark.conf.get("spark.sql.shuffle.partitions"))))
    shared = pieces.withColumn("share", share)
    shares = work.keep(shared.groupBy("length", "share").count())
    before = shares.selectExpr(
        "length", "share", "sum(count) OVER (PARTITION BY length ORDER BY share) - count AS ranks_before"
    )
    plan = plan_windows({r["length"]: r["n"] for r in shares.groupBy("length").agg(F.sum("count").alias("n")).collect()}, window)

    # One row for each length, so at most as many as a window has ids.
    steps = work.spark.createDataFrame(list(plan.items()), "length int, steps array<struct<first: long, window: long, number: long, at: long>>")
    ranked = (
        shared.selectExpr("*", "row_number() OVER (PARTITION BY length, share ORDER BY doc_id, start) - 1 AS rank_in_share")
        .join(work.keep(before), ["length", "share"])
        .join(F.broadcast(steps), "length")
        .withColumn("rank", F.col("rank_in_share") + F.col("ranks_before"))
        .withColumn("step", F.expr("element_at(filter(steps, s -> s.first <= rank), -1)"))
    )
    return ranked.selectExpr(
        "doc_id",
        "start",
        "CAST(length AS long) AS length",
        "doc_tokens",
        "ids",
        "step.window + (rank - step.first) div step.number AS sequence_id",
        "step.at + (rank - step.first) % step.number * length AS offset",
    )
