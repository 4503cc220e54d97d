"""Mix sources so that each takes a wanted share of all words.

A source whose target is 2.3 times its size takes each of its documents twice, and again with
probability 0.3.  Those probabilities are rounded by pairs: words move at random from one document to
the other until one of the two is taken or left whole, so what both take together stays the same and
every document keeps its probability.  One open document is left of each group; these meet in further
rounds, a tree that ends with one document a source.  Only that document decides how far the source
ends from its target.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpstream.llm.storage import Workspace

#: No document is taken more often than this.
MOST_COPIES = 3
#: Documents in a group, and groups whose open documents meet in the next round.
GROUP_ROWS = 10_000
FAN_IN = 100


def rotating_weights(sources: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> Column:
    """Weights by rank of ``source`` in code-point order, null last, starting again at the end."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*map(F.lit, weights)), rank % len(weights) + 1)


def source_targets(sources: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to sources given by ``source_size`` and ``weight`` (whole numbers, at least 1).

    The targets share all words by weight.  A source stops at ``most`` times its size, and the others
    share what it leaves.  Only sums of sizes and weights come to the driver.
    """
    limit = F.col("source_size") * most
    total, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    unit, stopped = ((total or 0) / weight if weight else 0.0), -1
    while True:
        full = limit <= F.col("weight") * F.lit(unit)
        count, taken, left = sources.agg(
            F.count_if(full), F.coalesce(F.sum(F.when(full, limit)), F.lit(0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0))
        ).first()
        # Each round stops more sources, which only raises what a unit of weight brings the others.
        if count == stopped or not left:
            return sources.withColumn("target", F.when(full, limit.cast("double")).otherwise(F.col("weight") * F.lit(unit)))
        unit, stopped = (total - taken) / left, count


def _round_pairs(last: bool):
    """Settle all rows of each group but one; in the last round that one as well."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: list[str] = []

        def with_decisions(rows: pa.RecordBatch, copies: np.ndarray, share: np.ndarray) -> pa.RecordBatch:
            columns = {name: rows.column(name) for name in names}
            columns["copies"], columns["share"] = pa.array(copies, pa.int64()), pa.array(share, pa.float64())
            return pa.RecordBatch.from_arrays(list(columns.values()), names=names)

        def leave(copies: int, share: float, luck: float) -> tuple[int, float]:
            # The first digits of its number have decided where this document stands.
            return (copies + (luck * 1e6 % 1 < share), 0.0) if last else (copies, share)

        # The open document: its row, if an earlier batch held it, or its position in this one.
        waiting, at, group, size, share, own = None, -1, None, 0, 0.0, 0.0
        for batch in batches:
            names = batch.schema.names
            copies, shares = (np.array(batch.column(name).to_numpy()) for name in ("copies", "share"))
            settled = []
            rows = zip(*(batch.column(name).to_pylist() for name in ("rank", "bucket", "size", "share", "luck")), strict=True)
            for row, (rank, bucket, words, part, luck) in enumerate(rows):
                if not part:
                    continue
                if (rank, bucket) != group or not share:
                    if share:  # the last open document of the group before
                        if waiting is None:
                            copies[at], shares[at] = leave(copies[at], share, own)
                        else:
                            settled.append((waiting, *leave(waiting.column("copies")[0].as_py(), share, own)))
                    waiting, at, group, size, share, own = None, row, (rank, bucket), words, part, luck
                    continue
                # Words that can move to the open document, and away from it.
                gain, loss = min(size * (1 - share), words * part), min(size * share, words * (1 - part))
                up = luck * (gain + loss) < loss
                moved = gain if up else -loss
                share, part = share + moved / size, part - moved / words
                whole = (share > 1 - 1e-9 or share < 1e-9, part > 1 - 1e-9 or part < 1e-9)
                if whole[0]:
                    taken = int(share > 0.5)
                    if waiting is None:
                        copies[at], shares[at] = copies[at] + taken, 0.0
                    else:
                        settled.append((waiting, waiting.column("copies")[0].as_py() + taken, 0.0))
                    waiting, at, size, share, own = None, row, words, 0.0 if whole[1] else part, luck
                if whole[1]:
                    copies[row], shares[row] = copies[row] + int(part > 0.5), 0.0
            if share and waiting is None:
                waiting = with_decisions(batch.slice(at, 1), copies[at : at + 1], shares[at : at + 1])
                keep = np.arange(batch.num_rows) != at
                decided = with_decisions(batch, copies, shares).filter(pa.array(keep))
            else:
                decided = with_decisions(batch, copies, shares)
            yield decided
            for row, count, left in settled:
                yield with_decisions(row, np.array([count]), np.array([left]))
        if share:
            count, left = leave(waiting.column("copies")[0].as_py(), share, own)
            yield with_decisions(waiting, np.array([count]), np.array([left]))

    return settle


def mix_sources(docs: DataFrame, size: Column, weights: DataFrame | None = None, most: int = MOST_COPIES) -> DataFrame:
    """``(original, size, source_size, target, copies)``: how often the mix takes each document.

    ``original`` is the document's row with all its columns, of which ``doc_id`` and ``source`` are
    read; null is a source like any other.  ``size`` counts a document's words (null: 0).
    ``weights`` gives ``source`` and ``weight`` of every source; without it they are
    :func:`rotating_weights`.  ``source_size`` and ``target`` are those of the whole source.
    Documents without words are never taken.  Repeated rows count, and are taken, one by one.
    The same documents always give the same mix, however they are partitioned.
    """
    work = Workspace(docs, "mix")
    sized = work.keep(docs.select(F.struct("*").alias("original"), F.coalesce(size.cast("long"), F.lit(0)).alias("size")))
    sources = sized.groupBy(F.col("original.source").alias("source")).agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    if weights is None:
        sources = sources.withColumn("weight", rotating_weights(sources))
    else:
        given = weights.select(F.col("source").alias("given"), "weight")
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("given"))).drop("given")
    # One row a source.
    sources = work.keep(sources.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))))
    targets = work.keep(source_targets(sources, most).withColumn("buckets", F.ceil(F.col("rows") / GROUP_ROWS)).drop("rows", "weight"))
    wanted = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    key = F.xxhash64("original.doc_id", "size")
    rows = (
        sized.join(targets, F.col("original.source").eqNullSafe(F.col("source")))
        .withColumn("copies", F.floor(wanted))
        .withColumn("share", wanted - F.col("copies"))
        .withColumn("bucket", F.pmod(key, F.col("buckets")))
        .select("original", "size", "source_size", "target", "rank", "bucket", "copies", "share", F.lit(0.0).alias("luck"))
    )
    groups, number = targets.agg(F.max("buckets")).first()[0] or 1, 0
    decided = []
    while True:
        number += 1
        last = groups == 1
        # Large documents first, so that a small one stays open.
        luck = F.pmod(F.xxhash64(F.lit(number), "original.doc_id", "size"), F.lit(1 << 52)) / float(1 << 52)
        ordered = (
            rows.withColumn("luck", luck)
            .repartition("rank", "bucket")
            .sortWithinPartitions("rank", "bucket", F.desc("size"), "luck", "original.doc_id")
        )
        settled = work.keep(ordered.mapInArrow(_round_pairs(last), ordered.schema))
        decided.append(settled.where("share = 0"))
        if last:
            break
        groups = -(-groups // FAN_IN)
        rows = settled.where("share > 0").withColumn("bucket", F.expr(f"bucket div {FAN_IN}"))
    mixed = decided[0]
    for more in decided[1:]:
        mixed = mixed.unionByName(more)
    return mixed.select("original", "size", "source_size", "target", "copies")


def take_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document's row as often as it is taken."""
    return mixed.where("copies > 0").select("original", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("original.*")
