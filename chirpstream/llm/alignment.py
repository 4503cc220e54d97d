"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut a text into tokens that cover its bytes.  All tokens, sorted by where they start,
are coalesced into groups: a new group begins where a token starts at or after the furthest end so
far, that is where both tokenizers cut.  Inside a group, tokens whose bytes overlap are linked.  How
many documents hold a link says how well two ids stand for each other.

Neither tokenizer joins a space with what comes before it, so texts are cut into chunks there, and
each distinct chunk is encoded and aligned once.  Documents are handled in blocks of bounded size; a
block sends its distinct pairs of ids to be counted over the corpus and gets their counts back.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpstream.llm.pieces import BYTE_LEVEL_SPLIT, WIDE_SPACE, byte_level_vocabulary
from chirpstream.llm.storage import Workspace
from chirpstream.llm.text import BYTE_CODES, as_array, as_bytes, in_slices, span_hashes

#: Bytes of text that a block holds, unless a single text is longer.
BLOCK_BYTES = 4 << 20

#: Bytes of text hashed at once.
HASH_BYTES = 1 << 20

#: A pair of ids as one number: the first id times this, plus the second.
PAIR = 1 << 32


def expand(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``first[i] .. first[i] + counts[i] - 1`` for each ``i``, in a row."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + counts, counts)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each two neighbouring bounds."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def distinct_of(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted; for integers faster than the general way."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def coalesce(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Align two sequences of tokens, given by their lengths, that cover the same bytes.

    Returns the group of each token of either sequence, and the linked pairs as positions in both.
    """
    a_ends, b_ends = np.cumsum(a_lengths), np.cumsum(b_lengths)
    starts = np.concatenate((a_ends - a_lengths, b_ends - b_lengths))
    ends = np.concatenate((a_ends, b_ends))
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    groups = np.empty(len(order), dtype=np.int64)
    groups[order] = np.cumsum(np.append(False, starts[order][1:] >= reached[:-1])) if len(order) else 0
    a_groups, b_groups = groups[: len(a_ends)], groups[len(a_ends) :]
    first = np.searchsorted(b_ends, a_ends - a_lengths, side="right")
    counts = np.searchsorted(b_ends - b_lengths, a_ends, side="left") - first
    return a_groups, b_groups, np.repeat(np.arange(len(a_ends)), counts), expand(first, counts)


class Aligner:
    """Encodes and aligns texts; chunks are remembered up to ``capacity`` of them or ``max_bytes`` of text.

    Beyond that the memory starts afresh, which costs time only.
    """

    def __init__(self, byte_level: str, pieces: str, capacity: int = 200_000, max_bytes: int = 16 << 20):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        vocabulary, _, _ = byte_level_vocabulary(byte_level)
        # Without special tokens, their strings in a text are ordinary text.
        self.a = Encoding("a", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        self.b = SentencePieceProcessor(model_file=pieces)
        a_bytes = dict(zip(vocabulary.values(), vocabulary, strict=True))
        #: The bytes of each token; the ids of side B follow those of side A.
        self.tokens = [a_bytes.get(i, b"") for i in range(max(a_bytes) + 1)]
        self.b_from = len(self.tokens)
        self.tokens += [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.sizes = np.array([len(token) for token in self.tokens], dtype=np.int64)
        ids = [b"%d" % (i if i < self.b_from else i - self.b_from) for i in range(len(self.tokens))]
        #: Each id followed by a comma, then each id followed by what ends its side of a group.
        self.names = [i + b"," for i in ids] + [i + (b"|" if k < self.b_from else b";") for k, i in enumerate(ids)]
        self.capacity, self.max_bytes = capacity, max_bytes
        self._reset()

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def _reset(self) -> None:
        self.known: dict[int, int] = {}
        self.held = 0
        self.labels: list[bytes] = []
        #: Per chunk: tokens of either side, groups, links, and whether the tokens give its bytes.
        self.counts = np.zeros((0, 5), dtype=np.int64)
        self.first = np.zeros(0, dtype=np.int64)
        self.pairs = np.zeros(0, dtype=np.int64)

    def _exact(self, ids: np.ndarray, bounds: np.ndarray, chunks: list[bytes]) -> np.ndarray:
        """Whether the tokens of each chunk give its bytes."""
        tokens = list(map(self.tokens.__getitem__, ids.tolist()))
        same = sums(self.sizes[ids], bounds) == np.fromiter(map(len, chunks), np.int64, len(chunks))
        if same.all() and b"".join(tokens) == b"".join(chunks):
            return same
        edges = bounds.tolist()
        return np.array([b"".join(tokens[i:j]) == chunk for i, j, chunk in zip(edges[:-1], edges[1:], chunks, strict=True)])

    def _learn(self, keys: list[int], chunks: list[bytes]) -> None:
        texts = [chunk.decode() for chunk in chunks]
        # Side B adds the space with which each chunk begins.
        encoded = [*map(self.a.encode_ordinary, texts)], self.b.encode([text[1:] for text in texts], num_threads=1)
        counts = [np.fromiter(map(len, ids), np.int64, len(ids)) for ids in encoded]
        flat = [np.fromiter(chain.from_iterable(ids), np.int64, int(n.sum())) for ids, n in zip(encoded, counts, strict=True)]
        flat[1] += self.b_from
        exact = np.ones(len(chunks), dtype=bool)
        for ids, n in zip(flat, counts, strict=True):
            exact &= self._exact(ids, np.concatenate(([0], np.cumsum(n))), chunks)
        (a_ids, b_ids) = (ids[np.repeat(exact, n)] for ids, n in zip(flat, counts, strict=True))
        n_a, n_b = (np.where(exact, n, 0) for n in counts)
        a_groups, b_groups, a_linked, b_linked = coalesce(self.sizes[a_ids], self.sizes[b_ids])
        groups = int(a_groups[-1]) + 1 if len(a_groups) else 0
        a_bounds = np.concatenate(([0], np.cumsum(n_a)))
        group_bounds = np.append(a_groups, groups)[a_bounds]  # a chunk's first token begins a group
        link_bounds = np.searchsorted(a_linked, a_bounds)
        # Ids by group, side A first; the last of each side ends it.
        side = np.concatenate((2 * a_groups, 2 * b_groups + 1))
        order = np.argsort(side, kind="stable")
        closes = np.append(np.diff(side[order]) != 0, True)[: len(order)]
        names = list(map(self.names.__getitem__, (np.concatenate((a_ids, b_ids))[order] + closes * len(self.tokens)).tolist()))
        edges = np.concatenate(([0], np.cumsum(n_a + n_b))).tolist()
        self.labels += [b"".join(names[i:j]) for i, j in zip(edges[:-1], edges[1:], strict=True)]
        self.known.update(zip(keys, range(len(self.known), len(self.known) + len(keys)), strict=True))
        self.counts = np.concatenate((self.counts, np.stack((n_a, n_b, np.diff(group_bounds), np.diff(link_bounds), exact), axis=1)))
        self.first = np.concatenate((self.first, len(self.pairs) + link_bounds[:-1]))
        self.pairs = np.concatenate((self.pairs, a_ids[a_linked] * PAIR + b_ids[b_linked] - self.b_from))
        self.held += sum(map(len, chunks))

    def chunks(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The chunks of all texts as numbers in this memory, and where each text's chunks begin."""
        joined = b"".join(b" " + text for text in texts if text)
        data = as_array(joined)
        if not len(data):
            return np.empty(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        begins = np.cumsum([0, *(len(text) + bool(text) for text in texts)])
        cut = np.zeros(len(data) + 1, dtype=bool)
        # A space after anything but white space starts a chunk, unless the text ends with it.
        cut[1:-1] = (data[1:] == 32) & (data[:-1] > 32) & (data[:-1] != 127)
        cut[[match.end() for match in WIDE_SPACE.finditer(joined)]] = False
        cut[begins[1:] - 1] = False
        cut[begins] = True
        cut = cut[:-1]
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        if len(self.known) > self.capacity or self.held > self.max_bytes:
            self._reset()
        numbers = np.empty(len(starts), dtype=np.int64)
        # Hashing takes many bytes for each byte of text.
        parts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), HASH_BYTES)), len(starts)))
        for i, j in zip(parts[:-1].tolist(), parts[1:].tolist(), strict=True):
            numbers[i:j] = self._numbers(joined, starts[i:j], ends[i:j])
        return numbers, np.searchsorted(starts, begins)

    def _numbers(self, joined: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The chunks between ``starts`` and ``ends`` as numbers in this memory."""
        codes = BYTE_CODES[as_array(joined)[starts[0] : ends[-1]]]
        distinct, at, which = np.unique(span_hashes(codes, starts - starts[0]), return_index=True, return_inverse=True)
        keys = distinct.tolist()
        new = [k for k, key in enumerate(keys) if key not in self.known]
        if new:
            spans = zip(starts[at[new]].tolist(), ends[at[new]].tolist(), strict=True)
            self._learn([keys[k] for k in new], [joined[i:j] for i, j in spans])
        return np.array([self.known[key] for key in keys], dtype=np.int64)[which]


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """One aligner is kept for the next task of the same Python worker."""
    return Aligner(byte_level, pieces)


# Rows of documents, and one row for each block with its distinct pairs.
_BLOCKS = (
    "block string, n_a long, n_b long, n_groups long, n_links long, groups string, chunks array<int>, "
    "pairs array<long>, holders array<int>, chunk_bounds array<int>, chunk_pairs array<int>"
)


def _describe_block(found: Aligner, texts: list[bytes], render: Callable[[bytes], str]) -> tuple[list, list]:
    """The columns of a block's documents, and of the block, after ``block``."""
    chunks, bounds = found.chunks(texts)
    counts = found.counts[chunks]
    whole = sums(1 - counts[:, 4], bounds) == 0
    # Documents whose tokens do not give their bytes have none.
    kept = np.repeat(whole, np.diff(bounds))
    chunks, counts = chunks[kept], counts[kept]
    bounds = np.concatenate(([0], np.cumsum(np.where(whole, np.diff(bounds), 0))))
    distinct, local = np.unique(chunks, return_inverse=True)
    edges = bounds.tolist()
    labels = [found.labels[k] for k in distinct.tolist()]
    order = local.tolist()
    groups = [render(b"".join([labels[k] for k in order[i:j]])[:-1]) if i < j else "" for i, j in zip(edges[:-1], edges[1:], strict=True)]
    n_links = found.counts[distinct, 3]
    pairs, chunk_pairs = np.unique(found.pairs[expand(found.first[distinct], n_links)], return_inverse=True)
    chunk_bounds = np.concatenate(([0], np.cumsum(n_links)))
    # Documents that hold a pair: each chunk of a document once, then each pair once.
    document = np.repeat(np.arange(len(texts)), np.diff(bounds))
    held = distinct_of(document * max(len(distinct), 1) + local)
    document, chunk = np.divmod(held, max(len(distinct), 1))
    held = np.repeat(document, n_links[chunk]) * max(len(pairs), 1) + chunk_pairs[expand(chunk_bounds[chunk], n_links[chunk])]
    holders = np.bincount(distinct_of(held) % max(len(pairs), 1), minlength=len(pairs))
    chunk_lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(local, pa.int32()))
    documents = [*(pa.array(sums(counts[:, k], bounds)) for k in range(4)), pa.array(groups, pa.string()), chunk_lists]
    return documents, [pairs, holders, chunk_bounds, chunk_pairs]


def _blocks(byte_level: str, pieces: str, render: Callable[[bytes], str], schema: pa.Schema):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = aligner(byte_level, pieces)
        for batch in in_slices(batches, BLOCK_BYTES):
            name = uuid.uuid4().hex
            documents, block = _describe_block(found, as_bytes(batch.column("text")), render)
            n = batch.num_rows
            columns = [batch.column("doc_id"), pa.array([name] * n, pa.string()), *documents]
            columns += [pa.nulls(n, field.type) for field in schema][len(columns) :]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)
            columns = [pa.nulls(1, schema.field("doc_id").type), pa.array([name]), *(pa.nulls(1, field.type) for field in list(schema)[2:8])]
            columns += [pa.array([values], field.type) for values, field in zip(block, list(schema)[8:], strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return describe


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, render: Callable[[bytes], str] = bytes.decode) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` for each document.

    ``byte_level`` is a byte-level tokenizer file, side A, which reads each text after one space;
    ``pieces`` is a sentencepiece model, side B, which adds that space itself.  ``groups`` lists the
    ids, as in ``12,5|7;3|4,9``: groups by ``;``, sides by ``|``; ``render`` turns that text (as
    bytes) into what the column holds.  The count of a pair of ids is the number of documents that
    hold it linked.  ``n_best`` counts the document's links whose count no other partner of their A id
    exceeds, ``count_sum`` adds up the counts of all its links.

    Null and empty texts, and those whose bytes either side changes, have no tokens: zeros and an
    empty text.  Repeated rows are documents of their own.  Other columns are not read.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    work = Workspace(docs, "alignment")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    empty = work.spark.createDataFrame([], f"doc_id {id_type}, {_BLOCKS}")
    rows = work.keep(
        docs.select("doc_id", "text").mapInArrow(_blocks(byte_level, pieces, render, to_arrow_schema(empty.schema)), empty.schema)
    )
    held = (
        rows.where("pairs IS NOT NULL")
        .select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("at", "held"))
        .selectExpr("block", "at", "held.pairs AS pair", "held.holders AS holders")
    )
    counts = work.keep(held.groupBy("pair").agg(F.sum("holders").alias("count")).withColumn("a_id", F.expr(f"pair div {PAIR}")))
    most = counts.groupBy("a_id").agg(F.max("count").alias("most"))
    rated = counts.join(most, "a_id").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    # A pair that every block holds meets one row; adaptive execution splits its partition.
    known = held.join(rated, "pair").groupBy("block").agg(F.collect_list(F.struct("at", "count", "best")).alias("known"))
    blocks = rows.where("pairs IS NOT NULL").select("block", "chunk_bounds", "chunk_pairs").join(known, "block").withColumnRenamed("block", "name")

    def rate(documents: pa.Table, block: pa.Table) -> pa.Table:
        chunks = documents.column("chunks").combine_chunks()
        n_best = count_sum = np.zeros(documents.num_rows, dtype=np.int64)
        if block.num_rows:
            known = block.column("known").combine_chunks().flatten()
            values = np.zeros((len(known), 2), dtype=np.int64)
            values[known.field("at").to_numpy()] = np.stack(
                (known.field("best").to_numpy(zero_copy_only=False).astype(np.int64), known.field("count").to_numpy()), axis=1
            )
            bounds, linked = (block.column(name).combine_chunks().flatten().to_numpy() for name in ("chunk_bounds", "chunk_pairs"))
            local, edges = chunks.flatten().to_numpy(), np.concatenate(([0], np.cumsum(chunks.value_lengths().to_numpy())))
            n_best, count_sum = (sums(sums(values[linked, k], bounds)[local], edges) for k in range(2))
        kept = documents.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
        return kept.append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(count_sum)).append_column(
            "groups", documents.column("groups")
        )

    schema = f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    documents = rows.where("pairs IS NULL").select("block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "chunks")
    return documents.groupBy("block").cogroup(blocks.groupBy("name")).applyInArrow(rate, schema)
