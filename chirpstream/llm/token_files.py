"""Token ids of a corpus in compact binary files.

Ids are packed Simple-8b style: the top four bits of a 64-bit word select how many equally wide
values share its other sixty bits.  A block holds the ids of consecutive documents::

    block   = ids:u32  words:u32  escapes:u32  documents:u32      (little-endian)
              words:u64[]  escaped values:u64[]  document ids:i64[]  known ids:u8[]  token counts:u32[]
    file    = block ... block  offset of each block:u64[]  blocks:u64  "IDS8b\\0\\0\\1"

Values wider than sixty bits are escaped: their word has selector 0 and the value stands in the
block's list.  Block offsets let a reader start anywhere; a block is decoded with array operations.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpstream.llm.pieces import library_encoder
from chirpstream.llm.shards import ShardFiles, read_manifest, read_shards, write_shards
from chirpstream.llm.storage import open_folder
from chirpstream.llm.text import as_bytes, frees_memory, in_slices

MAGIC = b"IDS8b\0\0\1"
END_ID = 1
#: A block is closed once it holds so many ids.
BLOCK_IDS = 1 << 18
FILE_BYTES = 64 << 20

#: Values in a word for selectors 1 to 14; each has 60 // count bits.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = 60 // COUNTS
ESCAPE = 0


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words and the escaped values of an array of unsigned 64-bit integers."""
    n = len(values)
    # Selector 14 takes any value of up to sixty bits, selector 0 the others.
    choice = np.where(values >> np.uint64(60) > 0, ESCAPE, len(COUNTS) - 1).astype(np.int8)
    narrow = values.astype(np.uint32) if n and values.max() < 1 << 32 else values
    for selector in range(len(COUNTS) - 2, 0, -1):
        count = int(COUNTS[selector])
        if count > n:
            break
        if BITS[selector] >= 8 * narrow.itemsize:
            fits = np.ones(n - count + 1, dtype=bool)
        else:
            wide = np.zeros(n + 1, dtype=np.int32)
            np.cumsum(narrow >= 1 << int(BITS[selector]), out=wide[1:])
            fits = wide[count:] == wide[:-count]
        if not fits.any():
            break
        choice[: n - count + 1][fits] = selector
    steps, at, starts = COUNTS[choice].tolist(), 0, []
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, dtype=np.int64)
    chosen = choice[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen[chosen != ESCAPE]):
        rows = np.flatnonzero(chosen == selector)
        for k in range(COUNTS[selector]):
            words[rows] |= values[starts[rows] + k] << np.uint64(k * BITS[selector])
    return words, values[starts[chosen == ESCAPE]]


def unpack(words: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    """The values that :func:`pack` was given."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[chosen])
    values = np.empty(int(ends[-1]) if len(ends) else 0, dtype=np.uint64)
    starts = ends - COUNTS[chosen]
    values[starts[chosen == ESCAPE]] = escaped
    for selector in np.unique(chosen[chosen != ESCAPE]):
        rows, mask = np.flatnonzero(chosen == selector), np.uint64((1 << int(BITS[selector])) - 1)
        for k in range(COUNTS[selector]):
            values[starts[rows] + k] = words[rows] >> np.uint64(k * BITS[selector]) & mask
    return values


def block(doc_ids: list[int | None], sequences: list[np.ndarray]) -> bytes:
    """The bytes of one block."""
    ids = np.concatenate(sequences).astype(np.uint64)
    words, escaped = pack(ids)
    known = np.array([doc_id is not None for doc_id in doc_ids], dtype="u1")
    return b"".join(
        (
            struct.pack("<4I", len(ids), len(words), len(escaped), len(doc_ids)),
            words.astype("<u8").tobytes(),
            escaped.astype("<u8").tobytes(),
            np.array([doc_id or 0 for doc_id in doc_ids], dtype="<i8").tobytes(),
            known.tobytes(),
            np.array([len(sequence) for sequence in sequences], dtype="<u4").tobytes(),
        )
    )


def read_block(data: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Document ids, token counts, and all ids of a block."""
    _, n_words, n_escaped, n_docs = struct.unpack_from("<4I", data)
    at, parts = 16, []
    for kind, n in (("<u8", n_words), ("<u8", n_escaped), ("<i8", n_docs), ("u1", n_docs), ("<u4", n_docs)):
        parts.append(np.frombuffer(data, dtype=kind, count=n, offset=at))
        at += n * np.dtype(kind).itemsize
    words, escaped, doc_ids, known, counts = parts
    ids = [int(i) if k else None for i, k in zip(doc_ids, known, strict=True)]
    return ids, counts.astype(np.int64), unpack(words, escaped)


def _writer(tokenizer: str, end_id: int, file_bytes: int):
    def write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer)
        # A file is written when its blocks are complete, so that its offsets can follow them.
        files = ShardFiles(folder, ".ids", roll_bytes=1)
        blocks, size, totals = [], 0, [0, 0]
        doc_ids, sequences, pending = [], [], 0

        def finish_block() -> None:
            nonlocal doc_ids, sequences, pending, size
            if doc_ids:
                blocks.append(block(doc_ids, sequences))
                size += len(blocks[-1])
                totals[0] += len(doc_ids)
                totals[1] += pending
                doc_ids, sequences, pending = [], [], 0

        def finish_file() -> None:
            nonlocal blocks, size, totals
            if blocks:
                offsets = np.cumsum([0, *map(len, blocks[:-1])])
                footer = offsets.astype("<u8").tobytes() + struct.pack("<Q", len(blocks)) + MAGIC
                files.write(b"".join(blocks) + footer, records=totals[0], items=totals[1])
                blocks, size, totals = [], 0, [0, 0]

        for batch in in_slices(batches, 2 << 20):  # ids take several times the bytes of their text
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder(as_bytes(batch.column("text"))), strict=True):
                doc_ids.append(doc_id)
                sequences.append(np.append(ids, np.int32(end_id)))
                pending += len(sequences[-1])
                if pending >= BLOCK_IDS:
                    finish_block()
                    if size >= file_bytes:
                        finish_file()
        finish_block()
        finish_file()
        yield files.manifest()

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Encode ``docs`` and write their ids to a new folder in ascending order of ``doc_id``.

    Every document ends with ``end_id``; a null or empty text is that id alone.  Documents without
    an id come first.  Rows that share an id follow each other in the order of their texts.
    Returns the manifest.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return write_shards(rows, "doc_id", ["doc_id", "text"], folder, _writer(tokenizer, end_id, file_bytes))


def read_token_files(spark: SparkSession, folder: str, digest: Callable[[np.ndarray], int] | None = None) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` for each stored document; ``start`` counts the ids of all before it.

    With ``digest`` the column ``ids`` holds the number that it makes of a document's ids, such as a
    checksum.  The ids, many times larger, then never leave the task that reads them.
    """
    files = read_manifest(spark, folder)
    # One row for each file, so the running sum over the whole corpus is small.
    placed = files.selectExpr("name", "sum(items) OVER (ORDER BY shard, part) - items AS base")
    kind = "long" if digest else "array<long>"
    return read_shards(placed, _reader(folder, digest), f"doc_id long, start long, n_tokens long, ids {kind}")


def _reader(folder: str, digest: Callable[[np.ndarray], int] | None):
    @frees_memory
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            for name, start in zip(batch["name"].to_pylist(), batch["base"].to_pylist(), strict=True):
                with store.open_input_file(f"{path}/{name}") as file:
                    size = file.size()
                    blocks, magic = struct.unpack("<Q8s", file.read_at(16, size - 16))
                    if magic != MAGIC:
                        raise ValueError(f"{name} is not a complete file of token ids")
                    end = size - 16 - 8 * blocks
                    offsets = [*np.frombuffer(file.read_at(8 * blocks, end), dtype="<u8").tolist(), end]
                    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                        doc_ids, counts, ids = read_block(file.read_at(b - a, a))
                        bounds = np.concatenate(([0], np.cumsum(counts)))
                        if digest:
                            stored = pa.array([digest(ids[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)], pa.int64())
                        else:
                            stored = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int64)))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc_ids, pa.int64()), pa.array(start + bounds[:-1]), pa.array(counts), stored],
                            names=["doc_id", "start", "n_tokens", "ids"],
                        )
                        start += int(bounds[-1])

    return read
