"""Remove passages that occur more than once in a corpus.

Texts are read as lines: stretches up to a line feed or the end of a sentence, and inside long
sentences up to words chosen by their hash.  The same words are chosen in every copy of a passage,
so any fifty repeated words hold at least three whole lines, wherever the passage begins.  Three consecutive lines form a window, or as many more as it takes to
hold twelve words, so that lists and verse are compared by passages too and not by single words.
Windows that occur more than once anywhere are found by hash; the first occurrence stays and the
lines covered by later ones go, overlapping windows being merged.  Merged windows without three whole
sentences or line-feed lines go only if they are longer than a usual sentence; of fifty repeated words
enough lies in whole lines for that.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from chirpstream.llm.storage import Workspace, open_folder
from chirpstream.llm.text import BYTE_CODES, IS_SPACE, as_array, as_bytes, frees_memory, in_slices, mix, powers
from chirpstream.sources.folders import make_folder

WINDOW = 3
#: Fewer words are too common to be a passage ("Yes. No. Yes."); windows grow until they hold so many.
MIN_WORDS = 12
#: At each end of a passage up to nine words can lie outside the lines that all its copies have.
MIN_PHRASE_WORDS = 32
#: In a sentence, a line begins at least every so many words; the steps add up to one less.
MAX_LINE_WORDS = 5
_STEPS = (1, 2, 1)

#: Bytes of documents in a block, of text whose windows are found at once, and of documents for each bin of windows.
BLOCK_BYTES, GROUP_BYTES, BIN_BYTES = 8 << 20, 1 << 20, 32 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

_ONE_TEXT = np.zeros(1, dtype=np.int64)
_SENTENCE_END = np.zeros(256, dtype=bool)
_SENTENCE_END[[ord(c) for c in ".!?"]] = True


class Lines:
    """The lines of a text, including those inside sentences.

    A sentence or line of the text begins a line; blank stretches belong to the one before them.  Of
    every five consecutive words of a sentence, the one with the smallest hash begins a line too.
    ``data`` may hold several texts, each followed by a line feed; ``texts`` says where they begin.
    """

    def __init__(self, data: np.ndarray, texts: np.ndarray = _ONE_TEXT):
        self.texts = texts
        solid = ~IS_SPACE[data]
        #: Bytes other than white space before each byte and in all.
        self.filled = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum(solid, out=self.filled[1:])
        codes = BYTE_CODES[data[solid]]
        codes *= _successive_powers(_MULTIPLIER, len(codes))
        self._sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes, out=self._sums[1:])
        self._undo = _successive_powers(_INVERSE, len(codes))
        del codes
        words, sizes = word_starts(data, solid)
        sentences = self._sentence_starts(data, solid)
        begins = np.zeros(len(data), dtype=bool)
        begins[sentences] = begins[self._starts_in_sentences(words, sentences)] = True
        #: First byte of each line.
        self.starts = np.flatnonzero(begins)
        begins[:] = False
        begins[sentences] = True
        #: Whether a sentence begins there.
        self.opens = begins[self.starts]
        #: Half words before each line and in all.
        self.words = np.concatenate(([0], np.cumsum(sizes)))[np.searchsorted(words, np.append(self.starts, len(data)))]

    @classmethod
    def of(cls, texts: list[bytes]) -> Lines:
        begins = np.cumsum([0, *(len(text) + 1 for text in texts)])[:-1]
        return cls(as_array(b"".join(text + b"\n" for text in texts)), begins)

    def hashes(self, starts: np.ndarray) -> np.ndarray:
        """One hash for each span between bytes ``starts``, from its bytes other than white space.

        Equal to ``span_hashes`` of these bytes, but made from sums that serve for words and lines.
        """
        at = self.filled[np.append(starts, len(self.filled) - 1)]
        begin, end = at[:-1], at[1:]
        return mix((self._sums[end] - self._sums[begin]) * self._undo[begin] + (end - begin).astype(np.uint64))

    def _sentence_starts(self, data: np.ndarray, solid: np.ndarray) -> np.ndarray:
        if not len(data):
            return np.empty(0, dtype=np.int64)
        before = data[:-1]
        begins = np.append(False, (before == 10) | (_SENTENCE_END[before] & ~solid[1:]))
        begins[self.texts] = True
        starts = np.flatnonzero(begins)
        # Lines without a byte other than white space join the previous one.
        full = np.diff(self.filled[np.append(starts, len(data))]) > 0
        full[np.searchsorted(starts, self.texts)] = True
        return starts[full]

    def _starts_in_sentences(self, words: np.ndarray, sentences: np.ndarray) -> np.ndarray:
        if len(words) < MAX_LINE_WORDS:
            return words[:0]
        opens = np.zeros(len(words) + 1, dtype=bool)
        opens[np.searchsorted(words, sentences)] = True
        joined, sentence = ~opens[1:-1], np.cumsum(opens[:-1])
        rank = self.hashes(words)
        # With the next word, as frequent words alone would often tie.
        rank[:-1] += np.where(joined, rank[1:] * powers(2)[1], np.uint64(0))
        rank = mix(rank)
        least = rank
        for step in _STEPS:
            least = np.minimum(least[:-step], least[step:])
        reach = MAX_LINE_WORDS - 1
        least = np.pad(np.where(sentence[reach:] == sentence[:-reach], least, np.uint64(0)), reach)
        for step in _STEPS:
            least = np.maximum(least[:-step], least[step:])
        return words[1:][(least == rank)[1:] & joined]


def _successive_powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers; unlike ``powers`` they are not kept, as ``n`` may be a text's length."""
    factors = np.full(n, base, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors, out=factors)


def line_starts(data: np.ndarray) -> np.ndarray:
    """Where each line of a text begins."""
    return Lines(data).starts


def word_starts(data: np.ndarray, solid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word, and its size in half words; ``solid`` tells which bytes are not white space.

    In scripts without spaces between words every character stands for half a word.
    """
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    wide = np.flatnonzero(data[:-1] >= 0xE0)
    wide = wide[_UNSPACED[data[wide].astype(np.uint16) << 8 | data[wide + 1]]]
    if not len(wide):
        at = np.flatnonzero(first)
        return at, np.full(len(at), 2)
    single = np.zeros(len(data), dtype=bool)
    single[wide] = True
    # What follows such a character begins anew.
    at = np.flatnonzero(((data & 0xC0) != 0x80) & solid)
    after = np.concatenate(([False], single[at][:-1]))
    at = at[first[at] | single[at] | after]
    return at, np.where(single[at], 1, 2)


def _unspaced() -> np.ndarray:
    """By their first two bytes: Thai, Lao, Burmese, Khmer, kana and Chinese characters."""
    table = np.zeros(1 << 16, dtype=bool)
    for low, high in (0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE380, 0xE9BF), (0xEFA4, 0xEFAB), (0xF0A0, 0xF0B3):
        table[low : high + 1] = True
    return table


_UNSPACED = _unspaced()


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, number of the text, first line and end line (exclusive) of each window."""
    return windows_of(Lines.of(texts))


def windows_of(lines: Lines) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The windows that lines form, as ``windows`` returns them.

    White space does not count.  There is a shortest window from each line on and one up to each
    line, so the windows inside a passage cover all its lines.
    """
    if not lines.filled[-1]:
        return np.empty(0, np.uint64), *np.empty((3, 0), np.int64)
    starts = lines.starts
    text = np.searchsorted(lines.texts, starts, side="right") - 1
    number = np.arange(len(starts)) - np.searchsorted(starts, lines.texts)[text]
    # A text's first line may be blank.
    full = np.diff(lines.filled[np.append(starts, len(lines.filled) - 1)]) > 0
    starts, text, number, total = starts[full], text[full], number[full], lines.words[np.append(full, True)]
    n = len(starts)
    line = np.arange(n)
    until = np.maximum(line + WINDOW, np.searchsorted(total, total[:-1] + 2 * MIN_WORDS))
    since = np.minimum(line + 1 - WINDOW, np.searchsorted(total, total[1:] - 2 * MIN_WORDS, side="right") - 1)
    more = (since >= 0) & (until[np.maximum(since, 0)] != line + 1)
    whole = until <= n
    first, last = np.concatenate((line[whole], since[more])), np.concatenate((until[whole] - 1, line[more]))
    inside = text[first] == text[last]
    first, last = first[inside], last[inside]
    # Sums of lines times powers of a number; dividing by the power of the first line makes them
    # independent of where the window stands.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(lines.hashes(starts) * _successive_powers(_MULTIPLIER, n))))
    hashes = mix((sums[last + 1] - sums[first]) * _successive_powers(_INVERSE, n)[first])
    return hashes, text[first], number[first], number[last] + 1


@dataclass
class Outline:
    """What it takes to cut lines from texts without reading them again.

    ``first`` is the number of each text's first line and, at the end, of all lines.  The others tell
    for each line its first and end byte in its text, its half words, and whether a sentence begins there.
    """

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    size: np.ndarray
    opens: np.ndarray

    @classmethod
    def of(cls, lines: Lines) -> Outline:
        first = np.append(np.searchsorted(lines.starts, lines.texts), len(lines.starts))
        begins = np.repeat(lines.texts, np.diff(first))
        end = np.append(lines.starts[1:], len(lines.filled) - 1) - begins
        end[first[1:] - 1] -= 1  # the line feed after each text
        return cls(first, lines.starts - begins, end, np.diff(lines.words), lines.opens)

    @classmethod
    def of_all(cls, parts: list[Outline]) -> Outline:
        """The outline of the texts of all parts."""
        before = np.cumsum([0, *(part.first[-1] for part in parts)])
        first = [part.first[:-1] + n for part, n in zip(parts, before[:-1], strict=True)]
        columns = (np.concatenate([getattr(part, name) for part in parts]) for name in ("start", "end", "size", "opens"))
        return cls(np.concatenate([*first, before[-1:]]), *columns)

    def passages(self, text: np.ndarray, first: np.ndarray, until: np.ndarray) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """The passages that windows form: for each text with any, their first and end bytes and numbers of lines."""
        first, until = self.first[text] + first, self.first[text] + until
        order = np.argsort(first)
        first, until = first[order], np.maximum.accumulate(until[order])
        apart = first[1:] >= until[:-1]
        first, until = first[np.append(True, apart)[: len(first)]], until[np.append(apart, True)[: len(until)]]
        # The end of a text also ends a sentence.
        sentences = np.concatenate(([0], np.cumsum(np.append(self.opens, True))))
        size = np.concatenate(([0], np.cumsum(self.size)))
        passage = (sentences[until + 1] - sentences[first] - 1 >= WINDOW) | (size[until] - size[first] >= 2 * MIN_PHRASE_WORDS)
        first, until = first[passage], until[passage]
        text = np.searchsorted(self.first, first, side="right") - 1
        found = zip(text.tolist(), self.start[first].tolist(), self.end[until - 1].tolist(), (until - first).tolist(), strict=True)
        for number, rows in groupby(found, key=itemgetter(0)):
            yield number, [row[1:] for row in rows]


@dataclass
class Block:
    """The windows of some documents, equal ones together, the earliest first.

    ``document`` numbers the documents in order; rows equal in id and text share a number.  ``heads`` are the positions of the first of equal windows.
    """

    passage: np.ndarray
    text: np.ndarray
    line: np.ndarray
    until: np.ndarray
    document: np.ndarray
    heads: np.ndarray
    outline: Outline

    @classmethod
    def of(cls, texts: list[bytes], ids: np.ndarray, keys: np.ndarray) -> Block:
        parts, outlines, size, begin = [], [], 0, 0
        for i, text in enumerate(texts, 1):
            size += len(text)
            if size > GROUP_BYTES or i == len(texts):  # finding windows takes many bytes for each of text
                lines = Lines.of(texts[begin:i])
                hashes, row, first, until = windows_of(lines)
                parts.append((hashes, row + begin, first, until))
                outlines.append(Outline.of(lines))
                del lines  # its sums take many times the text's size
                size, begin = 0, i
        passage, text, line, until = (np.concatenate(column) for column in zip(*parts, strict=True))
        order = np.lexsort((keys, ids))
        changes = (np.diff(ids[order]) != 0) | (np.diff(keys[order]) != 0)
        rank = np.empty(len(texts), dtype=np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(changes)))
        document = rank[text]
        by_passage = np.argsort(passage)
        passage = passage[by_passage]
        differs = passage[1:] != passage[:-1]
        # Only equal windows need an order among themselves.
        equal = np.flatnonzero(~(np.append(True, differs) & np.append(differs, True))[: len(passage)])
        among = by_passage[equal]
        by_passage[equal] = among[np.lexsort((document[among] << 32 | line[among], passage[equal]))]
        text, line, until, document = (column[by_passage] for column in (text, line, until, document))
        heads = np.flatnonzero(np.append(True, differs)[: len(passage)])
        return cls(passage, text, line, until, document, heads, Outline.of_all(outlines))

    def bins(self, number: int) -> list[tuple[int, np.ndarray]]:
        """The heads dealt over ``number`` bins by hash, for each bin that gets any."""
        if not len(self.heads):
            return []
        dealt = (self.passage[self.heads] % np.uint64(number)).astype(np.int64)
        order = np.argsort(dealt, kind="stable")
        bounds = np.flatnonzero(np.diff(dealt[order])) + 1
        return [(int(dealt[part[0]]), part) for part in np.split(order, bounds)]

    def later(self, repeated: np.ndarray) -> np.ndarray:
        """Which windows are later occurrences, given which heads occur earlier in other blocks."""
        group = np.repeat(np.arange(len(self.heads)), np.diff(np.append(self.heads, len(self.passage))))
        first = self.heads[group]
        # What overlaps the first occurrence is part of it.
        return repeated[group] | (self.document != self.document[first]) | (self.line >= self.until[first])


_STORED = "block string, bytes long"
_DEALT = "bin long, block string, passages binary, least_id long, ids binary, text_keys binary"
_MARKS = "bin long, block string, repeated binary"


def _store_blocks(folder: str):
    """Write documents in files of bounded size, so that they can be read again block by block."""

    @frees_memory
    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        for batch in in_slices(batches, BLOCK_BYTES):
            name = uuid.uuid4().hex  # files of lost attempts are not listed
            pq.write_table(pa.Table.from_batches([batch]), f"{path}/{name}", filesystem=files, compression="zstd")
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([batch.nbytes])], names=["block", "bytes"])

    return store


def _read_block(files: fs.FileSystem, path: str) -> tuple[pa.Array, pa.Array, Block, np.ndarray, np.ndarray]:
    """The documents of a block, their texts, its windows, and the documents' ids and text keys."""
    stored = pq.read_table(path, filesystem=files).combine_chunks()
    original = stored.column("original").combine_chunks()
    text = pc.struct_field(original, "text")
    # Null ids come first.
    ids = pc.fill_null(stored.column("doc_id").cast(pa.int64()), np.iinfo(np.int64).min).to_numpy()
    keys = stored.column("text_key").to_numpy()
    return original, text, Block.of(as_bytes(text), ids, keys), ids, keys


def _deal_windows(folder: str, bins: int):
    """Each distinct window of a block with its first document, packed by bin."""

    @frees_memory
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        for name in (name for batch in batches for name in batch.column("block").to_pylist()):
            _, _, block, ids, keys = _read_block(files, f"{path}/{name}")
            rows = []
            for number, heads in block.bins(bins):
                at = block.heads[heads]
                owner = ids[block.text[at]]
                least = owner.min()
                above = (owner - least).view(np.uint64)  # also right across the whole range
                above = above.astype(np.min_scalar_type(above.max()))
                rows.append((number, name, block.passage[at].tobytes(), int(least), above.tobytes(), keys[block.text[at]].astype(np.uint16).tobytes()))
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            types = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=_names(_DEALT))

    return deal


def _mark_repeated(dealt: pa.Table) -> pa.Table:
    """For each block, as bits: which of its windows in this bin have an earlier first document elsewhere."""
    passages, ids, keys, counts = [], [], [], []
    for row in dealt.select(["passages", "least_id", "ids", "text_keys"]).to_pylist():
        passages.append(np.frombuffer(row["passages"], np.uint64))
        counts.append(len(passages[-1]))
        above = np.frombuffer(row["ids"], f"u{len(row['ids']) // counts[-1]}").astype(np.uint64)
        ids.append(above.view(np.int64) + np.int64(row["least_id"]))
        keys.append(np.frombuffer(row["text_keys"], np.uint16))
    passage, owner, key = np.concatenate(passages), np.concatenate(ids), np.concatenate(keys)
    order = np.argsort(passage)
    same = passage[order][1:] == passage[order][:-1]
    shared = order[np.append(same, False) | np.append(False, same)]
    shared = shared[np.lexsort((key[shared], owner[shared], passage[shared]))]
    begins = np.append(True, passage[shared][1:] != passage[shared][:-1])[: len(shared)]
    first = shared[np.maximum.accumulate(np.where(begins, np.arange(len(shared)), 0))]
    repeated = np.zeros(len(passage), dtype=bool)
    repeated[shared] = (owner[shared] != owner[first]) | (key[shared] != key[first])
    bits = [np.packbits(part).tobytes() for part in np.split(repeated, np.cumsum(counts)[:-1])]
    return dealt.select(["bin", "block"]).append_column("repeated", pa.array(bits, pa.binary()))


def without_lines(text: bytes, first: np.ndarray, until: np.ndarray) -> tuple[bytes, int]:
    """The text without the passages that the windows from ``first`` to ``until`` form, and how many lines went."""
    found = Outline.of(Lines.of([text])).passages(np.zeros_like(first), first, until)
    return without_passages(text, [passage for _, passages in found for passage in passages])


def without_passages(text: bytes, passages: list[tuple[int, int, int]]) -> tuple[bytes, int]:
    """The text without passages, given by first and end byte and number of lines, and how many lines went."""
    kept, at, removed = [], 0, 0
    for start, end, lines in passages:
        # A sentence begins with the space before it; without that, the words around the gap would join.
        space = end < len(text) and IS_SPACE[text[start]] and not IS_SPACE[text[end]]
        kept.append(text[at : start + int(space)])
        at, removed = end, removed + lines
    return b"".join([*kept, text[at:]]), removed


def _without_repeated(folder: str, bins: int):
    """The documents of each block, and their texts without later occurrences."""

    @frees_memory
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            original, text, block, _, _ = _read_block(files, f"{path}/{row['block']}")
            repeated, marks = np.zeros(len(block.heads), dtype=bool), {m["bin"]: m["repeated"] for m in row["marks"] or []}
            for number, heads in block.bins(bins):
                repeated[heads] = np.unpackbits(np.frombuffer(marks[number], np.uint8), count=len(heads)).astype(bool)
            later = block.later(repeated)
            texts, removed = text.to_pylist(), [0] * len(text)
            for i, passages in block.outline.passages(block.text[later], block.line[later], block.until[later]):
                left, removed[i] = without_passages(texts[i].encode(), passages)
                texts[i] = left.decode()
            columns = [original, pa.array(texts, pa.string()), pa.array(removed, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["original", "text", "removed_lines"])

    return clean


def _names(schema: str) -> list[str]:
    return [part.split()[0] for part in schema.split(", ")]


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``(original, text, removed_lines)``: each document's row, its text now, and what went.

    The first occurrence is the one with the smallest ``doc_id`` (a whole number; null first), then
    the earliest line.  Rows equal in id and text are one document and keep the same lines.  Texts of
    fewer than three lines stay as they are, and so do null and empty texts.

    Documents are written in blocks.  A block sends each of its distinct windows once, however many of its
    documents hold it, and learns which of them occurred before.
    """
    work = Workspace(docs, "passages")
    folder = make_folder(work.spark, f"{work.folder}/blocks")
    keyed = docs.select(F.struct("*").alias("original"), "doc_id", F.expr("int(pmod(xxhash64(text), 65536))").alias("text_key"))
    blocks = work.keep(keyed.mapInArrow(_store_blocks(folder), _STORED))
    tasks = int(work.spark.conf.get("spark.sql.shuffle.partitions"))
    bins = max(tasks, -(-(blocks.agg(F.sum("bytes")).first()[0] or 0) // BIN_BYTES))
    # The rows only name the blocks, so their number and not their size must decide on the tasks.
    dealt = blocks.repartition(bins, "block").mapInArrow(_deal_windows(folder, bins), _DEALT)
    marks = dealt.groupBy("bin").applyInArrow(_mark_repeated, _MARKS)
    known = work.keep(marks.groupBy("block").agg(F.collect_list(F.struct("bin", "repeated")).alias("marks")))
    schema = StructType([keyed.schema["original"], StructField("text", StringType()), StructField("removed_lines", IntegerType())])
    found = blocks.select("block").join(known, "block", "left").repartition(bins, F.hash("block"))
    return found.mapInArrow(_without_repeated(folder, bins), schema)


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents without passages that occurred before, with all their columns.

    Documents of which only white space is left are dropped.  ``n_chars``, if there is one, is
    brought up to date where a text changed.
    """
    cut = drop_repeated_passages(docs).where("removed_lines = 0 OR text RLIKE '[^ \\\\t-\\\\r]'")
    columns = []
    for name in docs.columns:
        value = F.col(f"original.`{name}`")
        if name == "text":
            value = F.col("text")
        elif name == "n_chars":
            value = F.when(F.col("removed_lines") > 0, F.length("text").cast(docs.schema[name].dataType)).otherwise(value)
        columns.append(value.alias(name))
    return cut.select(*columns)
