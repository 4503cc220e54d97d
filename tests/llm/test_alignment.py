"""Alignment of two tokenizers, against one text at a time without chunks or blocks."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chirpstream.llm import alignment, queries
from chirpstream.llm.pieces import byte_alphabet, tokenizer_file

TEXTS = [
    "The quick brown fox, and 12345 others.\n\n  They're   unbelievably fast!  ",
    " leading space", "trailing space ", "  ", " ", "a", "\n", "tabs\tand\r\nlines \n x",
    "<s> special </s> <unk> <|endoftext|> strings <0x0A>", "wide space  and 　 more\u0085 x",
    "日本語 の テキスト と émigré naïve Straße", "🙂🙂 🙃", "changed ▁ mark", "\x00 \x1c x \x7f y", "word " * 3000,
]


@pytest.fixture(scope="module")
def sides():
    a, b = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    return a, b


def align(text, a, b):
    """Groups and links of a text by its tokens' ends."""
    alphabet, whole = byte_alphabet(), (" " + (text or "")).encode()
    a_ids, b_ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
    a_bytes = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
        return [], [], "", []
    spans = []
    for parts in (a_bytes, b_bytes):
        at, found = 0, []
        for part in parts:
            found.append((at, at + len(part)))
            at += len(part)
        spans.append(found)
    common = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
    groups, links, i, j = [], [], 0, 0
    for end in common:
        first = i, j
        while i < len(a_ids) and spans[0][i][1] <= end:
            i += 1
        while j < len(b_ids) and spans[1][j][1] <= end:
            j += 1
        groups.append(",".join(map(str, a_ids[first[0] : i])) + "|" + ",".join(map(str, b_ids[first[1] : j])))
        links += [
            (a_ids[x], b_ids[y]) for x in range(first[0], i) for y in range(first[1], j)
            if spans[0][x][0] < spans[1][y][1] and spans[1][y][0] < spans[0][x][1]
        ]
    return a_ids, b_ids, ";".join(groups), links


def expected(rows, sides):
    found = [(i, *align(text, *sides)) for i, text in rows]
    counts = Counter(pair for *_, links in found for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    return sorted(
        (-1 if i is None else i, len(a), len(b), groups.count("|"), len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links), groups)
        for i, a, b, groups, links in found
    )


@pytest.mark.parametrize("block_bytes", [4 << 20, 1000])
def test_alignment_equals_that_of_single_texts(documents, sides, monkeypatch, block_bytes):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block_bytes)
    rows = [*enumerate(TEXTS * 2), (3, TEXTS[3]), (500, None), (501, ""), (None, "no id")]
    found = alignment.align_tokens(documents(*rows).repartition(3), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    assert sorted((-1 if r[0] is None else r[0], *r[1:]) for r in found.collect()) == expected(rows, sides)


def test_empty_tables(documents):
    docs = documents((1, "a"), (2, None))
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    assert alignment.align_tokens(docs.where("doc_id > 2"), *files).collect() == []
    assert [tuple(r) for r in alignment.align_tokens(docs.where("doc_id = 2"), *files).collect()] == [(2, 0, 0, 0, 0, 0, 0, "")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alignment_of_the_stored_documents(spark, data_root, sides, folder):
    path = os.path.join(data_root, folder)
    rows = [(r["doc_id"], r["text"]) for r in queries.documents(spark, path).collect()]
    hashed = [(*r[:-1], hashlib.sha256(r[-1].encode()).hexdigest() if r[-1] else "") for r in expected(rows, sides)]
    assert sorted((-1 if r[0] is None else r[0], *r[1:]) for r in queries.tokenizer_alignment(spark, path).collect()) == sorted(hashed)


def test_memory_starts_afresh(sides):
    small = alignment.Aligner(tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), capacity=3)
    for text in TEXTS[:6]:
        chunks, _ = small.chunks([text.encode()])
        assert b"".join(small.labels[k] for k in chunks).decode()[:-1] == align(text, *sides)[2]
