"""Tokens, packing and archives: exact round trips and agreement with the tokenizers library."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from chirpstream.llm import bpe, packing, pieces, queries, token_files, warc

ODD = [
    "", "  a  b ", "a\n\n b", "don't it's 'tis x'y", "tab\t\tz \n", " <|endoftext|>  q", "a  <|endoftext|> b", "é,à. ÀÉ×÷ 1,234.5",
    "日本語 テスト　x", "no break", "a\x1cb", "😀😀 a😀b…,x", "\r\n\r\nx  ", "ſ İ K", "aaaaaaaaaaaaaaaaaaaa", "x" * 3000,
]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(1)
    return ODD + ["".join(rng.choice(" \n\t'.,ab1éÉ ß¿$_日s=-thein") for _ in range(rng.randrange(80))) for _ in range(400)]


@pytest.mark.parametrize("name, make", [
    ("byte_bpe_50k.json", pieces.library_encoder), ("byte_bpe_50k.json", pieces.byte_level_encoder),
    ("byte_bpe_50k.json", lambda path: bpe.BytePairEncoder(path).whole_texts()), ("word_bpe_49k.json", pieces.library_encoder),
])
def test_ids_equal_the_librarys(texts, name, make):
    path = pieces.tokenizer_file(name)
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in make(path)([t.encode() for t in texts])] == want


def test_decoding_gives_the_text_back(texts):
    encoder = bpe.BytePairEncoder(pieces.tokenizer_file("byte_bpe_50k.json"))
    table = bpe.decoder(encoder)
    assert [bpe.decode(table, np.array(encoder.encode_text(t), dtype=np.int64)) for t in texts] == texts


def test_packed_integers_round_trip():
    rng = random.Random(2)
    for values in ([], [0], [1] * 500, [2**63, 1, 2**60 - 1, 2**60], [rng.getrandbits(rng.randrange(1, 65)) for _ in range(3000)]):
        array = np.array(values, dtype=np.uint64)
        assert token_files.unpack(*token_files.pack(array)).tolist() == values


def test_fullest_choice_equals_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        lengths = [rng.randrange(1, 30) for _ in range(rng.randrange(1, 9))]
        counts = {n: lengths.count(n) for n in lengths}
        chosen = packing.fullest(counts, 40)
        sums = {max(lengths)}
        rest = sorted(lengths)[:-1]
        for n in rest:
            sums |= {s + n for s in sums if s + n <= 40}
        assert sum(n * k for n, k in chosen.items()) == max(sums)
        assert all(k <= counts[n] for n, k in chosen.items())


def test_packing_places_every_id_once(documents):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(["a", "bee", "sea"]) for _ in range(rng.choice([0, 3, 40, 900, 5000])))) for i in range(60)]
    rows += [(None, None), (3, "again"), (3, "again")]
    tokenizer = pieces.tokenizer_file("byte_bpe_50k.json")
    found = packing.pack_documents(documents(*rows), tokenizer).collect()
    encoder = Tokenizer.from_file(tokenizer)
    want = sorted(token for _, text in rows for token in encoder.encode(text or "", add_special_tokens=False).ids + [1])
    assert sorted(token for row in found for token in row["ids"]) == want
    places = sorted((row["sequence_id"], row["offset"], row["length"]) for row in found)
    for (sequence, offset, length), following in zip(places, places[1:] + [(None, 0, 0)]):
        assert offset + length <= packing.WINDOW
        assert following[1] == (offset + length if following[0] == sequence else 0)


def test_token_files_round_trip(spark, documents, tmp_path):
    rows = [(i * 7 % 50, f"Document {i} has words" * (i % 4)) for i in range(50)] + [(None, "no id"), (60, None)]
    path = pieces.tokenizer_file("word_bpe_49k.json")
    folder = f"file://{tmp_path}/ids"
    token_files.write_token_files(documents(*rows), folder, path, file_bytes=200)
    found = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    encoder, start = Tokenizer.from_file(path), 0
    for row, (doc_id, text) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0])), strict=True):
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row["doc_id"], row["start"], row["ids"]) == (doc_id, start, ids)
        start += len(ids)


def test_checksums_are_made_where_token_files_are_read(spark, documents, tmp_path):
    """Passing all ids on to a second Python worker would take several times the memory."""
    rows = [(None, "no id"), *((i, f"Document {i} has words" * (i % 4)) for i in range(20)), (60, None)]
    documents(*rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.token_id_files(spark, str(tmp_path))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    encoder, start = Tokenizer.from_file(pieces.tokenizer_file("word_bpe_49k.json")), 0
    for row, (doc_id, text) in zip(found.orderBy("start").collect(), rows, strict=True):
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [1]
        checksum = zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        assert (row["doc_id"], row["start"], row["n_tokens"], row["ids_crc32"]) == (doc_id, start, len(ids), checksum)
        start += len(ids)


def test_archive_round_trip(spark, tmp_path):
    long = "<p>same</p>" * 200
    pages = [(1, "http://a/é x", long), (2, "http://b", long), (3, None, "small"), (4, "http://c", "small"), (5, "u", None), (None, "u", long), (9, "http://d", long)]
    folder = f"file://{tmp_path}/pages"
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = warc.write_archive(frame, folder, roll_bytes=500)
    assert files.count() > 1
    found = {row["page_id"]: row for row in warc.read_archive(spark, folder).collect()}
    for page_id, _, html in pages:
        row, payload = found[page_id], (html or "").encode()
        refers_to = 9 if page_id in (1, 2) else None
        assert (row["record_type"], row["refers_to"]) == ("revisit" if refers_to else "response", refers_to)
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row["html"] == (None if refers_to else html or "")


def test_empty_tables_have_no_files(spark, documents, tmp_path):
    none = documents((1, "a")).where("doc_id > 1")
    folder = f"file://{tmp_path}/none"
    token_files.write_token_files(none, folder, pieces.tokenizer_file("word_bpe_49k.json"))
    assert token_files.read_token_files(spark, folder).collect() == []
    assert packing.pack_documents(none, pieces.tokenizer_file("byte_bpe_50k.json")).collect() == []
