"""Operators that judge or rewrite texts, against plain statements of their rules."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chirpstream.llm import fingerprints, line_dedup, near_duplicates, packing, quality, secret_scan, text, token_files, toxicity
from chirpstream.llm.pieces import tokenizer_file

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(words))


# Secrets and keys in these tests are made up.
SECRET_TEXTS = [
    "", None, "token=token:abcdef1", "API_KEY : 'abc.def/12' é😀 password=\"short\" passwd=longer_1", "AKIA" + "Z9" * 10,
    "deadbeef" * 4 + " x " + "0123456789abcdef" * 2, "Secret=" + "a" * 5, "secret\n=abcdefgh", "x" * 5000 + " token=" + "q" * 40,
]


def spans(text: str | None) -> str:
    any_case = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_key", "apikey"))
    assign = rf"""({any_case})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end(), "assign") for m in re.finditer(assign, text or "") if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


def test_secret_spans(documents):
    docs = documents(*enumerate(SECRET_TEXTS), (None, SECRET_TEXTS[3]), (3, SECRET_TEXTS[3]))
    found = secret_scan.find_secrets(docs, secret_scan.BASE_RULES).select("doc_id", secret_scan.span_text(F.col("spans"))).collect()
    want = [(i, spans(t)) for i, t in enumerate(SECRET_TEXTS)] + [(None, spans(SECRET_TEXTS[3])), (3, spans(SECRET_TEXTS[3]))]
    assert Counter(map(tuple, found)) == Counter(want)


def test_masking_keeps_columns_and_clean_texts(documents):
    docs = documents((1, "all token=abcdef12 good"), (2, "a clean text"), (3, None))
    masked = secret_scan.mask_secrets(docs)
    assert masked.columns == docs.columns
    assert {r["doc_id"]: (r["text"], r["n_chars"]) for r in masked.collect()} == {1: ("all <assign> good", 17), 2: ("a clean text", 12), 3: (None, 0)}


def test_private_keys_are_masked_whole(documents):
    # Made-up keys.
    rng = random.Random(2)
    lines = ["".join(rng.choice("ABCxyz019+/") for _ in range(64)) for _ in range(30)] + ["Qx9+Zw=="]
    begin, end, body = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", "\n".join(lines)
    texts = [
        f"a {begin}\n{body}\n{end}\nb", f"secret: {begin}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n{body}\n{end} b",
        f"a {begin}\n{body}\nand more text", f'"{begin}\\n{"\\n".join(lines)}\\n{end}\\n"', f"the line {begin} opens a key", f"{begin}\n" + "\n".join(lines[:-1] * 3000),
    ]
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(documents(*enumerate(texts))).collect()}
    assert masked == dict(enumerate([
        "a <private_key>\nb", "secret: <private_key> b", "a <private_key>\nand more text", '"<private_key>\\n"', "the line <private_key> opens a key", "<private_key>",
    ]))
    header = r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
    assert set(secret_scan.trigram_query(secret_scan.PRIVATE_KEY)) == set(secret_scan.trigram_query(header))


def test_trigram_queries_demand_what_matches_hold():
    assert secret_scan.trigram_query("[0-9a-f]{24,}") == []
    (clause,) = secret_scan.trigram_query("(abcd|bcde)x*")
    assert clause == {frozenset({"abc", "bcd"}), frozenset({"bcd", "cde"})}


def test_repeated_passages_leave_their_first_occurrence(documents):
    rng = random.Random(3)
    passage = "\n".join(prose(rng, 20) for _ in range(4)) + "\n"
    own = [prose(rng, 30) + "\n" for _ in range(3)]
    docs = documents((5, own[0] + passage), (2, passage + own[1]), (9, own[2] + passage + own[2]), (10, ""), (11, None), (12, passage), (12, passage))
    result = line_dedup.without_repeated_passages(docs)
    assert result.columns == docs.columns
    assert Counter((r["doc_id"], r["text"]) for r in result.collect()) == Counter(
        [(5, own[0]), (2, passage + own[1]), (9, own[2] + own[2]), (10, ""), (11, None)]
    )


@pytest.mark.parametrize("block_bytes", [200, 5000, 8 << 20])
def test_later_occurrences_go_however_documents_are_divided(documents, monkeypatch, block_bytes):
    monkeypatch.setattr(line_dedup, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(line_dedup, "BIN_BYTES", 2000)
    rng = random.Random(12)
    passages = ["".join(prose(rng, 9) + ".\n" for _ in range(4)) for _ in range(6)]
    rows, seen, want = [], set(), []
    for i in range(-20, 40):
        text, left = "", ""
        for part in rng.sample(passages, rng.randrange(3)) + [prose(rng, 30) + ".\n"]:
            text += part
            left += part if part not in passages or part not in seen else ""
            seen.add(part)
        rows += [(i * 1000, text)] * rng.choice([1, 1, 2])
        want += [(i * 1000, left)] * (len(rows) - len(want))
    assert Counter(want) == Counter(
        (r["original"]["doc_id"], r["text"]) for r in line_dedup.drop_repeated_passages(documents(*rng.sample(rows, len(rows))).repartition(4)).collect()
    )


def test_repeated_passages_of_short_lines(documents):
    rng = random.Random(4)
    verse = "\n".join(prose(rng, 1) for _ in range(40)) + "\n"
    # Made-up text in a script without spaces.
    chinese = "\n".join("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(9)) for _ in range(5)) + "\n"
    own, other = ("\n".join(prose(rng, 1) for _ in range(40)) + "\n" for _ in range(2))
    docs = documents((1, verse), (2, own + verse), (3, chinese), (4, chinese + other), (5, verse), (6, "Yes.\nNo.\nYes.\n"), (7, "Yes.\nNo.\nYes.\n"))
    result = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_passages(docs).collect()}
    assert result == {1: verse, 2: own, 3: chinese, 4: other, 6: "Yes.\nNo.\nYes.\n", 7: "Yes.\nNo.\nYes.\n"}


def test_any_fifty_repeated_words_are_found():
    rng = random.Random(6)
    for stops in [0, 0.05, 0.2] * 100:
        def words(n):
            return "".join(w + (". " if rng.random() < stops else " ") for w in prose(rng, n).split())

        passage = words(50)
        texts = [(words(30) + passage + words(30)).encode() for _ in range(2)]
        hashes, text, first, until = line_dedup.windows(texts)
        common = np.isin(hashes, np.intersect1d(hashes[text == 0], hashes[text == 1])) & (text == 1)
        left, lines = line_dedup.without_lines(texts[1], first[common], until[common])
        assert lines and len(left.split()) <= 110 - 32


def test_cutting_reads_lines_as_often_for_many_texts_as_for_few(monkeypatch, tmp_path):
    rng = random.Random(14)
    passage = "".join(prose(rng, 12) + ".\n" for _ in range(4))
    calls, word_starts = [], line_dedup.word_starts
    monkeypatch.setattr(line_dedup, "word_starts", lambda *args: calls.append(True) or word_starts(*args))
    folder, needed = tmp_path.as_uri(), []
    for n in 5, 50:
        own = [prose(rng, 20) + ".\n" for _ in range(n)]
        docs = pa.table({"original": [{"text": passage + text} for text in own], "doc_id": range(n), "text_key": range(n)})
        (stored,) = line_dedup._store_blocks(folder)(iter(docs.to_batches()))
        marks = line_dedup._mark_repeated(pa.Table.from_batches(line_dedup._deal_windows(folder, 1)(iter([stored]))))
        block = pa.RecordBatch.from_pylist([{"block": stored["block"][0].as_py(), "marks": marks.select(["bin", "repeated"]).to_pylist()}])
        calls.clear()
        (cleaned,) = line_dedup._without_repeated(folder, 1)(iter([block]))
        needed.append(len(calls))
        assert cleaned["text"].to_pylist() == [passage + own[0], *own[1:]]
    assert needed[0] == needed[1]


@pytest.mark.parametrize("sample", ["one", "Hi there.  You\n\n and I", " \n é. ü! ñ? 日本 x"])
def test_words_hash_alike_alone_and_from_running_sums(sample):
    data = line_dedup.as_array(sample.encode())
    first = [m.start() for m in re.finditer(rb"\S+", sample.encode())]
    assert line_dedup.Lines(data).hashes(np.array(first)).tolist() == text.word_hashes(data).tolist()


def test_repeated_passage_inside_a_long_sentence(documents):
    rng = random.Random(8)
    passage, phrase = prose(rng, 53), prose(rng, 15)
    texts = {i: f"{prose(rng, 40)} {phrase} {prose(rng, 40)} {passage} {prose(rng, 40)}" for i in range(2)}
    result = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_passages(documents(*texts.items())).collect()}
    assert result[0] == texts[0] and phrase in result[1]
    before, after = texts[1].split(passage)
    assert result[1].startswith(before) and result[1].endswith(after)
    assert len(result[1].split()) <= len(texts[1].split()) - 32
    assert set(result[1].split()) <= set(texts[1].split())


def jaccard_groups(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return group


def test_near_duplicate_groups(documents):
    rng = random.Random(5)
    texts: dict[int, str | None] = {0: None, 1: "", 2: "one two", 3: "One  two"}
    for base in range(4, 10):
        words = prose(rng, 120).split()
        for copy in range(6):
            changed = [w if rng.random() > 0.012 * copy else "x" for w in words]
            texts[base * 10 + copy] = " ".join(changed)
    found = near_duplicates.near_duplicates(documents(*texts.items())).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == jaccard_groups(texts)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)
    kept = near_duplicates.drop_near_duplicates(documents(*texts.items(), (2, "one two")))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(jaccard_groups(texts).values()))


def test_many_copies_on_both_sides_of_the_threshold(documents):
    rng = random.Random(11)
    original, texts = prose(rng, 100).split(), {}
    for copy in range(80):
        changes = rng.choice((2, 3, 5, 8))
        places = set(rng.sample(range(100), changes))
        texts[copy] = " ".join(f"new{rng.random()}" if at in places else word for at, word in enumerate(original))
    docs, groups = documents(*texts.items()), jaccard_groups(texts)
    assert 1 < len(set(groups.values())) < 80
    for rule in near_duplicates.Similarity(), near_duplicates.Similarity(block_rows=7):
        assert {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs, rule).collect()} == groups


def test_toxic_words_are_learned_and_read_in_context(spark, documents):
    rng = random.Random(7)
    rows = [(i, prose(rng, 40) + (" you grumblefoot." if i % 5 == 0 else ".")) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(150)], "doc_id long, toxic int")
    insults = toxicity.learn_insults(documents(*rows), labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.with_scores(documents(*rows, (900, None)), insults).select("original.doc_id", "score").collect()}
    assert all((scores[i] >= 0.3) == (i % 5 == 0) for i in range(150, 200))
    assert scores[900] == 0
    grammar = toxicity.Grammar({"grumblefoot$": 3.0})
    assert grammar.score("She is not a grumblefoot.") < 0.3 < grammar.score("a grumblefoot")
    assert grammar.score("He said she is a grumblefoot.") < grammar.score("you grumblefoot")
    assert grammar.score("we will hurt you") > 0.3 > grammar.score("it may hurt")


def test_words_that_are_toxic_only_when_repeated(spark, documents):
    """Made-up word: ordinary texts hold it once, toxic ones in several forms."""
    rng = random.Random(19)
    ends = ["", "s", "ish", "ery", "ling"]
    toxic = {i: " ".join(f"{prose(rng, 9)} murkle{end}" for end in rng.sample(ends, 3)) for i in range(0, 400, 8)}
    rows = [(i, toxic.get(i, prose(rng, 30) + (" murkle" if i % 3 == 0 else ""))) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in range(300)], "doc_id long, toxic int")
    twice = labels.unionByName(labels)
    insults = toxicity.learn_insults(documents(*rows), labels)
    assert insults and insults == toxicity.learn_insults(documents(*reversed(rows)), twice)
    scores = {r["doc_id"]: r["score"] for r in toxicity.with_scores(documents(*rows), insults).select("original.doc_id", "score").collect()}
    assert all((scores[i] >= toxicity.THRESHOLD) == (i in toxic) for i in range(300, 400))


def test_no_labels_no_insults(spark, documents):
    assert toxicity.learn_insults(documents((1, "a")), spark.createDataFrame([], "doc_id long, toxic int")) == {}


def test_quality_counts_and_verdicts(documents):
    rng = random.Random(9)
    usual = {i: ". ".join(prose(rng, 12) for _ in range(12)) for i in range(40)}
    odd = {100: " | ".join("%%%" for _ in range(200)), 101: "a b c " * 60, 102: "too short", 103: None, 104: ""}
    docs = documents(*usual.items(), *odd.items())
    found = {r["doc_id"]: r for r in quality.judge(docs, quality.language_references(docs)).collect()}
    assert all(found[i]["kept"] for i in usual) and not any(found[i]["kept"] for i in odd)
    assert (found[101]["n_words"], found[101]["n_repeat_words"], found[103]["n_words"]) == (180, 180, 0)


def test_rare_languages_are_not_held_against_the_others(documents):
    rng = random.Random(10)

    def russian(words):  # made-up words
        return " ".join("".join(chr(rng.randrange(0x430, 0x450)) for _ in range(6)) for _ in range(words))

    # The rare language has less than a thousandth of all words.
    usual = [(i, ". ".join(prose(rng, 12) for _ in range(300))) for i in range(60)]
    docs = documents(*usual, (100, russian(120)), (101, russian(120)), (102, russian(20)), (103, "%| " + "%%|| ## 12 " * 20 + prose(rng, 90)))
    lang = F.when(F.col("doc_id") == 101, None).when(F.col("doc_id").isin(100, 102), "ru").otherwise("en")
    docs = docs.withColumn("lang", lang)
    found = {r["doc_id"]: r for r in quality.judge(docs, quality.language_references(docs)).collect()}
    assert [found[i]["kept"] for i in range(100, 104)] == [True, True, False, False]
    assert found[100]["character_distance"] is None and found[103]["character_distance"] > quality.MAX_CHARACTER_DISTANCE
    assert all(found[i]["kept"] and found[i]["character_distance"] is not None for i, _ in usual)


def test_empty_tables(documents, spark):
    docs = documents((1, "a")).where("doc_id > 1")
    assert line_dedup.without_repeated_passages(docs).collect() == []
    assert near_duplicates.near_duplicates(docs).collect() == []
    assert secret_scan.find_secrets(docs).collect() == []
    assert quality.judge(docs, quality.language_references(docs)).collect() == []
    assert fingerprints.with_next_text(docs).collect() == []


def test_fingerprints_tell_edits_from_other_texts(documents):
    rng = random.Random(11)
    texts = [prose(rng, 400) for _ in range(20)]
    surprise = fingerprints.byte_surprise(documents(*enumerate(texts)))
    made = [fingerprints.digest(t.encode(), surprise) for t in texts]
    for i in range(1, 20):
        edited = fingerprints.digest((texts[i][: len(texts[i]) // 2] + texts[i - 1][len(texts[i - 1]) // 2 :]).encode(), surprise)
        assert fingerprints.likeness(made[i], edited) > 0.3 > fingerprints.likeness(made[i], made[i - 1]) + 0.1
    assert fingerprints.likeness(made[0], made[0]) == 1 and fingerprints.digest(b"", surprise) == b""


def test_every_document_meets_its_successor(documents):
    rows = [(i, f"text {i}") for i in range(0, 90, 3)] + [(6, "again"), (None, "no id")]
    placed = defaultdict(list)
    for part in fingerprints.with_next_text(documents(*rows)).rdd.glom().collect():
        for row in part:
            placed[row["range"]].append(row)
    pairs = [(a["doc_id"], b["doc_id"]) for rows_ in placed.values() for a, b in zip(rows_, rows_[1:]) if not a["last"]]
    order = sorted((i for i, _ in rows if i is not None), reverse=True) + [None]
    assert Counter(pairs) == Counter(zip(order, order[1:] + order[:1]))


@pytest.mark.parametrize("text", ["", "a", "Hi.  There!\n\n x", " \n a. b. c. d", "é. ü! ñ? 日本"])
def test_lines_cover_the_text(text):
    data = line_dedup.as_array(text.encode())
    starts = line_dedup.line_starts(data)
    assert not text or (starts[0] == 0 and list(starts) == sorted(set(starts.tolist())))


def test_tasks_give_back_freed_memory(monkeypatch, tmp_path):
    released = []
    monkeypatch.setattr(text.pa, "system_memory_pool", lambda: SimpleNamespace(release_unused=lambda: released.append(True)))
    rule, folder = near_duplicates.Similarity(), tmp_path.as_uri()
    tasks = [
        toxicity._count_terms,
        line_dedup._store_blocks(folder), line_dedup._deal_windows(folder, 1), line_dedup._without_repeated(folder, 1),
        near_duplicates._sets(rule), near_duplicates._items(rule), near_duplicates._links_across(rule),
        packing._pieces(tokenizer_file("byte_bpe_50k.json"), 2048, 1), token_files._reader(folder, None),
    ]
    for number, task in enumerate(tasks, 1):
        list(task(iter([])))
        assert len(released) == number
