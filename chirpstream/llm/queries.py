"""The corpus operators applied to a folder of Parquet tables.

Each function takes a session and the folder, which holds ``documents.parquet`` (``doc_id``,
``text``, ``lang``, ``source``, ``n_chars``), ``labels.parquet`` (``doc_id``, ``toxic``) and
``pages.parquet`` (``page_id``, ``url``, ``html``).  All of them read their whole table.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpstream.llm import (
    alignment,
    bpe,
    fingerprints,
    line_dedup,
    mixing,
    near_duplicates,
    packing,
    quality,
    repetition,
    secret_scan,
    token_files,
    toxicity,
    warc,
)
from chirpstream.llm.pieces import tokenizer_file
from chirpstream.llm.text import as_bytes, in_slices
from chirpstream.session import new_run_dir
from chirpstream.sources.tables import read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: how many of each kind, where they are, and a hash of the basic ones."""
    spans = secret_scan.find_secrets(documents(spark, tables_dir))
    basic = len(secret_scan.BASE_RULES)
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size("spans") - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}")
        for rule in secret_scan.BASE_RULES
    ]
    base = secret_scan.span_text(F.filter("spans", lambda s: s["rank"] < basic))
    return spans.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), secret_scan.span_text(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without passages that occurred before, and how many lines went."""
    return line_dedup.drop_repeated_passages(documents(spark, tables_dir)).select("original.doc_id", "text", "removed_lines")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of each document and the one document to keep of it."""
    return near_duplicates.near_duplicates(documents(spark, tables_dir)).drop("text_key")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned without the labels of a held-out quarter."""
    docs = documents(spark, tables_dir)
    labels = read_table(spark, tables_dir, "labels")
    insults = toxicity.learn_insults(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))
    return toxicity.with_scores(docs, insults).select(
        "original.doc_id",
        toxicity.held_out(F.col("original.doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages written as WARC archives, as read back from them."""
    folder = new_run_dir(spark, "pages")
    warc.write_archive(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_archive(spark, folder, with_html=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, divergence from the language's usual text, and verdict for each document."""
    docs = documents(spark, tables_dir)
    return quality.judge(docs, quality.language_references(docs))


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Number and hash of each document's token ids, and the hash of the text decoded from them."""
    path = tokenizer or tokenizer_file("byte_bpe_50k.json")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single, encode = bpe.byte_pair_encoder(path)
        text_of = bpe.decoder(single)
        digits = bpe.OffsetTable([b"%d," % i for i in range(max(single.tokens | dict.fromkeys(single.specials.values())) + 1)])
        for batch in in_slices(batches):
            ids = encode(as_bytes(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(digits.join(x)[:-1]).hexdigest() for x in ids], pa.string()),
                    pa.array([hashlib.sha256(bpe.decode(text_of, x).encode()).hexdigest() for x in ids], pa.string()),
                ],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return documents(spark, tables_dir).select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def with_checksums(rows: DataFrame) -> DataFrame:
    """Replace the column ``ids`` by ``ids_crc32``, the checksum of the ids as 32-bit integers."""
    kept = [name for name in rows.columns if name != "ids"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 2 << 20):
            column = batch.column("ids")
            ids, bounds = column.flatten().to_numpy().astype("<u4"), np.asarray(column.offsets)
            bounds = bounds - bounds[0]
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), pa.array(sums, pa.int64())], names=[*kept, "ids_crc32"])

    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema if field.name != "ids")
    return rows.mapInArrow(check, f"{schema}, ids_crc32 long")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    packed = packing.pack_documents(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))
    return with_checksums(packed).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, and how alike they are.

    The second half of the edited version is the beginning of the next document in descending
    order of ids.
    """
    docs = documents(spark, tables_dir)
    surprise = fingerprints.byte_surprise(docs)
    return fingerprints.with_next_text(docs).mapInArrow(_edited_pairs(surprise), EDITED_SCHEMA)


EDITED_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def _edited_pairs(surprise: np.ndarray):
    import base64

    def compare(text: str, own: bytes, following: str, theirs: bytes) -> tuple:
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        made = fingerprints.digest(edited.encode(), surprise)
        return (
            len(text),
            hashlib.sha256(edited.encode()).hexdigest(),
            base64.b64encode(own).decode(),
            base64.b64encode(made).decode(),
            fingerprints.likeness(own, made),
            fingerprints.likeness(own, theirs),
        )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in EDITED_SCHEMA.split(", ")]
        types = [{"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[part.split()[1]] for part in EDITED_SCHEMA.split(", ")]
        waiting = None
        for batch in in_slices(batches):
            rows = []
            for row in batch.to_pylist():
                text = row["text"]
                own = fingerprints.digest(text.encode(), surprise)
                if waiting is not None:
                    rows.append((waiting[0], *compare(*waiting[1:], text, own)))
                # The first repeated document ends a range; further ones share its id.
                waiting = None if row["last"] else (row["doc_id"], text, own)
            columns = list(zip(*rows, strict=True)) or [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return describe


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents' token ids written to compact files, as read back from them."""
    folder = new_run_dir(spark, "token-ids")
    token_files.write_token_files(documents(spark, tables_dir), folder, tokenizer_file("word_bpe_49k.json"))
    stored = token_files.read_token_files(spark, folder, digest=lambda ids: zlib.crc32(ids.astype("<u4")))
    return stored.withColumnRenamed("ids", "ids_crc32")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document, next to its source's size and target."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("words")
    mixed = mixing.mix_sources(documents(spark, tables_dir).select("doc_id", "source", words), F.col("words"))
    return mixed.select("original.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer correspond in each document."""
    return alignment.align_tokens(
        documents(spark, tables_dir),
        tokenizer_file("byte_bpe_50k.json"),
        tokenizer_file("piece_bpe_32k.model"),
        render=lambda groups: hashlib.sha256(groups).hexdigest(),
    ).withColumnRenamed("groups", "groups_sha256")


def run_summary(docs: DataFrame) -> DataFrame:
    """Periodic runs of each document: their number and hash, the one repeated most, and the hash of the collapsed text.

    The run repeated most has the greatest length for its period; of equal ones the first, then the
    one with the shortest period.  Documents without runs have nulls there.
    """

    def order(a, b):
        more = a["length"] * b["period"] - b["length"] * a["period"]
        later = F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
        return F.signum(F.when(more != 0, -more).otherwise(later)).cast("int")

    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    described = repetition.periodic_runs(docs).withColumn("most", F.get(F.array_sort("runs", order), F.lit(0)))
    return described.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
