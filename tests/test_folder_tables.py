"""Streams read tables stored as one file and as folders of part files alike."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from chirpstream.functions.decode import decode_frame
from chirpstream.sources.tables import post_messages
from chirpstream.streaming.minute_counts import MinuteCountUpserter, create_table, read_table


@pytest.fixture(scope="module")
def folders(spark, small_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("folders")
    for name in os.listdir(small_dir):
        if name in ("post_messages.parquet", "archive_lines.parquet"):
            spark.read.parquet(f"{small_dir}/{name}").repartition(3).write.parquet(str(root / name))
        else:
            os.symlink(f"{small_dir}/{name}", root / name)
    return str(root)


def test_text_that_closes_the_wrapping_array_is_malformed(spark):
    # Deliberately broken messages, made up for the test.
    values = ['{"id":1},{"id":2}]', '{"id":1},0] junk', '{"id":1}']
    rows = decode_frame(spark.createDataFrame([(v,) for v in values], "value string")).collect()
    assert {row["value"]: row["reason"] for row in rows} == {values[0]: "malformed", values[1]: "malformed", values[2]: None}


@pytest.mark.parametrize("text", ["1.0", "1.50", "1e5", "-2.5E-3", "7", "-0", "123456789012345678901234567890", "true"])
def test_number_as_language_keeps_its_text(spark, text):
    value = '{"user":{"lang":"en"},"lang" : %s}' % text
    (row,) = decode_frame(spark.createDataFrame([(value,)], "value string")).collect()
    assert row["lang"] == text


def test_one_large_row_group_is_decoded_by_several_tasks(spark, small_dir, tmp_path):
    path = str(tmp_path / "post_messages.parquet")
    spark.read.parquet(f"{small_dir}/post_messages.parquet").coalesce(1).write.parquet(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")  # many splits, of which one holds the row group
    try:
        spread = post_messages(spark, str(tmp_path))
        assert spread.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_blank_minute_labels_survive_later_batches(spark, tmp_path):
    table = str(tmp_path / "minutes")
    create_table(spark, table)
    schema = "minutes string, hashtags string, cnt long"
    upsert = MinuteCountUpserter(table)
    upsert(spark.createDataFrame([("", "a", 1), ("", "b", 1)], schema), 0)
    upsert(spark.createDataFrame([("", "a", 2)], schema), 1)
    assert {tuple(r)[:3] for r in read_table(spark, table).collect()} == {("", "a", 2), ("", "b", 1)}
