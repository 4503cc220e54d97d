"""Honouring deletion notices: posts that their authors deleted must go.

A notice is a message ``{"delete": {"status": {"id": ...}}}``.  It can arrive
before or after copies of its post, so deleted ids are kept and applied to
everything that is stored later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpstream.functions.decode import decode_frame


def deleted_ids(messages: DataFrame) -> DataFrame:
    """The distinct post ids that deletion notices among ``messages(value)`` name, as ``id``."""
    decoded = decode_frame(messages.select("value"), carry=[], with_deletions=True)
    return decoded.where("deleted_id IS NOT NULL").select(F.col("deleted_id").alias("id")).distinct()


def without_deleted(rows: DataFrame, deleted: DataFrame) -> DataFrame:
    """Rows whose ``id`` was not deleted; rows without an id stay."""
    return rows.join(deleted, "id", "left_anti").select(*rows.columns)


def purge_lines(lines: DataFrame, deleted: DataFrame) -> DataFrame:
    """Archive lines ``(file_name, line_no, line)`` without those that hold a deleted post."""
    decoded = decode_frame(lines, value="line", carry=["file_name", "line_no"])
    return without_deleted(decoded, deleted).select("file_name", "line_no", "line")


def purge_files(lines: DataFrame, deleted: DataFrame) -> DataFrame:
    """The archive files that hold a deleted post, as lines without those of deleted posts.

    The other files need not be written again.
    """
    decoded = decode_frame(lines, value="line", carry=["file_name", "line_no"])
    touched = decoded.join(deleted, "id", "left_semi").select("file_name").distinct()
    return purge_lines(lines.join(touched, "file_name", "left_semi"), deleted)
