"""Folders on whatever file system their path names, through Hadoop's FileSystem API."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def exists(spark: SparkSession, path: str) -> bool:
    files, folder = _open(spark, path)
    return files.exists(folder)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder; none if it is missing."""
    files, folder = _open(spark, path)
    return [entry.getPath().getName() for entry in files.listStatus(folder)] if files.exists(folder) else []


def make_folder(spark: SparkSession, path: str) -> str:
    """Create ``path`` if it is missing, so that a table without rows can be read; returns it."""
    files, folder = _open(spark, path)
    files.mkdirs(folder)
    return path


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process wrote."""
    files, folder = _open(spark, path)
    files.delete(folder, True)
