"""Small text files in the store that Spark reads and writes, through Hadoop's file system."""

from __future__ import annotations

import threading
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# A local disk tests for a file and renames to it in two steps; threads of one session take turns.
_RENAMING = threading.Lock()


def _located(spark: SparkSession, path: str):
    """The path and its file system."""
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located, located.getFileSystem(spark._jsc.hadoopConfiguration())


def entries(spark: SparkSession, folder: str) -> list[str]:
    """Names in ``folder``; none when it does not exist."""
    path, files = _located(spark, folder)
    return [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []


def count_entries(spark: SparkSession, folder: str) -> int:
    path, files = _located(spark, folder)
    return len(files.listStatus(path)) if files.exists(path) else 0


def read_text(spark: SparkSession, path: str) -> str:
    path, files = _located(spark, path)
    stream = files.open(path)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a new file; False, and nothing changed, when ``path`` exists already.

    The text is written under another name beside the folder and then renamed,
    so nobody ever sees a part of it, and of several writers one succeeds.
    """
    java, gateway = spark._jvm.org.apache.hadoop.fs, spark.sparkContext._gateway
    target, files = _located(spark, path)
    draft = java.Path(f"{target.getParent()}-drafts/{uuid.uuid4().hex}")
    stream = files.create(draft, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    files.mkdirs(target.getParent())
    never_overwrite = gateway.new_array(getattr(java, "Options$Rename"), 0)
    with _RENAMING:
        try:
            java.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration()).rename(draft, target, never_overwrite)
        except Py4JJavaError:
            if files.exists(target):
                return False
            raise
    return True
