"""Input fingerprints from file metadata (path, size, modification time).

Listing file metadata costs one call per folder and never reads the data,
so checking whether an input changed stays cheap on very large tables.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import SparkSession


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def file_listing(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, size, mtime) of every file under ``path``, sorted; empty if it does not exist."""
    fs, hpath = hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        st = it.next()
        out.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return sorted(out)


def fingerprint(spark: SparkSession, paths: list[str], params: dict | None = None) -> str:
    """A digest of the files under ``paths`` and of ``params``."""
    payload = {"files": [file_listing(spark, p) for p in paths], "params": params or {}}
    return hashlib.sha256(json.dumps(payload, sort_keys=True, default=str).encode()).hexdigest()[:32]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file (a manifest or a marker) through the Hadoop file system.

    The file appears whole or not at all: it is written under another name and
    renamed, so a stop in between leaves no half-written record.
    """
    fs, hpath = hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    draft = jvm.org.apache.hadoop.fs.Path(hpath.getParent(), f".{hpath.getName()}.{uuid.uuid4().hex}")
    out = fs.create(draft, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(draft), fs.makeQualified(hpath), options)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 text file, or None if it is absent."""
    fs, hpath = hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        data = stream.readAllBytes()
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path`` (empty if it does not exist)."""
    fs, hpath = hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    names = (st.getPath().getName() for st in fs.listStatus(hpath))
    return sorted(n for n in names if not n.startswith("."))
