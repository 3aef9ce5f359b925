"""Hadoop FileSystem helpers for marker files and other small sidecar files."""

import hashlib
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file, creating parent directories as needed."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small UTF-8 text file."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    return read_bytes(spark, path).decode()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by renaming a temporary file that Spark ignores."""
    temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not (
        fs.rename(resolve_hadoop_path(spark, temp_path)[1], hadoop_path)
        or fs.exists(hadoop_path)
    ):
        raise OSError(f"{path} could not be written.")


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a hash that changes when a file at or under `path` is added, removed or rewritten."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    listing = fs.listFiles(hadoop_path, True)
    entries = []
    while listing.hasNext():
        file = listing.next()
        entries.append(
            f"{file.getPath().toString()} {file.getLen()} {file.getModificationTime()}"
        )
    return hashlib.sha256("\n".join(sorted(entries)).encode()).hexdigest()[:16]


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
