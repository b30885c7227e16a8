"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, including the scheme that libraries outside Spark require."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if there is no such directory."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def commit_file(spark: SparkSession, staged_file: str, path: str) -> None:
    """Atomically rename a staged file to its final path, so readers never see a partial file."""
    fs, target = _get_fs_and_path(spark, path)
    _, source = _get_fs_and_path(spark, staged_file)
    if not fs.exists(target) and fs.rename(source, target):
        return
    # Renaming over an existing file requires Hadoop's FileContext API, which not all file systems support.
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    file_context.rename(source, target, options)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically write a small file, such as a model or a report."""
    with ScratchDirectory(spark, path) as staging_dir:
        fs, hadoop_path = _get_fs_and_path(spark, f"{staging_dir}/document")
        stream = fs.create(hadoop_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        commit_file(spark, f"{staging_dir}/document", path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class ScratchDirectory:
    """A temporary directory named `prefix` plus a unique suffix. This library deletes only these directories.

    It is deleted when the `with` block exits, or at application exit if `until_exit` is called.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._path = f"{prefix}.scratch-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self._path)
        self._file_system.mkdirs(self._location)

    def until_exit(self) -> str:
        self._file_system.deleteOnExit(self._location)
        return self._path

    def __enter__(self) -> str:
        return self._path

    def __exit__(self, *_: object) -> None:
        self._file_system.delete(self._location, True)
