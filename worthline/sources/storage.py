"""Shared storage utilities for checkpoints, temporary folders and file access.

All access uses the Hadoop FileSystem API, so paths can be local, on HDFS or in an object store.
"""

import functools
import hashlib
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from urllib.parse import urlparse

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the temporary folder for local sessions, which is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="worthline-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be accessible to every executor.

    Only local sessions fall back to a temporary folder, as local disks do not survive node loss.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return _get_local_temp_folder().name


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder without creating it."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary folder under the shared folder and delete it when the context exits."""
    folder = new_scratch_folder(spark, label)
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def configure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the shared folder for checkpoints. Spark itself reads the setting only at startup."""
    sc = spark.sparkContext
    folder = get_shared_folder(spark)
    checkpoint_dir = sc.getCheckpointDir()
    if checkpoint_dir is None or urlparse(folder).path not in checkpoint_dir:
        sc.setCheckpointDir(folder)


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so that they survive executor loss."""
    configure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def remove_checkpoint(spark: SparkSession, rows: RDD) -> None:
    """Delete an RDD's checkpoint files, if any. The RDD must not be used afterwards."""
    if folder := rows.getCheckpointFile():
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{path}/_SUCCESS")


def first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first non-blank line of a possibly compressed text file, or None."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    hadoop_io = spark._jvm.org.apache.hadoop.io
    java_io = spark._jvm.java.io
    codec = hadoop_io.compress.CompressionCodecFactory(fs.getConf()).getCodec(
        hadoop_path
    )
    with closing(fs.open(hadoop_path)) as raw_stream:
        stream = codec.createInputStream(raw_stream) if codec else raw_stream
        with closing(
            java_io.BufferedReader(java_io.InputStreamReader(stream, "UTF-8"))
        ) as reader:
            return next(
                (line for line in iter(reader.readLine, None) if line.strip()), None
            )


def write_file(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file and return its fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)
    return fs.makeQualified(hadoop_path).toString()


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def mark_write_complete(spark: SparkSession, path: str) -> None:
    """Add the marker that ``is_write_complete`` checks to a folder populated by multiple writes."""
    write_file(spark, f"{path}/_SUCCESS", b"")


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted subfolder names of ``path``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    entries = fs.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def fingerprint_files(spark: SparkSession, paths: Iterable[str]) -> str:
    """Hash the paths, sizes and modification times of the files under ``paths``."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    summary = files.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    )
    return hashlib.sha256(repr(tuple(summary.first())).encode()).hexdigest()
