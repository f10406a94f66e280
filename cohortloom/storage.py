"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession

from cohortloom.errors import TableTooLargeError

MAX_TEXT_BYTES = 16 << 20
COPY_BUFFER_BYTES = 1 << 20


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return `path` with its scheme and authority, so it resolves the same way outside Spark and on any host."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the entries in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or under `path`, which may be a glob, or 0 if there are none."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(hadoop_path) or ()
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a UTF-8 file. A new file is written to a temporary path and renamed when complete."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    is_new = not fs.exists(hadoop_path)
    write_path = hadoop_path.suffix(".partial") if is_new else hadoop_path
    stream = fs.create(write_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if is_new and not fs.rename(write_path, hadoop_path):
        raise OSError(f"could not create {path}")


def concatenate(spark: SparkSession, part_paths: Iterable[str], path: str) -> None:
    """Create or overwrite `path` by concatenating `part_paths`, streaming through a fixed-size buffer."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as target:
        for part_path in part_paths:
            part_fs, part_hadoop_path = resolve_hadoop_path(spark, part_path)
            with closing(part_fs.open(part_hadoop_path)) as source:
                spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                    source, target, COPY_BUFFER_BYTES, False
                )


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    if fs.getFileStatus(hadoop_path).getLen() > MAX_TEXT_BYTES:
        raise TableTooLargeError(f"{path} is larger than {MAX_TEXT_BYTES} bytes")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()
