"""File system utilities that work with any Hadoop-compatible connector."""

import uuid

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match `pattern`."""
    path, file_system = resolve_hadoop_path(spark, pattern)
    return [entry.getPath().toString() for entry in file_system.globStatus(path) or []]


def list_names(spark: SparkSession, location: str) -> list[str]:
    """List a directory's entry names or a file's own name. A missing path gives an empty list."""
    path, file_system = resolve_hadoop_path(spark, location)
    entries = file_system.listStatus(path) if file_system.exists(path) else []
    return [entry.getPath().getName() for entry in entries]


def total_size_bytes(spark: SparkSession, folders: list[str]) -> int:
    """Return the total size in bytes of all files under `folders`."""
    resolved_paths = (resolve_hadoop_path(spark, folder) for folder in folders)
    return sum(
        file_system.getContentSummary(path).getLength()
        for path, file_system in resolved_paths
    )


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains the `_SUCCESS` marker of a completed write."""
    return bool(glob(spark, f"{folder}/{SUCCESS_MARKER}"))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    path, file_system = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def read_file(spark: SparkSession, location: str) -> str:
    """Read a small file as text."""
    path, file_system = resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file_if_absent(spark: SparkSession, location: str, text: str) -> bool:
    """Stage a small file and rename it to `location`. Return False if it already exists."""
    path, file_system = resolve_hadoop_path(spark, location)
    staging_path = path.suffix(f".{uuid.uuid4().hex}.staged")
    stream = file_system.create(staging_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return not file_system.exists(path) and file_system.rename(staging_path, path)


def list_input_files(df: DataFrame) -> list[str]:
    """Return `df.inputFiles()`, fetched from the JVM in one call instead of one per file."""
    array_seq = df.sparkSession._jvm.scala.collection.immutable.ArraySeq
    joined_uris = array_seq.unsafeWrapArray(df._jdf.inputFiles()).mkString("\n")
    return joined_uris.split("\n") if joined_uris else []


def empty_file_mtime(spark: SparkSession, uri: str) -> int | None:
    """Return the mtime in epoch ms of a `list_input_files` URI, or None if missing or non-empty."""
    path, file_system = resolve_hadoop_path(spark, spark._jvm.java.net.URI(uri))
    if not file_system.exists(path):
        return None
    file_status = file_system.getFileStatus(path)
    return None if file_status.getLen() else file_status.getModificationTime()


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified URI that resolves the same way on every node."""
    path, file_system = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a `qualify_uri` result to a PyArrow file system and path for use in Python tasks."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path of `location`, without scheme or host."""
    path, file_system = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().getPath().rstrip("/")


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop `Path` and `FileSystem` for `location`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())
