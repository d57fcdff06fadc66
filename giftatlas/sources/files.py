"""File format options and helpers for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession

# Spreadsheet-compatible CSV (RFC 4180). An unquoted empty field is null; a quoted empty field is an empty string.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"ignoreNullFields": "false"},
    "csv": _CSV_OPTIONS,
}

# The CSV reader only distinguishes null from an empty string if nullValue is a sentinel; U+FFFF never occurs in text.
# Disable enforceSchema, or a file with a mismatched header would be read by column position.
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": "true",
    "nullValue": "\uffff",
    "enforceSchema": "false",
}

READ_OPTIONS = {"parquet": {}, "orc": {}, "json": {}, "csv": _CSV_READ_OPTIONS}


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def get_mtime_and_size(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return a path's modification time and size, or None for a missing path, a glob, or a directory with no mtime.

    A file with no mtime, such as one extracted from an archive or image, is fingerprinted by its size alone.
    """
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    status = file_system.getFileStatus(hadoop_path)
    mtime = status.getModificationTime()
    return (mtime, status.getLen()) if mtime or status.isFile() else None


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return sorted(entry.getPath().getName() for entry in entries)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing to a temporary path and renaming it."""
    file_system, final_path = _get_filesystem_and_path(spark, path)
    temp_path = final_path.suffix(".draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, final_path):
        raise OSError(f"could not create {path}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not already exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to ``target``, which must not already exist."""
    file_system, hadoop_target = _get_filesystem_and_path(spark, target)
    file_system.mkdirs(hadoop_target.getParent())
    if file_system.exists(hadoop_target) or not file_system.rename(
        _get_filesystem_and_path(spark, source)[1], hadoop_target
    ):
        raise OSError(f"could not rename {source} to {target}")


class ManagedFolder:
    """A uniquely named directory under ``parent``. Only these directories are ever deleted, and only by their creator."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._file_system, self._hadoop_path = _get_filesystem_and_path(
            spark, self.path
        )

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)
