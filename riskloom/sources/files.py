"""Read and write small files and list folders on any Hadoop-compatible file system.

Files are never overwritten: writing to an existing path raises an error.
"""

import json
import uuid

from pyspark.sql import SparkSession

from riskloom.errors import ArtifactError, InputError


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class ScratchFolder:
    """A temporary folder whose name is unique to this run, making it safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._system, self._location = _get_fs_and_path(spark, self.path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding hidden and marker files, or [] if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or below a path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def first_file_name(spark: SparkSession, path: str) -> str | None:
    """Return the name of the first data file found at or below a path, avoiding a full listing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    file_iterator = fs.listFiles(hadoop_path, True)
    while file_iterator.hasNext():
        name = file_iterator.next().getPath().getName()
        if not name.startswith((".", "_")):
            return name
    return None


def require_empty_folder(spark: SparkSession, folder: str) -> None:
    """Fail fast with ``InputError`` if the output folder is not empty."""
    if list_names(spark, folder):
        raise InputError(f"the output folder is not empty: {folder}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise ArtifactError(f"file not found: {path}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small file containing a single JSON object."""
    try:
        document = json.loads(read_text(spark, path))
    except json.JSONDecodeError as error:
        raise ArtifactError(f"malformed JSON in {path}: {error}") from error
    if not isinstance(document, dict):
        raise ArtifactError(f"malformed JSON in {path}: not an object")
    return document


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write strict JSON atomically by writing a hidden temporary file and renaming it."""
    content = json.dumps(document, indent=2, allow_nan=False).encode()
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise InputError(f"file already exists: {path}")
    _, temp_path = _get_fs_and_path(
        spark, f"{fs.makeQualified(hadoop_path).getParent()}/.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not write {path}")
