"""Filesystem utilities for individual files, such as logs and model weights, on local disk, HDFS or object storage."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import SparkSession

_URI_PATTERN = re.compile(
    r"(?:([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?)?(.*)", re.DOTALL
)
# Entries Spark writes to a table directory: data files, partition directories, markers and hidden files.
_TABLE_ENTRIES_GLOB = "{part-*,*=*,_*,.*}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path` as Spark would resolve it, so it is unambiguous across nodes."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches any file or directory."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(
            hadoop_path
        )
    )


def require_safe_overwrite(spark: SparkSession, path: str) -> None:
    """Raise FileExistsError if overwriting `path` would delete anything other than a table written by Spark."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    hadoop_path = hadoop.Path(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not filesystem.exists(hadoop_path):
        return
    table_entries = filesystem.listStatus(
        hadoop_path, hadoop.GlobFilter(_TABLE_ENTRIES_GLOB)
    )
    if filesystem.getFileStatus(hadoop_path).isFile() or len(table_entries) < len(
        filesystem.listStatus(hadoop_path)
    ):
        raise FileExistsError(
            f"{path} holds something other than an earlier result; choose another output folder"
        )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem for `path` and the path within it.

    Only paths with no scheme or the 'file' scheme are local. Hadoop formats 'a:///b' as 'a:/b'.
    """
    scheme, authority, fs_path = _URI_PATTERN.fullmatch(path).groups()
    if scheme in (None, "file"):
        return LocalFileSystem(), fs_path
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}{quote(fs_path)}"
    )


def iter_file_sizes(directory: str) -> Iterator[tuple[str, int]]:
    """Recursively list (relative path, size) for every file under `directory`, including empty files."""
    filesystem, fs_path = _resolve_filesystem(directory)
    entries = filesystem.get_file_info(
        FileSelector(fs_path, allow_not_found=True, recursive=True)
    )
    return (
        (posixpath.relpath(entry.path, fs_path), entry.size)
        for entry in entries
        if entry.is_file
    )


def list_directory(directory: str) -> list[FileInfo]:
    """Return the immediate children of `directory`, or an empty list if it does not exist."""
    filesystem, fs_path = _resolve_filesystem(directory)
    return filesystem.get_file_info(FileSelector(fs_path, allow_not_found=True))


def exists(path: str) -> bool:
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.get_file_info(fs_path).type != FileType.NotFound


def reading(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def read_bytes(path: str) -> bytes:
    with reading(path) as stream:
        return stream.read()


@contextmanager
def writing(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, creating the parent directory if needed."""
    filesystem, fs_path = _resolve_filesystem(path)
    parent_dir = posixpath.dirname(fs_path)
    filesystem.create_dir(parent_dir)
    temp_path = posixpath.join(parent_dir, f".{uuid.uuid4().hex}.draft")
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)


def write_bytes(path: str, content: bytes) -> None:
    with writing(path) as stream:
        stream.write(content)


def move(source: str, target: str) -> None:
    """Atomically move `source` to `target` on the same filesystem, replacing any existing file."""
    filesystem, fs_path = _resolve_filesystem(source)
    filesystem.move(fs_path, _resolve_filesystem(target)[1])


@contextmanager
def draft_folder(parent_dir: str) -> Iterator[str]:
    """Create a staging directory hidden from readers of `parent_dir`, and delete it on exit."""
    path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(fs_path)
    try:
        yield path
    finally:
        filesystem.delete_dir(fs_path)
