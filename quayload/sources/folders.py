"""Small-file I/O and directory listings for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_PATH_SEPARATOR = "\0"


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def file_size(spark: SparkSession, file_path: str) -> int:
    """Return the file size in bytes."""
    file_system, path = _get_filesystem_and_path(spark, file_path)
    return file_system.getFileStatus(path).getLen()


class FileStatus(NamedTuple):
    """File metadata: path as shown in listings, escaped URI, size, and modification time in epoch milliseconds."""

    path: str
    uri: str
    size_bytes: int
    modified: int


def get_file_status(spark: SparkSession, location: str) -> FileStatus | None:
    """Return the status of the file at this exact location, even if hidden, or None for a folder or missing path."""
    file_system, path = _get_filesystem_and_path(spark, location)
    if not file_system.isFile(path):
        return None
    status = file_system.getFileStatus(path)
    return FileStatus(
        path.toString(),
        path.toUri().toString(),
        status.getLen(),
        status.getModificationTime(),
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder does not exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    # Concatenate the paths in the JVM to fetch them in one Py4J call instead of several calls per path.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(path)
    )
    joined_paths = (
        _get_java_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString(_PATH_SEPARATOR)
    )
    names = (entry.rpartition("/")[2] for entry in joined_paths.split(_PATH_SEPARATOR))
    return sorted(name for name in names if name and not name.startswith("."))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path used in Spark's file listings: absolute, with a scheme and no trailing slash."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString().rstrip("/")


def read_text(spark: SparkSession, file_path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _get_filesystem_and_path(spark, file_path)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, file_path: str, text: str) -> None:
    """Write ``text`` as UTF-8 using ``create_file``."""
    create_file(spark, file_path, text.encode())


def create_file(spark: SparkSession, file_path: str, content: bytes) -> None:
    """Atomically create a small file. Raise ``FileExistsError`` rather than overwrite an existing one."""
    file_system, path = _get_filesystem_and_path(spark, file_path)
    if file_system.exists(path):
        raise FileExistsError(file_path)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{file_path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not file_system.rename(temp_path, path):
        raise OSError(f"could not create {file_path}")


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
