"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import re

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path (scheme and authority), for use outside this session."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files and folders matching the path or glob."""
    fs, pattern = _resolve(spark, path)
    statuses = fs.globStatus(pattern) or []
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def list_folder_names(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Return the sorted names of the immediate subfolders that start with the prefix."""
    fs, pattern = _resolve(spark, f"{path}/{prefix}*")
    statuses = fs.globStatus(pattern) or []
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def find_folders_containing(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, distinct parent folders of the files matching the glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return sorted({status.getPath().getParent().toString() for status in statuses})


def create_file(spark: SparkSession, path: str, content: str | bytes = "") -> None:
    """Write a small file, encoding text as UTF-8. Fail if the file already exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a fully written folder. Fail if the destination already exists."""
    fs, source = _resolve(spark, path)
    _, target = _resolve(spark, new_path)
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Cannot rename {path} to {new_path}.")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder recursively. Use only on folders created by this run."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
