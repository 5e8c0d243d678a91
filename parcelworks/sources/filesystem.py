"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import math
import os
import re
from collections.abc import Iterable
from contextlib import suppress

from pyspark.sql import SparkSession

# Above this many directories, listing is distributed across tasks, as in Spark's own file listing.
_FEW_FOLDERS = 32
_MARKER = r"/(_SUCCESS|\.[^/]*\.crc)\Z"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, as Spark's readers and writers resolve it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None for a remote store such as HDFS or S3."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_part_file(spark: SparkSession, folder: str) -> str:
    """Return the name of any part file in a directory or its partitions, or an empty string."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if name.startswith("part-"):
            return name
        if (
            "=" in name
            and status.isDirectory()
            and (part_file := find_part_file(spark, f"{folder}/{name}"))
        ):
            return part_file
    return ""


def get_folder_fingerprint(spark: SparkSession, folder: str) -> tuple[int, int, int]:
    """Return a directory's modification time, total size in bytes and recursive file count."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    mtime = fs.getFileStatus(hadoop_path).getModificationTime()
    return mtime, summary.getLength(), summary.getFileCount()


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that a path matches only itself."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def _list_hidden_on_mount(spark: SparkSession, roots: list[str]) -> list[str]:
    def scan_dirs(
        pending_dirs: list[str], max_pending: float
    ) -> tuple[list[str], list[str]]:
        hidden_paths = []
        while 0 < len(pending_dirs) <= max_pending:
            with suppress(FileNotFoundError), os.scandir(pending_dirs.pop()) as entries:
                for entry in entries:
                    if entry.name.startswith(("_", ".")):
                        if not re.search(_MARKER, entry.path):
                            hidden_paths.append(f"file:{entry.path}")
                    elif entry.is_dir():
                        pending_dirs.append(entry.path)
        return hidden_paths, pending_dirs

    hidden_paths, remaining_dirs = scan_dirs(roots, _FEW_FOLDERS)
    if remaining_dirs:
        dirs_rdd = spark.sparkContext.parallelize(remaining_dirs)
        hidden_paths += dirs_rdd.flatMap(
            lambda folder: scan_dirs([folder], math.inf)[0]
        ).collect()
    return sorted(hidden_paths)


def list_hidden_paths(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list paths whose names start with ``_`` or ``.``, excluding Spark's marker files.

    On a mounted file system, listing is distributed across tasks and opens each directory once.
    Other stores are listed level by level on the driver, since no Spark reader exposes these paths.
    """

    def glob_status(pattern: str):
        fs, hadoop_path = _get_fs_and_path(spark, pattern)
        return fs.globStatus(hadoop_path) or []

    if mounted_path(spark, folder):
        roots = (
            status.getPath() for status in glob_status(folder) if status.isDirectory()
        )
        return _list_hidden_on_mount(spark, [root.toUri().getPath() for root in roots])
    hidden_paths = []
    while glob_status(f"{folder}/*"):
        hidden_paths += [
            status.getPath().toString() for status in glob_status(f"{folder}/[_.]*")
        ]
        folder += "/[^_.]*"
    return [path for path in hidden_paths if not re.search(_MARKER, path)]


def concatenate(
    spark: SparkSession, head: str, sources: Iterable[str], target: str
) -> None:
    """Stream ``head`` followed by the source files into ``target``, overwriting it if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, target)
    output_stream = fs.create(hadoop_path)
    try:
        output_stream.write(head.encode())
        for source in sources:
            fs, hadoop_path = _get_fs_and_path(spark, source)
            input_stream = fs.open(hadoop_path)
            try:
                input_stream.transferTo(output_stream)
            finally:
                input_stream.close()
    finally:
        output_stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to ``target``, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, target)
    if fs.exists(hadoop_path):
        raise FileExistsError(target)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], hadoop_path):
        raise OSError(f"could not rename {source} to {target}")


def remove(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a directory. Only pass one that the current run created and named."""
    fs, hadoop_path = _get_fs_and_path(spark, own_folder)
    fs.delete(hadoop_path, True)
