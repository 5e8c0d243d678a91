"""Publish and unpublish outputs without losing the previous version on failure.

An output is the directory ``<output_dir>/<name>``. A new version is written under ``_staging``
while the old one stays readable, so it can be derived from the old one. The rename to
``_staging/<name>-ready`` is the commit point: if the job crashes before the version is promoted,
``find_current_path`` finds it there and the next change completes the promotion. This requires a
file system with atomic directory renames, and a single writer per output at a time.

A run deletes only data that it wrote. Versions from earlier runs are never deleted, since a wrong
path would then cause permanent data loss; they are archived in ``_previous``, which readers ignore.
"""

import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from parcelworks.sources import filesystem

logger = logging.getLogger(__name__)

PLAIN_NAME = r"[^\W_][\w.]*"
RECEIPT = "_receipt.json"

_PART_OF_OUTPUT = (
    rf"part-\d+.*|_SUCCESS|{RECEIPT}|_temporary|\.spark-staging-.*|\..*\.crc|\w+=.*"
)

# Fingerprints of this run's outputs at publish time, keyed by fully qualified path.
_own_outputs: dict[str, tuple[int, int, int]] = {}


def _get_output_paths(output_dir: str, name: str) -> tuple[str, str]:
    """Return an output's target path and the path for a committed version awaiting promotion."""
    if not re.fullmatch(PLAIN_NAME, name):
        raise ValueError(f"{name!r} is not a plain output name")
    return f"{output_dir}/{name}", f"{output_dir}/_staging/{name}-ready"


def _validate_output_folder(spark: SparkSession, path: str) -> None:
    for entry in filesystem.list_names(spark, path):
        if not re.fullmatch(_PART_OF_OUTPUT, entry):
            raise FileExistsError(
                f"will not touch {path}: {entry} is no part of an output"
            )


def find_current_path(spark: SparkSession, output_dir: str, name: str) -> str | None:
    """Return the path of an output's latest committed version, if any, without side effects."""
    target_path, ready_path = _get_output_paths(output_dir, name)
    return next(
        (p for p in (ready_path, target_path) if filesystem.exists(spark, p)), None
    )


@contextmanager
def _vacate_output_path(
    spark: SparkSession, output_dir: str, name: str
) -> Iterator[str | None]:
    """Atomically free an output's path; yield the archive path unless this run wrote the files."""
    target_path, _ = _get_output_paths(output_dir, name)
    published_fingerprint = _own_outputs.pop(
        filesystem.qualify_path(spark, target_path), None
    )
    if not filesystem.exists(spark, target_path):
        yield None
        return
    owned_by_run = published_fingerprint == filesystem.get_folder_fingerprint(
        spark, target_path
    )
    archive_path = f"{output_dir}/_previous/{name}-{uuid.uuid4().hex}"
    filesystem.rename(spark, target_path, archive_path)
    yield None if owned_by_run else archive_path
    if owned_by_run:
        filesystem.remove(spark, archive_path)
    else:
        logger.info(
            "the files that an earlier run wrote for %s are kept in %s",
            name,
            archive_path,
        )


def _promote_pending_version(spark: SparkSession, output_dir: str, name: str) -> None:
    target_path, ready_path = _get_output_paths(output_dir, name)
    if filesystem.exists(spark, ready_path):
        with _vacate_output_path(spark, output_dir, name):
            filesystem.rename(spark, ready_path, target_path)


@contextmanager
def new_version(spark: SparkSession, output_dir: str, name: str) -> Iterator[str]:
    """Yield a new staging path, which is published as the output unless the block raises.

    Nest several calls to cross-check outputs before any of them is published.
    """
    target_path, ready_path = _get_output_paths(output_dir, name)
    _validate_output_folder(spark, target_path)
    staging_path = f"{output_dir}/_staging/{name}-{uuid.uuid4().hex}"
    try:
        yield staging_path
    except Exception:
        logger.error(
            "%s was not replaced; an earlier version is left as it was", target_path
        )
        filesystem.remove(spark, staging_path)
        raise
    _promote_pending_version(spark, output_dir, name)
    filesystem.rename(spark, staging_path, ready_path)
    _promote_pending_version(spark, output_dir, name)
    _own_outputs[filesystem.qualify_path(spark, target_path)] = (
        filesystem.get_folder_fingerprint(spark, target_path)
    )


def unpublish(spark: SparkSession, output_dir: str, name: str) -> str | None:
    """Remove an output if it exists; return the archive path if its files are retained."""
    _validate_output_folder(spark, _get_output_paths(output_dir, name)[0])
    _promote_pending_version(spark, output_dir, name)
    with _vacate_output_path(spark, output_dir, name) as archive_path:
        return archive_path
