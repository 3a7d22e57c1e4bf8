"""Manifests: small files that record whether the write to a folder completed.

A writer sets the state to ``writing``, writes its data, and then commits by setting it to ``complete``.
Readers rely only on the manifest, so they never see partially written or stale data.
"""

import fnmatch
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from wardledger.sources.files import join_path, list_names, read_record, write_record

MANIFEST = "_manifest.json"


class IncompleteDataset(FileNotFoundError):
    """Raised when no complete dataset exists at the requested path."""


def read_manifest(spark: SparkSession, folder: str) -> dict[str, Any] | None:
    """Return a folder's manifest, or None if it is missing or not marked complete."""
    manifest = read_record(spark, join_path(folder, MANIFEST))
    return manifest if manifest and manifest["state"] == "complete" else None


@contextmanager
def manifest_last(
    spark: SparkSession,
    folder: str,
    replacing: Iterable[str],
    properties: Mapping[str, Any] | None,
) -> Iterator[dict[str, Any]]:
    """Invalidate the folder's manifest, yield a new one to populate, and mark it complete or failed.

    ``replacing`` holds glob patterns for the names the block may write. A match in a folder without a
    manifest belongs to another application, so `FileExistsError` is raised before anything is modified.
    """
    path = join_path(folder, MANIFEST)
    existing_names = list_names(spark, folder)
    conflicts = [
        name
        for pattern in replacing
        for name in fnmatch.filter(existing_names, pattern)
    ]
    if conflicts and MANIFEST not in existing_names:
        raise FileExistsError(
            f"{folder} already holds {', '.join(conflicts)}, which no job here wrote"
        )

    manifest = {"properties": dict(properties or {})}
    write_record(spark, path, {"state": "writing", **manifest})
    try:
        yield manifest
    except Exception as error:
        # If the storage itself failed, the state remains "writing", which readers also treat as incomplete.
        with suppress(Py4JError):
            write_record(
                spark,
                path,
                {"state": "failed", "error": describe_error(error), **manifest},
            )
        raise
    write_record(spark, path, {"state": "complete", **manifest})


def describe_error(error: Exception) -> str:
    """Format an exception for a manifest or log, stripping any Java stack trace."""
    message, _, _ = str(error).partition("\n\tat ")
    return f"{type(error).__name__}: {' '.join(message.split())}"
