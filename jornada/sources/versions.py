"""Atomic, versioned writes on a plain file system.

Each write goes to a new ``version=<n>`` directory and becomes visible only once it has a commit marker. A
failed job leaves an uncommitted directory that readers ignore, and nothing is ever overwritten or deleted.
Concurrent writers to the same directory are not supported.
"""

import re

from pyspark.sql import SparkSession

from jornada.sources import filesystem

_SNAPSHOT_MARKER = "_COMMITTED_SNAPSHOT"
_INCREMENT_MARKER = "_COMMITTED_INCREMENT"


def get_next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path for the next write, skipping any uncommitted versions left by interrupted jobs."""
    existing_versions = map(number, filesystem.glob(spark, f"{folder}/version=*"))
    return f"{folder}/version={max(existing_versions, default=0) + 1}"


def commit(spark: SparkSession, version: str, snapshot: bool) -> None:
    """Write a version's commit marker. A snapshot supersedes all earlier versions; an increment adds to them."""
    filesystem.write_text(
        spark, f"{version}/{_SNAPSHOT_MARKER if snapshot else _INCREMENT_MARKER}"
    )


def list_current_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of the latest committed snapshot and subsequent increments, oldest first."""
    markers = filesystem.glob(spark, f"{folder}/version=*/_COMMITTED_*")
    snapshot_version = max(
        (number(marker) for marker in markers if marker.endswith(_SNAPSHOT_MARKER)),
        default=0,
    )
    return [
        f"{folder}/version={n}"
        for n in sorted(map(number, markers))
        if n >= snapshot_version
    ]


def number(path: str) -> int:
    return int(re.findall(r"/version=(\d+)", path)[-1])
