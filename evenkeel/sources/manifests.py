"""Atomic commits for Parquet folders.

Spark's overwrite mode clears a folder before writing, so a failed job would lose the existing data.
Instead, data is written to a new subfolder and then committed by a small, versioned JSON manifest
that lists the active subfolders. Readers use the latest manifest version.
"""

import json
import threading
import uuid
from bisect import bisect

from pyspark.sql import SparkSession

from evenkeel.errors import ConcurrentWriteError
from evenkeel.sources.files import resolve_hadoop_path, read_bytes, write_bytes

# A rename on a local disk overwrites its target, so serialize commits across application threads.
_PUBLISH_LOCK = threading.Lock()


def new_data_folder_name() -> str:
    """Generate a unique subfolder name for a write."""
    return f"rows-{uuid.uuid4().hex}"


def list_data_folders(spark: SparkSession, path: str) -> list[str]:
    """List the names of all data subfolders under a path, including uncommitted ones."""
    file_system, pattern = resolve_hadoop_path(spark, f"{path}/rows-*")
    return [status.getPath().getName() for status in file_system.globStatus(pattern)]


def read_latest_manifest(spark: SparkSession, path: str) -> dict:
    """Read the latest manifest under a path. Raise FileNotFoundError if there is none.

    Versions are contiguous, so binary search finds the latest one however many there are.
    """
    file_system, manifest_dir = resolve_hadoop_path(spark, f"{path}/_manifests")

    def is_missing(version: int) -> bool:
        return not file_system.exists(
            manifest_dir.suffix(f"/{_manifest_file_name(version)}")
        )

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    version_count = bisect(
        range(upper_bound), False, lo=upper_bound // 2, key=is_missing
    )
    if not version_count:
        raise FileNotFoundError(f"nothing has been written to {path}")
    return json.loads(
        read_bytes(spark, f"{path}/_manifests/{_manifest_file_name(version_count - 1)}")
    )


def publish_manifest(spark: SparkSession, path: str, manifest: dict) -> None:
    """Commit a manifest as the latest. Its ``version`` must be its base version plus one."""
    file_system, final_path = resolve_hadoop_path(
        spark, f"{path}/_manifests/{_manifest_file_name(manifest['version'])}"
    )
    _, temp_path = resolve_hadoop_path(
        spark, f"{path}/_manifests/{uuid.uuid4().hex}.draft"
    )
    write_bytes(spark, temp_path.toString(), json.dumps(manifest).encode())
    with _PUBLISH_LOCK:
        if file_system.exists(final_path) or not file_system.rename(
            temp_path, final_path
        ):
            raise ConcurrentWriteError(
                f"another job wrote to {path} first; this write was not applied"
            )


def _manifest_file_name(version: int) -> str:
    return f"{version:012d}.json"
