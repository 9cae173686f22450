"""Versioned manifest files that map each warehouse table to its Parquet folders."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from orderloom.sources.files import Folder


@dataclass(frozen=True)
class Manifest:
    """A warehouse snapshot: ``folders`` by table name, and the job progress markers (``marks``) committed with them."""

    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)


def _get_manifest_folder(spark: SparkSession, root: str) -> Folder:
    return Folder(spark, f"{root}/_manifests")


def read_manifest(spark: SparkSession, root: str) -> Manifest:
    """Read the latest manifest under ``root``, or return an empty one if none has been published."""
    folder = _get_manifest_folder(spark, root)
    latest_file = max(
        (name for name in folder.names() if name.endswith(".json")), default=None
    )
    if latest_file is None:
        return Manifest()
    return Manifest(
        int(latest_file.removesuffix(".json")),
        **json.loads(folder.read_text(latest_file)),
    )


def publish_manifest(spark: SparkSession, root: str, manifest: Manifest) -> None:
    """Publish a manifest atomically by writing a temporary file and renaming it.

    Raises ``FileExistsError`` if another job has published that version first.
    """
    folder = _get_manifest_folder(spark, root)
    temp_file = f"{uuid.uuid4().hex}.draft"
    folder.write_text(
        temp_file,
        json.dumps({"folders": manifest.folders, "marks": manifest.marks}, indent=1),
    )
    folder.rename(temp_file, f"{manifest.version:012d}.json")
