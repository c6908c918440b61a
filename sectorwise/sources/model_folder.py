"""Model persistence: Parquet tables plus a JSON manifest of settings and metrics."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from sectorwise.sources import files

MANIFEST = "manifest.json"


@contextmanager
def saving(
    spark: SparkSession, folder: str, kind: str, manifest: dict[str, Any]
) -> Iterator[None]:
    """Mark a model as incomplete while its tables are written, so a partial save can never be loaded.

    Models of the same kind write the same tables and fully overwrite each other. A folder containing another
    kind is rejected, because it would be left with stale tables. Each save generates a new ``id``.
    """
    path = files.join_path(folder, MANIFEST)
    existing_manifest = files.read_json(spark, path)
    if existing_manifest and existing_manifest.get("kind") != kind:
        raise ValueError(
            f"{folder} holds a {existing_manifest.get('kind')} model; save the {kind} model elsewhere"
        )
    files.write_json(spark, path, {"kind": kind, "complete": False})
    yield
    files.write_json(
        spark,
        path,
        {"kind": kind, "complete": True, "id": uuid.uuid4().hex, **manifest},
    )


def read_manifest(
    spark: SparkSession, folder: str, kind: str | None = None
) -> dict[str, Any]:
    """Read a model's manifest, validating that the save completed and that ``kind`` matches, if given."""
    manifest = files.read_json(spark, files.join_path(folder, MANIFEST))
    if not manifest or not manifest.get("complete"):
        raise FileNotFoundError(f"no completely saved model in {folder}")
    if kind and manifest["kind"] != kind:
        raise ValueError(
            f"{folder} holds a {manifest['kind']} model, not a {kind} model"
        )
    return manifest
