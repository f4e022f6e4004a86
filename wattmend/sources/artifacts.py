"""Persistence for fitted models: per-site tables are saved as Parquet, and everything else in one JSON manifest."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wattmend.errors import InvalidInput
from wattmend.sources import files
from wattmend.sources.tables import write_tables

_MANIFEST_FILE = "model.json"


def save_artifact(folder: str, components: Mapping[str, Any]) -> None:
    """Overwrite the artifact in ``folder``. An interrupted save cannot be loaded as a mix of two models."""
    tables = {
        name: component
        for name, component in components.items()
        if isinstance(component, DataFrame)
    }
    values = {
        name: component for name, component in components.items() if name not in tables
    }
    spark = next(iter(tables.values())).sparkSession
    invalidate_artifact(spark, folder)
    write_tables(folder, tables)
    files.write_json(
        spark, f"{folder}/{_MANIFEST_FILE}", {"tables": list(tables), "values": values}
    )


def invalidate_artifact(spark: SparkSession, folder: str) -> None:
    """Clear the manifest so that the artifact in ``folder`` cannot be loaded until the next save completes."""
    files.write_json(spark, f"{folder}/{_MANIFEST_FILE}", {})


def load_artifact(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Load an artifact's tables and values, keyed by name."""
    manifest = (
        files.read_json(spark, f"{folder}/{_MANIFEST_FILE}")
        if files.exists(spark, f"{folder}/{_MANIFEST_FILE}")
        else {}
    )
    if not manifest:
        raise InvalidInput([f"{folder} holds no completely saved model"])
    return manifest["values"] | {
        name: spark.read.parquet(f"{folder}/{name}") for name in manifest["tables"]
    }
