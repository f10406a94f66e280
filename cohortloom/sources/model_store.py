"""Save and load models.

A model is a folder with `scaler` and `centres` tables, an optional `forest`, and a manifest. The
manifest is invalidated before any artifact is written and rewritten last, and it is the source of
truth for which optional artifacts belong to the model. Readers therefore never load a partial model.
"""

import json
import uuid
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from cohortloom.errors import ModelNotFoundError
from cohortloom.operators.cleaning import CleaningRule
from cohortloom.operators.forest import Forest
from cohortloom.operators.model import FEATURE_TABLE_SCHEMA, SegmentModel, centre_schema
from cohortloom.session import run_concurrently
from cohortloom.sources.files import empty_earlier_output, write_parquet
from cohortloom.sources.numbered import NumberedPartitions
from cohortloom.storage import exists, read_text, write_text

MANIFEST_FILENAME = "manifest.json"


def save_model(spark: SparkSession, model: SegmentModel, folder: str) -> None:
    """Write `model` to `folder`, overwriting any existing model."""
    writes = [
        partial(write_parquet, model.feature_table(spark), f"{folder}/scaler"),
        partial(write_parquet, model.centre_table(spark), f"{folder}/centres"),
    ]
    if model.forest:
        writes.append(partial(save_forest, spark, model.forest, f"{folder}/forest"))
    else:
        writes.append(
            partial(empty_earlier_output, spark, f"{folder}/forest", "treeID int")
        )
    if exists(spark, f"{folder}/{MANIFEST_FILENAME}"):
        write_text(spark, f"{folder}/{MANIFEST_FILENAME}", "{}")
    run_concurrently(spark, *writes)
    manifest = {
        "model_id": uuid.uuid4().hex,
        "features": model.features,
        "has_forest": model.forest is not None,
        "cleaning_rules": model.rules
        and {name: rule._asdict() for name, rule in model.rules.items()},
    }
    write_text(spark, f"{folder}/{MANIFEST_FILENAME}", json.dumps(manifest, indent=2))


def load_model(
    spark: SparkSession, folder: str, with_forest: bool = True
) -> SegmentModel:
    """Load the model in `folder`. Raise `ModelNotFoundError` if it is missing, incomplete or being overwritten.

    The forest is by far the slowest artifact to load and apply, so jobs can skip it with `with_forest=False`.
    """
    manifest = _read_manifest(spark, folder)
    if not manifest:
        raise ModelNotFoundError(f"no model in {folder}; train one first")
    if missing_tables := [
        table
        for table in ("scaler", "centres")
        if not exists(spark, f"{folder}/{table}")
    ]:
        raise ModelNotFoundError(
            f"no model in {folder}: it lacks its {' and '.join(missing_tables)}"
        )

    model = SegmentModel.from_tables(
        spark.read.schema(FEATURE_TABLE_SCHEMA).parquet(f"{folder}/scaler"),
        spark.read.schema(centre_schema(manifest["features"])).parquet(
            f"{folder}/centres"
        ),
    )
    if rules := manifest["cleaning_rules"]:
        model = replace(
            model, rules={name: CleaningRule(**rule) for name, rule in rules.items()}
        )
    if with_forest and manifest["has_forest"]:
        model = replace(model, forest=load_forest(spark, f"{folder}/forest"))
    if _read_manifest(spark, folder) != manifest:
        raise ModelNotFoundError(
            f"the model in {folder} was replaced while it was being read"
        )
    return model


def save_forest(spark: SparkSession, forest: Forest, folder: str) -> None:
    """Overwrite `folder` with the MLlib model, its feature names and its class-to-segment mapping."""
    forest.model.write().overwrite().save(folder)
    write_text(
        spark,
        f"{folder}/contents.json",
        json.dumps({"features": forest.features, "segments": forest.segments}),
    )


def load_forest(spark: SparkSession, folder: str) -> Forest:
    """Load a forest written by `save_forest`."""
    metadata = json.loads(read_text(spark, f"{folder}/contents.json"))
    model = RandomForestClassificationModel.load(folder)
    return Forest(model, tuple(metadata["features"]), tuple(metadata["segments"]))


def _read_manifest(spark: SparkSession, folder: str) -> dict:
    """Return the manifest, or an empty dict if it is missing, invalidated or truncated."""
    try:
        return json.loads(read_text(spark, f"{folder}/{MANIFEST_FILENAME}"))
    except (FileNotFoundError, ValueError):
        return {}


@dataclass(frozen=True)
class ModelRegistry:
    """A versioned model store that lets scoring jobs keep running while a single writer publishes."""

    spark: SparkSession
    folder: str

    @property
    def _versions(self) -> NumberedPartitions:
        return NumberedPartitions(self.spark, self.folder, "version")

    def publish(self, model: SegmentModel) -> int:
        """Save `model` as the next version. Existing versions are never modified."""
        version = max(self._versions.numbers(), default=0) + 1
        save_model(self.spark, model, self._versions.path(version))
        return version

    def latest_version(self) -> int:
        """Return the highest fully written version."""
        for version in reversed(self._versions.numbers()):
            if _read_manifest(self.spark, self._versions.path(version)):
                return version
        raise ModelNotFoundError(f"no model has been published to {self.folder}")

    def load(self, version: int) -> SegmentModel:
        return load_model(self.spark, self._versions.path(version))
