"""Publish a run as plain files or a JSON export, and load it from whichever is readable."""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructType

from cohortloom.errors import (
    DATA_ERRORS,
    InvalidSourceError,
    NotEnoughDataError,
    describe_error,
)
from cohortloom.frames import create_small_dataframe
from cohortloom.operators.coercion import coerce_numeric
from cohortloom.operators.model import SegmentModel, centre_schema
from cohortloom.schema import (
    COMPONENTS,
    KEY,
    NON_FEATURES,
    RUN_DOCUMENT_SCHEMA,
    SEGMENT,
    double_fields,
    feature_columns,
    struct_type,
)
from cohortloom.session import run_concurrently
from cohortloom.sources.fallback import Loaded
from cohortloom.sources.files import (
    read_csv,
    read_json,
    write_csv,
    write_json,
    write_small_csv,
)
from cohortloom.sources.model_store import load_model
from cohortloom.storage import exists, read_text, write_text
from cohortloom.workspace import materialize

log = logging.getLogger(__name__)

EXPORT, FILE, NONE = "export", "file", "none"
PUBLISHING, COMPLETE = "publishing", "complete"


class RunFolder:
    """The output paths of a training run."""

    def __init__(self, root: str) -> None:
        self.root = root
        self.status = f"{root}/status.txt"
        self.backup_rejects = f"{root}/backup_rejects"
        self.source_rejects = f"{root}/source_rejects"
        self.clean = f"{root}/clean"
        self.outlier_audit = f"{root}/outlier_audit"
        self.cleaning_rules = f"{root}/cleaning_rules"
        self.cleaning_summary = f"{root}/cleaning_summary.json"
        self.customers = f"{root}/customers"
        self.centroids = f"{root}/centroids"
        self.metrics = f"{root}/metrics.json"
        self.model = f"{root}/model"
        self.answers = f"{root}/answers"


class RunResults(NamedTuple):
    """The three outputs of a run: segmented customers, centroids and the metrics document."""

    customers: DataFrame
    centroids: DataFrame
    metrics_text: str | None


@dataclass(frozen=True)
class RunSchemas:
    """The schemas of a run's outputs. `columns` overrides the default columns of the customers table."""

    features: Sequence[str]
    has_components: bool = True
    columns: Sequence[str] = ()

    @property
    def customers(self) -> StructType:
        default_columns = (
            KEY,
            *self.features,
            SEGMENT,
            *(COMPONENTS if self.has_components else ()),
        )
        types = {
            KEY: LongType(),
            SEGMENT: LongType(),
            **double_fields([*self.features, *COMPONENTS]),
        }
        return struct_type(
            **{
                name: types.get(name, StringType())
                for name in self.columns or default_columns
            }
        )

    @property
    def centroids(self) -> StructType:
        return centre_schema(self.features)


@contextmanager
def publishing(spark: SparkSession, run: RunFolder) -> Iterator[None]:
    """Mark the run as incomplete until all enclosed writes have succeeded."""
    write_text(spark, run.status, PUBLISHING)
    yield
    write_text(spark, run.status, COMPLETE)


def require_complete(spark: SparkSession, run: RunFolder) -> None:
    """Raise if publishing did not finish, since the folder may then mix outputs from two runs."""
    if exists(spark, run.status) and read_text(spark, run.status) != COMPLETE:
        raise InvalidSourceError(
            f"the run in {run.root} is only partly published; train again"
        )


def write_tables(customers: DataFrame, centroids: DataFrame, run: RunFolder) -> None:
    """Write the segmented customers and the centroids as CSV with a header."""
    run_concurrently(
        customers.sparkSession,
        lambda: write_csv(customers, run.customers),
        lambda: write_small_csv(centroids, run.centroids),
    )


def write_files(results: RunResults, run: RunFolder) -> None:
    """Write each output separately: the two tables as CSV and the metrics as JSON."""
    write_tables(results.customers, results.centroids, run)
    write_text(
        results.customers.sparkSession, run.metrics, results.metrics_text or "null"
    )


def write_export(results: RunResults, folder: str) -> None:
    """Write all outputs as one JSON export. The manifest is written last and acts as the commit marker."""
    spark = results.customers.sparkSession
    customers = coerce_numeric(results.customers, feature_columns(results.customers))
    write_text(spark, f"{folder}/manifest.json", "{}")
    run_concurrently(
        spark,
        lambda: write_json(customers, f"{folder}/customers"),
        lambda: write_json(results.centroids, f"{folder}/centroids"),
    )
    write_text(spark, f"{folder}/metrics.json", results.metrics_text or "{}")
    manifest = {
        "has_metrics": results.metrics_text is not None,
        "columns": customers.columns,
    }
    write_text(spark, f"{folder}/manifest.json", json.dumps(manifest))


def read_export(spark: SparkSession, folder: str, schemas: RunSchemas) -> RunResults:
    """Read a run's outputs from a JSON export."""
    manifest = json.loads(read_text(spark, f"{folder}/manifest.json"))
    if not manifest:
        raise InvalidSourceError(f"the export in {folder} is incomplete")
    return RunResults(
        read_json(spark, f"{folder}/customers", schemas.customers),
        read_json(spark, f"{folder}/centroids", schemas.centroids),
        (
            read_metrics(spark, f"{folder}/metrics.json")
            if manifest["has_metrics"]
            else None
        ),
    )


def read_metrics(spark: SparkSession, path: str) -> str | None:
    """Return the raw metrics JSON, or None if the run was published without metrics."""
    text = read_text(spark, path)
    document = json.loads(text)
    if not isinstance(document, dict | None):
        raise InvalidSourceError(f"{path} is not a JSON object")
    return None if document is None else text


def as_run_documents(spark: SparkSession, metrics_text: str | None) -> DataFrame:
    """Convert a run's metrics to a single-row DataFrame of run documents, or an empty one if there are none."""
    return create_small_dataframe(
        spark, [] if metrics_text is None else [(0, metrics_text)], RUN_DOCUMENT_SCHEMA
    )


def load_results(
    spark: SparkSession, run: RunFolder, export_path: str | None, schemas: RunSchemas
) -> dict[str, Loaded]:
    """Load `customers`, `centroids` and `metrics` from the export, falling back to the individual files.

    If an output's file is also unreadable, it is returned as an empty DataFrame with the expected schema.
    Spark reads lazily, so the tables are materialized to detect corrupt data here instead of in a later report.
    """
    fallback_reason = None
    if export_path is not None:
        try:
            customers, centroids, metrics_text = read_export(
                spark, export_path, schemas
            )
            return {
                "customers": Loaded(materialize(customers, "customers"), EXPORT),
                "centroids": Loaded(materialize(centroids, "centroids"), EXPORT),
                "metrics": Loaded(as_run_documents(spark, metrics_text), EXPORT),
            }
        except DATA_ERRORS as error:
            fallback_reason = describe_error(error)
            log.warning(
                "The export is unreadable; reading the plain files. %s", fallback_reason
            )

    def load_or_empty(schema: StructType, read: Callable[[], DataFrame]) -> Loaded:
        try:
            return Loaded(read(), FILE, fallback_reason)
        except DATA_ERRORS as error:
            log.warning(
                "A piece of the run is unreadable and counts as empty. %s",
                describe_error(error),
            )
            return Loaded(
                create_small_dataframe(spark, [], schema), NONE, describe_error(error)
            )

    def materialize_csv(path: str, schema: StructType) -> DataFrame:
        return materialize(read_csv(spark, path, schema), "published")

    return {
        "customers": load_or_empty(
            schemas.customers,
            partial(materialize_csv, run.customers, schemas.customers),
        ),
        "centroids": load_or_empty(
            schemas.centroids,
            partial(materialize_csv, run.centroids, schemas.centroids),
        ),
        "metrics": load_or_empty(
            RUN_DOCUMENT_SCHEMA,
            lambda: as_run_documents(spark, read_metrics(spark, run.metrics)),
        ),
    }


class PublishedRun(NamedTuple):
    """A run loaded from storage. Only `customers` is required; the other tables may be empty and `model` None."""

    customers: DataFrame
    centroids: DataFrame
    documents: DataFrame
    model: SegmentModel | None


def open_run(
    spark: SparkSession, run: RunFolder, export_path: str | None = None
) -> PublishedRun:
    """Load a run's available outputs, preferring a complete export. Schemas are derived from the customer columns."""
    require_complete(spark, run)
    columns = _read_customer_columns(spark, run, export_path)
    if missing_columns := [name for name in (KEY, SEGMENT) if name not in columns]:
        raise InvalidSourceError(
            f"the run's customers lack {' and '.join(missing_columns)}"
        )
    schemas = RunSchemas(
        [name for name in columns if name not in NON_FEATURES], columns=columns
    )
    outputs = load_results(spark, run, export_path, schemas)
    if outputs["customers"].origin == NONE:
        raise NotEnoughDataError(
            f"the run's customers are unreadable. {outputs['customers'].reason}"
        )
    try:
        model = load_model(spark, run.model, with_forest=False)
    except DATA_ERRORS as error:
        log.warning("Going on without a model. %s", describe_error(error))
        model = None
    return PublishedRun(
        *(outputs[name].table for name in ("customers", "centroids", "metrics")), model
    )


def _read_customer_columns(
    spark: SparkSession, run: RunFolder, export_path: str | None
) -> list[str]:
    if export_path is not None:
        with suppress(KeyError, *DATA_ERRORS):
            return json.loads(read_text(spark, f"{export_path}/manifest.json"))[
                "columns"
            ]
    try:
        return read_csv(spark, run.customers).columns
    except DATA_ERRORS as error:
        raise NotEnoughDataError(
            f"the run's customers are unreadable. {describe_error(error)}"
        ) from None
