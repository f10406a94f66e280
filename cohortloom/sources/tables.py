"""Read subscriber and model tables from a data folder, where each is stored as `NAME.parquet`."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortloom.errors import ModelNotFoundError
from cohortloom.frames import repartition_if_small
from cohortloom.operators.integration import Sources
from cohortloom.operators.model import (
    FEATURE_TABLE_SCHEMA,
    SegmentModel,
    read_feature_table,
)
from cohortloom.operators.scaling import Scaler
from cohortloom.schema import LINES_SCHEMA, REQUEST_SCHEMA, RUN_DOCUMENT_SCHEMA
from cohortloom.sources.published import PublishedRun
from cohortloom.storage import exists

USAGE_TABLE = "usage_export"
PROFILES_TABLE = "subscriber_profiles"
PROFILE_DUMP_TABLE = "profile_file"
LABELLED_CUSTOMERS_TABLE = "labelled_customers"
REQUESTS_TABLE = "score_requests"
SCALER_TABLE = "model_scaler"
CENTRES_TABLE = "model_centres"
RUNS_TABLE = "run_documents"


@dataclass(frozen=True)
class Tables:
    """A data folder reader. Schemas are inferred for tables with feature columns and explicit for the rest."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def sources(self) -> Sources:
        return Sources(
            self.read(USAGE_TABLE),
            self.read(PROFILES_TABLE),
            names=(USAGE_TABLE, PROFILES_TABLE),
        )

    def profile_lines(self) -> DataFrame:
        return self.read(PROFILE_DUMP_TABLE, LINES_SCHEMA)

    def labelled(self) -> DataFrame:
        return self.read(LABELLED_CUSTOMERS_TABLE)

    def requests(self) -> DataFrame:
        return repartition_if_small(self.read(REQUESTS_TABLE, REQUEST_SCHEMA))

    def run_documents(self) -> DataFrame:
        return self.read(RUNS_TABLE, RUN_DOCUMENT_SCHEMA)

    def model(self) -> SegmentModel:
        """Load the stored model. Raise `ModelNotFoundError` if either of its tables is missing or empty."""
        return SegmentModel.from_tables(
            self._model_table(SCALER_TABLE, FEATURE_TABLE_SCHEMA),
            self._model_table(CENTRES_TABLE),
        )

    def published_run(self) -> PublishedRun:
        """Load the labelled customers, the stored model and the documents of all past runs."""
        model = self.model()
        return PublishedRun(
            self.labelled(), model.centroids(self.spark), self.run_documents(), model
        )

    def scaler_and_loadings(self) -> tuple[Scaler, np.ndarray]:
        """Load the stored model's scaler and loadings without reading its cluster centres."""
        return read_feature_table(self._model_table(SCALER_TABLE, FEATURE_TABLE_SCHEMA))

    def _model_table(self, name: str, schema: str | None = None) -> DataFrame:
        if not exists(self.spark, self.path(name)):
            raise ModelNotFoundError(
                f"no model: {self.path(name)} does not exist; train one first"
            )
        return self.read(name, schema)
