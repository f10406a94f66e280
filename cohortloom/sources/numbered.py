"""A table of numbered partitions, each committed atomically."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortloom.frames import create_small_dataframe
from cohortloom.storage import list_child_names, exists


@dataclass(frozen=True)
class NumberedPartitions:
    """The partition folders `label=N` under `root`.

    A partition is committed once Spark has written its `_SUCCESS` marker. An interrupted write is
    therefore ignored, and a retry overwrites the partial output instead of duplicating rows.
    """

    spark: SparkSession
    root: str
    label: str

    def path(self, number: int) -> str:
        return f"{self.root}/{self.label}={number}"

    def numbers(self) -> list[int]:
        """Return all partition numbers in ascending order, including uncommitted ones."""
        entries = (
            name.partition("=") for name in list_child_names(self.spark, self.root)
        )
        return sorted(
            int(number) for label, _, number in entries if label == self.label
        )

    def is_committed(self, number: int) -> bool:
        return exists(self.spark, f"{self.path(number)}/_SUCCESS")

    def committed(self) -> list[int]:
        return list(filter(self.is_committed, self.numbers()))

    def read(
        self, schema: StructType, numbers: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the given partitions, or all committed ones. `schema` may include the partition column `label`."""
        paths = list(map(self.path, self.committed() if numbers is None else numbers))
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.root)
            .parquet(*paths)
            .select(schema.names)
        )
