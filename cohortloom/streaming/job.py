"""File stream sources, and a handle for starting a streaming job and reading its output."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

Output = TypeVar("Output")

FILES_PER_BATCH = 10_000


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a folder or a single file as a stream with an explicit schema.

    Each micro-batch reads at most `files_per_batch` files, which limits reprocessing after a failure.
    """
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Spark can stream a single file only if its path is a glob pattern.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.load(f"{parent}{separator}{{{name}}}", file_format)


@dataclass(frozen=True)
class StreamJob(Generic[Output]):
    """A configured stream writer, paired with a function that reads the output written so far."""

    writer: DataStreamWriter
    folder: str
    read: Callable[[], Output]

    def start(self, trigger_interval: str = "0 seconds") -> StreamingQuery:
        """Start a query that polls for new input at the given interval until it is stopped."""
        return self._start(self.writer.trigger(processingTime=trigger_interval))

    def catch_up(self) -> Output:
        """Process all currently available input, stop, and return the output."""
        self._start(self.writer.trigger(availableNow=True)).awaitTermination()
        return self.read()

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.start(checkpointLocation=f"{self.folder}/checkpoint")
