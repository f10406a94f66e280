"""Scratch space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cohortloom.errors import ConfigurationError
from cohortloom.session import clone_session
from cohortloom.storage import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SCRATCH_SCOPE_SETTING = "spark.cohortloom.scratch"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise ConfigurationError(
            f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a uniquely named folder that is deleted when the application or its `scratch_session` ends."""
    parent = spark.conf.get(_SCRATCH_SCOPE_SETTING, None) or get_shared_folder(spark)
    folder = f"{parent.rstrip('/')}/cohortloom-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to Parquet in a scratch folder, and return a DataFrame that reads it back.

    Unlike a cache, the copy survives executor loss and takes no memory from later steps, and each
    scan benefits from column pruning.
    """
    return _write_and_read_back(
        df, f"{create_scratch_folder(df.sparkSession, label)}/table"
    )


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch folder and delete it on exit."""
    folder = create_scratch_folder(spark, label)
    try:
        yield folder
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def temporary_tables(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize` for intermediate tables, which are deleted on exit."""
    with temporary_folder(spark, label) as folder:
        yield lambda df: _write_and_read_back(df, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def scratch_session(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield a session whose materialized tables are deleted on exit, for applications that run many jobs.

    Results needed after the `with` block must be written or collected inside it.
    """
    with temporary_folder(spark, "session") as folder:
        yield clone_session(spark, {_SCRATCH_SCOPE_SETTING: folder})


def resolve_output_folder(spark: SparkSession, output_folder: str | None) -> str:
    """Return `output_folder` if given, or a new scratch folder for outputs that need not be kept."""
    return output_folder or create_scratch_folder(spark, "output")


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
