"""SparkSession setup and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # The JVM does not JIT-compile longer methods, so with many features whole-stage codegen is slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Outputs have only a few partitions, so a task can keep a file open for each instead of sorting.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
MAX_CONCURRENT_ACTIONS = 8

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
INPUT_BYTES_PER_PARTITION = 64 << 20
MAX_SHUFFLE_PARTITIONS = 200_000


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library defaults. Master and resources come from `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SPARK_CONF | dict(conf or {}))
        .getOrCreate()
    )


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone `spark` and apply the config `overrides` without affecting the original session."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in (spark.conf.getAll | dict(overrides)).items():
        is_session_scoped = key.startswith(
            ("spark.sql.", "spark.cohortloom.")
        ) or not key.startswith("spark.")
        if is_session_scoped and initial_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the number of shuffle partitions from the input size, unless it is already configured.

    Spark's default of 200 is too high for local runs and too low for terabytes, and AQE only coalesces.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        n_partitions = max(
            spark.sparkContext.defaultParallelism,
            input_bytes // INPUT_BYTES_PER_PARTITION,
        )
        spark.conf.set(SHUFFLE_PARTITIONS, min(n_partitions, MAX_SHUFFLE_PARTITIONS))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that straggler tasks overlap with other work.

    Results are returned in argument order. The first failure is raised after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
