"""Read and write SQL database tables over JDBC."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructField

from cohortloom.errors import ConfigurationError
from cohortloom.frames import with_columns
from cohortloom.functions.sql import quote
from cohortloom.schema import KEY

URL_CONF_KEY = "spark.cohortloom.profiles.url"
TABLE_CONF_KEY = "spark.cohortloom.profiles.table"
USER_CONF_KEY = "spark.cohortloom.profiles.user"
PASSWORD_CONF_KEY = "spark.cohortloom.profiles.password"
DEFAULT_TABLE = "subscriber_profiles"

ROWS_PER_TASK = 2_000_000
MIN_ROWS_PER_TASK = 2_000
JDBC_FETCH_SIZE = 10_000
MAX_WRITE_CONNECTIONS = 16


@dataclass(frozen=True)
class DatabaseTable:
    """A table with an integer primary key. The JDBC driver jar must be on the classpath."""

    url: str = field(repr=False)
    name: str
    key: str = KEY
    credentials: dict[str, str] = field(default_factory=dict, repr=False)

    @staticmethod
    def from_settings(spark: SparkSession) -> DatabaseTable:
        """Return the profile table configured by the `spark.cohortloom.profiles.*` settings."""
        url = spark.conf.get(URL_CONF_KEY, None)
        if not url:
            raise ConfigurationError(
                f"set {URL_CONF_KEY} to the JDBC address of the profile database"
            )
        auth_conf = {
            "user": spark.conf.get(USER_CONF_KEY, None),
            "password": spark.conf.get(PASSWORD_CONF_KEY, None),
        }
        credentials = {name: value for name, value in auth_conf.items() if value}
        return DatabaseTable(
            url, spark.conf.get(TABLE_CONF_KEY, DEFAULT_TABLE), credentials=credentials
        )


def read_table(
    spark: SparkSession, table: DatabaseTable, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Read a full table in parallel, partitioned into key ranges of similar size, and cast decimals to doubles.

    The first and last ranges are unbounded, so each row falls in exactly one even if the table has changed.
    """
    key = _quote_identifier(table.key)
    bounds = _compute_partition_bounds(spark, table, rows_per_task)[1:]
    predicates = [
        f"{key} >= {start} AND {key} < {stop}" for start, stop in pairwise(bounds)
    ]
    if bounds:
        predicates += [
            f"{key} < {bounds[0]} OR {key} IS NULL",
            f"{key} >= {bounds[-1]}",
        ]
    properties = {**table.credentials, "fetchsize": str(JDBC_FETCH_SIZE)}
    df = spark.read.jdbc(
        table.url, table.name, predicates=predicates or None, properties=properties
    )
    decimal_columns = [
        column.name for column in df.schema if isinstance(column.dataType, DecimalType)
    ]
    return with_columns(
        df, {name: f"CAST({quote(name)} AS DOUBLE)" for name in decimal_columns}
    )


def create_table(df: DataFrame, table: DatabaseTable) -> None:
    """Create a table with a primary key from the numeric schema of `df`, and insert the rows of `df`."""
    columns_ddl = ", ".join(map(_column_definition, df.schema))
    with _open_jdbc_statement(df.sparkSession, table) as statement:
        statement.executeUpdate(
            f"CREATE TABLE {table.name} ({columns_ddl}, PRIMARY KEY ({_quote_identifier(table.key)}))"
        )
    options = {
        **table.credentials,
        "batchsize": str(JDBC_FETCH_SIZE),
        "numPartitions": str(MAX_WRITE_CONNECTIONS),
    }
    df.write.jdbc(table.url, table.name, mode="append", properties=options)


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _column_definition(column: StructField) -> str:
    sql_type = column.dataType.simpleString().upper()
    return f"{_quote_identifier(column.name)} {'DOUBLE PRECISION' if sql_type == 'DOUBLE' else sql_type}"


@contextmanager
def _open_jdbc_statement(spark: SparkSession, table: DatabaseTable) -> Iterator:
    """Yield a raw JDBC statement for DDL and index queries, which Spark's reader and writer do not support."""
    properties = spark._jvm.java.util.Properties()
    for name, value in table.credentials.items():
        properties.setProperty(name, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(table.url, properties)
    try:
        yield connection.createStatement()
    finally:
        connection.close()


def _compute_partition_bounds(
    spark: SparkSession, table: DatabaseTable, rows_per_task: int
) -> list[int]:
    """Return each partition's lower bound, found by bisecting oversized ranges using the primary key index.

    Spark's built-in partitioning uses equal-width ranges, so one outlier key would skew all other rows into one task.
    """
    key = _quote_identifier(table.key)
    with _open_jdbc_statement(spark, table) as statement:

        def query_key_stats(predicate: str) -> tuple[int, int, int]:
            result_set = statement.executeQuery(
                f"SELECT COUNT({key}), MIN({key}), MAX({key}) FROM {table.name} WHERE {predicate}"
            )
            result_set.next()
            return result_set.getLong(1), result_set.getLong(2), result_set.getLong(3)

        pending_ranges = [query_key_stats("1 = 1")]
        lower_bounds = []
        max_rows_per_core = (
            2 * pending_ranges[0][0] // spark.sparkContext.defaultParallelism
        )
        target_rows = min(rows_per_task, max(max_rows_per_core, MIN_ROWS_PER_TASK))
        while pending_ranges:
            count, low, high = pending_ranges.pop()
            if count <= target_rows or low == high:
                lower_bounds.append(low)
            else:
                midpoint = (low + high) // 2
                pending_ranges.append(
                    query_key_stats(f"{key} >= {low} AND {key} <= {midpoint}")
                )
                pending_ranges.append(
                    query_key_stats(f"{key} > {midpoint} AND {key} <= {high}")
                )
    return sorted(lower_bounds)
