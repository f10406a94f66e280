"""Read and write CSV, JSON and Parquet files. All writers overwrite existing output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortloom.frames import collect_bounded, create_small_dataframe
from cohortloom.functions.csv_text import as_cell
from cohortloom.functions.sql import quote
from cohortloom.schema import LINE_NO
from cohortloom.storage import list_child_names, concatenate, exists
from cohortloom.workspace import materialize, temporary_folder

# RFC 4180 with a header. Spark's defaults escape with backslashes, trim values and drop NULs.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Enough for 250 TB of text at Spark's default split size.
MAX_SPLITS = 2_000_000

ROWS_PER_SORT_TASK = 500_000


def _overwrite_writer(frame: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Return a writer that forces static partition overwrite, so stale partitions are always removed."""
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_by) if partition_by else writer


def write_csv(
    frame: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    compression: str = "none",
) -> None:
    """Write CSV files with a header. The header is written even if the DataFrame is empty."""
    _overwrite_writer(frame, partition_by).csv(
        folder, compression=compression, **CSV_DIALECT
    )


def write_gzipped_csv_text(
    materialized_df: DataFrame, columns: Sequence[str], folder: str
) -> None:
    """Write gzipped CSV files with a header from a `text` column of preformatted, newline-separated records.

    Per-row overhead dominates the CSV writer's cost for short records, so one row may hold many records.
    The first file contains only the header, so it is written even if the DataFrame is empty.
    """
    header = ",".join(map(as_cell, columns))
    # The ID holds the partition ID in its upper bits and the row index within the partition in its lower 33.
    is_first_row = F.expr(
        "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)"
    )
    with_header_df = materialized_df.select(
        F.concat(F.when(is_first_row, f"{header}\n").otherwise(""), "text")
    )
    text_df = create_small_dataframe(
        materialized_df.sparkSession, [(header,)], "text string"
    ).union(with_header_df)
    options = {"maxRecordsPerFile": 0, "zlib.compress.level": "BEST_SPEED"}
    _overwrite_writer(text_df, ()).options(**options).text(folder, compression="gzip")


def write_small_csv(frame: DataFrame, folder: str) -> None:
    """Write a small table, such as one row per feature or segment, as a single CSV file for manual inspection."""
    write_csv(frame.coalesce(1), folder)


def write_sorted_csv_file(
    materialized_df: DataFrame,
    path: str,
    order_by: str,
    rows_per_task: int = ROWS_PER_SORT_TASK,
) -> None:
    """Write a table of any size as one CSV file with a header, sorted ascending by `order_by`, which is dropped.

    Each task sorts and formats one range partition of up to about `rows_per_task` rows. Only the
    concatenation of the part files is serial, since a file can have only one writer.
    """
    spark = materialized_df.sparkSession
    sort_key = quote(order_by)
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        materialized_df.count() // rows_per_task + 1,
    )
    sorted_df = (
        materialized_df.repartitionByRange(n_partitions, sort_key)
        .sortWithinPartitions(sort_key)
        .drop(order_by)
    )
    with temporary_folder(spark, "ranges") as folder:
        write_small_csv(
            create_small_dataframe(spark, [], sorted_df.schema), f"{folder}/header"
        )
        sorted_df.write.option("maxRecordsPerFile", 0).csv(
            f"{folder}/rows", **CSV_DIALECT | {"header": False}
        )
        concatenate(
            spark,
            _list_part_files(spark, f"{folder}/header")
            + _list_part_files(spark, f"{folder}/rows"),
            path,
        )


def _list_part_files(spark: SparkSession, folder: str) -> list[str]:
    """List the part files of a single write to `folder`, ordered by partition ID."""
    names = (
        name for name in list_child_names(spark, folder) if name.startswith("part-")
    )
    return [
        f"{folder}/{name}"
        for name in sorted(names, key=lambda name: int(name.split("-")[1]))
    ]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV written by one of our jobs, failing if the header or a record does not match `schema`.

    Without a schema every column is a string. `multiline` allows line breaks in quoted values, but
    makes files unsplittable, so each is read by a single task. Use `read_records` for external files.
    """
    return spark.read.csv(
        path,
        schema,
        multiLine=multiline,
        mode="FAILFAST",
        enforceSchema=False,
        **CSV_DIALECT,
    )


def write_json(frame: DataFrame, folder: str) -> None:
    """Write UTF-8 JSON Lines with explicit nulls, so that every record contains every column."""
    _overwrite_writer(frame, ()).json(folder, ignoreNullFields=False, encoding="UTF-8")


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON records, failing on any that does not match `schema`."""
    return spark.read.json(path, schema, mode="FAILFAST")


def write_parquet(
    frame: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and return it as read back from `folder`."""
    writer = _overwrite_writer(frame, partition_by).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    writer.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def empty_earlier_output(
    spark: SparkSession, folder: str, schema: StructType | str
) -> None:
    """Overwrite a stale optional output from a previous run with an empty table, if it exists."""
    if exists(spark, folder):
        write_parquet(create_small_dataframe(spark, [], schema), folder)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into `line_no` and `line_text` columns."""
    return with_line_numbers(spark.read.text(path)).withColumnRenamed(
        "value", "line_text"
    )


def with_line_numbers(scan_df: DataFrame) -> DataFrame:
    """Number the rows of a file scan from 1, ordered by file name and then by position in the file.

    A task reads each file split in order, so row IDs are consecutive within a split. Only per-split
    statistics are collected, to compute each split's offset; the rows are never sorted or shuffled.
    """
    split_expr = "(_metadata.file_path, _metadata.file_block_start) AS _split"
    rows_df = materialize(
        scan_df.selectExpr("*", split_expr, "monotonically_increasing_id() AS _id"),
        "lines",
    )
    split_stats_df = rows_df.groupBy("_split").agg(
        F.expr("xxhash64(_split)"), F.expr("count(1)"), F.expr("max(_id)")
    )
    offsets, last_line_no = [], 0
    for _, split_key, n_rows, last_id in sorted(
        collect_bounded(split_stats_df, MAX_SPLITS, "file splits")
    ):
        last_line_no += n_rows
        offsets.append((split_key, last_line_no - last_id))
    offsets_df = F.broadcast(
        create_small_dataframe(
            scan_df.sparkSession, offsets, "_split_key bigint, _shift bigint"
        )
    )
    joined_df = rows_df.join(offsets_df, F.expr("xxhash64(_split) = _split_key"))
    return joined_df.selectExpr(
        f"_id + _shift AS {LINE_NO}", *map(quote, scan_df.columns)
    )


def with_file_order(scan_df: DataFrame) -> DataFrame:
    """Add `line_no` to a Parquet scan as a sort key only: a struct of file path and row index."""
    return scan_df.selectExpr(
        "*", f"(_metadata.file_path, _metadata.row_index) AS {LINE_NO}"
    )
