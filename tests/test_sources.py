"""Tests for file and database I/O, source fallbacks, model persistence and published runs.

All corrupt text and files in this module are synthetic test data.
"""

import random
import uuid
from dataclasses import replace
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from cohortloom.errors import (
    ConfigurationError,
    InvalidSourceError,
    ModelNotFoundError,
    TableTooLargeError,
)
from cohortloom.frames import collect_bounded, create_small_dataframe
from cohortloom.operators.cleaning import CleaningRule
from cohortloom.operators.forest import ForestSettings, fit_forest, with_prediction
from cohortloom.operators.integration import deduplicate_customers
from cohortloom.schema import SPEND
from cohortloom.session import SHUFFLE_PARTITIONS, configure_shuffle_partitions
from cohortloom.sources import database, published
from cohortloom.sources.files import read_csv, read_lines, write_csv
from cohortloom.sources.model_store import load_model, save_model
from cohortloom.storage import write_text
from cohortloom.workspace import (
    scratch_session,
    get_shared_folder,
    materialize,
    temporary_tables,
)
from tests.comparing import assert_same_rows
from tests.toy_model import MODEL


@pytest.fixture
def table(spark, tmp_path) -> database.DatabaseTable:
    """Return a table reference in a new in-memory Derby database embedded in the Spark JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return database.DatabaseTable(
        f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true", "profiles"
    )


def test_csv_round_trip_preserves_special_characters(spark, out):
    rng = random.Random(7)
    cells = (
        "".join(rng.choices('a,"\\\n\r\t #é\x00', k=rng.randint(1, 5)))
        for _ in range(4000)
    )
    rows = [(i, cell, "end") for i, cell in enumerate(cells)]
    df = create_small_dataframe(spark, rows, "n int, cell string, tail string")
    write_csv(df, out)
    assert_same_rows(read_csv(spark, out, df.schema, multiline=True).collect(), rows)


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    (tmp_path / "a.txt").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 301))
    )
    (tmp_path / "b.txt").write_text(
        "".join(f"{line_no}\r\n" for line_no in range(301, 2001))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    rows = read_lines(session, str(tmp_path)).collect()
    assert sorted(map(tuple, rows)) == [
        (line_no, str(line_no)) for line_no in range(1, 2001)
    ]


def test_outlier_keys_do_not_skew_jdbc_partitions(spark, table):
    keys = [-(2**63), *range(1000), 2**62, 2**63 - 1]
    rows = [(key, None if key % 7 else Decimal("0.1234")) for key in keys]
    database.create_table(
        create_small_dataframe(spark, rows, "id_cliente bigint, share decimal(12,4)"),
        table,
    )
    df = database.read_table(spark, table, rows_per_task=200)
    assert_same_rows(
        df.collect(), [(key, share and float(share)) for key, share in rows]
    )
    assert (
        max(
            count
            for _, count in df.selectExpr("spark_partition_id() p")
            .groupBy("p")
            .count()
            .collect()
        )
        <= 200
    )


def test_database_table_rejects_duplicate_keys(spark, table):
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.create_table(
            create_small_dataframe(
                spark, [(1, 0.5)] * 2, "id_cliente bigint, x double"
            ).coalesce(1),
            table,
        )


def test_database_settings_are_read_from_session_config(spark):
    session = spark.newSession()
    with pytest.raises(ConfigurationError):
        database.DatabaseTable.from_settings(session)
    session.conf.set(database.URL_CONF_KEY, "jdbc:none")
    session.conf.set(database.TABLE_CONF_KEY, "people")
    assert database.DatabaseTable.from_settings(session) == database.DatabaseTable(
        "jdbc:none", "people"
    )


def test_model_round_trips_and_overwrite_removes_stale_forest(spark, out):
    labelled_df = spark.range(40).selectExpr(
        "id AS id_cliente", f"id / 10 - 2 AS {SPEND}", "id DIV 20 AS segment"
    )
    forest = fit_forest(labelled_df, [SPEND], ForestSettings(trees=5, max_depth=2))
    save_model(
        spark,
        replace(MODEL, forest=forest, rules={SPEND: CleaningRule(0.1, -1e-17, 3.0)}),
        out,
    )
    loaded = load_model(spark, out)
    assert (loaded.scaler, loaded.rules) == (
        MODEL.scaler,
        {SPEND: CleaningRule(0.1, -1e-17, 3.0)},
    )
    np.testing.assert_array_equal(loaded.centres, MODEL.centres)
    assert (
        with_prediction(labelled_df, loaded.forest).collect()
        == with_prediction(labelled_df, forest).collect()
    )

    save_model(spark, MODEL, out)
    assert (load_model(spark, out).forest, load_model(spark, out).rules) == (None, None)
    assert not {entry.name for entry in Path(out, "forest").iterdir()} & {
        "contents.json",
        "data",
        "metadata",
    }


def test_loading_incomplete_model_raises_not_found(spark, out):
    with pytest.raises(ModelNotFoundError):
        load_model(spark, out)
    save_model(spark, MODEL, f"{out}/whole")
    manifest = Path(out, "whole", "manifest.json").read_text()
    write_text(spark, f"{out}/hollow/manifest.json", manifest)
    with pytest.raises(ModelNotFoundError, match="scaler and centres"):
        load_model(spark, f"{out}/hollow")
    write_text(spark, f"{out}/whole/manifest.json", manifest[:20])
    with pytest.raises(ModelNotFoundError):
        load_model(spark, f"{out}/whole")


def test_corrupt_export_falls_back_to_files_that_load_independently(spark, out):
    schemas = published.RunSchemas([SPEND], has_components=False)
    run = published.RunFolder(out)
    export_dir = f"{out}/export"
    customers_df = create_small_dataframe(
        spark, [(1, 0.1, 0), (2, None, 1)], schemas.customers
    )
    results = published.RunResults(
        customers_df, MODEL.centroids(spark), '{"k_optimo": 2}'
    )
    published.write_files(results, run)
    published.write_export(results, export_dir)

    def load_origins_and_counts() -> list[tuple[str, int]]:
        artifacts = published.load_results(spark, run, export_dir, schemas)
        assert artifacts["customers"].table.columns == schemas.customers.names
        return [
            (artifact.origin, artifact.table.count()) for artifact in artifacts.values()
        ]

    assert load_origins_and_counts() == [("export", 2), ("export", 2), ("export", 1)]
    write_text(
        spark, f"{export_dir}/customers/part-z.json", '{"id_cliente": 3}\n{"id_cli'
    )
    assert load_origins_and_counts() == [("file", 2), ("file", 2), ("file", 1)]
    write_text(
        spark,
        f"{run.customers}/part-z.csv",
        f"id_cliente,{SPEND},segment\n3,1.0,0\n4,lots,0\n",
    )
    assert load_origins_and_counts() == [("none", 0), ("file", 2), ("file", 1)]
    write_text(spark, run.metrics, '{"k_optimo"')
    assert load_origins_and_counts() == [("none", 0), ("file", 2), ("none", 0)]


def test_run_interrupted_during_publish_is_rejected(spark, out):
    run = published.RunFolder(out)
    with pytest.raises(KeyboardInterrupt), published.publishing(spark, run):
        raise KeyboardInterrupt
    with pytest.raises(InvalidSourceError):
        published.require_complete(spark, run)


def test_materialized_tables_are_written_to_shared_folder(spark):
    file, *_ = materialize(spark.range(3), "test").inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file


def test_only_scoped_tables_are_deleted_on_context_exit(spark):
    with scratch_session(spark) as session, temporary_tables(
        spark, "test"
    ) as materialize_temp:
        dfs = (
            materialize(session.range(3), "test"),
            materialize_temp(spark.range(3)),
            materialize(spark.range(3), "test"),
        )
        files = [Path(df.inputFiles()[0].removeprefix("file://")) for df in dfs]
        assert all(file.exists() for file in files)
    assert [file.exists() for file in files] == [False, False, True]


def test_cluster_without_shared_folder_raises_configuration_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark):
    session = spark.newSession()
    configure_shuffle_partitions(session, input_bytes=1 << 40)
    assert session.conf.get(SHUFFLE_PARTITIONS) == "8"
    session.conf.unset(SHUFFLE_PARTITIONS)
    configure_shuffle_partitions(session, input_bytes=1 << 40)
    assert session.conf.get(SHUFFLE_PARTITIONS) == "16384"


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(TableTooLargeError):
        collect_bounded(spark.range(4), 3, "rows")
