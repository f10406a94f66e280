"""End-to-end tests of the training run lifecycle, driven through the CLI from plain CSV files."""

import json
import shutil
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import StructType

from cohortloom.cli import main, discover_queries
from cohortloom.errors import NotEnoughDataError
from cohortloom.operators.cleaning import fit_cleaning
from cohortloom.operators.forest import ForestSettings
from cohortloom.operators.integration import Sources
from cohortloom.operators.points import Points
from cohortloom.operators.profiling import profile_segments, segment_report
from cohortloom.operators.runs import METRICS_SCHEMA, parse_runs, reselect_k
from cohortloom.plans.training import TrainingSettings, fit_segmentation
from cohortloom.queries import cleaning_sql, scoring_sql, training
from cohortloom.schema import FEATURES, KEY, SPEND
from cohortloom.sources.files import read_csv
from cohortloom.sources.model_store import load_model
from cohortloom.sources.published import RunSchemas, RunFolder, as_run_documents
from tests import brute_force
from tests.comparing import assert_matches_sql, run_sql


def run_command(command: str, **options) -> int:
    flags = (
        arg
        for name, value in options.items()
        for arg in (f"--{name.replace('_', '-')}", str(value))
    )
    return main([*command.split(), *flags])


@pytest.fixture(scope="module")
def csv_sources(small_dir, tmp_path_factory) -> dict[str, Path]:
    """Write each source as a single CSV file without line numbers, so row order alone determines precedence."""
    csv_dir = tmp_path_factory.mktemp("csv")
    usage_pdf = pd.read_parquet(
        f"{small_dir}/usage_export.parquet", dtype_backend="pyarrow"
    )
    usage_pdf.sort_values("line_no").drop(columns="line_no").to_csv(
        csv_dir / "usage.csv", index=False
    )
    profiles_pdf = pd.read_parquet(
        f"{small_dir}/subscriber_profiles.parquet", dtype_backend="pyarrow"
    )
    profiles_pdf.to_csv(csv_dir / "profiles.csv", index=False, lineterminator="\r\n")
    return {"usage": csv_dir / "usage.csv", "profiles": csv_dir / "profiles.csv"}


@pytest.fixture(scope="module")
def run(spark, csv_sources, tmp_path_factory) -> RunFolder:
    root = tmp_path_factory.mktemp("run")
    assert (
        run_command("train", **csv_sources, out=root, registry=root / "registry") == 0
    )
    return RunFolder(str(root))


@pytest.fixture(scope="module")
def customers(spark, run):
    return read_csv(spark, run.customers, RunSchemas(FEATURES).customers)


@pytest.fixture(scope="module")
def metrics(run) -> dict:
    return json.loads(Path(run.metrics).read_text(encoding="utf-8"))


def test_published_customers_match_cleaned_customers(customers, small_dir):
    assert_matches_sql(
        customers.select(KEY, *FEATURES), cleaning_sql.CLEAN_CUSTOMERS, small_dir
    )


def test_metrics_document_matches_declared_schema(spark, run, metrics, csv_sources):
    schema = StructType.fromDDL(METRICS_SCHEMA)
    assert list(metrics) == schema.names
    assert (
        list(metrics["preprocessing_summary"])
        == schema["preprocessing_summary"].dataType.names
    )
    assert metrics["preprocessing_summary"]["fuentes"] == list(
        map(str, csv_sources.values())
    )
    assert datetime.fromisoformat(metrics["trained_at"]).tzinfo == UTC
    runs_df = parse_runs(
        as_run_documents(spark, Path(run.metrics).read_text(encoding="utf-8"))
    )
    assert (
        reselect_k(runs_df).first().chosen_k
        == metrics["k_optimo"]
        == metrics["n_clusters"]
    )


def test_metrics_match_published_segments(spark, run, customers, metrics):
    model = load_model(spark, run.model)
    pdf = customers.toArrow().to_pandas()
    x = (pdf[list(FEATURES)].to_numpy() - model.scaler.means) / model.scaler.scales
    labels = pdf.segment.to_numpy()
    k = metrics["k_optimo"]
    assert sorted(set(labels)) == list(range(k))
    assert pdf.groupby("segment")[SPEND].mean().is_monotonic_increasing
    assert (
        np.linalg.norm(
            brute_force.segment_means(x, labels) - model.centres, axis=1
        ).max()
        <= 0.01
    )
    assert brute_force.within_sum_of_squares(
        x, labels
    ) <= 1.01 * brute_force.best_inertia(x, k)
    assert metrics["silhouette_score"] == pytest.approx(
        brute_force.silhouette_scores(x, labels).mean(), abs=0.001
    )
    ward_silhouette = brute_force.silhouette_scores(x, brute_force.ward(x, k)).mean()
    assert metrics["comparison_models"] == [
        {"name": "ward", "silhouette": pytest.approx(ward_silhouette, abs=0.001)}
    ]
    assert metrics["varianza_pca"] == pytest.approx(
        pdf[["pc1", "pc2"]].var(ddof=0).sum() / x.var(axis=0).sum()
    )
    assert metrics["classifier_accuracy"] >= 0.95


def test_reports_are_built_from_run_or_export(
    spark, run, customers, metrics, csv_sources, tmp_path
):
    assert run_command("export", run=run.root, out=tmp_path / "export") == 0
    assert (
        run_command(
            "dashboard",
            run=run.root,
            export=tmp_path / "export",
            out=tmp_path / "dashboard",
        )
        == 0
    )
    assert (
        run_command("resegment", run=run.root, **csv_sources, out=tmp_path / "today")
        == 0
    )
    assert run_command("campaigns", run=run.root, out=tmp_path / "lists") == 0
    published_df, resegmented_df = (
        spark.read.parquet(f"{tmp_path}/{job}/segment_report")
        for job in ("dashboard", "today")
    )
    assert sorted(published_df.collect()) == sorted(resegmented_df.collect())
    assert (
        spark.read.parquet(f"{tmp_path}/dashboard/model_info").first().k_optimo
        == metrics["k_optimo"]
    )
    assert read_csv(spark, f"{tmp_path}/lists/campaigns").count() == customers.count()


def test_reports_without_model_overwrite_reports_with_model(
    spark, run, customers, metrics, tmp_path, out
):
    no_model_dir = tmp_path / "bare"
    shutil.copytree(
        run.root, no_model_dir, ignore=shutil.ignore_patterns("model", "registry")
    )
    for root, num_centroids in ((run.root, metrics["k_optimo"]), (no_model_dir, 0)):
        assert run_command("deliver", run=root, out=out) == 0
        assert (
            spark.read.parquet(f"{out}/segment_map_components").count()
            == customers.count() + num_centroids
        )
        assert (
            spark.read.parquet(f"{out}/segment_map_features").count()
            == customers.count() + metrics["k_optimo"]
        )
        row_counts = (
            spark.read.parquet(f"{out}/run_quality_comparison")
            .where("metric = 'rows'")
            .first()
        )
        assert row_counts[2:] == (
            metrics["preprocessing_summary"]["rows_before_dedup"],
            customers.count(),
        )


def test_rerun_replaces_all_outputs_and_meets_quality_thresholds(
    spark, awkward_dir, medium_dir, out
):
    segments_pdf = (
        training.train_then_score(spark, awkward_dir, out).toArrow().to_pandas()
    )
    assert segments_pdf.n_customers.min() > 0
    assert (
        segments_pdf.n_customers.sum()
        == run_sql(cleaning_sql.CLEAN_CUSTOMERS, awkward_dir).num_rows
    )
    assert (
        segments_pdf.n_requests.sum()
        == run_sql(scoring_sql.BATCH_RESPONSES, awkward_dir).num_rows
    )

    def get_file_mtimes() -> set[tuple[Path, int]]:
        return {
            (file, file.stat().st_mtime_ns)
            for file in Path(out).rglob("*")
            if file.is_file()
        }

    previous_mtimes = get_file_mtimes()
    run = RunFolder(out)
    pdf = training.train_segmentation(spark, medium_dir, out).toArrow().to_pandas()
    assert not previous_mtimes & get_file_mtimes()
    assert (
        spark.read.parquet(run.answers).isEmpty()
        and Path(run.status).read_text() == "complete"
    )

    model = load_model(spark, run.model, with_forest=False)
    metrics = json.loads(Path(run.metrics).read_text())
    x = (pdf[list(FEATURES)].to_numpy() - model.scaler.means) / model.scaler.scales
    labels = pdf.segment.to_numpy()
    assert len(x) == metrics["n_usuarios"] > 1000 and sorted(set(labels)) == list(
        range(metrics["k_optimo"])
    )
    nearest = brute_force.squared_distances(
        x, brute_force.segment_means(x, labels)
    ).argmin(axis=1)
    assert np.mean(nearest == labels) >= 0.99
    assert brute_force.within_sum_of_squares(
        x, labels
    ) <= 1.01 * brute_force.best_inertia(x, metrics["k_optimo"])
    assert metrics["silhouette_score"] == pytest.approx(
        brute_force.silhouette_scores(x, labels).mean(), abs=0.002
    )


def test_dashboard_from_training_matches_cleaned_customers(spark, small_dir):
    rows = sorted(training.dashboard_from_training(spark, small_dir).collect())
    x = (
        run_sql(cleaning_sql.CLEAN_CUSTOMERS, small_dir)
        .to_pandas()[list(FEATURES)]
        .to_numpy()
    )
    scales = np.where(np.ptp(x, axis=0), x.std(axis=0), 1)
    centres = np.array([row.centre for row in rows])
    labels = brute_force.squared_distances(x / scales, centres / scales).argmin(axis=1)
    assert [(row.segment, row.n_customers) for row in rows] == list(
        enumerate(np.bincount(labels))
    )

    first_row, (summary,) = (
        rows[0],
        run_sql(cleaning_sql.CLEANING_SUMMARY, small_dir).to_pylist(),
    )
    assert (first_row.k_optimo, [point.k for point in first_row.k_curves]) == (
        len(rows),
        list(range(2, 9)),
    )
    issue_counts = (
        sum(summary["nulls_before"]),
        summary["duplicate_rows_count"],
        sum(summary["outlier_counts"]),
    )
    assert (first_row.quality_before, first_row.quality_after) == (
        [summary["rows_before_dedup"], *issue_counts],
        [len(x), 0, 0, 0],
    )


def test_training_on_identical_customers_raises_not_enough_data(spark):
    df = spark.range(5).selectExpr(f"id AS {KEY}", "id AS line_no", "1 AS a", "2 AS b")
    with pytest.raises(NotEnoughDataError):
        fit_segmentation(fit_cleaning(Sources(df, df.select(KEY))), TrainingSettings())


def test_batch_and_streaming_scoring_results_match(spark, run, small_dir, tmp_path):
    requests_path = f"{small_dir}/score_requests.parquet"
    assert (
        run_command(
            "score", run=run.root, requests=requests_path, out=tmp_path / "batch"
        )
        == 0
    )
    assert (
        run_command(
            "stream score", run=run.root, inbox=requests_path, out=tmp_path / "fixed"
        )
        == 0
    )
    assert (
        run_command(
            "stream score",
            registry=f"{run.root}/registry",
            inbox=requests_path,
            out=tmp_path / "latest",
        )
        == 0
    )
    columns = ["request_id", "segment", "supervised_segment"]
    batch_rows, *stream_results = (
        sorted(
            spark.read.parquet(f"{tmp_path}/{job}/answers").select(columns).collect()
        )
        for job in ("batch", "fixed", "latest")
    )
    assert stream_results == [batch_rows, batch_rows]
    assert all(
        (row.segment is None) == (row.supervised_segment is None) for row in batch_rows
    )


def test_failed_training_skips_scoring_and_preserves_previous_run(
    run, csv_sources, small_dir, tmp_path, caplog
):
    two_customers_csv = tmp_path / "profiles.csv"
    two_customers_csv.write_text(
        "".join(csv_sources["profiles"].read_text().splitlines(keepends=True)[:3])
    )
    metrics_before = Path(run.metrics).read_bytes()
    usage_path = csv_sources["usage"]
    requests_path = f"{small_dir}/score_requests.parquet"
    assert (
        run_command(
            "train",
            usage=usage_path,
            profiles=two_customers_csv,
            requests=requests_path,
            out=run.root,
        )
        == 1
    )
    assert "three customers" in caplog.text
    assert not Path(run.root, "answers").exists()
    assert (Path(run.metrics).read_bytes(), Path(run.status).read_text()) == (
        metrics_before,
        "complete",
    )


def test_training_falls_back_to_backup_when_profile_table_is_missing(
    spark, awkward_dir, tmp_path, out
):
    for table_name in ("usage_export", "profile_file"):
        (tmp_path / f"{table_name}.parquet").symlink_to(
            Path(awkward_dir, f"{table_name}.parquet")
        )
    record = training.run_metrics(spark, str(tmp_path), out).first()
    assert None not in record
    assert record.silhouette_score == dict(record.silhouette_by_k)[record.k_optimo]
    assert f"{record.silhouette_score:.3f}" in record.business_takeaway
    summary = json.loads(Path(RunFolder(out).metrics).read_text())[
        "preprocessing_summary"
    ]
    assert summary["fuentes"][1].endswith("profile_file.parquet")
    assert not spark.read.parquet(RunFolder(out).backup_rejects).isEmpty()


@pytest.mark.parametrize(
    "job", ["rejections", "daily-segments", "current-segment", "usage"]
)
def test_each_streaming_job_populates_its_output_table(
    spark, run, csv_sources, small_dir, out, job
):
    inbox = (
        f"{small_dir}/{'usage_export' if job == 'usage' else 'score_requests'}.parquet"
    )
    assert (
        run_command(
            f"stream {job}",
            run=run.root,
            inbox=inbox,
            profiles=csv_sources["profiles"],
            out=out,
        )
        == 0
    )
    assert not spark.read.parquet(f"{out}/table/snapshots").isEmpty()


def test_loaded_profiles_can_be_cleaned(spark, csv_sources, customers, tmp_path):
    assert (
        run_command(
            "load-profiles --strict", dump=csv_sources["profiles"], out=tmp_path
        )
        == 0
    )
    sources = {"usage": csv_sources["usage"], "profiles": tmp_path / "profiles.parquet"}
    assert run_command("clean --approximate", **sources, out=tmp_path) == 0
    assert read_csv(spark, RunFolder(str(tmp_path)).clean).count() == customers.count()


def test_feature_names_allow_special_characters_and_reserved_words(spark):
    x, _ = brute_force.make_blobs([40, 30, 20], width=6, gap=15)
    feature_names = ["value", "a.b", "it's (€)", "back`tick", "select", "position"]
    df = brute_force.to_dataframe(spark, x).toDF(KEY, *feature_names)
    cleaning = fit_cleaning(
        Sources(df.selectExpr("*", f"{KEY} AS line_no"), df.select(KEY))
    )
    fitted = fit_segmentation(
        cleaning, TrainingSettings(max_k=5, forest=ForestSettings(trees=5))
    )
    assert fitted.model.features == tuple(feature_names)
    assert (
        segment_report(profile_segments(fitted.customers, feature_names)).count()
        == fitted.sweep.chosen_k
    )


def test_fit_caches_points_for_every_pass_then_unpersists(spark, monkeypatch):
    original_total, calls = Points.total, []

    def spy_total(points, *args):
        calls.append((points._matrices, points._matrices.is_cached))
        return original_total(points, *args)

    monkeypatch.setattr(Points, "total", spy_total)
    df = brute_force.to_dataframe(spark, brute_force.make_blobs([40, 30, 20])[0])
    cleaning = fit_cleaning(
        Sources(df.selectExpr("*", f"{KEY} AS line_no"), df.select(KEY))
    )
    fit_segmentation(
        cleaning, TrainingSettings(max_k=3, forest=ForestSettings(trees=2))
    )
    assert calls and all(
        was_cached and not matrices.is_cached for matrices, was_cached in calls
    )


def test_missing_input_path_logs_error_and_exits_nonzero(spark, out, caplog):
    assert (
        run_command(
            "clean", usage=f"{out}/usage.csv", profiles=f"{out}/profiles.csv", out=out
        )
        == 1
    )
    assert "Path does not exist" in caplog.text


def test_queries_run_by_name(spark, small_dir, out):
    assert discover_queries()["run_metrics"] is training.run_metrics
    assert main(["query", "segment_sizes", small_dir, "--save", out]) == 0
    assert spark.read.parquet(out).columns == ["segment", "n_customers", "share_pct"]
