"""Tests for the streaming jobs, covering late data, restarts and replayed batches."""

import random
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from cohortloom.errors import ModelNotFoundError
from cohortloom.frames import create_small_dataframe
from cohortloom.schema import REQUEST_SCHEMA, SPEND
from cohortloom.session import SHUFFLE_PARTITIONS
from cohortloom.sources.bucketed import BUCKET, write_buckets
from cohortloom.sources.keyed_table import NUM_SNAPSHOT_SLOTS, KeyedTable
from cohortloom.sources.model_store import ModelRegistry
from cohortloom.streaming.customers import current_segments, segments_from_usage
from cohortloom.streaming.job import file_stream
from cohortloom.streaming.monitors import (
    STATE_PARTITIONS,
    monitor_daily_rejections,
    daily_segments,
    create_monitor_session,
)
from cohortloom.streaming.scorer import score_stream, score_with_latest_model
from tests.comparing import assert_same_rows
from tests.toy_model import MODEL, requests

# The second batch contains a late request, a redelivered duplicate, a timestamp tie and an invalid request.
REQUEST_BATCHES = [
    [(5, 20, 7, 90), (6, 20, 8, 10), (7, 20, None, 30)],
    [(1, 1, 7, 10), (5, 20, 7, 90), (8, 20, 8, 70), (9, 25, 7)],
    [(2, 1, 9), (3, 1, 9, None)],
]


@pytest.fixture
def inbox(tmp_path) -> str:
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


def delete_last_commit(job_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(job_dir, "checkpoint", "commits")
    last_batch_id = max(int(entry.name) for entry in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_batches_with_restarts(spark, inbox: str, batches: list, make_job):
    """Start a new job for each batch, forcing it to replay the previous batch first."""
    for i, batch_df in enumerate(batches):
        batch_df.write.mode("append").parquet(inbox)
        job = make_job(file_stream(spark, inbox, batch_df.schema))
        if i:
            delete_last_commit(job.folder)
        output = job.catch_up()
    return output


def run_on_requests(spark, inbox: str, make_job):
    return run_batches_with_restarts(
        spark, inbox, [requests(spark, *rows) for rows in REQUEST_BATCHES], make_job
    )


def test_each_request_is_processed_once_per_delivery(spark, inbox, out):
    responses_df, quarantine_df = run_on_requests(
        spark, inbox, lambda stream: score_stream(stream, MODEL, out)
    )
    expected = [(1, 0), (3, 0), (5, 1), (5, 1), (6, 0), (7, 0), (8, 1)]
    assert_same_rows(responses_df.select("request_id", "segment").collect(), expected)
    assert_same_rows(
        quarantine_df.select("request_id", "reason").collect(),
        [(2, "missing_keys"), (9, "missing_keys")],
    )


def test_json_backlog_is_processed_in_multiple_batches(spark, inbox, out):
    for rows in REQUEST_BATCHES:
        requests(spark, *rows).coalesce(1).write.mode("append").json(inbox)
    stream = file_stream(spark, inbox, REQUEST_SCHEMA, "json", files_per_batch=1)
    assert score_stream(stream, MODEL, out).catch_up().responses.count() == 7
    assert Path(out, "checkpoint", "commits", "2").exists()


def test_late_rejections_are_counted_by_event_date(spark, inbox, out):
    counts_df = run_on_requests(
        spark,
        inbox,
        lambda stream: monitor_daily_rejections(stream, MODEL.features, out),
    )
    assert_same_rows(
        counts_df.collect(),
        [(date(2025, 3, 1), SPEND, 1), (date(2025, 3, 25), SPEND, 1)],
    )


def test_daily_aggregates_accumulate_across_batches(spark, inbox, out):
    daily_df = run_on_requests(
        spark, inbox, lambda stream: daily_segments(stream, MODEL, out)
    )
    march_1 = date(2025, 3, 1)
    march_20 = date(2025, 3, 20)
    assert_same_rows(
        daily_df.collect(),
        [(march_1, 0, 2, 5.0), (march_20, 0, 2, 20.0), (march_20, 1, 3, 250 / 3)],
    )


def test_monitor_limits_state_partitions_without_changing_shared_session(
    spark, inbox, out
):
    requests(spark, *REQUEST_BATCHES[0]).write.mode("append").parquet(inbox)
    stream = file_stream(create_monitor_session(spark), inbox, REQUEST_SCHEMA)
    assert spark.conf.get(SHUFFLE_PARTITIONS) == "8"
    daily_segments(stream, MODEL, out).catch_up()
    assert len(list(Path(out).glob("checkpoint/state/0/[0-9]*"))) == STATE_PARTITIONS


def test_only_newer_valid_request_updates_current_segment(spark, inbox, out):
    segments_df = run_on_requests(
        spark, inbox, lambda stream: current_segments(stream, MODEL, out)
    )
    assert_same_rows(
        segments_df.drop("requested_at").collect(), [(7, 5, 1), (8, 8, 1), (9, 3, 0)]
    )


def test_usage_deduplication_keeps_lowest_line_number_regardless_of_arrival_order(
    spark, inbox, out
):
    schema = f"line_no bigint, id_cliente bigint, {SPEND} string"
    usage_batches = [
        [(5, 1, "90"), (6, 2, "90"), (7, 3, "90")],
        [(2, 1, "n/a"), (8, 2, "10"), (1, None, "10")],
    ]
    profiles_df = spark.range(3).toDF("id_cliente")
    segments_df = run_batches_with_restarts(
        spark,
        inbox,
        [create_small_dataframe(spark, rows, schema) for rows in usage_batches],
        lambda stream: segments_from_usage(stream, profiles_df, MODEL, out),
    )
    assert_same_rows(segments_df.collect(), [(1, 2, 0), (2, 6, 1)])


def test_small_batch_reads_only_matching_profile_buckets(spark, inbox, out):
    usage_df = create_small_dataframe(
        spark, [(1, 77, "90")], f"line_no bigint, id_cliente bigint, {SPEND} string"
    )
    usage_df.write.mode("append").parquet(inbox)
    job = segments_from_usage(
        file_stream(spark, inbox, usage_df.schema),
        spark.range(500).toDF("id_cliente"),
        MODEL,
        out,
    )
    target_bucket = (
        spark.read.parquet(f"{out}/profile_buckets")
        .filter("id_cliente = 77")
        .first()[BUCKET]
    )
    files = Path(out).glob("profile_buckets/*/*.parquet")
    other_bucket_files = [
        file for file in files if file.parent.name != f"{BUCKET}={target_bucket}"
    ]
    # Deliberately corrupt the other buckets so that reading any of them fails the test.
    for file in other_bucket_files:
        file.write_bytes(bytes(file.stat().st_size))
    assert other_bucket_files
    assert_same_rows(job.catch_up().collect(), [(77, 1, 1)])


def test_bucket_lookup_finds_all_keys_for_any_key_count(spark, out):
    table = write_buckets(spark.range(5000), "id", out)
    for count in (0, 3, 4000):
        keys_df = spark.range(count).selectExpr("int(id) AS id")
        assert table.rows_for(keys_df).join(keys_df, "id").count() == count


def test_scorer_uses_latest_complete_model_and_does_not_rescore_on_replay(
    spark, inbox, out, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    stream = file_stream(spark, inbox, REQUEST_SCHEMA)
    with pytest.raises(ModelNotFoundError):
        score_with_latest_model(stream, registry, out)

    def score_request(request_id: int):
        requests(spark, (request_id, 1, 7, 90)).write.mode("append").parquet(inbox)
        return job.catch_up().responses

    registry.publish(MODEL)
    job = score_with_latest_model(stream, registry, out)
    score_request(1)
    flipped_model = replace(MODEL, centres=-MODEL.centres)
    Path(
        registry.folder, f"version={registry.publish(flipped_model)}", "manifest.json"
    ).unlink()
    score_request(2)
    registry.publish(flipped_model)
    delete_last_commit(out)
    responses_df = score_request(3).select("request_id", "model_version", "segment")
    assert_same_rows(responses_df.collect(), [(1, 1, 1), (2, 1, 1), (3, 3, 0)])


def test_keyed_table_upserts_are_correct_across_compactions_and_replays(spark, out):
    schema = StructType.fromDDL("k bigint, version bigint")
    table = KeyedTable(spark, out, schema, ["k"], ["version"])
    expected = {}
    rng = random.Random(8)
    assert table.read().isEmpty()
    for batch_id in range(8):
        rows = [(rng.randint(0, 20), rng.randint(0, 1000)) for _ in range(15)]
        for key, version in rows:
            expected[key] = max(version, expected.get(key, 0))
        for _ in range(2):
            table.upsert(create_small_dataframe(spark, rows, schema), batch_id)
        assert_same_rows(table.read().collect(), expected.items())
    snapshot_ids = [
        int(folder.name.partition("=")[2])
        for folder in Path(out).glob("snapshots/*/snapshot=*")
    ]
    assert len(snapshot_ids) == NUM_SNAPSHOT_SLOTS and min(snapshot_ids) > 0
