"""Customer segmentation on Spark: one command per job."""

import importlib
import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cohortloom import queries
from cohortloom.errors import ConfigurationError, SegmentationError, describe_error
from cohortloom.operators.model import SegmentModel
from cohortloom.plans import reporting, scoring, training
from cohortloom.plans.cleaning import clean_customers
from cohortloom.plans.ingest import (
    Locations,
    load_profiles,
    open_inputs,
    read_dump,
    read_profiles,
)
from cohortloom.schema import REQUEST_SCHEMA, USAGE_SCHEMA
from cohortloom.session import build_session, configure_shuffle_partitions
from cohortloom.sources.database import DatabaseTable, create_table
from cohortloom.sources.files import read_json
from cohortloom.sources.model_store import ModelRegistry, load_model
from cohortloom.sources.published import RunFolder, open_run
from cohortloom.storage import size_in_bytes
from cohortloom.streaming import customers, monitors, scorer
from cohortloom.streaming.job import FILES_PER_BATCH, StreamJob, file_stream

log = logging.getLogger("cohortloom")

# Options that specify a job's main input. Profiles are excluded because their source may be unreachable.
_MAIN_INPUTS = ("dump", "usage", "requests", "run", "data_dir")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = build_session("cohortloom")
        if input_paths := [
            path for name in _MAIN_INPUTS if (path := getattr(options, name, None))
        ]:
            configure_shuffle_partitions(
                spark, sum(size_in_bytes(spark, path) for path in input_paths)
            )
        options.command(spark, options)
    except (SegmentationError, AnalysisException) as error:
        log.error("%s", describe_error(error))
        return 1
    return 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in `cohortloom.queries` that take a `data_dir`, keyed by name."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, func in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            if (
                not name.startswith("_")
                and "data_dir" in inspect.signature(func).parameters
            ):
                queries_by_name[name] = func
    return dict(sorted(queries_by_name.items()))


def _load_profiles(spark: SparkSession, options: Namespace) -> None:
    """Load a profile CSV into a typed table and quarantine invalid records."""
    load_result = load_profiles(
        read_dump(spark, options.dump), options.out, options.strict
    )
    if options.to_database:
        create_table(load_result.table, DatabaseTable.from_settings(spark))


def _clean(spark: SparkSession, options: Namespace) -> None:
    """Build the clean feature table and its audit trail."""
    inputs = open_inputs(spark, _resolve_locations(spark, options))
    clean_customers(inputs, RunFolder(options.out), exact=not options.approximate)


def _train(spark: SparkSession, options: Namespace) -> None:
    """Train and publish a run. On success, optionally score pending requests and write reports."""
    locations = _resolve_locations(spark, options)
    run_folder = RunFolder(options.out)
    settings = training.TrainingSettings(
        options.max_k, exact_quantiles=not options.approximate
    )
    if options.requests:
        requests_df = _read_requests(spark, options.requests)
        model = scoring.train_then_score(
            spark, locations, requests_df, run_folder, settings
        ).model
    else:
        model = training.train(spark, locations, run_folder, settings).model
    if options.dashboard:
        reporting.write_run_reports(open_run(spark, run_folder), options.dashboard)
    if options.registry:
        log.info(
            "Published model version %d.",
            ModelRegistry(spark, options.registry).publish(model),
        )


def _score(spark: SparkSession, options: Namespace) -> None:
    """Score a table of JSON requests with a run's model."""
    requests_df = _read_requests(spark, options.requests)
    if options.load_no is None:
        scoring.score_requests(
            requests_df,
            _load_run_model(spark, options, with_forest=True),
            options.out,
            options.clean,
        )
    else:
        scoring.merge_scores(
            requests_df,
            _load_run_model(spark, options),
            options.out,
            options.load_no,
            options.clean,
        )


def _resegment(spark: SparkSession, options: Namespace) -> None:
    """Segment the current source data with a run's model and write segment reports."""
    sources = open_inputs(spark, _resolve_locations(spark, options)).sources
    reporting.resegment_and_report(
        sources, _load_run_model(spark, options), options.out
    ).show(truncate=False)


def _dashboard(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the dashboard tables from a full run or from just its customer table."""
    reporting.write_run_reports(
        open_run(spark, RunFolder(options.run), options.export), options.out
    ).show(truncate=False)


def _campaigns(spark: SparkSession, options: Namespace) -> None:
    """Write one list of a run's customers per recommended action."""
    reporting.write_campaign_lists(
        open_run(spark, RunFolder(options.run)).customers, options.out
    )


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export a run's customers, centroids and metrics as JSON records."""
    reporting.export_run(open_run(spark, RunFolder(options.run)), options.out)


def _deliver(spark: SparkSession, options: Namespace) -> None:
    """Write a run's dashboard tables, campaign lists and export in one job."""
    reporting.write_run_outputs(
        open_run(spark, RunFolder(options.run)), options.out
    ).show(truncate=False)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on new files in an input directory."""
    job = _build_stream_job(spark, options)
    if options.every:
        job.start(options.every).awaitTermination()
    else:
        output = job.catch_up()
        (output.responses if options.job == "score" else output).show()


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a data directory."""
    result_df = discover_queries()[options.name](spark, options.data_dir)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=False)


_REQUEST_STREAM_JOBS = {
    "score": scorer.score_stream,
    "rejections": lambda requests_df, model, out: monitors.monitor_daily_rejections(
        requests_df, model.features, out
    ),
    "daily-segments": monitors.daily_segments,
    "current-segment": customers.current_segments,
}


def _build_stream_job(spark: SparkSession, options: Namespace) -> StreamJob:
    schema = USAGE_SCHEMA if options.job == "usage" else REQUEST_SCHEMA
    session = (
        monitors.create_monitor_session(spark)
        if options.job in ("rejections", "daily-segments")
        else spark
    )
    stream_df = file_stream(
        session, options.inbox, schema, options.format, options.files_per_batch
    )
    if options.registry:
        if options.job != "score":
            raise ConfigurationError(
                "only the score job can follow a registry; give --run instead"
            )
        return scorer.score_with_latest_model(
            stream_df, ModelRegistry(spark, options.registry), options.out
        )
    model = _load_run_model(spark, options, with_forest=options.job == "score")
    if options.job == "usage":
        profiles_df = read_profiles(
            spark, options.profiles or DatabaseTable.from_settings(spark)
        ).table
        return customers.segments_from_usage(stream_df, profiles_df, model, options.out)
    return _REQUEST_STREAM_JOBS[options.job](stream_df, model, options.out)


def _resolve_locations(spark: SparkSession, options: Namespace) -> Locations:
    profile_source = options.profiles or DatabaseTable.from_settings(spark)
    return Locations(options.usage, profile_source, options.profile_backup)


def _load_run_model(
    spark: SparkSession, options: Namespace, with_forest: bool = False
) -> SegmentModel:
    return load_model(spark, RunFolder(options.run).model, with_forest)


def _read_requests(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith((".json", ".jsonl")):
        return read_json(spark, path, REQUEST_SCHEMA)
    return spark.read.schema(REQUEST_SCHEMA).parquet(path)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cohortloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    out_args, run_args, profile_args, source_args, quantile_args = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    out_args.add_argument("--out", required=True, help="folder for the job's outputs")
    run_args.add_argument(
        "--run", required=True, help="output folder of a training job"
    )
    profile_args.add_argument(
        "--profiles",
        help="CSV or .parquet path; default: the configured database table",
    )
    source_args.add_argument(
        "--usage", required=True, help="CSV or .parquet path of the usage export"
    )
    source_args.add_argument(
        "--profile-backup", help="dump to read if the profiles fail or are empty"
    )
    quantile_args.add_argument(
        "--approximate",
        action="store_true",
        help="estimate medians and fences in fewer passes",
    )

    load = add_command("load-profiles", _load_profiles, out_args)
    load.add_argument("--dump", required=True, help="the CSV file or folder")
    load.add_argument(
        "--strict", action="store_true", help="fail on any bad record, writing nothing"
    )
    load.add_argument(
        "--to-database",
        action="store_true",
        help="also create the configured database table",
    )

    add_command("clean", _clean, source_args, profile_args, quantile_args, out_args)

    train = add_command(
        "train", _train, source_args, profile_args, quantile_args, out_args
    )
    train.add_argument(
        "--max-k", type=int, default=training.MAX_K, help="the most segments to try"
    )
    train.add_argument("--requests", help="requests to score with the new model")
    train.add_argument(
        "--dashboard", help="rebuild the dashboard tables in this folder"
    )
    train.add_argument(
        "--registry", help="also publish the model here, for running scorers"
    )

    score = add_command("score", _score, run_args, out_args)
    score.add_argument(
        "--requests", required=True, help="Parquet or .jsonl path of the requests"
    )
    score.add_argument(
        "--clean", action="store_true", help="fill and clip values as training did"
    )
    score.add_argument(
        "--load-no",
        type=int,
        help="merge into a results table, as the load with this number",
    )

    add_command("resegment", _resegment, run_args, source_args, profile_args, out_args)
    add_command("dashboard", _dashboard, run_args, out_args).add_argument(
        "--export", help="read this export if it is whole"
    )
    add_command("campaigns", _campaigns, run_args, out_args)
    add_command("export", _export, run_args, out_args)
    add_command("deliver", _deliver, run_args, out_args)

    stream = add_command("stream", _stream, profile_args, out_args)
    stream.add_argument("job", choices=[*_REQUEST_STREAM_JOBS, "usage"])
    stream.add_argument(
        "--inbox", required=True, help="folder in which the input files arrive"
    )
    stream.add_argument(
        "--format",
        choices=["parquet", "json"],
        default="parquet",
        help="of the input files",
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '30 seconds'"
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="size of a micro-batch at most",
    )
    model_group = stream.add_mutually_exclusive_group(required=True)
    model_group.add_argument("--run", help="use this run's model")
    model_group.add_argument(
        "--registry", help="follow the newest model published here"
    )

    query = add_command("query", _query)
    queries_by_name = discover_queries()
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "queries:\n" + "\n".join(
        f"  {name:26}{func.__doc__}" for name, func in queries_by_name.items()
    )
    query.add_argument(
        "name", choices=queries_by_name, metavar="NAME", help="one of the queries below"
    )
    query.add_argument("data_dir", help="folder with the tables, each as NAME.parquet")
    query.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )
    return parser
