"""Running daily aggregates over the request stream. Each monitor keeps a few rows of state per day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.sql import utc_date
from cohortloom.operators.model import SegmentModel
from cohortloom.operators.scoring import (
    NOT_OBJECT,
    filter_accepted_requests,
    parse_requests,
    score_values,
)
from cohortloom.schema import HOURS, SEGMENT, SPEND, TITLES
from cohortloom.session import SHUFFLE_PARTITIONS, clone_session
from cohortloom.sources.keyed_table import KeyedTable
from cohortloom.streaming.job import StreamJob

DAILY_MEANS = {"mean_spend": SPEND, "mean_titles": TITLES, "mean_hours": HOURS}
STATE_PARTITIONS = 4


def create_monitor_session(spark: SparkSession) -> SparkSession:
    """Create a session with few shuffle partitions for reading a monitor's input stream.

    Spark keeps one state store per shuffle partition and commits each in every micro-batch, so a job
    with this little state should not inherit a cluster default of thousands of partitions.
    """
    return clone_session(spark, {SHUFFLE_PARTITIONS: str(STATE_PARTITIONS)})


def monitor_daily_rejections(
    requests: DataFrame, features: Sequence[str], folder: str
) -> StreamJob[DataFrame]:
    """Count rejected requests per UTC day and `problem`: a non-object body, or the name of a missing key."""
    problems_df = parse_requests(requests, features).selectExpr(
        "requested_at",
        f"explode(if(verdict = '{NOT_OBJECT}', array(verdict), missing_keys)) AS problem",
    )
    return _upsert_daily_aggregates(problems_df, "problem", {}, folder)


def daily_segments(
    requests: DataFrame, model: SegmentModel, folder: str
) -> StreamJob[DataFrame]:
    """Count accepted requests per UTC day and segment, and average their spend, titles and hours."""
    scored_df = score_values(filter_accepted_requests(requests, model.features), model)
    mean_cols = {
        alias: feature
        for alias, feature in DAILY_MEANS.items()
        if feature in model.features
    }
    return _upsert_daily_aggregates(scored_df, SEGMENT, mean_cols, folder)


def _upsert_daily_aggregates(
    df: DataFrame, group_col: str, mean_cols: dict[str, str], folder: str
) -> StreamJob[DataFrame]:
    """Aggregate in Spark's state store, and upsert the groups that each micro-batch updates.

    A group's count increases monotonically, so the row with the highest count is its latest version.
    """
    daily_df = df.groupBy(
        F.expr(f"{utc_date('requested_at')} AS request_day"), group_col
    ).agg(
        F.count("*").alias("n_requests"),
        *(F.avg(feature).alias(alias) for alias, feature in mean_cols.items()),
    )
    table = KeyedTable(
        df.sparkSession,
        f"{folder}/table",
        daily_df.schema,
        ["request_day", group_col],
        ["n_requests"],
    )
    writer = daily_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return StreamJob(writer, folder, table.read)
