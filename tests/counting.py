"""Helper for counting the rows that a job reads from a DataFrame."""

from pyspark import Accumulator
from pyspark.sql import DataFrame


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows as `df`, and an accumulator incremented for every row read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read
