"""A table bucketed by key, so that point lookups scan only a few files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.sources.files import write_parquet

BUCKET = "key_bucket"
ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS, MAX_BUCKETS = 8, 10_000
MAX_IN_LIST_KEYS = 1_000


@dataclass(frozen=True)
class BucketedTable:
    """A table hash-partitioned on the integer `key` and sorted by it within each bucket."""

    stored: DataFrame
    key: str
    n_buckets: int

    def rows_for(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in `lookup_df`, possibly with other rows from the same buckets.

        A short key list is also pushed down as an IN filter, which lets the scan skip most of each file.
        """
        keys = (
            lookup_df.select(self.key)
            .dropna()
            .distinct()
            .withColumn(BUCKET, _bucket_id(self.key, self.n_buckets))
        )
        lookup_rows, df = keys.take(MAX_IN_LIST_KEYS + 1), self.stored
        if len(lookup_rows) > MAX_IN_LIST_KEYS:
            lookup_rows = keys.select(BUCKET).distinct().collect()
        else:
            df = df.filter(F.col(self.key).isin([row[self.key] for row in lookup_rows]))
        return df.filter(F.col(BUCKET).isin({row[BUCKET] for row in lookup_rows})).drop(
            BUCKET
        )


def write_buckets(df: DataFrame, key: str, folder: str) -> BucketedTable:
    """Write `df` to `folder` in buckets of about `ROWS_PER_BUCKET` rows. `key` must be unique."""
    n_buckets = min(max(df.count() // ROWS_PER_BUCKET, MIN_BUCKETS), MAX_BUCKETS)
    bucketed_df = df.withColumn(BUCKET, _bucket_id(key, n_buckets)).repartitionById(
        n_buckets, BUCKET
    )
    return BucketedTable(
        write_parquet(bucketed_df.sortWithinPartitions(BUCKET, key), folder, [BUCKET]),
        key,
        n_buckets,
    )


def _bucket_id(key: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(n_buckets)).cast("int")
