"""Input tables and settings shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.llm.mixing import Mixture, mix_sources, make_cyclic_weights
from cohortloom.storage import size_in_bytes

TABLE_KEYS = {"documents": "doc_id", "benchmark": "item_id", "pages": "page_id"}
NUM_SHARDS = 8
MIN_BYTES_PER_TASK = 1 << 20
ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir`. A single small file is range-partitioned across cores and sorted by id."""
    path = f"{data_dir}/{name}.parquet"
    table = spark.read.parquet(path)
    size_bytes = size_in_bytes(spark, path)
    n_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // MIN_BYTES_PER_TASK
    )
    if size_bytes >= ROW_GROUP_BYTES or len(table.inputFiles()) != 1:
        return table
    return table.repartitionByRange(
        max(n_partitions, 1), TABLE_KEYS[name]
    ).sortWithinPartitions(TABLE_KEYS[name])


def build_training_mixture(docs: DataFrame) -> Mixture:
    """Build a 1.5-epoch mixture with source weights cycling through 3, 1, 2 and at most two copies per document."""
    return mix_sources(docs, make_cyclic_weights(3, 1, 2), epochs=1.5, max_copies=2)
