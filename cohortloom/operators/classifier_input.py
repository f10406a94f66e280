"""Convert features and segments to the input format of MLlib classifiers."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.sql import array, index_in, quote
from cohortloom.schema import SEGMENT

VECTOR, LABEL = "_vector", "_label"


def feature_vector(features: Sequence[str]) -> Column:
    return array_to_vector(F.expr(array(map(quote, features)))).alias(VECTOR)


def build_training_examples(
    customers: DataFrame, features: Sequence[str], segments: Sequence[int]
) -> DataFrame:
    """Return feature vectors and class indices. The class count in the label metadata saves MLlib a pass over the data."""
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(segments)}}
    label = F.expr(f"CAST({index_in(segments, SEGMENT)} AS DOUBLE)").alias(
        LABEL, metadata=label_metadata
    )
    return customers.select(feature_vector(features), label)
