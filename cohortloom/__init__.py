"""Customer segmentation on Spark: clean, cluster, validate, profile and score."""

__version__ = "0.1.0"
