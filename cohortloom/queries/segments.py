"""Queries that describe the published segments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators import boxplots, maps, profiling, quality
from cohortloom.operators.coercion import coerce_numeric, complete_rows
from cohortloom.plans import reporting
from cohortloom.schema import HOURS, SPEND, feature_columns
from cohortloom.sources.tables import Tables
from cohortloom.workspace import resolve_output_folder


def _load_published_customers(
    spark: SparkSession, data_dir: str, requested_features: Sequence[str] = ()
) -> tuple[DataFrame, list[str]]:
    """Load the published customers and their feature columns, limited to `requested_features` if given."""
    customers_df = Tables(spark, data_dir).labelled()
    return customers_df, feature_columns(customers_df, requested_features)


def _profile(
    spark: SparkSession, data_dir: str, requested_features: Sequence[str] = ()
) -> DataFrame:
    return profiling.profile_segments(
        *_load_published_customers(spark, data_dir, requested_features)
    )


def segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's size, distinguishing features, persona and recommended action."""
    return profiling.segment_report(_profile(spark, data_dir))


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's customer count and share of the total."""
    return profiling.segment_sizes(Tables(spark, data_dir).labelled())


def segment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each feature per segment."""
    customers_df, features = _load_published_customers(spark, data_dir)
    return profiling.segment_means(
        profiling.profile_segments(customers_df, features), features
    )


def segment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean spend, titles and hours, overall and per segment."""
    customers_df, kpis = _load_published_customers(spark, data_dir, profiling.KPIS)
    return profiling.segment_kpis(profiling.profile_segments(customers_df, kpis), kpis)


def segment_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's percentage difference from the overall mean, per feature."""
    return profiling.segment_deltas(_profile(spark, data_dir))


def segment_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-scores of the segment means across segments, for the heat map."""
    return profiling.segment_zscores(_profile(spark, data_dir))


def segment_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's top two features above the overall mean and top two below it."""
    return profiling.segment_traits(_profile(spark, data_dir))


def segment_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each segment's commercial persona and recommended action from its spend and usage."""
    return profiling.segment_personas(_profile(spark, data_dir, (SPEND, HOURS)))


def filter_segment(
    spark: SparkSession, data_dir: str, segment: int | None = 2
) -> DataFrame:
    """Return the published customers in `segment`, or all of them if it is None."""
    return profiling.filter_segment(Tables(spark, data_dir).labelled(), segment)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published rows with no missing features. Outlier counts use only these rows."""
    return complete_rows(*_load_published_customers(spark, data_dir))


def segment_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per segment and feature."""
    return boxplots.compute_exact_box_stats(*_load_published_customers(spark, data_dir))


def segment_box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, approximate quartiles and outlier counts per segment and feature."""
    return boxplots.compute_box_summary(
        *_load_published_customers(spark, data_dir), exact=False
    ).drop("whisker_low", "whisker_high")


def segment_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers who are outliers within their segment, per feature."""
    return boxplots.find_box_outliers(*_load_published_customers(spark, data_dir))


def published_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, duplicate rows, complete rows and remaining outliers in the published table."""
    customers_df, features = _load_published_customers(spark, data_dir)
    return quality.measure_quality(coerce_numeric(customers_df, features), features)


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's minimum, maximum and mean across the published customers."""
    return quality.feature_ranges(*_load_published_customers(spark, data_dir))


def segment_map_features(
    spark: SparkSession, data_dir: str, axes: tuple[str, str] | None = None
) -> DataFrame:
    """Return customer and centroid coordinates on two features, by default hours and spend."""
    tables = Tables(spark, data_dir)
    return maps.build_feature_map(
        tables.labelled(), tables.model().centroids(spark), axes
    )


def segment_map_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project customers and centroids onto the stored model's two principal components."""
    tables = Tables(spark, data_dir)
    return maps.build_component_map(tables.labelled(), tables.model())


def segment_map_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the PCA projection into a grid and count customers per segment and cell."""
    tables = Tables(spark, data_dir)
    return maps.build_density_map(tables.labelled(), *tables.scaler_and_loadings())


def campaign_lists(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write one customer list per recommended action, for marketing campaigns."""
    return reporting.write_campaign_lists(
        Tables(spark, data_dir).labelled(), resolve_output_folder(spark, out)
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rebuild all dashboard tables and return their names and row counts."""
    return reporting.refresh_dashboard(
        Tables(spark, data_dir).published_run(), resolve_output_folder(spark, out)
    )
