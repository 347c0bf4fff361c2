"""Queries that profile the archive of cleaned incidents."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.overview import export_heatmap, write_overview
from blotter.profiling import columns, counts, distributions, maps
from blotter.queries.inputs import table, table_path
from blotter.session import run_in_parallel
from blotter.sources.storage import new_scratch_path


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "incident_archive")


def dataset_overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profiling job and return the ranked counts used in its bar charts."""
    return write_overview(
        spark,
        table_path(data_dir, "incident_archive"),
        new_scratch_path(spark, "overview"),
    )


def missing_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 columns with the most missing values."""
    return columns.missing_values(_read_archive(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each numeric column."""
    return columns.summarize_numbers(_read_archive(spark, data_dir))


def top_categorical_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six most frequent values and the distinct count of each main categorical column."""
    return columns.summarize_labels(_read_archive(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of each string column."""
    return columns.estimate_distinct(_read_archive(spark, data_dir))


def numeric_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric columns, excluding code columns and sparse columns."""
    return columns.correlation_matrix(_read_archive(spark, data_dir))


def monthly_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per calendar month."""
    return counts.monthly_counts(_read_archive(spark, data_dir))


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by weekday and hour, including zero-count combinations."""
    return counts.weekday_by_hour(_read_archive(spark, data_dir))


def category_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by year and category, including zero-count combinations."""
    return counts.year_by_category(_read_archive(spark, data_dir))


def area_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of the incidents in each police area."""
    return counts.area_by_category(_read_archive(spark, data_dir))


def mean_hour_by_weekday_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean incident hour by weekday and category."""
    return counts.mean_hour_by_weekday(_read_archive(spark, data_dir))


def victim_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 40-bin and 60-bin histograms of known victim ages."""
    return distributions.age_histogram(_read_archive(spark, data_dir))


def category_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of victim age and hour for each category."""
    return distributions.box_stats(_read_archive(spark, data_dir))


def hour_density_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of the incident hour per category, for violin plots."""
    return distributions.hour_density(_read_archive(spark, data_dir))


def iqr_outlier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's outlier rate using the 1.5 * IQR rule."""
    return distributions.iqr_outliers(_read_archive(spark, data_dir))


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each numeric feature and use them to count outliers."""
    incidents_df = _read_archive(spark, data_dir)
    return distributions.estimate_quartiles(
        incidents_df, columns.measured_columns(incidents_df)
    )


def age_three_sigma_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count known victim ages more than three standard deviations from the mean."""
    return distributions.age_sigma_outliers(_read_archive(spark, data_dir))


def geo_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible uniform sample of 40,000 incidents with coordinates."""
    return maps.location_sample(_read_archive(spark, data_dir))


def age_hour_jitter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of 20,000 incidents with jittered hours."""
    return maps.age_hour_sample(_read_archive(spark, data_dir))


def stratified_point_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample geolocated incidents to the map and preview limits, stratified to retain every category and year."""
    incidents_df = _read_archive(spark, data_dir)

    def downsample(max_points: int) -> DataFrame:
        return (
            maps.capped_points(incidents_df, max_points)
            .select(F.lit(max_points).alias("max_points"), "*")
            .drop("available")
        )

    sample_dfs = run_in_parallel(
        spark,
        [
            partial(downsample, maps.MAP_POINTS),
            partial(downsample, maps.PREVIEW_POINTS),
        ],
    )
    return reduce(DataFrame.union, sample_dfs)


def heatmap_points_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export coordinate lists per category and year for a filterable heatmap."""
    return export_heatmap(
        _read_archive(spark, data_dir), new_scratch_path(spark, "heatmap")
    )


def heatmap_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all geolocated incidents per grid cell for each combination of heatmap filters."""
    return maps.build_density_grid(_read_archive(spark, data_dir))
