"""Profiling job that writes the overview chart tables and the heat map data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import incident
from blotter.functions.numbers import finite_or_null
from blotter.operators.quantiles import WEIGHT
from blotter.plans.features import read_cleaned
from blotter.profiling import columns, counts, distributions, maps
from blotter.session import run_in_parallel
from blotter.settings import SEED, TARGET
from blotter.sources.storage import materialize
from blotter.sources.tables import (
    Report,
    has_columns,
    get_existing_columns,
    write_reports,
    write_table,
)

# Grouping columns of the two pre-aggregations, and the tables derived from each without rescanning the input.
_TIME_GROUP_COLUMNS = ("date_occ", "time_occ", "area_name", "lat", "lon", TARGET)
_AGE_GROUP_COLUMNS = ("vict_age", "time_occ", TARGET)
_TIME_TABLES = (
    "monthly_counts",
    "weekday_by_hour",
    "year_by_category",
    "area_by_category",
    "mean_hour_by_weekday",
)
_AGE_TABLES = ("box_stats", "age_histogram", "age_sigma_outliers", "hour_density")


def write_overview(
    spark: SparkSession,
    cleaned: str,
    report_folder: str,
    key: str = "dr_no",
    seed: int = SEED,
) -> DataFrame:
    """Write every overview table whose required columns are present, and return the counts per section."""
    incidents = read_cleaned(spark, cleaned)
    count_tasks = [
        partial(_count_incidents, incidents, by)
        for by in (_TIME_GROUP_COLUMNS, _AGE_GROUP_COLUMNS)
    ]
    time_counts, age_counts, label_counts = run_in_parallel(
        spark, [*count_tasks, partial(counts.count_labels, incidents)]
    )
    written_tables, _ = run_in_parallel(
        spark,
        [
            partial(
                write_reports,
                spark,
                report_folder,
                _build_reports(
                    incidents, time_counts, age_counts, label_counts, key, seed
                ),
            ),
            partial(
                export_heatmap,
                incidents,
                report_folder,
                key=key,
                seed=seed,
                tally=time_counts,
            ),
        ],
    )
    return written_tables["section_counts"]


def _build_reports(
    incidents: DataFrame,
    time_counts: DataFrame,
    age_counts: DataFrame,
    label_counts: DataFrame,
    key: str,
    seed: int,
) -> dict[str, Report]:
    def require_any(*names: str) -> list[str]:
        return get_existing_columns(incidents, names) or list(names)

    label_cols = require_any(*columns.LABEL_COLUMNS)
    numeric_cols = list(columns.measured_columns(incidents)) or ["of measurements"]
    report_specs = {
        "numeric_summary": (columns.summarize_numbers, numeric_cols),
        "iqr_outliers": (distributions.iqr_outliers, numeric_cols),
        "box_stats": (
            distributions.box_stats,
            [TARGET, *require_any("vict_age", "time_occ")],
        ),
        "age_histogram": (distributions.age_histogram, ["vict_age"]),
        "location_sample": (
            partial(maps.location_sample, key=key, seed=seed, tally=time_counts),
            [key, TARGET, "lat", "lon"],
        ),
        "age_hour_sample": (
            partial(maps.age_hour_sample, key=key, seed=seed, tally=age_counts),
            [key, TARGET, "vict_age", "time_occ"],
        ),
        "section_counts": (
            partial(counts.section_counts, label_counts=label_counts),
            [],
        ),
        "label_summary": (columns.commonest_labels, label_cols),
        "missing_values": (columns.missing_values, []),
        "columns_per_type": (columns.columns_per_type, []),
        "correlations": (columns.correlation_matrix, numeric_cols),
        "monthly_counts": (counts.monthly_counts, ["date_occ"]),
        "weekday_by_hour": (counts.weekday_by_hour, ["date_occ", "time_occ"]),
        "year_by_category": (counts.year_by_category, ["date_occ", TARGET]),
        "area_by_category": (counts.area_by_category, ["area_name", TARGET]),
        "mean_hour_by_weekday": (
            counts.mean_hour_by_weekday,
            ["date_occ", "time_occ", TARGET],
        ),
        "hour_density": (distributions.hour_density, ["time_occ", TARGET]),
        "age_sigma_outliers": (distributions.age_sigma_outliers, ["vict_age"]),
    }
    sources = {
        **dict.fromkeys(_TIME_TABLES, time_counts),
        **dict.fromkeys(_AGE_TABLES, age_counts),
        "label_summary": label_counts.filter(F.col("column_name").isin(label_cols)),
    }
    return {
        name: partial(build, sources.get(name, incidents))
        for name, (build, required_cols) in report_specs.items()
        if has_columns(incidents, required_cols, name)
    }


def _count_incidents(incidents: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Count incidents by the given columns, binning dates by month and weekday, times by hour and coordinates by sign."""
    bin_exprs = {
        "date_occ": F.expr(
            "timestamp(date_sub(date_occ, int((day(date_occ) - 1) DIV 7 * 7)))"
        ),
        "time_occ": incident.hour() * 100,
        **{axis: F.signum(finite_or_null(axis)) for axis in ("lat", "lon")},
    }
    group_cols = [
        bin_exprs.get(name, F.col(name)).alias(name)
        for name in get_existing_columns(incidents, by)
    ]
    return materialize(incidents.groupBy(*group_cols).agg(F.count("*").alias(WEIGHT)))


def export_heatmap(
    incidents: DataFrame,
    folder: str,
    cap: int = maps.MAP_POINTS,
    key: str = "dr_no",
    seed: int = SEED,
    tally: DataFrame | None = None,
) -> DataFrame | None:
    """Write the heat map's point lists and its category and year filter options as JSON Lines.

    Returns the point lists, or None if the key, coordinate or date columns are missing.
    """
    if not has_columns(incidents, [key, "lat", "lon", "date_occ"], "the heat map"):
        return None
    points = write_table(
        maps.build_point_lists(incidents, cap, key, seed, tally),
        f"{folder}/heatmap_points",
        "json",
    )

    def write_filter_options(column: str, table_name: str) -> None:
        options = (
            points.select(column).distinct().repartition(1).sortWithinPartitions(column)
        )
        write_table(options, f"{folder}/{table_name}", "json")

    run_in_parallel(
        incidents.sparkSession,
        [
            partial(write_filter_options, TARGET, "heatmap_categories"),
            partial(write_filter_options, "year", "heatmap_years"),
        ],
    )
    return points
