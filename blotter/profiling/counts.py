"""Incident counts by label and by time, and two-way crosstabs."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import incident
from blotter.functions.incident import DAY_NAMES
from blotter.functions.literals import complex_literal
from blotter.functions.numbers import percent
from blotter.operators.bounded import collect_bounded, create_local_df
from blotter.operators.quantiles import row_weight, value_counts
from blotter.operators.ranking import with_running_totals
from blotter.settings import TARGET
from blotter.sources.storage import materialize
from blotter.sources.tables import has_columns

MAX_GRID_WIDTH = 100_000


@dataclass(frozen=True)
class Section:
    """Configuration for an overview bar chart: source column, bar limit, sort order and label expression."""

    source: str
    limit: int | None = None
    order: Callable[[], Column] = partial(F.negative, "incidents")
    label: Callable[[], Column] | None = None


def _weekday_order() -> Column:
    return F.array_position(complex_literal(DAY_NAMES, "array<string>"), F.col("label"))


SECTIONS = {
    "crm_cd_desc": Section("crm_cd_desc", limit=20),
    "premis_desc": Section("premis_desc", limit=20),
    "weapon_desc": Section("weapon_desc", limit=15),
    "vict_descent": Section("vict_descent", limit=10),
    "category": Section("category"),
    "vict_sex": Section("vict_sex"),
    "status_desc": Section("status_desc"),
    "area_name": Section("area_name", order=partial(F.col, "incidents")),
    "weekday": Section("date_occ", order=_weekday_order, label=incident.day_name),
    "hour": Section(
        "time_occ", order=partial(F.expr, "bigint(label)"), label=incident.hour
    ),
}


def count_labels(incidents: DataFrame) -> DataFrame:
    """Compute value counts in a single scan for all `SECTIONS` whose source column is present."""
    label_exprs = {
        name: (section.label() if section.label else F.col(section.source)).cast(
            "string"
        )
        for name, section in SECTIONS.items()
        if section.source in incidents.columns
    }
    if not label_exprs:
        return create_local_df(
            incidents.sparkSession, [], "column_name string, value string, count bigint"
        )
    return value_counts(incidents, label_exprs)


def section_counts(
    incidents: DataFrame, label_counts: DataFrame | None = None
) -> DataFrame:
    """Return ranked counts and percentages for all `SECTIONS` whose source column is present.

    Pass the result of `count_labels` as `label_counts` to avoid recomputing it.
    """
    sections = {
        name: section
        for name, section in SECTIONS.items()
        if has_columns(incidents, [section.source], f"overview section {name}")
    }
    if not sections:
        schema = "section string, label string, place int, incidents bigint, share_pct double"
        return create_local_df(incidents.sparkSession, [], schema)
    observed = (label_counts or count_labels(incidents)).toDF(
        "section", "label", "incidents"
    )
    weekday_defaults = [
        ("weekday", day, 0) for day in DAY_NAMES if "weekday" in sections
    ]
    counts = (
        observed.union(
            create_local_df(incidents.sparkSession, weekday_defaults, observed.schema)
        )
        .groupBy("section", "label")
        .agg(F.sum("incidents").alias("incidents"), F.lit(1).alias("labels"))
    )
    sort_key = F.coalesce(
        *[F.when(F.col("section") == name, s.order()) for name, s in sections.items()]
    )
    ranked = with_running_totals(
        materialize(counts), ["section"], [sort_key, "label"], ["labels", "incidents"]
    )
    limit = complex_literal(
        {name: s.limit for name, s in sections.items()}, "map<string,int>"
    )[F.col("section")]
    return ranked.filter(limit.isNull() | (F.col("running_labels") <= limit)).select(
        "section",
        "label",
        F.col("running_labels").cast("int").alias("place"),
        "incidents",
        percent(F.col("incidents"), F.col("total_incidents")).alias("share_pct"),
    )


def month_start() -> Column:
    return F.trunc("date_occ", "month").alias("month_start")


def monthly_counts(incidents: DataFrame) -> DataFrame:
    """Count incidents by calendar month of occurrence."""
    valid_df = incidents.filter("date_occ IS NOT NULL")
    counts = valid_df.groupBy(month_start()).agg(
        F.sum(row_weight(valid_df)).alias("count")
    )
    return counts.selectExpr(
        "month_start",
        "year(month_start) AS year",
        "month(month_start) AS month",
        "count AS incidents",
    )


def build_dense_crosstab(
    df: DataFrame, row_col: str, pivot_col: str, *extra_aggs: Column
) -> DataFrame:
    """Count incidents for every combination of the observed `row_col` and `pivot_col` values.

    `pivot_col` should have low cardinality, as its distinct values are collected to the driver.
    Empty cells have a count of 0 and null `extra_aggs`.
    """
    valid_df = df.filter(F.col(row_col).isNotNull() & F.col(pivot_col).isNotNull())
    cells = materialize(
        valid_df.groupBy(row_col, pivot_col).agg(
            F.sum(row_weight(df)).alias("incidents"), *extra_aggs
        )
    )
    distinct_rows = collect_bounded(
        cells.select(pivot_col).distinct(), MAX_GRID_WIDTH, f"values of {pivot_col}"
    )
    pivot_values = complex_literal(
        [value for (value,) in distinct_rows], f"array<{dict(cells.dtypes)[pivot_col]}>"
    )
    grid = (
        cells.select(row_col).distinct().withColumn(pivot_col, F.explode(pivot_values))
    )
    return grid.join(cells, [row_col, pivot_col], "left").fillna({"incidents": 0})


def _with_weekday_and_hour(incidents: DataFrame) -> DataFrame:
    valid_df = incidents.filter("date_occ IS NOT NULL AND time_occ IS NOT NULL")
    return valid_df.withColumns(
        {"day_of_week": F.weekday("date_occ"), "hour": incident.hour()}
    )


def weekday_by_hour(incidents: DataFrame) -> DataFrame:
    """Count incidents by weekday (Monday is 0) and hour of day."""
    day_label = complex_literal([day[:3] for day in DAY_NAMES], "array<string>")[
        F.col("day_of_week")
    ]
    crosstab = build_dense_crosstab(
        _with_weekday_and_hour(incidents), "hour", "day_of_week"
    )
    return crosstab.select(
        "day_of_week", day_label.alias("day_label"), "hour", "incidents"
    )


def year_by_category(incidents: DataFrame) -> DataFrame:
    return build_dense_crosstab(
        incidents.withColumn("year", F.year("date_occ")), "year", TARGET
    )


def area_by_category(incidents: DataFrame) -> DataFrame:
    """Count incidents by police area and category, with each category's percentage of the area total."""
    crosstab = build_dense_crosstab(incidents, "area_name", TARGET)
    area_total = F.expr("sum(incidents) OVER (PARTITION BY area_name)")
    return crosstab.withColumn("share_pct", percent(F.col("incidents"), area_total, 1))


def mean_hour_by_weekday(incidents: DataFrame) -> DataFrame:
    """Compute the arithmetic (not circular) mean hour per category and weekday."""
    return build_dense_crosstab(
        _with_weekday_and_hour(incidents),
        "day_of_week",
        TARGET,
        F.avg("hour").alias("mean_hour"),
    )
