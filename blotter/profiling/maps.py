"""Point samples and grid aggregates for maps and scatter plots.

Sampling first counts the eligible rows. Pass pre-aggregated incident counts as `tally` to avoid that extra scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import incident
from blotter.functions.lottery import uniform
from blotter.operators.sampling import downsample_stratified, uniform_sample
from blotter.settings import SEED, TARGET

MAP_POINTS = 300_000
PREVIEW_POINTS = 500
CELLS_PER_DEGREE = 100
HOUR_JITTER = 0.4


def location_sample(
    incidents: DataFrame,
    size: int = 40_000,
    key: str = "dr_no",
    seed: int = SEED,
    tally: DataFrame | None = None,
) -> DataFrame:
    """Return a uniform sample of incidents with coordinates, for the category map."""
    points = incidents.filter(incident.has_coordinates()).select(
        key, TARGET, "lat", "lon"
    )
    return uniform_sample(
        points,
        key,
        size,
        "locations",
        seed,
        tally and tally.filter(incident.has_coordinates()),
    )


def age_hour_sample(
    incidents: DataFrame,
    size: int = 20_000,
    key: str = "dr_no",
    seed: int = SEED,
    tally: DataFrame | None = None,
) -> DataFrame:
    """Return a uniform sample for the age vs. hour scatter plot, with hours jittered to reduce overplotting."""
    is_eligible = F.col("time_occ").isNotNull() & incident.known_age().isNotNull()
    points = incidents.filter(is_eligible).select(
        key, TARGET, "vict_age", incident.hour().alias("hour")
    )
    jitter = (uniform(key, "jitter", seed) * 2 - 1) * HOUR_JITTER
    sample = uniform_sample(
        points, key, size, "ages", seed, tally and tally.filter(is_eligible)
    )
    return sample.withColumn("jittered_hour", F.col("hour") + jitter)


def _filter_mappable(incidents: DataFrame) -> DataFrame:
    """Keep incidents with coordinates and a date, and add the heat map's category and year filter columns.

    The category defaults to 'Other' if the column is missing.
    """
    category = F.col(TARGET) if TARGET in incidents.columns else F.lit("Other")
    mappable = incidents.filter(
        incident.has_coordinates() & F.col("date_occ").isNotNull()
    )
    return mappable.withColumns({TARGET: category, "year": F.year("date_occ")})


def capped_points(
    incidents: DataFrame,
    cap: int = MAP_POINTS,
    key: str = "dr_no",
    seed: int = SEED,
    tally: DataFrame | None = None,
) -> DataFrame:
    """Sample about `cap` incidents, stratified by category and year, with each stratum's size in `available`."""
    points = _filter_mappable(incidents).select(key, TARGET, "year", "lat", "lon")
    sample = downsample_stratified(
        points, key, [TARGET, "year"], cap, seed, tally and _filter_mappable(tally)
    )
    return sample.withColumnRenamed("stratum_rows", "available")


def build_point_lists(
    incidents: DataFrame,
    cap: int = MAP_POINTS,
    key: str = "dr_no",
    seed: int = SEED,
    tally: DataFrame | None = None,
) -> DataFrame:
    """Collect [lat, lon] pairs per category and year. `cap` keeps the lists small enough for a browser to render."""
    lat_lon = F.array(F.bround("lat", 5), F.bround("lon", 5))
    return (
        capped_points(incidents, cap, key, seed, tally)
        .groupBy(
            F.concat_ws("||", TARGET, "year").alias("group_key"),
            TARGET,
            "year",
            "available",
        )
        .agg(
            F.count("*").alias("kept"),
            F.sort_array(F.collect_list(lat_lon)).alias("points"),
        )
    )


def build_density_grid(
    incidents: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Count incidents per grid cell for each filter combination. A null category or year marks a subtotal."""
    valid_df = _filter_mappable(incidents).filter(
        "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
    )
    cell_cols = {
        f"{axis}_cell": F.floor(F.col(axis) * cells_per_degree).cast("int")
        for axis in ("lat", "lon")
    }
    # Pre-aggregate so that the four grouping sets expand cell counts rather than individual incidents.
    cell_counts = (
        valid_df.withColumns(cell_cols).groupBy(TARGET, "year", *cell_cols).count()
    )
    filter_sets = [[TARGET, "year"], [TARGET], ["year"], []]
    grouped = cell_counts.groupingSets(
        [[*filter_cols, *cell_cols] for filter_cols in filter_sets],
        TARGET,
        "year",
        *cell_cols,
    )
    return grouped.agg(F.sum("count").alias("incidents"))
