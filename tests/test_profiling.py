"""Tests for sampling, approximate statistics, and profiling of empty, constant and incomplete tables."""

import json
import math
from collections import Counter
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from blotter.plans import overview
from blotter.plans.overview import export_heatmap, write_overview
from blotter.profiling import counts, distributions, maps
from blotter.queries import profiling
from blotter.queries.inputs import table, table_path
from blotter.sources.schemas import CLEANED_INCIDENTS
from blotter.sources.tables import read_table
from tests.helpers import make_df, rows


@pytest.fixture(scope="module")
def archive(medium_tables):
    return pd.read_parquet(table_path(medium_tables, "incident_archive")).assign(
        year=lambda d: d.date_occ.dt.year
    )


def assert_proportional(sample, population, by):
    expected = population[by].value_counts() * len(sample) / len(population)
    actual = (
        population[population.dr_no.isin(sample.dr_no)][by]
        .value_counts()
        .reindex(expected.index, fill_value=0)
    )
    assert ((actual - expected).abs() <= 5 * np.sqrt(expected) + 3).all()


def test_location_sample_is_uniform(spark, medium_tables, archive):
    geocoded = archive.dropna(subset=["lat", "lon"])
    sample = maps.location_sample(
        table(spark, medium_tables, "incident_archive"), 1_000
    ).toPandas()
    assert len(sample.merge(geocoded)) == sample.dr_no.nunique() == 1_000
    for by in ("category", "area", "year"):
        assert_proportional(sample, geocoded, by)
    assert profiling.geo_scatter_sample(spark, medium_tables).count() == len(geocoded)


def test_jitter_is_uniformly_distributed(spark, medium_tables, archive):
    sample = profiling.age_hour_jitter_sample(spark, medium_tables).toPandas()
    assert set(sample.dr_no) == set(
        archive[archive.time_occ.notna() & (archive.vict_age > 0)].dr_no
    )
    bin_counts, _ = np.histogram(sample.jittered_hour - sample.hour, 4, (-0.4, 0.4))
    assert bin_counts.sum() == len(sample)
    assert np.abs(bin_counts - len(sample) / 4).max() < 5 * math.sqrt(len(sample) / 4)


def test_point_cap_downsamples_groups_proportionally(spark, medium_tables, archive):
    eligible = archive.dropna(subset=["lat", "lon", "year"])
    sample = profiling.stratified_point_cap(spark, medium_tables).toPandas()
    preview = sample[sample.max_points == 500]
    quotas = (
        (eligible.groupby(["category", "year"]).size() * 500 / len(eligible))
        .round()
        .clip(lower=1)
    )
    assert preview.groupby(["category", "year"]).size().tolist() == quotas.tolist()
    assert set(sample[sample.max_points == 300_000].dr_no) == set(eligible.dr_no)
    assert_proportional(preview, eligible, "area")


def test_heatmap_export_includes_all_points_when_below_cap(
    spark, medium_tables, archive
):
    groups = archive.dropna(subset=["lat", "lon", "year"]).groupby(["category", "year"])
    exported = profiling.heatmap_points_export(spark, medium_tables).collect()
    assert len(exported) == groups.ngroups
    for row in exported:
        group = groups.get_group((row.category, row.year))[["lat", "lon"]]
        assert (row.group_key, row.available, row.kept) == (
            f"{row.category}||{row.year}",
            len(group),
            len(group),
        )
        np.testing.assert_allclose(
            np.sort(row.points, axis=0), np.sort(group, axis=0), rtol=0, atol=5.1e-6
        )


def test_heatmap_defaults_category_to_other_and_is_skipped_without_coordinates(
    spark, tmp_path
):
    df = make_df(
        spark,
        CLEANED_INCIDENTS,
        dr_no=[1],
        lat=[1.000005],
        lon=[2.000015],
        date_occ=[datetime(2017, 5, 1)],
    )
    assert export_heatmap(df.drop("lat"), str(tmp_path)) is None
    export_heatmap(df.drop("category"), str(tmp_path))

    def read_json(name):
        part_files = tmp_path.glob(f"{name}/*/*.json")
        return [
            json.loads(line)
            for part_file in part_files
            for line in part_file.read_text().splitlines()
        ]

    (group,) = read_json("heatmap_points")
    assert (group["group_key"], group["points"]) == ("Other||2017", [[1.0, 2.00002]])
    assert (read_json("heatmap_categories"), read_json("heatmap_years")) == (
        [{"category": "Other"}],
        [{"year": 2017}],
    )


def test_approximate_quartiles_are_within_rank_error(spark):
    df = (
        spark.range(200_000, numPartitions=16)
        .select(F.exp(F.randn(1)).alias("x"))
        .cache()
    )
    measures = {"x": F.col("x"), "empty": F.lit(None).cast("double")}
    empty_stats, (_, n, q1, median, q3, n_outliers) = rows(
        distributions.estimate_quartiles(df, measures)
    )
    x = df.toPandas().x
    assert empty_stats == ("empty", 0, None, None, None, 0)
    assert [(x <= q).mean() for q in (q1, median, q3)] == pytest.approx(
        [0.25, 0.5, 0.75], abs=0.001
    )
    assert (n, n_outliers) == (
        len(x),
        (~x.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))).sum(),
    )


def test_approximate_archive_statistics_are_within_tolerance(
    spark, medium_tables, archive
):
    for name, n, estimate in profiling.approx_distinct_counts(
        spark, medium_tables
    ).collect():
        assert (n, estimate) == (
            archive[name].count(),
            pytest.approx(archive[name].nunique(), rel=0.05),
        )
    for row in profiling.approx_numeric_quartiles(spark, medium_tables).collect():
        values = archive[row.column_name].dropna()
        assert (values < row["median"]).mean() <= 0.501 and (
            values <= row["median"]
        ).mean() >= 0.499


def test_histogram_of_constant_age_has_unit_range(spark):
    histogram_df = distributions.age_histogram(
        make_df(spark, CLEANED_INCIDENTS, vict_age=[30, 30, 0, None]), [2]
    )
    assert rows(histogram_df) == [
        (2, 0, 29.5, 30.0, 0, 30.0),
        (2, 1, 30.0, 30.5, 2, 30.0),
    ]


def test_outlier_rates_skip_columns_with_too_few_values_or_zero_iqr(spark):
    df = make_df(
        spark,
        CLEANED_INCIDENTS,
        lat=[*range(9), 99],
        lon=[*range(9), None],
        area=[1] * 9 + [5],
    )
    assert rows(distributions.iqr_outliers(df)) == [("lat", 10, 2.25, 6.75, 1, 10.0)]


def test_weekday_labels_do_not_shift_when_a_day_is_missing(spark):
    df = make_df(
        spark,
        CLEANED_INCIDENTS,
        date_occ=[datetime(2024, 1, 3), datetime(2024, 1, 7)],
        time_occ=[5, 2359],
    )
    expected = [
        (2, "Wed", 0, 1),
        (2, "Wed", 23, 0),
        (6, "Sun", 0, 0),
        (6, "Sun", 23, 1),
    ]
    assert rows(counts.weekday_by_hour(df)) == expected


def test_overview_handles_empty_table(spark, tmp_path):
    cleaned_path = str(tmp_path / "cleaned")
    output_dir = str(tmp_path / "overview")
    make_df(spark, CLEANED_INCIDENTS, dr_no=[]).write.parquet(cleaned_path)
    sections = write_overview(spark, cleaned_path, output_dir).collect()
    assert Counter((row.section, row.incidents, row.share_pct) for row in sections) == {
        ("weekday", 0, None): 7
    }
    assert {
        row[1:] for row in rows(read_table(spark, f"{output_dir}/numeric_summary"))
    } == {(0, *[None] * 7)}
    assert rows(read_table(spark, f"{output_dir}/age_sigma_outliers")) == [
        (0, None, None, None, None, 0, None)
    ]
    assert read_table(spark, f"{output_dir}/age_histogram").isEmpty()


def test_overview_skips_reports_with_missing_columns(spark, tmp_path):
    cleaned_path = str(tmp_path / "cleaned")
    output_dir = tmp_path / "overview"
    make_df(spark, {"vict_sex": "string"}, vict_sex=["Male"]).write.parquet(
        cleaned_path
    )
    assert rows(write_overview(spark, cleaned_path, str(output_dir))) == [
        ("vict_sex", "Male", 1, 1, 100.0)
    ]
    written_tables = {path.name for path in output_dir.iterdir()}
    assert written_tables == {
        "section_counts",
        "label_summary",
        "missing_values",
        "columns_per_type",
    }


def test_samples_match_with_and_without_precomputed_counts(spark, small_tables):
    incidents_df = table(spark, small_tables, "incident_archive")
    by_time, by_age = (
        overview._count_incidents(incidents_df, by)
        for by in (overview._TIME_GROUP_COLUMNS, overview._AGE_GROUP_COLUMNS)
    )
    for sample_fn, counts_df in (
        (maps.location_sample, by_time),
        (maps.capped_points, by_time),
        (maps.age_hour_sample, by_age),
    ):
        assert rows(sample_fn(incidents_df, 100, tally=counts_df)) == rows(
            sample_fn(incidents_df, 100)
        )


def test_overview_scans_incidents_at_most_eleven_times(
    spark, small_tables, tmp_path, monkeypatch
):
    incidents_df = table(spark, small_tables, "incident_archive")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        overview,
        "read_cleaned",
        lambda *_: incidents_df.mapInArrow(count_rows, incidents_df.schema),
    )
    write_overview(spark, "cleaned", str(tmp_path))
    assert 1 <= rows_read.value / incidents_df.count() <= 11
