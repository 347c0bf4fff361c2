"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from blotter.models.catalogue import fit_recommended
from blotter.operators.splits import stratified_split
from blotter.queries import cleaning, features, profiling
from blotter.queries.inputs import table
from blotter.sources.storage import read_bucketed, write_bucketed


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        cleaning.validate_incident_fields,
        cleaning.assign_offence_category,
        cleaning.mo_category_hint,
        cleaning.rejected_export_lines,
        features.group_rare_premises,
        profiling.geo_scatter_sample,
        profiling.stratified_point_cap,
    ],
)
def test_row_transforms_and_samples_avoid_shuffles_python_udfs_and_cross_joins(
    spark, small_tables, plan_of, query
):
    plan = plan_of(query(spark, small_tables))
    assert count_shuffles(plan) == 0
    assert not re.search("Python|NestedLoop|Cartesian", plan)


def test_stratified_split_does_not_shuffle(spark, small_tables, plan_of):
    assert (
        count_shuffles(
            plan_of(
                stratified_split(
                    table(spark, small_tables, "incident_archive"), "dr_no"
                )
            )
        )
        == 0
    )


def test_deduplication_uses_partial_aggregation_and_one_shuffle(
    spark, small_tables, plan_of
):
    plan = plan_of(cleaning.dedup_keep_first(spark, small_tables))
    assert (
        count_shuffles(plan) == 1 and "partial_min_by" in plan and "Window" not in plan
    )


def test_full_row_deduplication_does_not_sort(spark, small_tables, plan_of):
    plan = plan_of(cleaning.dedup_whole_rows(spark, small_tables))
    assert count_shuffles(plan) == 1 and "Sort" not in plan


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_tables, plan_of):
    plan = plan_of(profiling.monthly_incident_counts(spark, small_tables))
    assert (
        "ReadSchema: struct<date_occ:timestamp>" in plan
        and "PushedFilters: [IsNotNull(date_occ)]" in plan
    )
    assert "GreaterThanOrEqual(lat,-90.0)" in plan_of(
        profiling.heatmap_density_grid(spark, small_tables)
    )


@pytest.mark.parametrize("query", [profiling.numeric_correlation_matrix])
def test_reports_scan_source_table_once(spark, small_tables, plan_of, query):
    assert plan_of(query(spark, small_tables)).count("ReadSchema") == 1


def test_additive_models_score_in_the_jvm(train, plan_of):
    plan = plan_of(fit_recommended("naive_bayes", train).predict(train.rows))
    assert count_shuffles(plan) == 0 and "Python" not in plan


def test_reloaded_bucketed_table_joins_without_shuffle(spark, tmp_path, plan_of):
    path = str(tmp_path / "it's bucketed")
    bucketed_df = write_bucketed(spark.range(50), path, ["id"], 3)
    joined_df = (
        read_bucketed(spark, path, "id long", ["id"], 3)
        .hint("merge")
        .join(bucketed_df, "id")
    )
    assert count_shuffles(plan_of(joined_df)) == 0 and joined_df.count() == 50
