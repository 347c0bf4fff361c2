"""Tests that compare the skew-safe operators with brute-force reference results."""

import math
import time
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.functions.numbers import percent
from blotter.operators import ranking, splits
from blotter.operators.bounded import SizeLimitError, collect_bounded, create_local_df
from blotter.operators.correlation import pairwise_correlations
from blotter.operators.quantiles import (
    summarize_high_cardinality,
    summarize_value_counts,
    exact_quantiles,
    value_counts,
)
from blotter.operators.ranking import with_running_totals
from blotter.operators.sampling import downsample_stratified, uniform_sample
from blotter.session import run_in_parallel
from tests.helpers import column, rows

CLASS_SIZES = {"big": 2_000, "middle": 333, "pair": 2, "single": 1, "Single": 1}


@pytest.fixture(scope="module")
def labelled(spark):
    labels = [label for label, size in CLASS_SIZES.items() for _ in range(size)]
    return create_local_df(
        spark, zip([None, *range(1, len(labels))], labels), "key long, category string"
    )


def test_running_totals_spread_skewed_group_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", 1_000)
    df = spark.range(4_000).selectExpr(
        "IF(id % 50 = 0, 'rare', 'hot') AS g", "id", "id % 7 AS amount"
    )
    result = (
        with_running_totals(df, ["g"], [F.desc("id")], ["amount"])
        .toPandas()
        .sort_values("id", ascending=False)
    )
    amounts = result.groupby("g").amount
    assert result.running_amount.tolist() == amounts.cumsum().tolist()
    assert result.total_amount.tolist() == amounts.transform("sum").tolist()

    tasks_pdf = (
        with_running_totals(df, ["g"], ["id"], ["amount"])
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert tasks_pdf[tasks_pdf.g == "hot"].task.nunique() > 1


@pytest.mark.usefixtures("both_ways_of_ranking")
@pytest.mark.parametrize("parts", [2, 10, 256])
def test_quantiles_match_numpy(spark, parts):
    rng = np.random.default_rng(parts)
    samples = {
        "one": [5.0],
        "two": [1.0, 2.0],
        "constant": [0.1] * 9,
        "tied": rng.integers(0, 4, 501).astype(float),
        "spread": rng.standard_cauchy(1_000),
    }
    df = create_local_df(
        spark,
        [(g, x) for g, xs in samples.items() for x in [*xs, None]],
        "g string, x double",
    )
    actual = exact_quantiles(
        value_counts(df, {"x": F.col("x")}, ["g"]), ["g"], parts
    ).collect()
    assert {row.g: row.n for row in actual} == {g: len(xs) for g, xs in samples.items()}
    for row in actual:
        assert row.quantiles == pytest.approx(
            np.quantile(samples[row.g], np.linspace(0, 1, parts + 1))
        )


def test_high_cardinality_quantiles_are_exact(spark):
    measures = {
        "unique": F.expr("double(id * id)"),
        "lumpy": F.expr("IF(id % 3 = 0, 0.5D, sin(id))"),
    }
    df = spark.range(200_002, numPartitions=16)
    values = df.withColumns(measures).toPandas()
    for name, n, mean, std, quantiles in summarize_high_cardinality(
        df, measures, 4
    ).collect():
        assert quantiles == pytest.approx(
            np.quantile(values[name], np.linspace(0, 1, 5)), rel=1e-14
        )
        assert [n, mean, std] == pytest.approx(
            values[name].agg(["count", "mean", "std"]).tolist()
        )


def test_sum_of_squared_deviations_is_numerically_stable(spark):
    measures = {"close": F.col("id") + 2e15, "constant": F.lit(0.1)}
    squares = dict(
        summarize_value_counts(value_counts(spark.range(5), measures), 2)
        .select("column_name", "squares")
        .collect()
    )
    assert squares == {"close": 10.0, "constant": 0.0}


def test_correlation_is_pairwise_and_null_for_constants(spark):
    values = [
        (1.0, 2.0, 0.1),
        (2.0, 4.0, 0.1),
        (3.0, 7.0, 0.1),
        (math.nan, 0.0, None),
        (None, None, 5.0),
    ]
    df = create_local_df(spark, values, "a double, b double, c double").repartition(3)
    actual = {
        (row.earlier, row.later): (row.n, row.r)
        for row in pairwise_correlations(df, "abc").collect()
    }
    expected = pytest.approx(np.corrcoef([1, 2, 3], [2, 4, 7])[0, 1])
    assert actual == {
        ("a", "b"): (3, expected),
        ("a", "c"): (3, None),
        ("b", "c"): (3, None),
    }


def test_percent_rounds_half_to_even(spark):
    df = create_local_df(
        spark, [(1, 2_000), (3, 2_000), (23, 2_000), (25, 0)], "part long, whole long"
    )
    shares_df = df.withColumn("share", percent(F.col("part"), F.col("whole"), 1))
    assert column(shares_df, "share", "part") == [0.0, 0.2, 1.2, None]


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(SizeLimitError, match="more than 2 things"):
        collect_bounded(spark.range(3), 2, "things")


def test_stratified_split_has_exact_size_and_preserves_class_proportions(labelled):
    result = rows(splits.stratified_split(labelled, "key"))
    n_rows = sum(CLASS_SIZES.values())
    test_counts = Counter(label for _, label, split in result if split == "test")
    assert len(result) == n_rows
    assert test_counts.total() == math.ceil(n_rows / 5)
    assert all(
        abs(test_counts[label] - size * test_counts.total() / n_rows) < 1
        for label, size in CLASS_SIZES.items()
    )


def test_stratified_split_depends_on_seed_but_not_partitioning(labelled):
    expected = rows(splits.stratified_split(labelled, "key"))
    assert (
        rows(
            splits.stratified_split(
                labelled.orderBy(F.desc("key")).repartition(7), "key"
            )
        )
        == expected
    )
    assert rows(splits.stratified_split(labelled, "key", seed=1)) != expected


def test_validation_split_is_independent_of_test_split(labelled):
    split_df = splits.validation_split(
        splits.stratified_split(labelled, "key", Fraction(1, 10)), "key"
    )
    validation_counts = Counter(
        split for _, _, split, role in rows(split_df) if role == "validation"
    )
    assert validation_counts.total() == math.ceil(sum(CLASS_SIZES.values()) / 10)
    assert validation_counts["test"] < validation_counts["train"] / 4


def test_folds_are_balanced_and_shuffled(labelled):
    result = rows(splits.stratified_folds(labelled, "key"))
    for selected_labels in [*([label] for label in CLASS_SIZES), CLASS_SIZES]:
        fold_sizes = np.bincount(
            [fold for _, label, fold in result if label in selected_labels], minlength=3
        )
        assert len(fold_sizes) == 3 and np.ptp(fold_sizes) <= 1
    repeat_rate = np.mean(np.diff([fold for _, _, fold in result]) == 0)
    assert 0.28 < repeat_rate < 0.39


def test_stable_split_preserves_assignments_when_rows_are_added(spark):
    before, after = (
        rows(splits.stable_split(spark.range(size), "id")) for size in (500, 5_000)
    )
    assert after[:500] == before
    assert abs(sum(split == "test" for _, split in after) - 1_000) < 100


@pytest.mark.parametrize("size", [0, 1, 5_000, 300_000, 400_000])
def test_uniform_sample_has_exact_size(spark, size):
    sample_df = uniform_sample(spark.range(300_000), "id", size, "test")
    assert sample_df.count() == sample_df.distinct().count() == min(size, 300_000)


def test_uniform_sample_raises_when_duplicate_keys_prevent_exact_size(spark):
    with pytest.raises(ValueError, match="repeated values"):
        uniform_sample(
            spark.range(1_000).selectExpr("id % 2 AS key"), "key", 10, "test"
        )


def test_downsampling_rounds_half_to_even_and_keeps_every_stratum(spark):
    sizes = {"a": 25, "b": 35, "c": 39, None: 1}
    df = create_local_df(
        spark, enumerate(Counter(sizes).elements()), "key long, g string"
    )
    sampled_counts = Counter(
        row.g for row in downsample_stratified(df, "key", ["g"], 10).collect()
    )
    assert sampled_counts == {"a": 2, "b": 4, "c": 4, None: 1}
    assert downsample_stratified(df, "key", ["g"], 100).count() == 100
    assert downsample_stratified(df.limit(0), "key", ["g"], 10).isEmpty()


def test_failed_job_cancels_concurrent_jobs(spark):
    def fail():
        raise ValueError("first")

    start_time = time.monotonic()
    with pytest.raises(ValueError, match="first"):
        run_in_parallel(
            spark, [spark.range(10**13).selectExpr("max(xxhash64(id))").collect, fail]
        )
    assert time.monotonic() - start_time < 30
