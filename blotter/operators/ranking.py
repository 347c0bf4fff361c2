"""Ranks and running totals within groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.sources.storage import materialize

MAX_WINDOW_ROWS = 250_000


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `running_<col>` (inclusive cumulative sum) and `total_<col>` (group sum) for each of `value_cols`.

    A window over a group puts the whole group into one task, so it is used only if `df`, typically a table
    of counts, is small. Otherwise the rows are range-partitioned, each partition is offset by the sums of
    the preceding partitions, and the running sum is computed within each partition.

    `df` is read more than once, so materialize it first. Group columns must not be null; rows that tie in
    `order` are summed in arbitrary order.
    """
    if df.count() > MAX_WINDOW_ROWS:
        return _running_totals_by_slice(df, group_cols, order, value_cols)
    window = Window.partitionBy(*group_cols).orderBy(*order)
    frames = {
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
        "running": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
    }
    return df.withColumns(
        {
            f"{prefix}_{column}": F.sum(column).over(frame)
            for prefix, frame in frames.items()
            for column in value_cols
        }
    )


def _running_totals_by_slice(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    # Range bounds are resampled on each evaluation; checkpoint so that both uses below see the same partitions.
    sliced_df = materialize(
        df.repartitionByRange(*group_cols, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_keys = [*group_cols, "_slice"]
    group_window = Window.partitionBy(*group_cols)
    offset_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    slice_sums_df = sliced_df.groupBy(*slice_keys).agg(
        *[F.sum(column).alias(column) for column in value_cols]
    )
    offsets_df = slice_sums_df.select(
        *slice_keys,
        F.struct(
            *[F.sum(column).over(offset_window).alias(column) for column in value_cols]
        ).alias("_offset"),
        *[
            F.sum(column).over(group_window).alias(f"total_{column}")
            for column in value_cols
        ],
    )
    running_totals = {
        f"running_{column}": F.zeroifnull(f"_offset.{column}")
        + F.sum(column).over(slice_window)
        for column in value_cols
    }
    return (
        sliced_df.join(offsets_df, slice_keys)
        .withColumns(running_totals)
        .drop("_slice", "_offset")
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, ranked in `place`. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)
