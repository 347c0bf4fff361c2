"""Numeric column helpers shared by all jobs."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite_or_null(column: Column | str) -> Column:
    """Cast to double, replacing NaN and infinite values with null.

    Spark orders NaN above every number, so it would otherwise pass filters such as `age > 0`.
    """
    value = (F.col(column) if isinstance(column, str) else column).cast("double")
    return F.when(F.abs(value) < math.inf, value)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Apply `finite_or_null` to every floating-point column."""
    return df.withColumns(
        {
            name: finite_or_null(name)
            for name, dtype in df.dtypes
            if dtype in ("float", "double")
        }
    )


def percent(count: Column, total: Column, digits: int | None = None) -> Column:
    """Return 100 * count / total, or null if `total` is 0, optionally rounded half to even.

    The count is scaled before dividing so that floating-point error does not affect exact rounding ties.
    """
    if digits is None:
        return F.try_divide(count * 100.0, total)
    return F.rint(F.try_divide(count * 10.0 ** (digits + 2), total)) / 10**digits


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
