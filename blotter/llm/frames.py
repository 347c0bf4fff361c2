"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.session import ship_library
from blotter.sources.storage import stage

Batches = Iterator[pa.RecordBatch]

# Composite key that identifies rows even if IDs are null or repeated. Rows that match on both are duplicates.
ROW_KEY = ("doc_id", "digest")

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def named(name: str) -> Column:
    """Return the column with this exact name, quoted so that it may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(named(name).cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only `doc_id` and a non-null `text`, so input columns cannot collide with intermediate ones."""
    return docs.select(
        named(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )


def with_row_key(df: DataFrame) -> DataFrame:
    """Add the `digest` column of `ROW_KEY` to the output of `select_id_and_text`."""
    return df.withColumn("digest", F.xxhash64("text"))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as a query finishes in this context, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def materialize(df: DataFrame, purpose: str, **write_options) -> DataFrame:
    """Write `df` to shared storage so it survives executor loss, and clean up its upstream shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return stage(df, purpose, **write_options)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Prefix `candidate` with underscores until it does not collide with any column of `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate = f"_{candidate}"
    return candidate


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once. Array functions would otherwise recompute it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a generator so the optimizer cannot inline it into downstream filters or projections."""
    return F.explode(F.array(value))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by `keys` so that the result can be joined back to rows with skewed keys.

    Spark splits a skewed join only if both sides read directly from a shuffle. Returning the keys as
    aggregated values hides the aggregate's output partitioning, which forces that shuffle on this side.
    """
    group_cols = [F.col(key).alias(f"_group_{key}") for key in keys]
    aggregated_df = df.groupBy(*group_cols).agg(
        *[F.first(key).alias(key) for key in keys], *aggregates
    )
    return aggregated_df.drop(*[f"_group_{key}" for key in keys])


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the key columns of `left`."""
    right_keys = {key: unique_column_name(left, f"other_{key}") for key in keys}
    conditions = [
        named(key).eqNullSafe(named(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], ddl: str
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. `func` must yield lists of columns in `ddl` order."""
    ship_library(df.sparkSession)
    schema = ddl_to_arrow_schema(ddl)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(list(columns), schema) for columns in func(batches)
        ),
        ddl,
    )
