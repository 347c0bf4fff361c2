"""Size-checked helpers for collecting rows to the driver and broadcasting data to executors."""

import pickle
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.sources.storage import materialize

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 64 * 2**20
MAX_MODEL_BYTES = 512 * 2**20


class SizeLimitError(ValueError):
    """Raised when data that must be small, such as the list of classes, exceeds its size limit."""


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Raise `SizeLimitError` rather than truncate if there are more than `limit`."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise SizeLimitError(f"Found more than {limit:,} {description}.")
    return rows


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Prepare the lookup side of a join whose other side may have hot keys.

    The lookup is checkpointed and its size is measured in Spark. A small lookup is broadcast; a larger one
    uses a shuffle join, where adaptive query execution splits skewed partitions.
    """
    lookup = materialize(df)
    n_rows, n_bytes = lookup.selectExpr(
        "count(*)", "zeroifnull(sum(octet_length(to_json(struct(*)))))"
    ).collect()[0]
    return (
        F.broadcast(lookup)
        if n_rows <= MAX_BROADCAST_ROWS and n_bytes <= MAX_BROADCAST_BYTES
        else lookup
    )


def batch_models_by_size(models: Sequence[object]) -> list[range]:
    """Split model indices into consecutive batches of at most `MAX_MODEL_BYTES`, so each batch fits in a task."""
    starts, batch_bytes = [0], 0
    for index, size in enumerate(map(checked_size, models)):
        if batch_bytes + size > MAX_MODEL_BYTES:
            starts.append(index)
            batch_bytes = 0
        batch_bytes += size
    return list(map(range, starts, [*starts[1:], len(models)]))


def checked_size(model: object) -> int:
    """Return the pickled size of `model` in bytes. Raise `SizeLimitError` if it exceeds `MAX_MODEL_BYTES`."""
    if (size := len(pickle.dumps(model))) > MAX_MODEL_BYTES:
        raise SizeLimitError(
            f"A model of {size:,} bytes is too large to send to every task."
        )
    return size


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small local relation, which Spark plans with accurate size statistics and scans without Python."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
