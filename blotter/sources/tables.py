"""Snapshot-versioned storage for the tables passed between stages.

Jobs never overwrite files. Each write adds a numbered snapshot directory under the table path, and readers
use the latest one with a `_SUCCESS` marker. As a result, a rerun replaces a table atomically, an interrupted
write leaves the previous snapshot readable, and a job can rewrite a table that it is reading.
"""

import logging
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.parsing import parse_integer
from blotter.session import configure, run_in_parallel
from blotter.sources import storage
from blotter.sources.schemas import Schema

log = logging.getLogger(__name__)

_SNAPSHOT_PREFIX = "snapshot-"
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampFormat": "yyyy-MM-dd HH:mm:ss",
        "multiLine": True,
    },
}

# A result DataFrame, or a callable returning one if building it triggers Spark jobs.
Report = DataFrame | Callable[[], DataFrame]


class MissingInput(FileNotFoundError):
    """Raised when a required table, file or column is missing."""


def list_snapshots(spark: SparkSession, path: str) -> list[str]:
    """Return the paths of a table's committed snapshots, oldest first."""
    markers = storage.glob(spark, f"{path}/{_SNAPSHOT_PREFIX}*/_SUCCESS")
    return [marker.removesuffix("/_SUCCESS") for marker in markers]


def resolve_data_path(spark: SparkSession, path: str) -> str | None:
    """Return the path of a table's current data, or None if it has none.

    Plain files and directories written by other tools are also accepted, unless they hold an incomplete Spark write.
    """
    if snapshots := list_snapshots(spark, path):
        return snapshots[-1]
    incomplete_writes = storage.glob(
        spark, f"{path}/{{{_SNAPSHOT_PREFIX}*,_temporary}}"
    )
    return None if incomplete_writes or storage.is_empty(spark, path) else path


def table_exists(spark: SparkSession, path: str) -> bool:
    return resolve_data_path(spark, path) is not None


def read_table(
    spark: SparkSession, path: str, schema: Schema | None = None, advice: str = ""
) -> DataFrame:
    """Read the current version of a Parquet or CSV table, or raise `MissingInput` with `advice`.

    Columns listed in `schema` are cast to its types if present. Other columns pass through, with `timestamp_ntz`
    cast to `timestamp`.
    """
    data_path = resolve_data_path(spark, path)
    if data_path is None:
        raise MissingInput(f"There is no complete table at {path}. {advice}".strip())
    configure(spark)
    is_csv = data_path.endswith(".csv") or storage.glob(
        spark, f"{data_path}/part-00000*.csv"
    )
    df = (
        spark.read.csv(data_path, **_FORMAT_OPTIONS["csv"])
        if is_csv
        else spark.read.parquet(data_path)
    )
    source_types = dict(df.dtypes)
    target_types = {
        name: "timestamp"
        for name in source_types
        if source_types[name] == "timestamp_ntz"
    } | dict(schema or {})

    def cast_column(name: str, dtype: str) -> Column:
        is_string_to_int = source_types[name] == "string" and dtype in ("int", "bigint")
        return (
            parse_integer(F.col(name), dtype)
            if is_string_to_int
            else F.col(name).cast(dtype)
        )

    casts = {
        name: dtype
        for name, dtype in target_types.items()
        if source_types.get(name, dtype) != dtype
    }
    return df.withColumns(
        {name: cast_column(name, dtype) for name, dtype in casts.items()}
    )


def write_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    kept_snapshots: int | None = None,
    **write_options,
) -> DataFrame:
    """Write `df` as a new snapshot of the table at `path`, and return the written rows.

    If `kept_snapshots` is set, snapshots beyond that retention count are deleted, but only those this run wrote.
    """
    spark = df.sparkSession
    existing_snapshots = storage.glob(spark, f"{path}/{_SNAPSHOT_PREFIX}*")
    version = (
        int(existing_snapshots[-1].rpartition(_SNAPSHOT_PREFIX)[2]) + 1
        if existing_snapshots
        else 1
    )
    snapshot_path = storage.register_owned_dir(
        spark, f"{path}/{_SNAPSHOT_PREFIX}{version:08d}"
    )
    options = _FORMAT_OPTIONS[file_format]
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.save(snapshot_path, file_format, **options | write_options)
    log.info("Wrote %s", snapshot_path)
    for expired_path in (
        [*existing_snapshots, snapshot_path][:-kept_snapshots] if kept_snapshots else ()
    ):
        storage.delete_owned_dir(spark, expired_path)
    return spark.read.load(snapshot_path, file_format, df.schema, **options)


def write_reports(
    spark: SparkSession, folder: str, reports: Mapping[str, Report]
) -> dict[str, DataFrame]:
    """Write independent result tables in parallel, each under its name in `folder`."""

    def write_report(name: str, report: Report) -> DataFrame:
        return write_table(
            report if isinstance(report, DataFrame) else report(), f"{folder}/{name}"
        )

    written_dfs = run_in_parallel(
        spark, [partial(write_report, name, report) for name, report in reports.items()]
    )
    return dict(zip(reports, written_dfs))


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    if missing := [column for column in columns if column not in df.columns]:
        raise MissingInput(
            f"The {table_name} lacks required columns: {', '.join(missing)}."
        )


def has_columns(df: DataFrame, columns: Iterable[str], step_name: str) -> bool:
    """Return whether `df` has the columns an optional step needs; if not, warn that the step is skipped."""
    if missing := [column for column in columns if column not in df.columns]:
        log.warning(
            "Skipping %s: the table has no column %s", step_name, ", ".join(missing)
        )
    return not missing


def get_existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the `columns` that exist in `df`, in the given order."""
    return [column for column in columns if column in df.columns]
