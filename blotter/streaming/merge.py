"""A merge-on-read table that keeps the row with the lowest line number per report, regardless of arrival order.

The table is partitioned by ranges of report numbers. A batch appends one part to each range it touches, without
reading existing data. A range is only read and compacted once it has too many parts, so the cost of a batch
doesn't grow with the table. Readers deduplicate the ranges that have multiple parts.

The `manifest` table lists the parts. Parts replaced by compaction are retained for a few batches for in-flight readers.
"""

import uuid
from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.bounded import create_local_df
from blotter.operators.cleaning import REPORT_KEY
from blotter.operators.dedup import keep_first
from blotter.sources import storage
from blotter.sources.tables import MissingInput, read_table, table_exists, write_table
from blotter.streaming.feed import RETAINED_SNAPSHOTS

KEY_RANGE_WIDTH = 2**22
# Range IDs are taken modulo this count, which bounds the manifest size even for widely spread report numbers.
N_KEY_RANGES = 4_096
PARTS_PER_RANGE = 8


class ManifestEntry(NamedTuple):
    """One write's rows for one key range. `retired_for` counts the batches since compaction, or is 0 if active."""

    key_range: int
    write: str
    retired_for: int = 0

    def path(self, table_path: str) -> str:
        return f"{table_path}/parts/{self.write}/key_range={self.key_range}"


def merge_reports(
    batch_df: DataFrame, table_path: str, retained_snapshots: int = RETAINED_SNAPSHOTS
) -> None:
    """Merge a batch whose report numbers are unique. Replaying a batch is idempotent for readers."""
    spark = batch_df.sparkSession
    if not table_exists(spark, f"{table_path}/columns"):
        write_table(batch_df.limit(0), f"{table_path}/columns")
    parts = _read_manifest(spark, table_path) + _write_parts(batch_df, table_path)

    part_counts = Counter(part.key_range for part in parts if not part.retired_for)
    if to_compact := {
        part
        for part in parts
        if not part.retired_for and part_counts[part.key_range] > PARTS_PER_RANGE
    }:
        parts += _write_parts(
            _deduplicate_reports(_read_parts(spark, table_path, sorted(to_compact))),
            table_path,
        )
    updated_parts = [
        part._replace(
            retired_for=part.retired_for + (part.retired_for > 0 or part in to_compact)
        )
        for part in parts
    ]
    retained_parts = [
        part for part in updated_parts if part.retired_for < retained_snapshots
    ]
    manifest_df = create_local_df(
        spark, retained_parts, "key_range int, write string, retired_for int"
    ).coalesce(1)
    write_table(
        manifest_df, f"{table_path}/manifest", kept_snapshots=retained_snapshots
    )

    writes_in_use = {part.write for part in retained_parts}
    for part in set(updated_parts) - set(retained_parts):
        storage.delete_owned_dir(
            spark,
            (
                part.path(table_path)
                if part.write in writes_in_use
                else f"{table_path}/parts/{part.write}"
            ),
        )


def read_merged(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the current row for each report."""
    if not table_exists(spark, f"{table_path}/manifest"):
        raise MissingInput(f"No batch has been merged into {table_path} yet.")
    parts = [part for part in _read_manifest(spark, table_path) if not part.retired_for]
    part_counts = Counter(part.key_range for part in parts)
    single_part_df = _read_parts(
        spark, table_path, [part for part in parts if part_counts[part.key_range] == 1]
    )
    return single_part_df.union(
        _deduplicate_reports(
            _read_parts(
                spark,
                table_path,
                [part for part in parts if part_counts[part.key_range] > 1],
            )
        )
    )


def _read_manifest(spark: SparkSession, table_path: str) -> list[ManifestEntry]:
    path = f"{table_path}/manifest"
    return (
        [ManifestEntry(*row) for row in read_table(spark, path).collect()]
        if table_exists(spark, path)
        else []
    )


def _deduplicate_reports(df: DataFrame) -> DataFrame:
    return keep_first(df, [REPORT_KEY], ["line_no"])


def _read_parts(
    spark: SparkSession, table_path: str, parts: list[ManifestEntry]
) -> DataFrame:
    empty_df = read_table(spark, f"{table_path}/columns")
    return (
        spark.read.schema(empty_df.schema).parquet(
            *[part.path(table_path) for part in parts]
        )
        if parts
        else empty_df.limit(0)
    )


def _write_parts(df: DataFrame, table_path: str) -> list[ManifestEntry]:
    spark = df.sparkSession
    write_id = uuid.uuid4().hex
    write_dir = storage.register_owned_dir(spark, f"{table_path}/parts/{write_id}")
    key_range = F.pmod(
        F.expr(f"coalesce({REPORT_KEY}, 0) DIV {KEY_RANGE_WIDTH}"), F.lit(N_KEY_RANGES)
    )
    partitioned_df = df.withColumn("key_range", key_range).hint(
        "rebalance", "key_range"
    )
    partitioned_df.write.parquet(write_dir, partitionBy="key_range")
    return [
        ManifestEntry(int(path.rpartition("=")[2]), write_id)
        for path in storage.glob(spark, f"{write_dir}/key_range=*")
    ]


def publish_merged(
    spark: SparkSession, table_path: str, cleaned_path: str
) -> DataFrame:
    """Write the current rows as a regular cleaned table for the batch jobs to read."""
    return write_table(read_merged(spark, table_path).drop("line_no"), cleaned_path)
