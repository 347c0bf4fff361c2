"""Tests for table storage, CSV parsing and staging directories. All test data is synthetic."""

import csv
import gzip
import io
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from blotter.functions.parsing import parse_csv_fields
from blotter.operators.bounded import create_local_df
from blotter.session import run_in_parallel
from blotter.sources import storage
from blotter.sources.schemas import CLEANED_INCIDENTS, FILE_LINES, to_ddl
from blotter.sources.tables import (
    MissingInput,
    read_table,
    list_snapshots,
    table_exists,
    write_table,
)
from tests.helpers import column, rows


def make_file_lines_df(spark, **files):
    numbered_lines = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return create_local_df(spark, reversed(numbered_lines), to_ddl(FILE_LINES))


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    path = str(tmp_path / "table")
    failing_df = spark.range(3).select(
        F.raise_error("stopped").cast("long").alias("id")
    )
    with pytest.raises(Exception, match="stopped"):
        write_table(failing_df, path)
    assert not table_exists(spark, path)

    write_table(spark.range(2), path)
    with pytest.raises(Exception, match="stopped"):
        write_table(failing_df, path)
    assert rows(read_table(spark, path)) == [(0,), (1,)]

    write_table(read_table(spark, path).filter("id = 1"), path)
    assert rows(read_table(spark, path)) == [(1,)]


def test_reading_empty_directory_raises_missing_input_error(spark, tmp_path):
    with pytest.raises(MissingInput, match="Run it first"):
        read_table(spark, str(tmp_path), advice="Run it first.")


def test_parse_csv_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('a ,"\\é', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(300)
    ]
    records.append(['",' * 50_000, ""])

    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        ).writerow(record)
        return buffer.getvalue()

    lines_df = create_local_df(
        spark, enumerate(map(to_csv_line, records)), "no int, line string"
    )
    assert (
        column(
            lines_df.withColumn("fields", parse_csv_fields(F.col("line"))),
            "fields",
            "no",
        )
        == records
    )


def test_cleanup_removes_only_files_created_by_current_run(spark, tmp_path):
    with storage.temporary_staging():
        (staged_df,) = run_in_parallel(
            spark, [lambda: storage.stage(spark.range(3), "numbers")]
        )
        staged_file = staged_df.inputFiles()[0]
        assert storage.exists(spark, staged_file)
    assert not storage.exists(spark, staged_file)

    spark.range(1).write.parquet(f"{tmp_path}/snapshot-00000001")
    for _ in range(4):
        write_table(spark.range(1), str(tmp_path), kept_snapshots=2)
    assert [int(path[-8:]) for path in list_snapshots(spark, str(tmp_path))] == [
        1,
        4,
        5,
    ]


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = storage.qualify_path(spark, spark.conf.get("spark.checkpoint.dir"))
    assert storage.new_scratch_path(spark, "test").startswith(checkpoint_dir)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
