"""Hadoop file system helpers, plus checkpointing and staging in a shared directory to truncate lineage."""

import atexit
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_shared_dir_lock = threading.Lock()
_staged_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_owned_dirs: set[str] = set()
_staged_by_job: ContextVar[list[DataFrame]] = ContextVar("staged_by_job")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` qualified with its file system's scheme and authority."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_empty(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is missing or an empty directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return not (fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext())


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match `pattern`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def list_files_recursive(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield the relative path of every file in `directory` and its subdirectories."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    prefix = f"{qualify_path(spark, directory).rstrip('/')}/"
    file_iter = fs.listFiles(hadoop_path, True)
    while file_iter.hasNext():
        yield file_iter.next().getPath().toString().removeprefix(prefix)


def rename(spark: SparkSession, path: str, target: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"Could not rename {path} to {target}.")


def register_owned_dir(spark: SparkSession, path: str) -> str:
    """Register a directory this run is about to create, so that `delete_owned_dir` may delete it later."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already.")
    _owned_dirs.add(qualify_path(spark, path))
    return path


def delete_owned_dir(spark: SparkSession, path: str) -> None:
    """Delete a directory registered by this run, or one of its partitions. Other paths are ignored."""
    qualified_path = qualify_path(spark, path)
    if (
        qualified_path in _owned_dirs
        or qualified_path.rpartition("/")[0] in _owned_dirs
    ):
        _owned_dirs.discard(qualified_path)
        fs, hadoop_path = _resolve_hadoop_path(spark, qualified_path)
        fs.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file; fail if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder until Python exits.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (current_dir or "").startswith(
            qualify_path(spark, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
                )
            temp_dir = tempfile.TemporaryDirectory(
                prefix="blotter-", ignore_cleanup_errors=True
            )
            atexit.register(temp_dir.cleanup)
            sc.setCheckpointDir(Path(temp_dir.name).as_uri())
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute an aggregate once and store it in a reliable checkpoint, which survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def delete_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Delete the checkpoint files this run wrote for `rdd`. Call only once nothing depends on them."""
    if checkpoint_path := rdd.getCheckpointFile():
        fs, hadoop_path = _resolve_hadoop_path(spark, checkpoint_path)
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_staging() -> Iterator[None]:
    """Delete all tables staged in this context on exit. Intended for jobs that write their results elsewhere."""
    token = _staged_by_job.set(staged_dfs := [])
    try:
        yield
    finally:
        _staged_by_job.reset(token)
        discard(*staged_dfs)


def stage(df: DataFrame, purpose: str, **write_options) -> DataFrame:
    """Stage a large table as Parquet in the shared directory, so reads get column pruning and predicate pushdown."""
    spark = df.sparkSession
    path = register_owned_dir(spark, new_scratch_path(spark, purpose))
    df.write.save(path, "parquet", **write_options)
    return _register_staged(spark.read.schema(df.schema).parquet(path), path)


def stage_bucketed(
    df: DataFrame, purpose: str, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Like `stage`, but bucketed and sorted by `keys`. Tables with equal bucket counts join without a shuffle."""
    path = register_owned_dir(
        df.sparkSession, new_scratch_path(df.sparkSession, purpose)
    )
    return _register_staged(write_bucketed(df, path, keys, n_buckets), path)


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Write `df` to a new directory, bucketed and sorted by `keys`, and return the bucketed table."""
    spark = df.sparkSession
    table_name = f"blotter_{uuid.uuid4().hex}"
    df.write.bucketBy(n_buckets, *keys).sortBy(*keys).saveAsTable(
        table_name, "parquet", path=qualify_path(spark, path)
    )
    return _detach_from_catalog(spark, table_name)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Read `write_bucketed` output from any run, declaring the bucket spec, which Spark can't infer from files."""
    table_name = f"blotter_{uuid.uuid4().hex}"
    key_list = ", ".join(keys)
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    bucket_spec = (
        f"CLUSTERED BY ({key_list}) SORTED BY ({key_list}) INTO {n_buckets} BUCKETS"
    )
    spark.sql(
        f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION '{location}'"
    )
    return _detach_from_catalog(spark, table_name)


def _detach_from_catalog(spark: SparkSession, table_name: str) -> DataFrame:
    df = spark.table(table_name)
    # This drops only the catalog entry; the resolved DataFrame keeps its bucket spec and files.
    spark.sql(f"DROP TABLE {table_name}")
    return df


def _register_staged(staged_df: DataFrame, path: str) -> DataFrame:
    _staged_paths[staged_df] = path
    _staged_by_job.get([]).append(staged_df)
    return staged_df


def discard(*dfs: DataFrame) -> None:
    """Delete the files of DataFrames staged in this run. Other DataFrames are ignored."""
    for df in dfs:
        if path := _staged_paths.pop(df, None):
            delete_owned_dir(df.sparkSession, path)
