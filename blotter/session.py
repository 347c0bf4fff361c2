"""SparkSession setup and concurrent execution of independent Spark jobs."""

import io
import threading
import uuid
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed, wait
from contextlib import contextmanager, suppress
from contextvars import copy_context
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from blotter.sources import storage

T = TypeVar("T")

RUNTIME_SETTINGS = {
    # Incident timestamps are timezone-naive wall-clock times. UTC avoids date shifts and DST gaps.
    "spark.sql.session.timeZone": "UTC",
    # The JVM won't JIT-compile methods above this size, so they run 10x slower. Parsing and scoring can exceed it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
SESSION_DEFAULTS = {
    **RUNTIME_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The model jobs plan hundreds of small, similar queries; these three settings reduce per-query overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
MAX_PARALLEL_JOBS = 8
BROADCAST_BLOCK_SIZE_KEY = "spark.broadcast.blockSize"
SMALL_BROADCAST_BLOCK_SIZE = "256k"

_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()
_small_broadcast_block_ref_counts: Counter[SparkContext] = Counter()
_broadcast_block_size_lock = threading.Lock()


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("blotter").config(
        map={**SESSION_DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure(spark: SparkSession) -> None:
    """Apply `RUNTIME_SETTINGS` to an externally created session. All of the library's readers call this."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a new session with the config of `spark` plus `overrides`, leaving the original unaffected."""
    new_session = spark.newSession()
    defaults = new_session.conf.getAll
    for key, value in (spark.conf.getAll | dict(overrides)).items():
        if defaults.get(key) != value:
            # Application-level configs can't be set per session, and already apply to the new one.
            with suppress(AnalysisException):
                new_session.conf.set(key, value)
    return new_session


@contextmanager
def small_broadcast_pieces(spark: SparkSession) -> Iterator[None]:
    """Use a small broadcast block size while any thread is in this context, unless the application set a size.

    Spark broadcasts each job's task binary and allocates a full block for it, 4 MB by default. The JVM treats that
    as a humongous allocation, so a series of short jobs spends more time on GC marking than on the jobs.
    """
    sc = spark.sparkContext
    with _broadcast_block_size_lock:
        if (
            is_managed := sc in _small_broadcast_block_ref_counts
            or not sc._conf.contains(BROADCAST_BLOCK_SIZE_KEY)
        ):
            sc._conf.set(BROADCAST_BLOCK_SIZE_KEY, SMALL_BROADCAST_BLOCK_SIZE)
            _small_broadcast_block_ref_counts[sc] += 1
    try:
        yield
    finally:
        with _broadcast_block_size_lock:
            if is_managed:
                _small_broadcast_block_ref_counts[sc] -= 1
                if not _small_broadcast_block_ref_counts[sc]:
                    del _small_broadcast_block_ref_counts[sc]
                    sc._conf._jconf.remove(BROADCAST_BLOCK_SIZE_KEY)


def run_in_parallel(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs in a thread pool to make use of idle task slots.

    The threads inherit the caller's job group and tags. Results are returned in the order of `jobs`. If a job
    fails or the caller is interrupted, the remaining jobs are cancelled.
    """
    sc = spark.sparkContext
    tag = f"blotter-{uuid.uuid4().hex}"

    def run_tagged(job: Callable[[], T]) -> T:
        sc.addJobTag(tag)
        return job()

    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_tagged), job
            )
            for job in jobs
        ]
        try:
            for future in as_completed(futures):
                future.result()
        except BaseException:
            started = [future for future in futures if not future.cancel()]
            while wait(started, timeout=0.1).not_done:
                sc.cancelJobsWithTag(tag)
            raise
    return [future.result() for future in futures]


def ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors' Python workers, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _contexts_with_package:
            return
        package_dir = Path(__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        zip_path = f"{storage.new_scratch_path(spark, 'library')}/blotter-library.zip"
        storage.write_bytes(spark, zip_path, buffer.getvalue())
        sc.addPyFile(storage.qualify_path(spark, zip_path))
        _contexts_with_package.add(sc)
