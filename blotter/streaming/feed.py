"""A streaming file source with basic append and upsert sinks."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from blotter.operators.dedup import keep_first
from blotter.session import configure, clone_session
from blotter.sources import storage
from blotter.sources.schemas import Schema, to_ddl
from blotter.sources.tables import MissingInput, read_table, table_exists, write_table

STATE_PARTITIONS = 4
RETAINED_SNAPSHOTS = 3


def build_aggregation_session(spark: SparkSession) -> SparkSession:
    """Return a session with few shuffle partitions for streams with small state, as each needs a state store."""
    return clone_session(spark, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)})


@dataclass(frozen=True)
class FileStreamSource:
    """A directory of incoming Parquet files, with a `checkpoint` directory that tracks the processed ones.

    Without a trigger `interval` such as '1 minute', the query processes the available files and stops. Restarting
    with the same checkpoint resumes from there. `kept_snapshots` is the number of output snapshots to retain.
    """

    source: str
    checkpoint: str
    interval: str | None = None
    files_per_batch: int = 1_000
    kept_snapshots: int = RETAINED_SNAPSHOTS

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        if not storage.exists(spark, self.source):
            raise MissingInput(f"There is no folder to watch at {self.source}.")
        configure(spark)
        source = self.source
        if storage.is_file(spark, source):
            # The file source requires a directory or glob, so turn a single file's path into a glob.
            source = f"{source[:-1]}[{source[-1]}]"
        return (
            spark.readStream.schema(to_ddl(schema))
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(source)
        )

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def append(self, df: DataFrame, table_path: str) -> StreamingQuery:
        """Append each row exactly once. The file sink's metadata log hides partial output from interrupted batches."""
        return self.start(df.writeStream.format("parquet").option("path", table_path))

    def append_batches(
        self,
        df: DataFrame,
        table_path: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> StreamingQuery:
        """Apply `transform` to each micro-batch and append the result exactly once, partitioned by `batch`.

        Each batch is written to a hidden directory and then renamed. It is skipped if its partition already exists.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            temp_path = f"{table_path}/.arriving-{uuid.uuid4().hex}"
            if not storage.exists(
                spark, partition_path := f"{table_path}/batch={batch_id}"
            ):
                transform(batch_df).write.parquet(temp_path)
                storage.rename(spark, temp_path, partition_path)

        return self.start(df.writeStream.foreachBatch(write_batch))

    def upsert(
        self,
        agg_df: DataFrame,
        table_path: str,
        keys: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Upsert a small running aggregate by `keys`, after an optional `transform`. Unmatched rows are preserved.

        Each batch writes totals rather than increments, so replaying one after a restart is idempotent.
        """

        def upsert_batch(batch_df: DataFrame, _: int) -> None:
            spark = batch_df.sparkSession
            df = transform(batch_df) if transform else batch_df
            if table_exists(spark, table_path):
                existing_df = read_table(spark, table_path).withColumn("_age", F.lit(1))
                df = keep_first(
                    df.withColumn("_age", F.lit(0)).unionByName(existing_df),
                    keys,
                    ["_age"],
                ).drop("_age")
            write_table(df, table_path, kept_snapshots=self.kept_snapshots)

        return self.start(
            agg_df.writeStream.outputMode("complete").foreachBatch(upsert_batch)
        )
