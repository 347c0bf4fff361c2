"""A persistent suffix index for a corpus that grows incrementally across runs.

Each run sorts only its own batch and rewrites only the levels being merged; all other levels are untouched. The
`manifest` table lists the current levels and each batch's matches. It is replaced last, so an interrupted run
leaves the index unchanged. Folders that it no longer lists can be deleted. Concurrent writers are not supported.

Nulls, empty and long texts, duplicate rows, empty batches and extra columns are handled as in `repeats`.
"""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from blotter.llm.frames import (
    select_id_and_text,
    materialize,
    get_shuffle_partitions,
    with_row_key,
)
from blotter.llm.repeats import remove_matched_spans
from blotter.llm.suffix_index import (
    ENTRY_SCHEMA,
    IndexLevel,
    SamplingConfig,
    SuffixIndex,
    sample_suffixes,
)
from blotter.operators.bounded import collect_bounded, create_local_df
from blotter.sources.storage import read_bucketed, temporary_staging, write_bucketed
from blotter.sources.tables import read_table, table_exists, write_table

MAX_PARTS = 1_000_000

_MANIFEST_SCHEMA = (
    "name string, batch string, n_batches long, n_buckets int, min_length int"
)


class IndexPart(NamedTuple):
    """An index subfolder holding either the matches of one `batch` or a level covering `n_batches` batches."""

    name: str
    batch: str | None
    n_batches: int | None
    n_buckets: int
    min_length: int


@temporary_staging()
def index_batch(
    docs: DataFrame,
    folder: str,
    batch: str,
    min_length: int = 400,
    n_buckets: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Add `docs` to the index under the name `batch`. Existing batch names are skipped, so reruns are idempotent.

    The first batch fixes `min_length` and `n_buckets`; the latter defaults to the session's shuffle partition count.
    """
    spark = docs.sparkSession
    parts = (
        list_parts(spark, folder) if table_exists(spark, f"{folder}/manifest") else []
    )
    if min_length < 1 or any(part.min_length != min_length for part in parts):
        raise ValueError(
            "The length of repeats must be positive, and the same for all batches of an index."
        )
    if any(part.batch == batch for part in parts):
        return
    n_buckets = (
        parts[0].n_buckets if parts else n_buckets or get_shuffle_partitions(spark)
    )

    def read_level(part: IndexPart) -> IndexLevel:
        return IndexLevel(
            part.n_batches,
            read_bucketed(
                spark, f"{folder}/{part.name}", ENTRY_SCHEMA, ["suffix"], n_buckets
            ),
        )

    level_parts = sorted(
        (part for part in parts if part.n_batches), key=lambda part: -part.n_batches
    )
    index = SuffixIndex(n_buckets, [read_level(part) for part in level_parts])
    suffixes = sample_suffixes(
        with_row_key(select_id_and_text(docs, id_col, text_col)),
        SamplingConfig(min_length),
    )
    matches = index.add(materialize(suffixes, "suffixes"))

    *unchanged_levels, new_level = index.levels
    run_id = uuid.uuid4().hex[:12]
    matches_part = IndexPart(f"matches-{run_id}", batch, None, n_buckets, min_length)
    level_part = IndexPart(
        f"level-{run_id}", None, new_level.n_batches, n_buckets, min_length
    )
    matches.write.parquet(f"{folder}/{matches_part.name}")
    write_bucketed(
        new_level.entries, f"{folder}/{level_part.name}", ["suffix"], n_buckets
    )
    retained_parts = [
        *level_parts[: len(unchanged_levels)],
        *(part for part in parts if not part.n_batches),
    ]
    write_table(
        create_local_df(
            spark, [*retained_parts, level_part, matches_part], _MANIFEST_SCHEMA
        ).coalesce(1),
        f"{folder}/manifest",
    )


def remove_indexed_repeats(
    docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Like `remove_repeats`, but without re-sorting suffixes. `docs` must be the rows of all indexed batches."""
    parts = list_parts(docs.sparkSession, folder)
    matches = docs.sparkSession.read.parquet(
        *[f"{folder}/{part.name}" for part in parts if not part.n_batches]
    )
    return remove_matched_spans(
        with_row_key(select_id_and_text(docs, id_col, text_col)),
        matches,
        SamplingConfig(parts[0].min_length),
    )


def list_parts(spark: SparkSession, folder: str) -> list[IndexPart]:
    manifest = read_table(spark, f"{folder}/manifest", advice="Index a batch first.")
    return [
        IndexPart(*row)
        for row in collect_bounded(manifest, MAX_PARTS, "levels and batches")
    ]
