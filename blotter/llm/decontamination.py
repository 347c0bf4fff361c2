"""Detect documents that contain an exact or fuzzy match of a benchmark item, as defined by `MatchRule`.

The benchmark is the query set: it is broadcast in size-limited blocks, and the corpus is scanned once per
block without a shuffle. Texts are searched in full regardless of length, and matches never span documents.

Null or empty text on either side never matches. Each document row is evaluated independently, so duplicate rows
and null ids need no special handling. Items with the same id, including null, are reported as one. An empty
benchmark flags no documents, and an empty corpus produces an empty result. Other columns are ignored.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import chunk_texts
from blotter.llm.frames import (
    unique_column_name,
    select_id_and_text,
    named,
    materialize,
    text_or_empty,
)
from blotter.llm.qgrams import MatchRule, PassageIndex, ShortItemTrie
from blotter.operators.ranking import with_running_totals
from blotter.session import ship_library
from blotter.sources.storage import discard

log = logging.getLogger(__name__)

BLOCK_BYTES = 2**21

_MATCHES_SCHEMA = "array<struct<item_id:long, edits:long>>"
_CHUNK_BYTES = 2**20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, sorted matching `item_ids` and `fewest_edits`.

    `fewest_edits` is the minimum edit distance of any matched passage. `benchmark` must have `item_id` and
    `text` columns.
    """
    docs_with_matches = _with_matches(
        select_id_and_text(docs, id_col, text_col),
        "text",
        "matches",
        benchmark,
        rule,
        block_bytes,
    )
    return docs_with_matches.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.sort_array(F.array_distinct("matches.item_id")).alias("item_ids"),
        F.array_min("matches.edits").alias("fewest_edits"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows that contain a benchmark item and return the rest unchanged."""
    matches_col = unique_column_name(docs, "matches")
    return (
        _with_matches(docs, text_col, matches_col, benchmark, rule, block_bytes)
        .filter(F.size(matches_col) == 0)
        .drop(matches_col)
    )


def _with_matches(
    docs: DataFrame,
    text_col: str,
    matches_col: str,
    benchmark: DataFrame,
    rule: MatchRule,
    block_bytes: int,
) -> DataFrame:
    ship_library(docs.sparkSession)
    result = docs.withColumn(matches_col, F.array().cast(_MATCHES_SCHEMA))
    staged = []
    n_skipped = 0
    for block_index, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        if block_index:
            # Materialize the previous pass so that each worker holds only one block in memory at a time.
            result = materialize(result, "searched")
            discard(*staged)
            staged = [result]
        broadcast_block = docs.sparkSession.sparkContext.broadcast(items)
        result = result.withColumn(
            matches_col,
            F.concat(
                named(matches_col),
                _match_benchmark_block(text_or_empty(text_col), broadcast_block, rule),
            ),
        )
        n_skipped += ShortItemTrie(items["text"].combine_chunks(), rule).n_skipped
    if n_skipped:
        log.warning(
            "%d benchmark items are empty or too short to mean anything, and are not searched for",
            n_skipped,
        )
    return result


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the deduplicated benchmark items as Arrow tables that exceed `block_bytes` by at most one item."""
    items = (
        select_id_and_text(benchmark, "item_id", "text")
        .toDF("item_id", "text")
        .distinct()
    )
    items = materialize(
        items.withColumn("bytes", F.octet_length("text") + 8), "benchmark"
    )
    total_bytes = items.agg(F.sum("bytes")).first()[0] or 0
    if total_bytes <= block_bytes:
        blocks = [items] if total_bytes else []
    else:
        block_id = F.floor((F.col("running_bytes") - F.col("bytes")) / block_bytes)
        items_with_totals = materialize(
            with_running_totals(items, [], ["item_id", "text"], ["bytes"]),
            "benchmark-blocks",
        )
        blocks = [
            items_with_totals.filter(block_id == i)
            for i in range(-(-total_bytes // block_bytes))
        ]
    yield from filter(
        len, (block.select("item_id", "text").toArrow() for block in blocks)
    )
    discard(items)


def _match_benchmark_block(text: Column, broadcast_block, rule: MatchRule) -> Column:
    @F.arrow_udf(_MATCHES_SCHEMA)
    def benchmark_matches(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        item_ids = broadcast_block.value["item_id"].combine_chunks()
        index = PassageIndex(broadcast_block.value["text"].combine_chunks(), rule)
        for texts in text_batches:
            chunk_matches = [
                index.search(texts[chunk]) + [chunk.start, 0, 0]
                for chunk in chunk_texts(texts, _CHUNK_BYTES)
            ]
            row_indices, item_indices, edits = np.concatenate(
                [np.zeros((0, 3), np.int64), *chunk_matches]
            ).T.copy()
            matches = pa.StructArray.from_arrays(
                [item_ids.take(item_indices), pa.array(edits)], ["item_id", "edits"]
            )
            yield pa.ListArray.from_arrays(
                np.searchsorted(row_indices, np.arange(len(texts) + 1)), matches
            )

    return benchmark_matches(text)
