"""Exact substring deduplication: remove every byte of a long substring that also occurs elsewhere in the corpus.

The suffix index reports the locations whose suffixes match up to the index depth. These matches are then extended
to full windows without pairwise comparison. The windows around a location form a tile: a core shared by all of
them, plus left and right context (the fringes). A tile with a unique core contains no repeated window, and a tile
that is duplicated along with its context contains only repeated windows. The few remaining tiles, at passage
boundaries, are split into smaller tiles and finally into single windows. Tiles are compared by two 64-bit hashes.

Texts are processed as UTF-8 bytes without truncation, and matches never cross document boundaries. All occurrences
are removed, including overlapping ones within a text, and all are detected on the original input. Null text is
treated as empty. Every input row produces an output row regardless of its id, and duplicate rows count as repeats.
Empty input gives empty output. Other columns are ignored.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from blotter.llm.arrays import split_batches
from blotter.llm.frames import (
    ROW_KEY,
    Batches,
    select_id_and_text,
    join_null_safe,
    map_batches,
    materialize,
    get_shuffle_partitions,
    aggregate_for_skew_join,
    union_all,
    with_row_key,
)
from blotter.llm.suffix_index import SamplingConfig, SuffixIndex, sample_suffixes
from blotter.sources.storage import discard

# `start` is the core's offset. `suffix` hashes the matched suffix, and `core` hashes the bytes added by later splits.
_TILE_SCHEMA = (
    "doc_id long, digest long, start int, suffix long, left binary, right binary"
)
_TILE_KEY = (*ROW_KEY, "start")
_CORE_KEY = ("suffix", "core")
_CHUNK_BYTES = 2**22


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    n_batches: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the maximal removed `spans` (end-exclusive) and the `kept` bytes for each row.

    A span boundary may split a multi-byte character, so `kept` is binary. The corpus is indexed in `n_batches`
    batches, which bounds the size of each sort without affecting the result.
    """
    if min_length < 1 or n_batches < 1:
        raise ValueError(
            "The length of repeats and the number of batches must be positive."
        )
    texts = with_row_key(select_id_and_text(docs, id_col, text_col))
    sampling = SamplingConfig(min_length)
    return remove_matched_spans(
        texts, _find_match_locations(texts, sampling, n_batches), sampling
    )


def remove_matched_spans(
    texts: DataFrame, locations: DataFrame, sampling: SamplingConfig
) -> DataFrame:
    """Like `remove_repeats`, for a table of `ROW_KEY` and `text`, given all match `locations` reported by an index."""
    spans = _find_repeated_spans(
        _build_initial_tiles(texts, locations, sampling), sampling
    )
    spans_by_row = spans.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set(F.array("start", "end"))).alias("stretches")
    )
    output_schema = "doc_id long, n_bytes long, spans array<struct<start:long, end:long>>, kept binary"
    return map_batches(
        join_null_safe(texts, spans_by_row, ROW_KEY, "left"),
        _remove_spans_from_batches,
        output_schema,
    )


def _find_match_locations(
    texts: DataFrame, sampling: SamplingConfig, n_batches: int
) -> DataFrame:
    batched = sample_suffixes(texts, sampling).withColumn(
        "batch", F.pmod(F.xxhash64(*ROW_KEY), F.lit(n_batches))
    )
    suffixes = materialize(batched, "suffixes", partitionBy="batch")
    index = SuffixIndex(get_shuffle_partitions(texts.sparkSession))
    matches = [
        index.add(suffixes.filter(F.col("batch") == batch))
        for batch in range(n_batches)
    ]
    index.close()
    discard(suffixes)
    return union_all(matches)


def _build_initial_tiles(
    texts: DataFrame, locations: DataFrame, sampling: SamplingConfig
) -> DataFrame:
    def extract_tiles(batches: Batches):
        for batch in split_batches(batches, _CHUNK_BYTES):
            rows = zip(
                batch["text"].cast(pa.binary()).to_pylist(), batch["places"].to_pylist()
            )
            tiles = [
                (i, *build_tile(text, *loc))
                for i, (text, row_locs) in enumerate(rows)
                for loc in row_locs
            ]
            row_indices, *columns = map(list, zip(*tiles))
            yield *batch.select(ROW_KEY).take(row_indices).columns, *columns

    def build_tile(text: bytes, start: int, before: int, after: int) -> tuple:
        end = start + sampling.depth
        return (
            start,
            xxh3_64_intdigest(text[start:end]) - 2**63,
            text[start - before : start],
            text[end : end + after],
        )

    by_row = locations.groupBy(*ROW_KEY).agg(
        F.collect_set(F.array("position", "before", "after")).alias("places")
    )
    return map_batches(
        join_null_safe(texts, by_row, ROW_KEY), extract_tiles, _TILE_SCHEMA
    ).withColumn("core", F.lit(0))


def _find_repeated_spans(tiles: DataFrame, sampling: SamplingConfig) -> DataFrame:
    """Return (`start`, `end`) spans that together cover exactly the repeated windows."""
    span_dfs, intermediates = [], []
    for n_windows in (sampling.reach, sampling.fan_out, 1):
        core_bytes = sampling.min_length - n_windows + 1
        derived_cols = {
            "fringes": F.xxhash64("left", "right"),
            "first_byte": F.col("start") - F.length("left"),
            "end": F.col("start") + core_bytes + F.length("right"),
        }
        current_tiles = materialize(tiles.withColumns(derived_cols), "tiles")
        discard(*intermediates)
        key_aggs = [F.first(name).alias(name) for name in _TILE_KEY]
        variants = materialize(
            current_tiles.groupBy(*_CORE_KEY, "fringes").agg(
                F.count("*").alias("count"), *key_aggs
            ),
            "variants",
        )
        duplicates = current_tiles.join(
            variants.filter("count > 1"), [*_CORE_KEY, "fringes"], "semi"
        )
        span_dfs.append(
            materialize(
                duplicates.select(*ROW_KEY, F.col("first_byte").alias("start"), "end"),
                "stretches",
            )
        )
        intermediates = [current_tiles, variants]
        if n_windows > 1:
            tiles = _split_tiles(
                _select_unresolved_tiles(current_tiles, variants),
                n_windows,
                n_windows // sampling.fan_out,
            )
    discard(*intermediates)
    return union_all(span_dfs)


def _select_unresolved_tiles(tiles: DataFrame, variants: DataFrame) -> DataFrame:
    """Return the unique tiles whose core is duplicated, plus one representative of each other variant of those cores."""
    core_stats = aggregate_for_skew_join(
        variants,
        _CORE_KEY,
        F.count("*").alias("n_variants"),
        F.min("count").alias("rarest"),
    )
    representatives = variants.join(
        core_stats.filter("n_variants > 1 AND rarest = 1"), list(_CORE_KEY), "semi"
    )
    return join_null_safe(tiles, representatives.select(*_TILE_KEY), _TILE_KEY, "semi")


def _split_tiles(tiles: DataFrame, n_windows: int, windows_per_part: int) -> DataFrame:
    """Split tiles into parts whose cores extend into the context. Identical windows get the same part index.

    Window s of a tile needs s bytes of left context and n_windows - 1 - s bytes of right context, and belongs to
    the tile only if both are available.
    """
    left = F.col("left")
    right = F.col("right")
    part = F.col("part")
    first_window = n_windows - 1 - F.length(right)
    last_window = F.length(left)
    parts = F.sequence(
        *[
            F.floor(window / windows_per_part).cast("int")
            for window in (first_window, last_window)
        ]
    )
    from_left = part * windows_per_part
    from_right = n_windows - (part + 1) * windows_per_part
    left_remaining = F.length(left) - from_left
    new_left_length = F.least(left_remaining, F.lit(windows_per_part - 1))
    core_extensions = F.substring(left, left_remaining + 1, from_left), F.substring(
        right, 1, from_right
    )
    return tiles.withColumn("part", F.explode(parts)).select(
        *ROW_KEY,
        (F.col("start") - from_left).alias("start"),
        "suffix",
        F.xxhash64("core", part, *core_extensions).alias("core"),
        F.substring(left, left_remaining - new_left_length + 1, new_left_length).alias(
            "left"
        ),
        F.substring(right, from_right + 1, windows_per_part - 1).alias("right"),
    )


def _remove_spans_from_batches(batches: Batches):
    for batch in split_batches(batches, _CHUNK_BYTES):
        rows = map(
            _remove_spans,
            batch["text"].cast(pa.binary()).to_pylist(),
            batch["stretches"].to_pylist(),
        )
        yield batch["doc_id"], *map(list, zip(*rows))


def _remove_spans(
    text: bytes, stretches: list[list[int]] | None
) -> tuple[int, list[tuple[int, int]], bytes]:
    merged_spans, kept_segments, cursor = [], [], 0
    for start, end in stretches or ():
        if merged_spans and start <= cursor:
            start = merged_spans.pop()[0]
        else:
            kept_segments.append(text[cursor:start])
        cursor = max(cursor, end)
        merged_spans.append((start, cursor))
    return len(text), merged_spans, b"".join([*kept_segments, text[cursor:]])
