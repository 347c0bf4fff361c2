"""A log-structured index of sparse suffix arrays that ingests a corpus in batches and reports long matches.

Each batch gets a suffix array, which is merge-scanned against the existing levels and then added as a new
level. Levels with the same batch count are merged, like carries in a binary counter, so n batches produce at most
log2(n) + 1 levels and a suffix is rewritten at most log2(n) times.

The arrays are sampled by minimizers (Grabowski and Raniszewski, 2017). Every window of `min_length` bytes selects
one of its first `reach` positions based on content alone, so identical windows select the same offset, and the
suffixes starting there share their first `depth` bytes. Sorting only the sampled suffixes, truncated to that depth,
finds every repeated window while storing about 2 / reach of the entries.

Each level is a bucketed, sorted table, so scans and merges are sort-merge joins without a shuffle. Duplicate
suffixes are aggregated into one entry with a count, so even a passage in a third of all documents causes no skew.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    find_run_starts,
    split_batches,
    flatten_utf8,
)
from blotter.llm.frames import (
    ROW_KEY,
    Batches,
    map_batches,
    releasing_shuffles,
    materialize,
    union_all,
)
from blotter.sources.storage import discard, stage_bucketed

# A suffix's start position, and how far the windows that selected it extend before its start and beyond its depth.
LOCATION_COLUMNS = (*ROW_KEY, "position", "before", "after")

_SUFFIX_SCHEMA = (
    "suffix binary, doc_id long, digest long, position int, before int, after int"
)
ENTRY_SCHEMA = f"{_SUFFIX_SCHEMA}, occurrences long"

_WINDOWS_PER_CHUNK = 2**16
_CHUNK_BYTES = 2**22


@dataclass(frozen=True)
class SamplingConfig:
    """Suffix sampling rate and truncation depth for detecting repeats of `min_length` bytes."""

    min_length: int

    @property
    def fan_out(self) -> int:
        return max(1, math.isqrt(self.min_length * 5 // 6))

    @property
    def reach(self) -> int:
        return self.fan_out**2

    @property
    def depth(self) -> int:
        return self.min_length - self.reach + 1


class IndexLevel(NamedTuple):
    """Sorted distinct suffixes, each with the `LOCATION_COLUMNS` of one occurrence and an `occurrences` count."""

    n_batches: int
    entries: DataFrame


class SuffixIndex:
    """Index levels, largest first.

    New levels are staged in the shared folder until `close`; levels passed to the constructor are read-only.
    """

    def __init__(self, n_buckets: int, levels: Sequence[IndexLevel] = ()):
        self.n_buckets = n_buckets
        self.levels = list(levels)

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Index a batch from `sample_suffixes` and return the locations it matches, in this and earlier batches.

        Across all calls, every location whose suffix occurs more than once is returned at least once.
        """
        suffix_counts = suffixes.groupBy("suffix").agg(
            *[F.first(name).alias(name) for name in LOCATION_COLUMNS],
            F.count("*").alias("occurrences"),
        )
        new = IndexLevel(1, self._sorted(suffix_counts))
        # Materialize the duplicate suffixes without bucketing, so the join shuffles and Spark can split skewed keys.
        duplicates = materialize(
            new.entries.filter("occurrences > 1").select("suffix"), "tied-suffixes"
        )
        batch_matches = suffixes.join(duplicates, "suffix", "semi").select(
            *LOCATION_COLUMNS
        )
        matches = materialize(
            union_all(
                [
                    batch_matches,
                    *[_find_cross_level_matches(new, old) for old in self.levels],
                ]
            ),
            "matched-suffixes",
        )
        discard(duplicates)

        while self.levels and self.levels[-1].n_batches == new.n_batches:
            new = self._merged(self.levels.pop(), new)
        self.levels.append(new)
        return matches

    def close(self) -> None:
        discard(*[level.entries for level in self.levels])
        self.levels = []

    def _sorted(self, entries: DataFrame) -> DataFrame:
        with releasing_shuffles(entries.sparkSession):
            return stage_bucketed(entries, "suffix-level", ["suffix"], self.n_buckets)

    def _merged(self, old: IndexLevel, new: IndexLevel) -> IndexLevel:
        occurrences = F.zeroifnull("old.occurrences") + F.zeroifnull("new.occurrences")
        merged_entry = (
            F.coalesce("old", "new")
            .withField("occurrences", occurrences)
            .alias("entry")
        )
        merged = self._sorted(
            _join_on_suffix(new, old, "full")
            .select("suffix", merged_entry)
            .select("suffix", "entry.*")
        )
        discard(old.entries, new.entries)
        return IndexLevel(old.n_batches + new.n_batches, merged)


def _join_on_suffix(new: IndexLevel, old: IndexLevel, how: str) -> DataFrame:
    def prepare_join_side(level: IndexLevel, alias: str) -> DataFrame:
        return level.entries.select(
            "suffix", F.struct(*LOCATION_COLUMNS, "occurrences").alias(alias)
        ).hint("merge")

    return prepare_join_side(new, "new").join(
        prepare_join_side(old, "old"), "suffix", how
    )


def _find_cross_level_matches(new: IndexLevel, old: IndexLevel) -> DataFrame:
    """Return the locations of suffixes in both levels, except within-level duplicates, which are already reported."""
    matched_entries = _join_on_suffix(new, old, "inner").select(
        F.inline(F.array("new", "old"))
    )
    return matched_entries.filter("occurrences = 1").select(*LOCATION_COLUMNS)


def sample_suffixes(texts: DataFrame, config: SamplingConfig) -> DataFrame:
    """Sample suffixes from a table of `ROW_KEY` and `text`, truncated to `config.depth`, with their locations."""

    def sample_partition(batches: Batches):
        for batch in split_batches(batches, _CHUNK_BYTES):
            data, offsets = flatten_utf8(batch["text"])
            if len(data) < config.min_length:
                continue
            positions, first_window, last_window = _find_minimizers(data, config)
            row_indices = np.searchsorted(offsets, positions, "right") - 1
            first_window = np.maximum(first_window, offsets[row_indices])
            last_window = np.minimum(
                last_window, offsets[row_indices + 1] - config.min_length
            )
            locations = np.stack(
                [
                    positions - offsets[row_indices],
                    positions - first_window,
                    last_window + config.reach - 1 - positions,
                ]
            )
            valid_indices = np.flatnonzero(first_window <= last_window)
            for chunk in np.array_split(
                valid_indices, len(valid_indices) // _WINDOWS_PER_CHUNK + 1
            ):
                suffix_buffer = pa.py_buffer(
                    sliding_window_view(data, config.depth)[positions[chunk]]
                )
                suffixes = pa.Array.from_buffers(
                    pa.binary(config.depth), len(chunk), [None, suffix_buffer]
                ).cast(pa.binary())
                yield suffixes, *batch.select(ROW_KEY).take(
                    row_indices[chunk]
                ).columns, *locations[:, chunk].astype(np.int32)

    return map_batches(texts, sample_partition, _SUFFIX_SCHEMA)


def _find_minimizers(
    data: np.ndarray, config: SamplingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each minimizer position (lowest hash, leftmost on ties) with the first and last window selecting it."""
    n_windows = len(data) - config.min_length + 1
    multiplier = GOLDEN_RATIO_64 << 64 - 8 * min(8, config.depth)
    position_chunks, first_window_chunks = [], []
    for start in range(0, n_windows, _WINDOWS_PER_CHUNK):
        count = min(_WINDOWS_PER_CHUNK, n_windows - start)
        ngrams = sliding_uint64(data[start : start + count + config.min_length - 1])[
            : count + config.reach - 1
        ]
        min_keys = ngrams * multiplier >> 32 << 32 | np.arange(
            len(ngrams), dtype=np.uint64
        )
        span = 1
        while span < config.reach:
            step = min(span, config.reach - span)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            span = span + step
        run_starts = find_run_starts(min_keys)
        position_chunks.append(start + (min_keys[run_starts] % 2**32).astype(np.int64))
        first_window_chunks.append(start + run_starts)
    positions = np.concatenate(position_chunks)
    first_window = np.concatenate(first_window_chunks)
    run_starts = find_run_starts(positions)
    return (
        positions[run_starts],
        first_window[run_starts],
        np.append(first_window[run_starts[1:]], n_windows) - 1,
    )
