"""Best-fit packing of tokenized documents into training sequences, in bulk-synchronous steps.

Each step range-sorts the unplaced pieces together with the gaps (remaining capacity) of all open sequences,
by descending size. Assignment then reduces to bracket matching: a gap is an opening bracket and a piece is a
closing one, so each piece matches the smallest gap that fits it and was not taken by a higher-ranked piece.
The nesting depth is a prefix sum, and matching brackets are adjacent within a depth level, so all pieces are
matched in parallel. The gap sizes are then updated for the next step. The steps shuffle only three values per
piece; the token ids are not shuffled until the placements are joined back.
"""

import math
from collections import Counter
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.arrays import lengths_to_offsets, concat_ranges
from blotter.llm.frames import (
    Batches,
    select_id_and_text,
    map_batches,
    materialize,
    get_shuffle_partitions,
    union_all,
)
from blotter.llm.tokens import Vocabulary
from blotter.operators.bounded import collect_bounded
from blotter.sources.storage import discard

# Each step opens sequences for pieces down to this fraction of the largest piece's size. A higher ratio packs
# more tightly but takes more steps.
SIMILAR_SIZE_RATIO = 0.7

_PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids binary, ids_crc32 long"
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Split documents into pieces (see `split_documents`) and assign each a `sequence_id` and `offset`.

    Null or empty text yields one piece containing only `end_id`, and long text is never truncated. Every row
    is packed, including duplicates and rows with null ids; pieces of equal length are placed in input order.
    Empty input yields no pieces. Other columns are ignored.
    """
    return pack_best_fit(
        split_documents(
            select_id_and_text(docs, id_col, text_col), vocabulary, capacity, end_id
        ),
        capacity,
    )


def split_documents(
    texts: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into pieces of `capacity` tokens; only the first may be shorter.

    Returns one row per piece: `doc_id`, the `piece` index, `start` within the document, `length`, the
    little-endian `ids` at the vocabulary's width, and `ids_crc32`, a checksum always computed over 32-bit ids.
    """

    def split_into_pieces(batches: Batches):
        for batch, ids, offsets in vocabulary.encode_batches(batches, end_id):
            doc_lengths = np.diff(offsets)
            n_pieces = -(-doc_lengths // capacity)
            row_indices = np.repeat(np.arange(len(batch)), n_pieces)
            piece_indices = concat_ranges(np.zeros_like(doc_lengths), n_pieces)
            piece_lengths = np.where(
                piece_indices == 0,
                (doc_lengths[row_indices] - 1) % capacity + 1,
                capacity,
            )
            bounds = lengths_to_offsets(piece_lengths)
            parts = np.split(ids, bounds[1:-1])
            serialized_ids = pa.array([part.tobytes() for part in parts], pa.binary())
            checksums = [crc32(part.astype("<u4")) for part in parts]
            yield batch["doc_id"].take(row_indices), piece_indices, bounds[
                :-1
            ] - offsets[row_indices], piece_lengths, serialized_ids, checksums

    return map_batches(texts, split_into_pieces, _PIECE_SCHEMA)


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to rows whose `length` is between 1 and `capacity`."""
    spark = pieces.sparkSession
    keyed_pieces = materialize(
        pieces.withColumn("key", F.monotonically_increasing_id()), "pieces"
    )
    is_full = F.col("length") == capacity
    # A full piece gets its own sequence with a negative id; ids of shared sequences count up from 0.
    full_pieces = keyed_pieces.filter(is_full).withColumns(
        {"sequence_id": -1 - F.col("key"), "offset": F.lit(0).cast("long")}
    )

    pending = keyed_pieces.filter(~is_full).select(
        F.col("length").alias("size"), F.lit(True).alias("is_piece"), "key"
    )
    placements, n_opened = [], 0
    while (size_counts := _count_sizes(pending, capacity))[0]:
        piece_counts, gap_counts = size_counts
        n_new = count_new_sequences(piece_counts, gap_counts, capacity)
        new_sequences = spark.range(n_opened, n_opened + n_new).select(
            F.lit(capacity).alias("size"),
            F.lit(False).alias("is_piece"),
            F.col("id").alias("key"),
        )
        n_opened += n_new
        step_result = _run_packing_step(
            pending.filter(F.col("size") >= min(piece_counts)).unionByName(
                new_sequences
            ),
            max(piece_counts),
            capacity,
        )
        placements.append(
            step_result.filter("offset IS NOT NULL").select(
                "key", "sequence_id", "offset"
            )
        )
        pending = step_result.filter("offset IS NULL AND size > 0").select(
            "size", "is_piece", "key"
        )

    short_piece_dfs = (
        [keyed_pieces.filter(~is_full).join(union_all(placements), "key")]
        if placements
        else []
    )
    return union_all([full_pieces, *short_piece_dfs]).drop("key")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids`, total `length`, and its pieces' `offsets` and `doc_ids`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        pieces.alias("pieces"), F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        "length",
        F.col("pieces.offset").alias("offsets"),
        F.col("pieces.doc_id").alias("doc_ids"),
    )


def count_new_sequences(
    piece_counts: Counter, gap_counts: Counter, capacity: int
) -> int:
    """Return how many sequences to open for the larger unplaced pieces, given piece and gap counts by size.

    Opening only as many as needed limits the available gaps, which keeps the packing tight. The result is the
    greater of two estimates: one by count, over pieces that fit as many times per sequence as the largest; and
    one by volume, over those pieces and all others larger than `SIMILAR_SIZE_RATIO` times the largest.
    """
    max_piece_size = max(piece_counts)
    pieces_per_sequence = capacity // max_piece_size
    size_cutoff = min(
        capacity // (pieces_per_sequence + 1), SIMILAR_SIZE_RATIO * max_piece_size
    )
    n_needed = excess_pieces = excess_volume = 0
    for size in sorted(
        (size for size in {*piece_counts, *gap_counts} if size > size_cutoff),
        reverse=True,
    ):
        excess_pieces += piece_counts[size] - gap_counts[size] * max(
            1, size // max_piece_size
        )
        excess_volume += (piece_counts[size] - gap_counts[size]) * size
        n_needed = max(n_needed, math.ceil(excess_volume / capacity))
        if capacity // size == pieces_per_sequence:
            n_needed = max(n_needed, math.ceil(excess_pieces / pieces_per_sequence))
    return n_needed


def _count_sizes(pending: DataFrame, capacity: int) -> tuple[Counter, Counter]:
    counts = collect_bounded(
        pending.groupBy("is_piece", "size").count(),
        2 * capacity,
        "sizes of pieces and gaps",
    )
    piece_counts, gap_counts = (
        Counter(
            {size: n for row_is_piece, size, n in counts if row_is_piece == is_piece}
        )
        for is_piece in (True, False)
    )
    if piece_counts and not 1 <= min(piece_counts) <= max(piece_counts) <= capacity:
        raise ValueError(f"Pieces must be between 1 and {capacity} long.")
    return piece_counts, gap_counts


def _run_packing_step(
    pending: DataFrame, max_piece_size: int, capacity: int
) -> DataFrame:
    """Run one packing step, setting `sequence_id` and `offset` on placed pieces and updating the size of gaps."""
    is_piece = F.col("is_piece")
    size = F.col("size")
    key = F.col("key")
    sort_order = [size.desc(), is_piece, key]
    # A gap that fits several of the largest pieces opens one bracket for each.
    depth_delta = F.when(is_piece, -1).otherwise(
        F.greatest(F.lit(1), F.floor(size / max_piece_size))
    )
    # Range bounds are resampled on each evaluation, so materialize to keep the partitions stable.
    partitioned = materialize(
        pending.repartitionByRange(*sort_order).withColumn(
            "slice", F.spark_partition_id()
        ),
        "sorted-sizes",
    )

    depth = F.col("depth")
    levels = F.when(is_piece, F.array(depth + 1)).otherwise(
        F.sequence(depth - depth_delta + 1, depth)
    )
    exploded = partitioned.withColumn(
        "depth", _prefix_sum(partitioned, depth_delta, sort_order)
    ).select("*", F.posexplode(levels))
    # Depth is monotonic within a run of rows of the same size and type, so a level has at most two rows per size.
    matching_gap_key = F.lag(F.when(~is_piece, key)).over(
        Window.partitionBy("col").orderBy(*sort_order)
    )
    matched = exploded.withColumn(
        "sequence_id", F.when(is_piece, matching_gap_key).otherwise(key)
    ).filter("pos = 0")

    is_unplaced = F.col("sequence_id").isNull()
    sequence_window = Window.partitionBy(
        "sequence_id", F.when(is_unplaced, key)
    ).orderBy(*sort_order)
    free_space = F.sum(F.when(is_piece, -size).otherwise(size))
    free_space_before = free_space.over(
        sequence_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    free_space_remaining = free_space.over(
        sequence_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    updated = matched.select(
        F.when(is_piece, size).otherwise(free_space_remaining).alias("size"),
        is_piece,
        key,
        "sequence_id",
        (capacity - free_space_before).alias("offset"),
    )
    result = materialize(updated, "packing-step")
    discard(partitioned)
    return result


def _prefix_sum(
    partitioned: DataFrame, value: Column, sort_order: list[Column]
) -> Column:
    """Compute the inclusive prefix sum of `value` from per-partition totals and a window within each partition."""
    n_partitions = get_shuffle_partitions(partitioned.sparkSession)
    partition_totals = dict(
        collect_bounded(
            partitioned.groupBy("slice").agg(F.sum(value)), n_partitions, "slices"
        )
    )
    partition_offsets = list(
        accumulate(
            (
                partition_totals.get(partition_id, 0)
                for partition_id in range(max(partition_totals))
            ),
            initial=0,
        )
    )
    partition_window = (
        Window.partitionBy("slice")
        .orderBy(*sort_order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.lit(np.array(partition_offsets, np.int64))[F.col("slice")] + F.sum(
        value
    ).over(partition_window)
