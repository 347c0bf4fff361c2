import bisect
from collections import defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest

from blotter.llm import packing
from blotter.llm.queries import BYTE_VOCABULARY_FILE
from blotter.llm.tokens import Vocabulary
from blotter.operators.bounded import create_local_df
from tests.llm.corpus import documents, sort_rows, prose, encode_text


def count_sequences(packed_rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == list(accumulate(lengths, initial=0))[:-1]
            and sum(lengths) <= capacity
        )
    return len(sequences)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def test_packing_preserves_all_token_ids(spark):
    texts = [
        None,
        "",
        " a" * 31,
        " a" * 32,
        " a" * 63,
        prose(0, 20_000),
        *[prose(seed, seed) for seed in range(25)],
    ]
    rows = [*enumerate(texts), *[(None, "Twice.")] * 2]
    packed_df = packing.pack_documents(
        documents(spark, rows), Vocabulary.load(BYTE_VOCABULARY_FILE), capacity=32
    )
    expected = []
    for doc_id, text in rows:
        ids = np.array([*encode_text(BYTE_VOCABULARY_FILE, text), 0], "<u4")
        boundaries = [0, *range((len(ids) - 1) % 32 + 1, len(ids) + 1, 32)]
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            piece_ids = ids[start:end]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_ids),
                    piece_ids.astype("<u2").tobytes(),
                    crc32(piece_ids),
                )
            )
    packed_rows = packed_df.collect()
    assert sort_rows(row[:6] for row in packed_rows) == sort_rows(expected)

    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_sequences(packed_rows, 32)
    assert all(
        sequences[row.sequence_id].ids[2 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


@pytest.mark.parametrize(
    "lengths",
    [
        np.random.default_rng(0).lognormal(6.5, 1, 4000).astype(int) % 2048 + 1,
        np.ones(9000, int),
        np.array([1024, *[520] * 600, *[1500] * 300]),
    ],
    ids=["spread", "all_tiny", "hot_sizes"],
)
def test_packing_efficiency_matches_sequential_best_fit(spark, lengths):
    packed_rows = packing.pack_best_fit(
        create_local_df(spark, zip(lengths.tolist()), "length long"), 2048
    ).collect()
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    assert count_sequences(packed_rows, 2048) <= 1.005 * best_fit_decreasing(
        lengths, 2048
    )


def test_rejects_oversized_pieces(spark):
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.pack_best_fit(create_local_df(spark, [(9,)], "length long"), 8)


def test_empty_table(spark):
    assert packing.pack_documents(
        documents(spark, []), Vocabulary.load(BYTE_VOCABULARY_FILE)
    ).isEmpty()
