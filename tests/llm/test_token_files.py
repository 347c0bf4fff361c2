import math
from io import BytesIO
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.elias_fano import EliasFano
from blotter.llm.queries import WORD_VOCABULARY_FILE
from blotter.llm.token_files import ShardReader, read_token_files, write_token_files
from blotter.llm.tokens import Vocabulary
from tests.helpers import configured
from tests.llm.corpus import documents, sort_rows, prose, encode_text


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1)) | st.lists(st.integers(0, 40)))
def test_elias_fano_round_trip(numbers):
    encoded = EliasFano.read(BytesIO(EliasFano.encode(sorted(numbers)).to_bytes()))
    assert encoded.take(np.arange(len(numbers))).tolist() == sorted(numbers)


def test_elias_fano_supports_random_access_in_near_minimal_space():
    rng = np.random.default_rng(0)
    numbers = np.cumsum(np.append(rng.integers(1, 2000, 50_000), [10**8, 1, 1]))
    encoded = EliasFano.encode(numbers)
    indices = rng.permutation(len(numbers))
    assert np.array_equal(encoded.take(indices), numbers[indices])
    assert (
        8 * len(encoded.to_bytes()) / len(numbers)
        < math.log2(numbers[-1] / len(numbers)) + 2.2
    )
    with pytest.raises(IndexError):
        encoded.take([len(numbers)])
    with pytest.raises(ValueError):
        EliasFano.encode([2, 1])


def test_token_files_round_trip_all_rows_in_id_order(spark, tmp_path):
    edge_cases = [
        (None, "No id."),
        (None, None),
        (-(2**63), ""),
        (2**63 - 1, prose(0, 30_000)),
        *[(5, "Twice.")] * 2,
    ]
    rows = [*[(seed * 37 % 101, prose(seed, seed)) for seed in range(101)], *edge_cases]
    output_dir = f"{tmp_path}/my tokens"
    vocabulary = Vocabulary.load(WORD_VOCABULARY_FILE)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        manifest = write_token_files(
            documents(spark, rows), output_dir, vocabulary, end_id=2, shard_tokens=1500
        ).collect()
    # Simulate a lost task attempt, which leaves orphaned files that are not in the manifest.
    (tmp_path / "my tokens/shards/part-00000000-000000-lost.ids").write_bytes(b"\1")

    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    expected = [
        (
            doc_id,
            np.array([*encode_text(WORD_VOCABULARY_FILE, text), 2], "<u4").tobytes(),
        )
        for doc_id, text in rows
    ]
    assert sort_rows((row.doc_id, row.ids) for row in actual) == sort_rows(expected)
    assert [row.doc_id for row in actual] == [
        doc_id for doc_id, _ in sort_rows(expected)
    ]
    assert [row.start for row in actual] == list(
        accumulate((len(row.ids) // 4 for row in actual), initial=0)
    )[:-1]

    assert len(manifest) > 4
    for shard in manifest:
        last_index = shard.n_documents - 1
        assert (
            ShardReader(output_dir, shard.name)[last_index].astype("<u4").tobytes()
            == actual[shard.first_document + last_index].ids
        )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), output_dir, vocabulary, end_id=2)


def test_empty_table(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        Vocabulary.load(WORD_VOCABULARY_FILE),
        end_id=2,
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
