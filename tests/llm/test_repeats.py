import re
from collections import Counter
from random import Random

import pytest

from blotter.llm.frames import select_id_and_text, with_row_key
from blotter.llm.repeats import remove_repeats
from blotter.llm.stored_index import index_batch, list_parts, remove_indexed_repeats
from blotter.llm.suffix_index import (
    SamplingConfig,
    SuffixIndex,
    _find_cross_level_matches,
    sample_suffixes,
)
from tests.llm.corpus import documents, sort_rows, get_physical_plan, prose


def reference_remove_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if substring_counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\1" * length
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ], retained_bytes


def make_rows_with_shared_passages():
    rng, source = Random(0), prose("source", 500)

    def sample_excerpt():
        start = rng.randrange(len(source) - 700)
        return source[start : start + rng.randint(330, 700)]

    texts = [
        prose(seed, seed % 7 * 20) + sample_excerpt() + prose(-seed, seed % 3 * 30)
        for seed in range(1, 25)
    ]
    at_threshold = prose("a", 200).encode("ascii", "ignore").decode()[:400]
    below_threshold = prose("b", 200).encode("ascii", "ignore").decode()[:399]
    boundary_texts = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
    ]
    boundary_texts += ["z" * 400, "y" * 401, "é," * 900]
    long_text = f"{prose('long', 25_000)} {prose('long', 120)}"
    edge_case_rows = [
        (None, prose("twice", 90)),
        (None, prose("twice", 90)),
        (3, prose("other", 150)),
        (-1, None),
        (-2, ""),
    ]
    return [
        *enumerate(
            [*texts, *boundary_texts, long_text, at_threshold[:200], at_threshold[200:]]
        ),
        *edge_case_rows,
    ]


@pytest.mark.parametrize(
    ("rows", "length", "n_batches"),
    [
        (make_rows_with_shared_passages(), 400, 4),
        ([(n, "".join(Random(n).choices("ab", k=n * 3))) for n in range(60)], 14, 1),
    ],
    ids=["passages", "two_letters"],
)
def test_remove_repeats_matches_brute_force(spark, rows, length, n_batches):
    actual = remove_repeats(documents(spark, rows), length, n_batches).collect()
    assert sort_rows(actual) == sort_rows(reference_remove_repeats(rows, length))


def test_index_merges_equal_sized_levels_and_finds_cross_batch_matches(spark):
    index = SuffixIndex(n_buckets=2)
    level_sizes = []
    matched_ids = []
    for doc_id, seed in enumerate([1, 2, 1]):
        batch_df = with_row_key(
            select_id_and_text(
                documents(spark, [(doc_id, prose(seed, 100))]), "doc_id", "text"
            )
        )
        matched_ids.append(
            {
                row.doc_id
                for row in index.add(
                    sample_suffixes(batch_df, SamplingConfig(400))
                ).collect()
            }
        )
        level_sizes.append([level.n_batches for level in index.levels])
    assert level_sizes == [[1], [2], [2, 1]] and matched_ids == [set(), set(), {0, 2}]
    plan = get_physical_plan(_find_cross_level_matches(*index.levels))
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    index.close()


def test_incrementally_built_stored_index_matches_brute_force(spark, tmp_path):
    rows = make_rows_with_shared_passages()
    index_dir = str(tmp_path / "index")

    def add_batch(batch_name, batch_rows):
        index_batch(
            documents(spark.newSession(), batch_rows),
            index_dir,
            batch_name,
            n_buckets=2,
        )
        return {
            part.n_batches: part.name
            for part in list_parts(spark, index_dir)
            if part.n_batches
        }

    assert add_batch("empty", []).keys() == {1}
    merged_parts = add_batch("even", rows[::2])
    final_parts = add_batch("odd", rows[1::2])
    assert (
        merged_parts.keys() == {2}
        and final_parts.keys() == {2, 1}
        and final_parts[2] == merged_parts[2]
    )
    assert add_batch("odd", rows[1::2]) == final_parts
    with pytest.raises(ValueError, match="same for all batches"):
        index_batch(documents(spark, rows), index_dir, "shorter", min_length=100)
    actual = remove_indexed_repeats(documents(spark, rows), index_dir).collect()
    assert sort_rows(actual) == sort_rows(reference_remove_repeats(rows, 400))


def test_empty_table(spark):
    assert remove_repeats(documents(spark, []), n_batches=2).isEmpty()
