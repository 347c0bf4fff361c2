import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from blotter.llm.decontamination import drop_contaminated, find_contamination
from blotter.llm.qgrams import EXCERPT_RULE, MatchRule, PassageIndex
from blotter.llm.queries import benchmark_contamination
from tests.llm.corpus import documents, sort_rows, prose

BENCHMARK_ITEMS = [
    (1, prose(1, 14)),
    (2, prose(2, 80)),
    (2, prose(2, 80)),
    (None, prose(3, 20)),
    (4, None),
    (5, ""),
    (6, "an"),
]
# Synthetic leaks: verbatim, uppercased with typos, partial, at the end of a long text, and split across two documents.
CONTAMINATION_CASES = {
    0: (f"{prose(10, 50)} {BENCHMARK_ITEMS[0][1]} {BENCHMARK_ITEMS[3][1]}", [None, 1]),
    1: (BENCHMARK_ITEMS[0][1].upper().replace(" ", "!!\n").replace("A", "", 2), [1]),
    2: (f"{prose(11, 9)} {BENCHMARK_ITEMS[1][1][130:300]}", [2]),
    3: (f"{prose(12, 200_000)} {BENCHMARK_ITEMS[1][1]}", [2]),
    4: (BENCHMARK_ITEMS[0][1][:45], []),
    5: (BENCHMARK_ITEMS[0][1][45:], []),
    6: (None, []),
    7: ("", []),
    None: (prose(13, 500), []),
}
ROWS = [(doc_id, text) for doc_id, (text, _) in CONTAMINATION_CASES.items()] * 2


def benchmark(spark, items=BENCHMARK_ITEMS):
    return documents(spark, items, "item_id long, text string")


def fewest_edits(item, text, max_length):
    """Yield each length with the minimum edit distance between any item substring of that length and any text substring."""
    item, text = (np.array([ord(char) for char in string]) for string in (item, text))
    columns = np.arange(len(text) + 1)
    costs = np.zeros((len(item) + 1, len(columns)), int)
    for length in range(1, min(max_length, len(item)) + 1):
        prev_costs = costs[:-1]
        costs = prev_costs + 1
        costs[:, 1:] = np.minimum(
            costs[:, 1:], prev_costs[:, :-1] + (item[length - 1 :, None] != text)
        )
        costs = np.minimum.accumulate(costs - columns, axis=1) + columns
        yield length, costs.min()


def reference_search(texts, items, rule):
    def normalize(text):
        return re.sub(r"[\W_]+", " ", text.lower())

    for text_index, text in enumerate(map(normalize, texts)):
        for item_index, item in enumerate(normalize(item).strip() for item in items):
            min_length = max(rule.min_chars, min(len(item), rule.shortest_passage))
            edits_by_length = fewest_edits(item, text, rule.passage_chars)
            within_budget = [
                edits
                for length, edits in edits_by_length
                if length >= min_length and edits <= rule.edit_budget(length)
            ]
            if within_budget:
                yield [text_index, item_index, min(within_budget)]
            elif (
                rule.min_exact_chars <= len(item) < rule.min_chars
                and f" {item} " in f" {text} "
            ):
                yield [text_index, item_index, 0]


@pytest.mark.parametrize(
    "rule",
    [
        MatchRule(),
        MatchRule(30, 0.2, 3, 10),
        MatchRule(20, 0, 8, 8),
        EXCERPT_RULE,
        MatchRule(40, 0.2, 4, 10, 23),
    ],
)
def test_qgram_search_matches_full_alignment(rule, monkeypatch):
    monkeypatch.setattr("blotter.llm.qgrams._HITS_AT_ONCE", 300)
    rng = Random(0)

    def make_random_text(length):
        return "".join(rng.choices("abcéB ,", k=length))

    def apply_random_edits(text):
        for _ in range(rng.randrange(len(text) // 4 + 1)):
            position = rng.randrange(len(text))
            text = (
                text[:position]
                + make_random_text(rng.randrange(2))
                + text[position + rng.randrange(2) :]
            )
        return text

    items = [*[make_random_text(length) for length in (5, 14, 45, 90, 170)], "a" * 40]
    texts = [
        make_random_text(rng.choice([0, 30]))
        + apply_random_edits(item)
        + make_random_text(rng.choice([0, 9]))
        for item in items * 10
    ]
    expected = list(reference_search(texts, items, rule))
    assert 5 < len(expected) < len(texts)
    assert (
        PassageIndex(pa.array(items), rule).search(pa.array(texts)).tolist() == expected
    )


@pytest.mark.parametrize(("rule", "length"), [(MatchRule(), 100), (EXCERPT_RULE, 60)])
def test_finds_excerpt_at_any_offset(rule, length):
    item = re.sub("[,.]", "", prose(20, 60))
    texts = [
        f"{prose(21, 9)} {item[start : start + length]} {prose(22, 9)}"
        for start in range(len(item) - length + 1)
    ]
    matches = PassageIndex(pa.array([item]), rule).search(pa.array(texts))
    assert matches.tolist() == [[text_index, 0, 0] for text_index in range(len(texts))]


def test_query_and_pipeline_detect_excerpts_and_passages_with_clustered_edits(
    spark, tmp_path
):
    item = re.sub("[,.]", "", prose(20, 60))
    # Synthetic leaks: a passage, an excerpt, a passage with its middle overwritten, and a fragment too short to match.
    texts = [
        item[25:125],
        item[77:137],
        item[:45] + "x" * 10 + item[55:100],
        item[77:117],
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    data_dir = str(tmp_path)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark(spark, [(1, item)]).write.parquet(f"{data_dir}/benchmark.parquet")
    actual = benchmark_contamination(spark, data_dir).collect()
    assert {row.doc_id: row.fewest_edits for row in actual} == {
        0: 0,
        1: 0,
        2: 10,
        3: None,
    }
    assert [
        row.doc_id
        for row in corpus_pipeline.drop_contaminated(spark, docs_df, data_dir).collect()
    ] == [3]


@pytest.mark.parametrize(
    "block_bytes", [10**6, 120], ids=["one_block", "several_blocks"]
)
def test_flags_only_contaminated_rows(spark, block_bytes):
    actual = find_contamination(
        documents(spark, ROWS), benchmark(spark), block_bytes=block_bytes
    ).collect()
    expected = [
        (doc_id, bool(item_ids), item_ids)
        for doc_id, (_, item_ids) in CONTAMINATION_CASES.items()
    ] * 2
    assert sort_rows(row[:3] for row in actual) == sort_rows(expected)
    assert {row.doc_id: row.fewest_edits for row in actual if row.contaminated} == {
        0: 0,
        1: 2,
        2: 0,
        3: 0,
    }


def test_short_items_require_exact_match_at_word_boundaries(spark, caplog):
    # Synthetic questions, and texts that contain either a match or a near miss.
    items = [
        "Who wrote Emma?",
        "who wrote emma",
        "Who wrote Emma first?",
        "今天天气好吗？",
        "What is 2+2?",
    ]
    items += ["yes", "?!"]
    cases = {
        "Say, WHO wrote\n'Emma' first": [0, 1, 2],
        "who wrote emma": [0, 1],
        "Who wrote Emmanuel?": [],
        "Who wrote Emme?": [],
        "他问今天天气好吗然后走了": [3],
        "请问what is 2+2呢": [4],
        "Somewhat is 2+2": [],
        "Yes, who wrote": [],
        "Emma?!": [],
    }
    docs_df = documents(spark, list(enumerate(cases)))
    benchmark_df = benchmark(spark, list(enumerate(items)))
    actual = sorted(find_contamination(docs_df, benchmark_df).collect())
    assert [row.item_ids for row in actual] == list(cases.values())
    assert {row.fewest_edits for row in actual if row.contaminated} == {0}
    assert "2 benchmark items are empty or too short" in caplog.text


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    clean_df = documents(
        spark, [row for row in ROWS if not CONTAMINATION_CASES[row[0]][1]]
    )
    assert sort_rows(
        drop_contaminated(documents(spark, ROWS), benchmark(spark)).collect()
    ) == sort_rows(clean_df.collect())


def test_empty_tables(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).isEmpty()
    for items in ([], [(1, None)]):
        assert (
            drop_contaminated(
                documents(spark, ROWS[:3]), benchmark(spark, items)
            ).count()
            == 3
        )
