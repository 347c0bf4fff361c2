import re
from collections import Counter
from random import Random

import duckdb
import pytest

from blotter.llm import quality, queries
from blotter.llm.quality_sql import QUALITY_VERDICTS_SQL
from tests.helpers import assert_same_table
from tests.llm.corpus import documents, sort_rows, get_physical_plan, prose

TEXT_BY_FAILED_RULE = {
    "too_few_words": "Just a few words.",
    "repeated_phrases": f"{prose(1, 20)} {prose(1, 20)}",
    "many_symbols": prose(2, 60).replace(" ", "# "),
    "repeated_lines": prose(3, 200) + "\nAgain." * 4,
    "short_words": " ".join(Random(4).choices("abcdefghijklmnopqrstuvwxyz", k=60)),
    "long_words": " ".join(prose(seed, 8).replace(" ", "") for seed in range(20)),
    "few_letters": " ".join(f"{number}x" for number in range(1000, 1060)),
    "mostly_capitals": prose(5, 60).upper(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\v\f\r",
    "a b c d e",
    "a a a a a a",
    "x\u00a0y 😀\u2028z\r\n \n \nx\r\nx\r\n",
    prose(6, 60_000),
]
RANDOM_TEXTS = [
    "".join(Random(seed).choices(["a ", "b ", "\n", "#\t", "- ", "...\n"], k=seed))
    for seed in range(150)
]
ROWS = [
    *enumerate([*TEXT_BY_FAILED_RULE.values(), *EDGE_CASE_TEXTS, *RANDOM_TEXTS]),
    *[(None, prose(7, 80) + ".")] * 2,
]


def measure(text):
    words = re.findall(quality.WORD_PATTERN, text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(quality.WORD_PATTERN, line)
    ]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    return quality.compute_quality_metrics(documents(spark, ROWS)).cache()


def test_metrics_match_brute_force(ledger):
    actual_df = ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert sort_rows(actual_df.collect()) == sort_rows(
        (doc_id, *measure(text)) for doc_id, text in ROWS
    )


def test_each_standard_rule_sets_its_own_failure_bit(ledger):
    bits_by_doc_id = dict(ledger.select("doc_id", "failure_bits").collect())
    for doc_id, rule in enumerate(TEXT_BY_FAILED_RULE):
        assert (
            bits_by_doc_id[doc_id] & quality.STANDARD.mask == quality.RULE_BITS[rule]
        ), rule
    assert bits_by_doc_id[None] == 0


def test_apply_policy_uses_stored_failure_bits(ledger):
    minimal_df = quality.apply_policy(ledger.filter("doc_id < 8"), quality.MINIMAL)
    assert minimal_df.filter("kept AND policy = 'minimal-1'").count() == 6
    assert (
        quality.apply_policy(minimal_df, quality.STANDARD).filter("kept").count() == 0
    )


def test_ablations_match_counts_with_and_without_each_rule(ledger):
    failure_bitmasks = [row.failure_bits for row in ledger.collect()]
    ablations = quality.compute_rule_ablations(ledger).collect()
    assert {row.rule for row in ablations} == set(quality.RULES)
    for row in ablations:
        bit, mask = quality.RULE_BITS[row.rule], quality.STANDARD.mask
        assert row.in_policy == (row.rule in quality.STANDARD.rules)
        assert row.n_failed == sum(bool(bits & bit) for bits in failure_bitmasks)
        assert row.kept_with_rule == sum(
            not bits & (mask | bit) for bits in failure_bitmasks
        )
        assert row.kept_without_rule == sum(
            not bits & mask & ~bit for bits in failure_bitmasks
        )
        assert all(
            row.implied_bits & ~bits == bits & ~row.overlap_bits == 0
            for bits in failure_bitmasks
            if bits & bit
        )


def test_filter_matches_apply_policy_and_preserves_all_columns(spark, ledger):
    docs_df = documents(spark, ROWS)
    expected_ids = {
        row.doc_id for row in quality.apply_policy(ledger).filter("kept").collect()
    }
    assert sort_rows(quality.filter_by_quality(docs_df).collect()) == sort_rows(
        row for row in docs_df.collect() if row[0] in expected_ids
    )


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert (
        quality.filter_by_quality(empty_df).isEmpty()
        and quality.compute_rule_ablations(
            quality.compute_quality_metrics(empty_df)
        ).isEmpty()
    )


def test_query_matches_reference_sql_without_python_udfs_or_shuffle(
    spark, small_tables, tmp_path
):
    sample_df = queries.read_corpus_table(spark, small_tables, "documents").select(
        "doc_id", "text"
    )
    docs_df = sample_df.union(documents(spark, ROWS).select("doc_id", "text"))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    verdicts_df = queries.quality_verdicts(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(verdicts_df))
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.toArrow())
        assert_same_table(
            verdicts_df.toArrow(), connection.sql(QUALITY_VERDICTS_SQL).to_arrow_table()
        )
