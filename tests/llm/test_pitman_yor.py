import math
import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm.pitman_yor import PitmanYorConfig, score_documents
from blotter.llm.seating import sample_table_counts, sample_gamma, log_stirling
from tests.helpers import configured
from tests.llm.corpus import documents, sort_rows, prose

KEYS = np.arange(40_000, dtype=np.uint64)
MODEL = PitmanYorConfig(
    discount=0.6,
    strength=2,
    parent_discount=0.5,
    parent_strength=5,
    burn_in=3,
    samples=3,
)


def make_markov_text(seed):
    """Generate text from a first-order Markov chain over words."""
    rng, state, words = Random(seed), 0, []
    for _ in range(25):
        state = (state * 7 + int(rng.paretovariate(1))) % 60
        words.append(f"W{state}")
    return " ".join(words)


def tokens_of(text):
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        None,
    ]


class ReferenceSampler:
    """Standard Chinese restaurant process Gibbs sampler that adds or removes one customer at a time."""

    def __init__(self, discount, strength, parent):
        self.discount = discount
        self.strength = strength
        self.parent = parent
        self.tables = defaultdict(list)
        self.n_customers = 0
        self.n_tables = 0

    def fresh(self, word):
        parent_prob = (
            self.parent.probability(word)
            if isinstance(self.parent, ReferenceSampler)
            else self.parent
        )
        return (self.strength + self.discount * self.n_tables) * parent_prob

    def probability(self, word):
        discounted_count = sum(self.tables[word]) - self.discount * len(
            self.tables[word]
        )
        return (discounted_count + self.fresh(word)) / (
            self.strength + self.n_customers
        )

    def move(self, word, delta, rng):
        sizes = self.tables[word]
        weights = (
            [*(size - self.discount for size in sizes), self.fresh(word)]
            if delta > 0
            else sizes
        )
        table_index = rng.choices(range(len(weights)), weights)[0]
        n_tables_before = len(sizes)
        sizes.append(0)
        sizes[table_index] += delta
        sizes[:] = filter(None, sizes)
        self.n_customers, self.n_tables = (
            self.n_customers + delta,
            self.n_tables + len(sizes) - n_tables_before,
        )
        if len(sizes) != n_tables_before and isinstance(self.parent, ReferenceSampler):
            self.parent.move(word, delta, rng)


def reference_score(train_texts, eval_texts, sweeps=24, burn_in=8):
    def get_bigrams(texts):
        return [
            bigram
            for tokens in map(tokens_of, texts)
            for bigram in zip([None, *tokens], tokens)
        ]

    train_bigrams = get_bigrams(train_texts)
    eval_bigrams = get_bigrams(eval_texts)
    rng = Random(0)
    parent = ReferenceSampler(
        MODEL.parent_discount,
        MODEL.parent_strength,
        1 / (len({word for _, word in train_bigrams}) + 1),
    )
    restaurants = defaultdict(
        lambda: ReferenceSampler(MODEL.discount, MODEL.strength, parent)
    )
    samples = []
    for sweep in range(sweeps):
        for context, word in train_bigrams:
            for delta in (-1, 1) if sweep else (1,):
                restaurants[context].move(word, delta, rng)
        samples.append(
            [restaurants[context].probability(word) for context, word in eval_bigrams]
        )
    return np.log10(np.mean(samples[burn_in:], axis=0)).sum()


def test_stirling_numbers_match_seating_arrangement_weights():
    # Three customers can be seated at one table (one way), two tables (three ways) or three tables (one way).
    assert np.exp(log_stirling(0.3)[3, :4]) == pytest.approx([0, 0.7 * 1.7, 3 * 0.7, 1])


@pytest.mark.parametrize(
    ("customers", "appeal"),
    [(2, 0.1), (20, 3), (128, 40), (129, 1), (600, 0.01), (600, 150), (600, 5000)],
)
def test_sampled_table_counts_follow_conditional_distribution(customers, appeal):
    table_counts = np.arange(customers + 1)
    log_weights = log_stirling(0.8, customers)[customers] + table_counts * math.log(
        appeal
    )
    probabilities = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probabilities @ table_counts
    std = math.sqrt(probabilities @ (table_counts - mean) ** 2)
    samples = sample_table_counts(
        np.full(len(KEYS), customers),
        np.full(len(KEYS), float(appeal)),
        0.8,
        KEYS,
        "test",
    )
    tolerance = 0.03 * std if customers <= 128 else 0.2 + 0.15 * std
    assert (samples.mean(), samples.std()) == pytest.approx((mean, std), abs=tolerance)


@pytest.mark.parametrize("shape", [1.0, 250.0])
def test_gamma_samples_have_expected_moments(shape):
    samples = sample_gamma(np.full(len(KEYS), shape), KEYS, "test")
    assert (samples.mean(), samples.var()) == pytest.approx((shape, shape), rel=0.04)


def test_scores_match_sequential_sampler_regardless_of_partitioning(spark):
    rows = [(seed, make_markov_text(seed)) for seed in range(150)]
    actual = score_documents(
        documents(spark, rows), F.col("doc_id") >= 120, MODEL
    ).collect()
    held_out_rows = [row for row in actual if row.held_out]
    expected = reference_score(
        [text for _, text in rows[:120]], [text for _, text in rows[120:]]
    )
    assert sum(row.score for row in held_out_rows) == pytest.approx(expected, rel=0.004)
    assert expected > 0.6 * sum(row.base_score for row in held_out_rows)

    with configured(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
        },
    ):
        repartitioned = score_documents(
            documents(spark, rows).repartition(2), F.col("doc_id") >= 120, MODEL
        ).collect()
    assert sorted(repartitioned) == sorted(actual)


def test_counts_and_baseline_score_are_exact_for_edge_cases(spark):
    long_text = " ".join(Random(0).choices(["a", "B", "b", "É", "é\u00a0"], k=200_000))
    train_rows = [
        (1, None),
        (2, ""),
        (3, " \va\tb \n"),
        (3, " \va\tb \n"),
        (4, long_text),
    ]
    held_out_rows = [
        (-index, f"{word} unknown")
        for index, word in enumerate(["a", "b", "É", "é\u00a0", "other"], 1)
    ]
    rows = [*train_rows, *held_out_rows, (None, prose(0, 9))]
    actual = score_documents(
        documents(spark, rows),
        F.col("doc_id") < 0,
        PitmanYorConfig(burn_in=0, samples=1),
    ).collect()

    counts = Counter(token for _, text in train_rows for token in tokens_of(text))
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens_of(text)]
        base_score = sum(
            math.log10((count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                doc_id is None or doc_id < 0,
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                base_score,
            )
        )
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert actual_row[:5] == expected_row[:5] and actual_row[5] == pytest.approx(
            expected_row[5]
        )
    assert all(-math.inf < row.score < 0 and row.perplexity > 1 for row in actual)


def test_handles_input_without_training_rows(spark):
    config = PitmanYorConfig(burn_in=0, samples=1)
    assert score_documents(documents(spark, []), F.lit(False), config).isEmpty()
    actual = score_documents(
        documents(spark, [(1, "a b")]), F.lit(True), config
    ).collect()
    assert actual == [(1, True, 3, 0, 0, 0, 0, 1)]
