"""Rule-based quality filtering: compute metrics once per text, store one failure bit per rule, apply a policy later.

A policy is a bitmask over the rules, so changing it or running a rule ablation never rescans the text.
All logic uses native Spark expressions, and computing the metrics requires no shuffle.

A word is a run of characters other than space and U+0009 to U+000D. Null text is treated as empty and fails
`too_few_words`. Texts are never truncated. Rows are evaluated independently, so duplicate rows and rows with null
ids each get a metrics row, and empty input gives empty output. Other columns are ignored.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import (
    unique_column_name,
    let,
    named,
    evaluate_once,
    text_or_empty,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 5

# Failure predicates over a text's metrics. A rule's position determines its bit, so append new rules at the end.
RULES = {
    "too_few_words": lambda m: m.n_words < 10,
    "repeated_phrases": lambda m: 100 * m.n_repeat_words > 20 * m.n_words,
    "many_symbols": lambda m: 100 * m.n_symbols > 20 * m.n_words,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 50 * m.n_lines,
    "short_words": lambda m: m.word_chars < 2 * m.n_words,
    "long_words": lambda m: m.word_chars > 15 * m.n_words,
    "few_letters": lambda m: 100 * m.n_letters < 40 * m.word_chars,
    "mostly_capitals": lambda m: 100 * m.n_capitals > 60 * m.n_letters,
    "mostly_bullets": lambda m: 100 * m.n_bullet_lines > 90 * m.n_lines,
    "cut_off_lines": lambda m: 100 * m.n_ellipsis_lines > 30 * m.n_lines,
    "brief": lambda m: m.n_words < 50,
    "unfinished_lines": lambda m: 100 * m.n_sentence_lines < 12 * m.n_lines,
}
RULE_BITS = {rule: 1 << i for i, rule in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass. Published versions must not be modified."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    def violations(self, failure_bits: Column) -> Column:
        return failure_bits.bitwiseAND(self.mask)

    def keeps(self, failure_bits: Column) -> Column:
        return self.violations(failure_bits) == 0


MINIMAL = QualityPolicy("minimal-1", ("too_few_words", "repeated_phrases"))
STANDARD = QualityPolicy(
    "standard-1",
    (
        *MINIMAL.rules,
        "many_symbols",
        "repeated_lines",
        "short_words",
        "long_words",
        "few_letters",
        "mostly_capitals",
    ),
)
STRICT = QualityPolicy(
    "strict-1",
    (*STANDARD.rules, "mostly_bullets", "cut_off_lines", "brief", "unfinished_lines"),
)


def compute_quality_metrics(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), text_col: str = "text"
) -> DataFrame:
    """Return the `keys`, all metrics and `failure_bits` for each row. Persist the result to evaluate policies later."""
    metrics_col = unique_column_name(docs, "measured")
    key_cols = [named(key) for key in keys]
    metrics_df = docs.select(
        *key_cols,
        evaluate_once(_compute_text_metrics(text_or_empty(text_col))).alias(
            metrics_col
        ),
    )
    return metrics_df.select(
        *key_cols,
        f"{metrics_col}.*",
        _compute_failure_bits(F.col(metrics_col)).alias("failure_bits"),
    )


def apply_policy(metrics_df: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Add the `kept` flag and the `policy` version that produced it, overwriting any existing values."""
    return metrics_df.withColumns(
        {"kept": policy.keeps(F.col("failure_bits")), "policy": F.lit(policy.version)}
    )


def filter_by_quality(
    docs: DataFrame, policy: QualityPolicy = STANDARD, text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass `policy`, unchanged."""
    return docs.filter(
        policy.keeps(
            let(_compute_text_metrics(text_or_empty(text_col)), _compute_failure_bits)
        )
    )


def compute_rule_ablations(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD, by: Sequence[str] = ()
) -> DataFrame:
    """For each `by` group and rule, count the documents that fail the rule and those kept with and without it.

    `implied_bits` marks the rules failed by all of the failing documents, and `overlap_bits` those failed by any.
    The metrics are pre-aggregated by distinct bit pattern, so a skewed group costs only a few rows per task.
    """
    group_cols = [named(name) for name in by]
    bits = F.col("failure_bits")
    bit = F.col("bit")
    count = F.col("n_documents")
    rules = F.array(
        *[
            F.struct(F.lit(rule).alias("rule"), F.lit(RULE_BITS[rule]).alias("bit"))
            for rule in RULES
        ]
    )
    patterns = (
        metrics_df.groupBy(*group_cols, bits)
        .agg(F.count("*").alias("n_documents"))
        .select("*", F.inline(rules))
    )
    fails_rule = bits.bitwiseAND(bit) != 0
    passes_others = policy.violations(bits).bitwiseAND(F.bitwise_not(bit)) == 0

    def count_documents(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    return patterns.groupBy(
        *group_cols, "rule", (bit.bitwiseAND(policy.mask) != 0).alias("in_policy")
    ).agg(
        count_documents(fails_rule).alias("n_failed"),
        count_documents(passes_others & ~fails_rule).alias("kept_with_rule"),
        count_documents(passes_others).alias("kept_without_rule"),
        F.bit_and(F.when(fails_rule, bits)).alias("implied_bits"),
        F.bit_or(F.when(fails_rule, bits)).alias("overlap_bits"),
    )


def _compute_failure_bits(measured: Column) -> Column:
    bits = [
        F.when(predicate(measured), RULE_BITS[rule]).otherwise(0)
        for rule, predicate in RULES.items()
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), bits).cast("long")


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        def count_lines_matching(pattern: str) -> Column:
            return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

        def count_lines_ending_with(pattern: str) -> Column:
            whitespace = F.lit(" \t\v\f\r")
            return F.size(
                F.filter(
                    lines,
                    lambda line: F.right(F.rtrim(line, whitespace), F.lit(3)).rlike(
                        pattern
                    ),
                )
            )

        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_letters": F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_bullet_lines": count_lines_matching(r"\A\s*+[-*•‣◦]\s"),
            "n_ellipsis_lines": count_lines_ending_with(r"(\.\.\.|…)\z"),
            "n_sentence_lines": count_lines_ending_with(r"[.!?。！？\"'”»)]\z"),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once. N-grams are compared by 64-bit hash."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (F.get(sorted_ngrams, i - 1).hash == ngram.hash) | (
                F.get(sorted_ngrams, i + 1).hash == ngram.hash
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        new_words = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(new_words, F.lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes,
            lambda value, start: F.struct(value.alias("hash"), start.alias("start")),
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    ngram_hashes = F.transform(
        starts,
        lambda start: F.xxhash64(*[words[start + i] for i in range(WINDOW_WORDS)]),
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, let(ngram_hashes, count_from_hashes)
    ).otherwise(0)
