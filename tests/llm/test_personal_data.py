"""Tests for PII detection and masking. All addresses and numbers are synthetic or published example values."""

import hashlib
import re
from random import Random

from blotter.llm import personal_data, queries
from tests.llm.corpus import documents, sort_rows, get_physical_plan, prose


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def extract_digits(value):
    return re.sub("[^0-9]", "", value)


CORE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}
TEXT_FRAGMENTS = "a@b.c _ @ . - + 1 25 007 256 10.0.0.1 4111111111111111 5500-0000-0000-0004 +1(555) 0100100 😀 é \ufeff".split()


def find_core_spans(text):
    spans = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, is_valid)) in enumerate(CORE_PII_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def collect_spans_by_text(spark, texts):
    spans_by_doc_id = dict(
        personal_data.find_personal_data(documents(spark, enumerate(texts))).collect()
    )
    return {text: spans_by_doc_id[doc_id] for doc_id, text in enumerate(texts)}


def test_report_matches_regex_reference(spark, tmp_path):
    texts = [
        "".join(Random(seed).choices([*TEXT_FRAGMENTS, " ", " ", "\n"], k=30))
        for seed in range(600)
    ]
    many_emails = " é ".join(f"u{index}@example.org" for index in range(3000))
    rows = [
        *enumerate(
            [
                *texts,
                None,
                "",
                "a@b.c_d@e.f",
                many_emails,
                prose(1, 60_000) + " 1.2.3.4",
            ]
        ),
        *[(None, "a@b.c")] * 2,
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = queries.personal_data_report(spark, str(tmp_path))

    def compute_expected(text):
        spans = find_core_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        return (
            *[sum(span[0] == kind for span in spans) for kind in CORE_PII_RULES],
            hashlib.sha256(serialized.encode()).hexdigest(),
        )

    assert not re.search("Python|Arrow|Exchange", get_physical_plan(report_df))
    assert sort_rows(report_df.drop("spans").collect()) == sort_rows(
        (doc_id, *compute_expected(text)) for doc_id, text in rows
    )


def test_long_repetitive_input_avoids_stack_overflow_and_quadratic_time(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "1 " * 150_000,
        "x@y" + ".z" * 100_000,
        "+1" + "(" * 300_000,
    ]
    spans_by_text = collect_spans_by_text(spark, texts)
    assert [
        [(span.kind, span.end) for span in spans_by_text[text]] for text in texts
    ] == [[], [], [], [("email", 200_003)], []]


def test_detection_uses_checksums_and_context_keywords(spark):
    expected_kinds = {
        "to DE89 3704 0044 0532 0130 00 BIC": ["iban"],
        "to GB82WEST12345698765432.": ["iban"],
        "to DE88 3704 0044 0532 0130 00": [],
        "SSN: 123-45-6789": ["ssn"],
        "part 123-45-6789": [],
        "SSN: 666-45-6789": [],
        "(212) 555-0100 is my Phone": ["local_phone"],
        "call about order 212-555-0100": [],
        "hotel 212-555-0100": [],
        "Visa 4222222222222": ["short_card"],
        "Visa 4222222222223": [],
        "version 1.2.3.4": ["ip"],
        "host 1.2.3.4": ["ip"],
    }
    spans_by_text = collect_spans_by_text(spark, list(expected_kinds))
    assert {
        text: [span.kind for span in spans] for text, spans in spans_by_text.items()
    } == expected_kinds
    assert (
        spans_by_text["version 1.2.3.4"][0].score,
        spans_by_text["host 1.2.3.4"][0].score,
    ) == (50, 100)


def test_masking_replaces_only_detected_spans(spark):
    masked_by_text = {
        None: None,
        "": "",
        "Nothing in 1234567890123456.": "Nothing in 1234567890123456.",
        "\ufeff😀 a@b.org\ufeff é 10.0.0.1\n": "\ufeff😀 [EMAIL]\ufeff é [IP]\n",
        "x@10.0.0.1.org or +1 (212) 555-0100, 4111 1111 1111 1111": "[EMAIL] or [PHONE], [CARD]",
        "a@b.c é " * 1000: "[EMAIL] é " * 1000,
    }
    actual_df = personal_data.mask_personal_data(
        documents(spark, [*enumerate(masked_by_text), *[(None, "a@b.c")] * 2])
    )
    expected_df = documents(
        spark, [*enumerate(masked_by_text.values()), *[(None, "[EMAIL]")] * 2]
    )
    assert actual_df.columns == expected_df.columns
    assert sort_rows(actual_df.collect()) == sort_rows(expected_df.collect())


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert (
        personal_data.find_personal_data(empty_df).isEmpty()
        and personal_data.mask_personal_data(empty_df).isEmpty()
    )
