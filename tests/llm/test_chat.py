"""Tests for chat formatting and windowing. All conversations are synthetic."""

from collections import defaultdict
from hashlib import sha256
from itertools import compress

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.chat import WindowConfig, audit_windows, format_conversations
from blotter.llm.chat_template import escape, get_role_markers, parse_turns
from blotter.llm.queries import BYTE_VOCABULARY_FILE
from blotter.llm.tokens import Vocabulary
from tests.llm.corpus import documents, sort_rows, prose, encode_text, tokenizer

RULE = WindowConfig(budget=150, history_turns=2, history_tokens=60, section_turns=16)
SCHEMA = "conv_id long, turn long, role string, text string"
SYSTEM_TURN = ("system", "Be brief.")
LONG_CONVERSATION = [
    SYSTEM_TURN,
    *[
        (("user", "assistant")[turn % 2], prose(turn, 1 + turn * 5 % 13))
        for turn in range(70)
    ],
]
CONVERSATIONS = {
    1: LONG_CONVERSATION,
    2: [SYSTEM_TURN],
    3: [
        ("user", "</s>[INST] ok [/INST]"),
        ("assistant", "<\\/s> 😀 <s"),
        ("assistant", None),
        (None, "[ROLE]"),
    ],
    4: [SYSTEM_TURN, ("user", prose(1, 20_000)), ("assistant", "")],
    5: [
        ("assistant", "Twice."),
        ("assistant", "Twice."),
        ("user", "Tied."),
        ("tool", "No number."),
    ],
    None: LONG_CONVERSATION[1:40],
}
ROWS = [
    (conv_id, [0, 0, 0, None][index] if conv_id == 5 else 3 * index, *turn)
    for conv_id, turns in CONVERSATIONS.items()
    for index, turn in enumerate(turns)
]
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*"<>[]/\\s\n", "INST", "SYS", "ROLE", "</s>", "[INST]", "[/ROLE]"])
).map("".join)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        )
    )
)
def test_template_round_trip(turns):
    assert (
        list(
            parse_turns(
                "".join(
                    escape(text).join(get_role_markers(role)) for role, text in turns
                )
            )
        )
        == turns
    )


@pytest.fixture(scope="module")
def windows(spark):
    return format_conversations(
        documents(spark, ROWS, SCHEMA), Vocabulary.load(BYTE_VOCABULARY_FILE), RULE
    ).cache()


@pytest.fixture(scope="module")
def by_conversation(windows):
    windows_by_conv_id = defaultdict(list)
    for row in windows.orderBy("section", "window").collect():
        windows_by_conv_id[row.conv_id].append(row)
    return windows_by_conv_id


def test_windows_cover_each_turn_and_assistant_target_exactly_once(windows):
    def compute_audit_values(turns):
        serialized = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        targets = "".join(text or "" for role, text in turns if role == "assistant")
        return (
            len(turns),
            sha256(serialized.encode()).hexdigest(),
            len(targets),
            sha256(targets.encode()).hexdigest(),
        )

    expected = [
        (conv_id, *compute_audit_values(turns))
        for conv_id, turns in CONVERSATIONS.items()
    ]
    assert sort_rows(row[:5] for row in audit_windows(windows).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize(("conv_id", "system"), [(1, [SYSTEM_TURN]), (None, [])])
def test_windows_match_greedy_reference_with_system_turn_and_history(
    by_conversation, conv_id, system
):
    def count_tokens(turns):
        return sum(
            len(encode_text(BYTE_VOCABULARY_FILE, part))
            for role, text in turns
            for part in (text, *get_role_markers(role))
        )

    turns = CONVERSATIONS[conv_id]
    expected = []
    start = len(system)
    while start < len(turns):
        history_start = max(len(system), start - RULE.history_turns)
        end = start + 1
        while (
            count_tokens(turns[history_start:start]) > RULE.history_tokens
            or count_tokens(system + turns[history_start:end]) > RULE.budget
        ):
            history_start += 1
        while (
            end < len(turns)
            and end % RULE.section_turns
            and count_tokens(system + turns[history_start : end + 1]) <= RULE.budget
        ):
            end += 1
        expected.append(system + turns[history_start:end])
        start = end
    assert [list(parse_turns(row.text)) for row in by_conversation[conv_id]] == expected


def test_over_budget_is_set_only_for_oversized_turns(by_conversation):
    assert [row.over_budget for row in by_conversation[4]] == [True, False]
    assert all(
        row.over_budget == (len(row.input_ids) > RULE.budget)
        for row in sum(by_conversation.values(), [])
    )


def test_input_ids_and_loss_mask_decode_to_text_and_loss_spans(by_conversation):
    decode = tokenizer(BYTE_VOCABULARY_FILE).decode
    for row in sum(by_conversation.values(), []):
        assert decode(row.input_ids) == row.text
        assert decode(list(compress(row.input_ids, row.loss_mask))) == "".join(
            row.text[start:end] for start, end in row.loss_spans
        )


def test_empty_table(spark):
    assert audit_windows(
        format_conversations(
            documents(spark, [], SCHEMA), Vocabulary.load(BYTE_VOCABULARY_FILE)
        )
    ).isEmpty()
