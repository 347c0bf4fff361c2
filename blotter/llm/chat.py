"""Split conversations into training windows of whole turns within a token budget.

Window boundaries are chosen from prefix sums of the turns' token counts. Every window starts with the system
turn, if the conversation opens with one, and repeats a limited history before its new turns. The loss mask
covers only the text of new assistant turns, so each is a training target exactly once.

Turns are ordered by turn number, nulls last. Ties put system turns first, then sort by role and text. Duplicate
rows are kept as separate turns. A null text or role is treated as empty, and rows with a null conversation id
form one conversation. A turn that doesn't fit alongside the system turn is never truncated: it gets its own
window, flagged `over_budget`. Empty input produces no windows. Other columns are ignored.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import split_batches
from blotter.llm.chat_template import escape, get_role_markers, parse_turns, unescape
from blotter.llm.frames import (
    Batches,
    join_null_safe,
    map_batches,
    materialize,
    text_or_empty,
)
from blotter.llm.tokens import Vocabulary
from blotter.operators.ranking import with_running_totals

_WINDOW_SCHEMA = (
    "conv_id long, section long, window int, text string, n_repeated int, "
    "loss_spans array<struct<start:long, end:long>>, input_ids array<int>, loss_mask array<boolean>, "
    "over_budget boolean"
)
_AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "n_windows long"
)
_CHUNK_BYTES = 2**22
_ROWS_PER_BATCH = 500


@dataclass(frozen=True)
class WindowConfig:
    """The token budget per window and the limits on repeated history, in turns and tokens.

    A new window also starts after every `section_turns` turn numbers, so that a very long conversation can be
    processed in parallel across tasks.
    """

    budget: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 256

    def __post_init__(self):
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError("The history must be shorter than a section.")


class Turn(NamedTuple):
    """A formatted, tokenized turn. `start` and `end` are the cumulative token counts before and after it."""

    section: tuple[int | None, int]
    role: str
    is_context: bool
    parts: tuple[str, str, str]
    ids: np.ndarray
    part_tokens: np.ndarray
    start: int
    end: int


def format_conversations(
    turns: DataFrame, vocabulary: Vocabulary, config: WindowConfig = WindowConfig()
) -> DataFrame:
    """Build training windows, ordered by `section` and `window`, from `conv_id`, `turn`, `role` and `text` rows.

    Each window has the formatted `text`, whose first `n_repeated` turns are repeated from earlier windows,
    `loss_spans` in code points, and `input_ids` with their `loss_mask`. Role markers and texts are tokenized
    separately, so no token crosses a mask boundary.
    """

    def format_windows(batches: Batches) -> Iterator[tuple]:
        for section, section_turns in groupby(
            _encode_turns(batches, vocabulary), attrgetter("section")
        ):
            for window_index, (repeated_turns, new_turns) in enumerate(
                split_into_windows(section_turns, config)
            ):
                yield *section, window_index, *_render_window(
                    repeated_turns, new_turns, config.budget
                )

    key_cols = [F.col(name).cast("long").alias(name) for name in ("conv_id", "turn")]
    sectioned = _assign_sections(
        turns.select(
            *key_cols,
            text_or_empty("role").alias("role"),
            text_or_empty("text").alias("text"),
        ),
        config,
    )
    sort_cols = [
        F.col("turn").asc_nulls_last(),
        F.col("role") != "system",
        "role",
        "text",
    ]
    ordered = sectioned.repartition("conv_id", "section").sortWithinPartitions(
        "conv_id", "section", *sort_cols
    )
    return map_batches(
        ordered,
        lambda batches: _to_column_batches(format_windows(batches)),
        _WINDOW_SCHEMA,
    )


def audit_windows(windows: DataFrame) -> DataFrame:
    """Re-parse the windows and compute per-conversation counts and checksums to reconcile with the source.

    `turns_sha256` hashes the newline-terminated role and text of each of the `n_turns` new turns. `loss_chars`
    and `loss_sha256` cover the unescaped text in the loss spans. Hashes are updated one window at a time.
    """

    def audit_partition(batches: Batches) -> Iterator[tuple]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in split_batches(batches, _CHUNK_BYTES)
        )
        for conv_id, conv_windows in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = n_windows = 0
            for window in conv_windows:
                new_turns = list(parse_turns(window["text"]))[window["n_repeated"] :]
                loss_text = "".join(
                    unescape(window["text"][span["start"] : span["end"]])
                    for span in window["loss_spans"]
                )
                turns_hash.update(
                    "".join(f"{role}\n{text}\n" for role, text in new_turns).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns = n_turns + len(new_turns)
                loss_chars = loss_chars + len(loss_text)
                formatted_chars = formatted_chars + len(window["text"])
                n_windows = n_windows + 1
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, n_windows

    projected = windows.select(
        "conv_id", "section", "window", "text", "n_repeated", "loss_spans"
    )
    ordered = projected.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "window"
    )
    return map_batches(
        ordered,
        lambda batches: _to_column_batches(audit_partition(batches)),
        _AUDIT_SCHEMA,
    )


def split_into_windows(
    turns: Iterator[Turn], config: WindowConfig
) -> Iterator[tuple[list[Turn], list[Turn]]]:
    """Yield the repeated and new turns of each window in a section, buffering at most one window at a time."""
    first = next(turns)
    system = [first] if first.role == "system" else []
    available_tokens = config.budget - sum(len(turn.ids) for turn in system)
    # The system turn counts as new in the conversation's first window, which has no history.
    repeated_system, new_system = (system, []) if first.is_context else ([], system)
    history, new_turns = [], []
    for turn in turns if system else chain([first], turns):
        if turn.is_context:
            history = _last_turns([*history, turn], config.history_turns)
            continue
        if new_turns and turn.end - (history or new_turns)[0].start > available_tokens:
            yield repeated_system + history, new_system + new_turns
            repeated_system, new_system, history, new_turns = (
                system,
                [],
                _last_turns(history + new_turns, config.history_turns),
                [],
            )
        if not new_turns:
            min_start = max(
                turn.start - config.history_tokens, turn.end - available_tokens
            )
            history = [
                prev_turn for prev_turn in history if prev_turn.start >= min_start
            ]
        new_turns.append(turn)
    yield repeated_system + history, new_system + new_turns


def _last_turns(turns: list[Turn], count: int) -> list[Turn]:
    return turns[max(0, len(turns) - count) :]


def _assign_sections(turns: DataFrame, config: WindowConfig) -> DataFrame:
    """Add a `section` column, and replicate the system turn and history into later sections as context rows."""
    long_convs = (
        turns.groupBy("conv_id").count().filter(F.col("count") > config.section_turns)
    )
    long_convs = materialize(long_convs.select("conv_id"), "long-conversations")
    if long_convs.isEmpty():
        return turns.withColumns({"section": F.lit(0), "is_context": F.lit(False)})

    turn_keys = join_null_safe(
        turns.select("conv_id", "turn"), long_convs, ["conv_id"], "semi"
    ).distinct()
    turn_keys = materialize(
        turn_keys.withColumns({"conversation": F.struct("conv_id"), "turns": F.lit(1)}),
        "turn-numbers",
    )
    ranked = with_running_totals(
        turn_keys, ["conversation"], [F.col("turn").asc_nulls_last()], ["turns"]
    )
    ranks = materialize(
        ranked.select("conv_id", "turn", "running_turns", "total_turns"), "turn-ranks"
    )

    turn_index, last_index = (
        F.coalesce(name, F.lit(1)) - 1 for name in ("running_turns", "total_turns")
    )
    is_system_prompt = (turn_index == 0) & (F.col("role") == "system")
    last_use_index = F.when(is_system_prompt, last_index).otherwise(
        F.least(turn_index + config.history_turns, last_index)
    )
    first_section = F.floor(turn_index / config.section_turns)
    last_section = F.floor(last_use_index / config.section_turns)
    joined = join_null_safe(turns, ranks, ["conv_id", "turn"], "left")
    exploded = joined.withColumn(
        "section", F.explode(F.sequence(first_section, last_section))
    )
    return exploded.select(
        *turns.columns,
        "section",
        (F.col("section") != first_section).alias("is_context"),
    )


def _encode_turns(batches: Batches, vocabulary: Vocabulary) -> Iterator[Turn]:
    token_offset = 0
    for batch in split_batches(batches, _CHUNK_BYTES):
        rows = batch.to_pylist()
        parts = [
            (opening, escape(row["text"]), closing)
            for row in rows
            for opening, closing in [get_role_markers(row["role"])]
        ]
        ids, offsets = vocabulary.encode(
            pa.array(chain.from_iterable(parts), pa.large_string())
        )
        bounds = offsets[::3].tolist()
        part_tokens = np.diff(offsets).reshape(-1, 3)
        for row, turn_parts, token_counts, start, end in zip(
            rows, parts, part_tokens, bounds, bounds[1:]
        ):
            metadata = (row["conv_id"], row["section"]), row["role"], row["is_context"]
            yield Turn(
                *metadata,
                turn_parts,
                ids[start:end],
                token_counts,
                token_offset + start,
                token_offset + end,
            )
        token_offset += len(ids)


def _render_window(
    repeated_turns: list[Turn], new_turns: list[Turn], budget: int
) -> tuple:
    turns = repeated_turns + new_turns
    loss_spans = []
    part_mask = []
    char_offset = 0
    for index, turn in enumerate(turns):
        opening_len, text_len, closing_len = map(len, turn.parts)
        is_target = turn.role == "assistant" and index >= len(repeated_turns)
        if is_target:
            loss_spans.append(
                (char_offset + opening_len, char_offset + opening_len + text_len)
            )
        part_mask += [False, is_target, False]
        char_offset += opening_len + text_len + closing_len
    ids = np.concatenate([turn.ids for turn in turns]).astype(np.int32)
    loss_mask = np.repeat(
        part_mask, np.concatenate([turn.part_tokens for turn in turns])
    )
    return (
        "".join(part for turn in turns for part in turn.parts),
        len(repeated_turns),
        loss_spans,
        ids,
        loss_mask,
        len(ids) > budget,
    )


def _to_column_batches(rows: Iterator[tuple]) -> Iterable[list[list]]:
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield [list(column) for column in zip(*batch)]
