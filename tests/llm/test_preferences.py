"""Tests for preference pairs against a pure Python reference. All chat turns are synthetic."""

import random

import pytest

from stratafit.llm.preferences import ChatTemplate, format_preferences
from stratafit.llm.tables import SCHEMAS
from stratafit.session import create_small_df
from tests.llm.corpus import uses_python, with_clashing_columns


def formatted(spark, chosen, rejected, **options):
    input_dfs = (
        create_small_df(spark, rows, SCHEMAS["conversations"])
        for rows in (chosen, rejected)
    )
    result_df = format_preferences(*map(with_clashing_columns, input_dfs), **options)
    assert not uses_python(result_df)
    return result_df.orderBy("conv_id", "part").collect()


def by_hand(chosen, rejected):
    """Compute the expected prompt, completions and masked texts for each conversation."""

    def get_turns(rows, conv_id):
        turns = {
            (t, role or "unknown", text or "")
            for c, t, role, text in rows
            if c == conv_id
        }
        return [
            x[1:]
            for x in sorted(turns, key=lambda x: (x[0] is not None, x[0] or 0, *x[1:]))
        ]

    def render(turns):
        return "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
        )

    pairs = {}
    for conv_id in {row[0] for row in chosen + rejected} - {None}:
        chosen_turns, rejected_turns = get_turns(chosen, conv_id), get_turns(
            rejected, conv_id
        )
        prefix_len = max(
            k
            for k in range(min(len(chosen_turns), len(rejected_turns)) + 1)
            if chosen_turns[:k] == rejected_turns[:k]
        )
        completions = chosen_turns[prefix_len:], rejected_turns[prefix_len:]
        masked = (
            [f"{text}<|im_end|>" for role, text in turns if role == "assistant"]
            for turns in completions
        )
        pairs[conv_id] = [
            prefix_len,
            render(chosen_turns[:prefix_len]),
            *map(render, completions),
            *masked,
        ]
    return pairs


def join_parts(rows):
    pairs = {}
    for row in rows:
        sides = ("chosen", "rejected")
        masked = (
            [row[side][start:end] for start, end in row[f"{side}_mask"]]
            for side in sides
        )
        part = [row.n_prompt_turns, row.prompt, row.chosen, row.rejected, *masked]
        acc = pairs.get(row.conv_id, [0, "", "", "", [], []])
        pairs[row.conv_id] = [a + b for a, b in zip(acc, part, strict=True)]
    return pairs


def test_shared_turns_are_rendered_once(spark):
    shared_turns = [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Hello"),
        (1, 2, "user", "2 + 2?"),
    ]
    renumbered = [(1, 10 * turn, role, text) for _, turn, role, text in shared_turns]
    template = ChatTemplate(start="[", end="]", separator=" ")
    sides = [*shared_turns, (1, 3, "assistant", "4 😀")], [
        *renumbered,
        (1, 99, "assistant", "5]"),
    ]
    (row,) = formatted(spark, *sides, template=template)
    assert (row.n_prompt_turns, row.prompt) == (
        3,
        "[user Hi] [assistant Hello] [user 2 + 2?] ",
    )
    assert (row.chosen, row.chosen_mask) == ("[assistant 4 😀] ", [(11, 15)])
    assert (row.rejected, row.rejected_mask) == ("[assistant 5]] ", [(11, 14)])
    assert row.has_markers


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("turns_per_row", [3, 1000])
def test_edge_case_conversations_match_reference_for_any_chunk_size(
    spark, turns_per_row
):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", None]
    texts = ["a", "b😀", "", None]
    chosen = [
        (
            conv_id,
            rng.choice([turn] * 8 + [0, None]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(60)]
        for turn in range(rng.randrange(14))
    ]
    mutated = ((*row[:3], "other") if rng.random() < 0.08 else row for row in chosen)
    rejected = [row for row in mutated if rng.random() < 0.97]
    rejected.append((77, 0, "assistant", "c" * 10**6))
    rows = formatted(spark, chosen + chosen[:50], rejected, turns_per_row=turns_per_row)
    assert join_parts(rows) == by_hand(chosen, rejected)
    assert (
        max((row.prompt + row.chosen).count("<|im_start|>") for row in rows)
        <= turns_per_row
    )
    assert not any(row.has_markers for row in rows)


def test_empty_input_returns_no_pairs(spark):
    assert formatted(spark, [], []) == []
