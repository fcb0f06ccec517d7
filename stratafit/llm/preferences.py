"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of turns is rendered once as the prompt. The remaining turns on each side form its
completion, with a loss mask marking the characters that contribute to the loss. Only built-in
Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    contains,
    exists,
    expr,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from stratafit.operators.joins import lookup
from stratafit.operators.ordering import with_position
from stratafit.sources.scratch import materialize

SIDES = ("chosen", "rejected")
_TURN_COLUMNS = ("turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering conversation turns. Defaults to ChatML.

    A turn is rendered as ``start``, role, ``separator``, text, ``end`` and ``separator``. The loss
    is computed on the text and ``end`` marker of ``trained_role`` turns.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1000,
) -> DataFrame:
    """Build preference pairs from two ``(conv_id, turn, role, text)`` tables by integer ``conv_id``.

    Returns ``(conv_id, part, n_prompt_turns, prompt, chosen, chosen_mask, rejected, rejected_mask,
    has_markers)``. A mask lists ``(start, end)`` code point offsets into its completion, end
    exclusive. ``has_markers`` flags a role or text that contains the template's markers and could
    inject a turn. Each pair is normally one row with ``part`` 0. Pairs with more than
    ``turns_per_row`` turns are split into parts so that no task loads a huge conversation at once;
    concatenate their strings in ``part`` order.

    Turns are compared by position rather than turn number. They are ordered by number, nulls first,
    then by role and text. Rows are deduplicated, null text becomes empty, and a null role becomes
    ``missing_role``. Identical conversations have empty completions, and an unpaired one has an
    empty prompt. Rows with a null ``conv_id`` are dropped. Other columns are ignored.
    """
    turns = _normalize_turns(chosen, "chosen", template).unionByName(
        _normalize_turns(rejected, "rejected", template)
    )
    turn_counts = turns.groupBy("conv_id", "side").count()
    long_conv_ids = materialize(
        turn_counts.where(col("count") > turns_per_row).select("conv_id").distinct()
    )
    short_convs = lookup(turns, {"conv_id": long_conv_ids}, "anti")
    parts = _align_turns(short_convs.withColumn("part", lit(0).cast("bigint")))
    if not long_conv_ids.isEmpty():
        long_convs = lookup(turns, {"conv_id": long_conv_ids}, "semi")
        parts = parts.unionByName(_align_turns_in_parts(long_convs, turns_per_row))

    n_prompt_turns = col("n_prompt_turns")
    completions = []
    for side in SIDES:
        completion_turns = F.slice(side, n_prompt_turns + 1, size(side))
        completions += [
            _render_turns(completion_turns, template).alias(side),
            _mask(completion_turns, template).alias(f"{side}_mask"),
        ]
    return parts.select(
        "conv_id",
        "part",
        n_prompt_turns,
        _render_turns(F.slice("chosen", 1, n_prompt_turns), template).alias("prompt"),
        *completions,
        exists(concat(*SIDES), lambda turn: _has_marker(turn, template)).alias(
            "has_markers"
        ),
    )


def _normalize_turns(
    conversations: DataFrame, side: str, template: ChatTemplate
) -> DataFrame:
    return conversations.where(col("conv_id").isNotNull()).select(
        "conv_id",
        lit(side).alias("side"),
        "turn",
        coalesce("role", lit(template.missing_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )


def _align_turns(turns: DataFrame) -> DataFrame:
    """Collect both sides' turns for each part and compute the length of their common prefix."""
    side_aggs = [
        sort_array(
            collect_set(when(col("side") == side, struct(*_TURN_COLUMNS)))
        ).alias(side)
        for side in SIDES
    ]
    is_equal = zip_with(
        *SIDES, lambda a, b: a.role.eqNullSafe(b.role) & a.text.eqNullSafe(b.text)
    )
    prefix_length = (array_position(array_append(is_equal, False), False) - 1).cast(
        "int"
    )
    return (
        turns.groupBy("conv_id", "part")
        .agg(*side_aggs)
        .withColumn("n_prompt_turns", prefix_length)
    )


def _align_turns_in_parts(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Split conversations into aligned parts, ending the prompt in the first part that differs."""
    numbered = with_position(
        turns.distinct(), "position", _TURN_COLUMNS, ["conv_id", "side"]
    )
    part = expr(f"position div {turns_per_row}")
    parts = materialize(_align_turns(numbered.withColumn("part", part)))
    sides_differ = col("n_prompt_turns") < greatest(*map(size, SIDES))
    divergence_points = (
        parts.where(sides_differ).groupBy("conv_id").agg(F.min("part").alias("fork"))
    )
    return (
        lookup(parts, {"conv_id": materialize(divergence_points)}, "left")
        .withColumn("n_prompt_turns", expr("if(part > fork, 0, n_prompt_turns)"))
        .drop("fork")
    )


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    start, end, separator = map(lit, (template.start, template.end, template.separator))
    return array_join(
        transform(
            turns, lambda t: concat(start, t.role, separator, t.text, end, separator)
        ),
        "",
    )


def _mask(turns: Column, template: ChatTemplate) -> Column:
    def make_state(length: Column, spans: Column) -> Column:
        return struct(length.alias("length"), spans.alias("spans"))

    def add_turn(acc: Column, turn: Column) -> Column:
        start = (
            acc.length
            + len(template.start)
            + F.length(turn.role)
            + len(template.separator)
        )
        end = start + F.length(turn.text) + len(template.end)
        extended = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn.role == template.trained_role, extended).otherwise(acc.spans)
        return make_state(end + len(template.separator), spans)

    initial_state = make_state(
        lit(0).cast("bigint"), array().cast("array<struct<start long, end long>>")
    )
    return aggregate(turns, initial_state, add_turn, lambda acc: acc.spans)


def _has_marker(turn: Column, template: ChatTemplate) -> Column:
    content = concat_ws(template.separator, turn.role, turn.text)
    markers = array(
        *(lit(marker) for marker in (template.start, template.end) if marker)
    )
    return exists(markers, lambda marker: contains(content, marker))
