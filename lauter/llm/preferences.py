"""Format chosen/rejected conversation pairs for preference training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    avg,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lauter.operators.joins import join_groups

_SIDES = ("chosen", "rejected")
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_MIN_TURN_SENTINEL = -(1 << 63)


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for each turn's role and content (ChatML by default) and the roles to train on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    between_turns: str = "\n"
    learned_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return array_join(transform(turns, self._render_turn), "")

    def mask(self, turns: Column) -> Column:
        """Return loss mask spans over the rendered content and end markers of ``learned_roles``."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = (
                acc["at"]
                + length(turn["role"])
                + len(self.before_role + self.after_role)
            )
            end = start + length(turn["text"]) + len(self.end_of_turn)
            span = struct(start.alias("start"), end.alias("end"))
            include_in_loss = turn["role"].isin(*self.learned_roles)
            spans = when(include_in_loss, array_append(acc["spans"], span)).otherwise(
                acc["spans"]
            )
            return struct(
                (end + len(self.between_turns)).alias("at"), spans.alias("spans")
            )

        initial = struct(lit(0).alias("at"), array().cast(_SPANS_TYPE).alias("spans"))
        return aggregate(turns, initial, accumulate_spans)["spans"]

    def _render_turn(self, turn: Column) -> Column:
        header = concat(lit(self.before_role), turn["role"], lit(self.after_role))
        return concat(header, turn["text"], lit(self.end_of_turn + self.between_turns))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Render each conversation pair as a shared prompt with chosen and rejected completions.

    Both inputs have ``conv_id``, ``turn``, ``role`` and ``text``; turns are compared by number.
    The result has ``conv_id``, ``segment``, ``prompt``, ``chosen`` and ``rejected``, a turn count
    for each of the three texts, and ``chosen_mask`` and ``rejected_mask``. Each loss mask lists
    half-open ``[start, end)`` spans of its completion, measured in code points.

    Each pair produces one row unless its turn numbers reach ``turns_per_row``. Longer pairs are
    split into segments so that no task holds an unbounded conversation in memory. Concatenate the
    segments to recover the full texts.

    Identical conversations yield only a prompt, and an unpaired one yields only a completion.
    Duplicate rows are dropped. Distinct rows with the same turn number are ordered by role and
    text. Null turns sort first, null texts are treated as empty, null roles default to the
    template's ``missing_role``, and null ids form one conversation. Texts are never truncated or
    escaped. Other columns are ignored.
    """
    segment = call_function("div", greatest("turn", lit(0)), lit(turns_per_row))
    turns = _turns(chosen, "chosen", template).union(
        _turns(rejected, "rejected", template)
    )
    turns = turns.withColumn("segment", segment)
    segments = turns.groupBy("conv_id", "segment").agg(*map(_collect_turns, _SIDES))

    turn_matches = zip_with(*_SIDES, lambda left, right: left.eqNullSafe(right))
    prefix_length = (
        array_position(array_append(turn_matches, False), False).cast("int") - 1
    )
    first_segments = segments.filter("segment = 0").withColumn("shared", prefix_length)
    later_segments = join_groups(
        segments.filter("segment > 0"),
        _find_divergence_points(turns),
        ["conv_id"],
        "left",
    )
    later_segments = later_segments.withColumn(
        "shared", when(expr("fork < segment"), 0).otherwise(prefix_length)
    )

    prompt_length = col("shared")
    text_columns = ("prompt", *_SIDES)
    completions = {
        side: F.slice(side, prompt_length + 1, size(side)) for side in _SIDES
    }
    return (
        first_segments.union(later_segments.drop("fork"))
        .withColumns({"prompt": F.slice("chosen", 1, prompt_length), **completions})
        .select(
            "conv_id",
            "segment",
            *(template.render(col(name)).alias(name) for name in text_columns),
            *(size(name).alias(f"{name}_turns") for name in text_columns),
            *(template.mask(col(name)).alias(f"{name}_mask") for name in _SIDES),
        )
    )


def _turns(conversations: DataFrame, side: str, template: ChatTemplate) -> DataFrame:
    return conversations.select(
        "conv_id",
        coalesce("turn", lit(_MIN_TURN_SENTINEL)).alias("turn"),
        coalesce("role", lit(template.missing_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
        lit(side).alias("side"),
    )


def _collect_turns(side: str) -> Column:
    """Aggregate the distinct turns of one side into a sorted array."""
    side_turn = when(col("side") == side, struct("turn", "role", "text"))
    return sort_array(collect_set(side_turn)).alias(side)


def _find_divergence_points(turns: DataFrame) -> DataFrame:
    """Find each conversation's first segment with a turn on only one side, comparing by hash."""
    return (
        turns.groupBy("conv_id", "segment", xxhash64("turn", "role", "text"))
        .agg(avg((col("side") == "chosen").cast("int")).alias("balance"))
        .filter(col("balance").isin(0, 1))
        .groupBy("conv_id")
        .agg(F.min("segment").alias("fork"))
    )
