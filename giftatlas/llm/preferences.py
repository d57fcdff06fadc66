"""Build preference examples from chosen and rejected conversations, using only Spark SQL expressions."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    isnotnull,
    length,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from giftatlas.llm.arrays import prefix_scan
from giftatlas.operators.ordered import with_running_total
from giftatlas.operators.skew import apply_by_key
from giftatlas.sources.workspace import materialize

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Format each turn as ``opening``, role, ``after_role``, text, ``closing``, ``separator``. Defaults to ChatML.

    The loss mask covers the text and closing marker of turns from ``trained_roles``, so the model also learns to stop.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: Sequence[str] = ("assistant",)

    def render_turn(self, turn: Column) -> Column:
        header = concat(lit(self.opening), turn["role"], lit(self.after_role))
        return concat(header, turn["text"], lit(self.closing + self.separator))

    def render(self, turns: Column) -> Column:
        """Render an array of (``role``, ``text``) structs as a single string."""
        return array_join(transform(turns, self.render_turn), "")

    def loss_spans(self, turns: Column) -> Column:
        """Return the code point ranges of the ``render`` output that contribute to the loss.

        Offsets are computed from lengths alone, so template markers inside a turn's text do not affect them.
        """

        def build_span(turn: Column, turn_end: Column) -> Column:
            end = turn_end - len(self.separator)
            start = end - len(self.closing) - length(turn["text"])
            return when(
                turn["role"].isin(*self.trained_roles),
                struct(start.alias("start"), end.alias("end")),
            )

        turn_ends = prefix_scan(
            transform(turns, lambda turn: length(self.render_turn(turn))), operator.add
        )
        return array_compact(zip_with(turns, turn_ends, build_span))


def _align_turns(
    turns: DataFrame, add_position: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate turns and pivot them to one row per ``pair`` and position (``place``), with a column per side."""
    numbered_df = add_position(turns.distinct().withColumn("hash", xxhash64("text")))
    side_aggs = (
        F.max(when(col("side") == side, struct("role", "text"))).alias(side)
        for side in SIDES
    )
    return numbered_df.groupBy("pair", "place").agg(*side_aggs)


def _build_pair_aggregates(template: ChatTemplate) -> dict[str, Column]:
    """Build per-pair aggregates: first divergent position, last position, and each side's last trained position."""
    position = col("place")
    trained_by_side = {
        side: col(side)["role"].isin(*template.trained_roles) for side in SIDES
    }
    return {
        "fork": F.min(when(expr("chosen IS DISTINCT FROM rejected"), position)),
        "last": F.max(position),
        **{
            f"last_{side}": F.max(when(is_trained, position))
            for side, is_trained in trained_by_side.items()
        },
    }


def _collect_turn_chunks(aligned_df: DataFrame, part_turns: int) -> DataFrame:
    """Collect the ``prompt``, ``chosen`` and ``rejected`` turns into sorted arrays for each pair and part."""

    def collect_turns(side: str, condition: Column) -> Column:
        turn = struct(
            "place", col(side)["role"].alias("role"), col(side)["text"].alias("text")
        )
        return sort_array(collect_list(when(condition & isnotnull(side), turn)))

    is_completion = expr("coalesce(place >= fork, false)")
    return aligned_df.groupBy(
        "pair", expr(f"(place - 1) div {part_turns} AS part")
    ).agg(
        expr(f"(max(last) - 1) div {part_turns} + 1 AS n_parts"),
        expr(
            "bool_or(last_chosen >= fork AND last_rejected >= fork) <=> true AS usable"
        ),
        collect_turns("chosen", ~is_completion).alias("prompt"),
        *(collect_turns(side, is_completion).alias(side) for side in SIDES),
    )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    id_column: str = "conv_id",
    part_turns: int = 10_000,
) -> DataFrame:
    """Build one example per id from two DataFrames of ``turn``, ``role`` and ``text``. Other columns are ignored.

    The longest common prefix of the two conversations is rendered once as ``prompt``, with its turn count in
    ``n_prompt_turns``. Turns are aligned by position, regardless of how each side numbers them. The remaining turns are
    rendered as ``chosen`` and ``rejected``, with their loss spans in ``chosen_mask`` and ``rejected_mask``. A pair is
    ``usable`` if both completions have at least one loss span.

    Text length never causes a split. Only pairs with more than ``part_turns`` turns are split, into ``n_parts`` rows;
    concatenating these in ``part`` order restores the full strings. Both sides are split at the same positions, and
    every part carries the ``usable`` flag of the whole pair.

    A null role or text is treated as an empty string. Null turn numbers sort first, and rows with a null id form one
    conversation. Exact duplicates are dropped; distinct rows with the same turn number are all kept, ordered by role
    and text hash. An unmatched conversation has an empty prompt, and identical conversations have empty completions.
    Empty inputs produce no rows.
    """
    if part_turns < 1:
        raise ValueError(f"part_turns must be at least 1, got {part_turns}")
    partition_cols = ["pair", "side"]
    order_cols = ["turn", "role", "hash"]
    pair_aggs = _build_pair_aggregates(template)

    def prepare_side(turns: DataFrame, name: str) -> DataFrame:
        string_cols = (
            coalesce(column, lit("")).alias(column) for column in ("role", "text")
        )
        # Wrap the id in a struct to make joins on it null-safe.
        return turns.select(
            struct(id_column).alias("pair"),
            "turn",
            *string_cols,
            lit(name).alias("side"),
        )

    def process_regular_keys(regular_df: DataFrame) -> DataFrame:
        position = (
            row_number()
            .over(Window.partitionBy(*partition_cols).orderBy(*order_cols))
            .cast("long")
        )
        aligned_df = _align_turns(
            regular_df, lambda turns: turns.withColumn("place", position)
        )
        window_cols = {
            name: agg.over(Window.partitionBy("pair"))
            for name, agg in pair_aggs.items()
        }
        return _collect_turn_chunks(aligned_df.withColumns(window_cols), part_turns)

    def process_hot_keys(hot_df: DataFrame) -> DataFrame:
        aligned_df = _align_turns(
            hot_df,
            lambda turns: with_running_total(
                turns, partition_cols, order_cols, lit(1), "place"
            ),
        )
        aligned_df = materialize(aligned_df, "hot-turns")
        pair_stats_df = aligned_df.groupBy("pair").agg(
            *(agg.alias(name) for name, agg in pair_aggs.items())
        )
        return _collect_turn_chunks(
            aligned_df.join(broadcast(pair_stats_df), "pair"), part_turns
        )

    return apply_by_key(
        prepare_side(chosen, "chosen").union(prepare_side(rejected, "rejected")),
        ["pair"],
        process_regular_keys,
        process_hot_keys,
    ).select(
        "pair.*",
        "part",
        "n_parts",
        array_size("prompt").cast("long").alias("n_prompt_turns"),
        *(template.render(col(name)).alias(name) for name in ("prompt", *SIDES)),
        *(template.loss_spans(col(name)).alias(f"{name}_mask") for name in SIDES),
        "usable",
    )
