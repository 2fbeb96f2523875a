"""Format preference pairs for training, using only built-in Spark functions."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platelens.plans.joins import lookup_join
from platelens.plans.staging import compute_once

_SIDES = ("chosen", "rejected")


class ChatTemplate(NamedTuple):
    """Format of a rendered turn: ``opening``, role, ``after_role``, text, ``closing``, ``gap``."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    gap: str = "\n"
    trained_role: str = "assistant"


CHATML = ChatTemplate()


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = CHATML,
    *,
    turns_per_part: int = 512,
) -> DataFrame:
    """Split each pair of conversations into a shared prompt and two completions with loss masks.

    Both inputs have one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. The longest
    common prefix of turns, compared by role and text, is rendered once as ``prompt``, and
    ``prompt_turns`` is its turn count. The remaining turns are rendered as ``chosen`` and
    ``rejected``. ``chosen_mask`` and ``rejected_mask`` list the spans to train on, as code point
    offsets into the completion: the text and closing delimiter of each turn of the trained role.

    A pair normally produces one row, with ``part`` 0. To bound task memory, long conversations are
    split into parts of ``turns_per_part`` turn numbers; concatenate the parts for the full value.

    Identical conversations have empty completions, and an unpaired one has an empty prompt.
    Rows with a null ``conv_id`` are dropped. Null text defaults to an empty string, a null role to
    ``unknown`` and a null turn to 0. Rows are deduplicated, remaining ties are ordered by role and
    text, and other columns are ignored.
    """
    turns = _select_turns(chosen, "chosen").unionByName(
        _select_turns(rejected, "rejected")
    )
    turns = turns.withColumn("part", F.floor(F.col("turn") / turns_per_part))
    multipart_pairs = (
        turns.groupBy("conv_id")
        .agg((F.min("part") < F.max("part")).alias("is_long"))
        .filter("is_long")
    )
    first_divergent_parts = (
        _align_turns(
            lookup_join(
                turns, multipart_pairs, ["conv_id"], "left_semi", spread_by="part"
            )
        )
        .filter(F.col("shared") < F.greatest(*map(F.size, _SIDES)))
        .groupBy("conv_id")
        .agg(F.min("part").alias("fork"))
    )
    parts = lookup_join(
        _align_turns(turns),
        first_divergent_parts,
        ["conv_id"],
        "left",
        spread_by="part",
    )

    prefix_length = F.when(F.col("part") > F.col("fork"), 0).otherwise(F.col("shared"))
    completions = {
        side: F.slice(side, prefix_length + 1, F.size(side)) for side in _SIDES
    }
    return parts.select(
        "conv_id",
        "part",
        prefix_length.alias("prompt_turns"),
        _render(F.slice("chosen", 1, prefix_length), template).alias("prompt"),
        *(
            _render(completion, template).alias(side)
            for side, completion in completions.items()
        ),
        *(
            _mask(completion, template).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
    )


def _select_turns(conversations: DataFrame, side: str) -> DataFrame:
    return conversations.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.lit(side).alias("side"),
        F.zeroifnull("turn").alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def _align_turns(turns: DataFrame) -> DataFrame:
    """Collect each side's turns in order and add their common prefix length as ``shared``."""
    turn = F.struct("turn", "role", "text")
    turn_arrays = (
        F.sort_array(F.collect_set(F.when(F.col("side") == side, turn))).alias(side)
        for side in _SIDES
    )
    turn_matches = F.zip_with(
        *_SIDES, lambda a, b: a.role.eqNullSafe(b.role) & (a.text == b.text)
    )
    prefix_length = F.array_position(F.array_append(turn_matches, False), False) - 1
    return compute_once(
        turns.groupBy("conv_id", "part").agg(*turn_arrays),
        shared=prefix_length.cast("int"),
    )


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(F.lit(template.opening), turn.role, F.lit(template.after_role))


def _render(turns: Column, template: ChatTemplate) -> Column:
    suffix = F.lit(template.closing + template.gap)
    rendered = F.transform(
        turns, lambda turn: F.concat(_render_header(turn, template), turn.text, suffix)
    )
    return F.array_join(rendered, "")


def _mask(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.at + F.length(_render_header(turn, template))
        end = start + F.length(turn.text) + len(template.closing)
        extended_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn.role == template.trained_role, extended_spans).otherwise(
            acc.spans
        )
        return F.struct((end + len(template.gap)).alias("at"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_state = F.struct(F.lit(0).alias("at"), empty_spans.alias("spans"))
    return F.aggregate(turns, initial_state, accumulate_spans).spans
