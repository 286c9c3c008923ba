"""Format conversations for training: validate turn order, apply a template and add a loss mask.

Only built-in Spark functions are used. Turns are validated and formatted row by row, so a
conversation of any length can be distributed across tasks until it is aggregated into one text.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    isnull,
    lag,
    lit,
    max_by,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    zeroifnull,
)

from tablecraft.functions.conditions import any_of, lookup
from tablecraft.operators.joins import enrich
from tablecraft.operators.ordering import ROW_ID_COL, PARTITION_ID_COL
from tablecraft.operators.series import Series

START, REJECTED = "<start>", "<rejected>"

_ESCAPE = "\\"


@dataclass(frozen=True)
class RoleStateMachine:
    """A finite-state machine whose state is the role of the previous turn.

    ``transitions`` maps each state, beginning with ``START``, to the roles allowed next. Any other
    role leads to the absorbing ``REJECTED`` state. Complete conversations end in a ``final`` state.
    """

    transitions: Mapping[str, Collection[str]]
    final: Collection[str]

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether ``role`` is a valid transition from ``state``."""
        return any_of(
            (state == source) & role.isin(*roles)
            for source, roles in self.transitions.items()
        )


@dataclass(frozen=True)
class TurnFormat:
    """The opening and closing markers for a role, and which parts count towards the loss."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The turn format for each role, and the allowed order of roles.

    Unknown roles fall back to the ``other`` format, with the role name and ``name_end`` before the
    text. Text is escaped by doubling backslashes and inserting a backslash after the first
    character of any substring that matches a marker.
    """

    roles: Mapping[str, TurnFormat]
    machine: RoleStateMachine
    beginning: str = "<s>"
    other: TurnFormat = TurnFormat("[ROLE]", "[/TURN]")
    name_end: str = "[/ROLE]"

    def __post_init__(self) -> None:
        openings = [fmt.opening for fmt in self.formats]
        if len(set(openings)) < len(openings):
            raise ValueError("Each role needs an opening marker of its own")
        for left, right in product(self.markers, repeat=2):
            overlaps = any(right.startswith(left[i:]) for i in range(1, len(left)))
            if (
                len(left) < 2
                or _ESCAPE in left
                or overlaps
                or (left != right and left in right)
            ):
                raise ValueError(
                    f"The markers {left!r} and {right!r} cannot be escaped safely"
                )

    @property
    def formats(self) -> list[TurnFormat]:
        """All turn formats, including the fallback for unknown roles."""
        return [*self.roles.values(), self.other]

    @property
    def markers(self) -> list[str]:
        """All distinct marker strings in the template, sorted."""
        turn_markers = (
            marker for fmt in self.formats for marker in (fmt.opening, fmt.closing)
        )
        return sorted({self.beginning, self.name_end, *turn_markers})

    def escape(self, text: Column) -> Column:
        """Escape a text so that it contains no markers."""
        escaped_markers = {
            marker: marker[0] + _ESCAPE + marker[1:] for marker in self.markers
        }
        for raw, escaped in {_ESCAPE: 2 * _ESCAPE, **escaped_markers}.items():
            text = replace(text, lit(raw), lit(escaped))
        return text


def unescape(text: Column) -> Column:
    """Undo :meth:`ChatTemplate.escape`."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


INSTRUCT_TEMPLATE = ChatTemplate(
    roles={
        "system": TurnFormat("[SYS]", "[/SYS]"),
        "user": TurnFormat("[INST]", "[/INST]"),
        "assistant": TurnFormat("[REPLY]", "</s>", learn_text=True),
        "tool": TurnFormat("[TOOL]", "[/TOOL]"),
    },
    machine=RoleStateMachine(
        transitions={
            START: ["system", "user"],
            "system": ["user"],
            "user": ["assistant"],
            "assistant": ["user", "tool"],
            "tool": ["tool", "assistant"],
        },
        final=["assistant"],
    ),
)


def format_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as segments with loss flags.

    Returns one row per input row with ``conv_id``, a 1-based ``position``, ``role``, ``allowed``
    (whether the role may follow the previous one) and ``segments`` of ``text`` and ``loss``.

    A null text or role is treated as empty, and null turn numbers sort last. Ties are broken by
    role and text. Duplicate rows are kept, so they appear as out-of-order turns. Rows with a null
    ``conv_id`` form a single conversation. Other columns are ignored.
    """
    filled_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    states_df = _with_turn_states(turns.select("conv_id", "turn", *filled_cols))
    role = col("role")
    bos = when(col("position") == 1, template.beginning).otherwise("")

    def build_segment(text: Column, loss: bool) -> Column:
        return struct(text.alias("text"), lit(loss).alias("loss"))

    def build_turn(fmt: TurnFormat, opening: Column) -> Column:
        return array(
            build_segment(concat(bos, opening), False),
            build_segment(col("text"), fmt.learn_text),
            build_segment(lit(fmt.closing), fmt.learn_closing),
        )

    header = concat(
        lit(template.other.opening), template.escape(role), lit(template.name_end)
    )
    by_role = {
        name: build_turn(fmt, lit(fmt.opening)) for name, fmt in template.roles.items()
    }
    return states_df.withColumn("text", template.escape(col("text"))).select(
        "conv_id",
        "position",
        "role",
        template.machine.allows(col("state"), role).alias("allowed"),
        lookup(role, by_role, default=build_turn(template.other, header)).alias(
            "segments"
        ),
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Aggregate the output of :func:`format_turns` into one training example per conversation.

    Returns ``conv_id``, the full ``text``, its ``segments``, the state machine's ``final_state``,
    the ``first_bad_position`` if any, and the ``valid`` and ``complete`` flags. Invalid
    conversations are still formatted. Each conversation must fit in a single row.
    """
    sorted_turns = sort_array(collect_list(struct("position", "segments")))
    final_state = when(bool_and("allowed"), max_by("role", "position")).otherwise(
        REJECTED
    )
    conversations_df = (
        format_turns(turns, template)
        .groupBy("conv_id")
        .agg(
            flatten(sorted_turns["segments"]).alias("segments"),
            final_state.alias("final_state"),
            F.min(when(~col("allowed"), col("position"))).alias("first_bad_position"),
        )
    )
    return conversations_df.withColumns(
        {
            "text": array_join("segments.text", ""),
            "valid": col("final_state") != REJECTED,
            "complete": col("final_state").isin(*template.machine.final),
        }
    )


def parse_turns(text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""

    def regex_union(markers: Iterable[str]) -> str:
        return "|".join(map(re.escape, markers))

    role_by_opening = {fmt.opening: name for name, fmt in template.roles.items()}
    header = f"{re.escape(template.other.opening)}(.*?){re.escape(template.name_end)}"
    closings = regex_union(fmt.closing for fmt in template.formats)
    pattern = lit(
        f"(?s)(?:({regex_union(role_by_opening)})|{header})(.*?)(?:{closings})"
    )
    captures = (
        regexp_extract_all(text, pattern, group).alias(field)
        for group, field in enumerate(["opening", "name", "text"], start=1)
    )
    return transform(
        arrays_zip(*captures),
        lambda turn: struct(
            lookup(
                turn["opening"], role_by_opening, default=unescape(turn["name"])
            ).alias("role"),
            unescape(turn["text"]).alias("text"),
        ),
    )


def extract_loss_text(segments: Column) -> Column:
    """Concatenate and unescape the text of all segments that count towards the loss."""
    return unescape(
        array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )


def _with_turn_states(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position`` and the state machine's ``state`` before that turn."""
    # Break ties by input partition id so that even exact duplicates are spread across tasks.
    df = turns.withColumns(
        {"unnumbered": isnull("turn"), "origin": spark_partition_id()}
    )
    series = Series.measured(
        turns, ["conv_id"], ["unnumbered", "turn", "role", "text", "origin"]
    )
    df, window = series.cut(df), series.window()
    position = row_number().over(window).cast("long")
    state = lag("role").over(window)
    if series.split:
        df = enrich(
            df, _compute_slice_start_states(df), series.piece_keys, null_safe=True
        )
        position += zeroifnull("turns_before")
        state = coalesce(state, "state_before")
    return df.withColumns({"position": position, "state": coalesce(state, lit(START))})


def _compute_slice_start_states(sliced_df: DataFrame) -> DataFrame:
    """Return the turn offset and state of each conversation that continues into a new slice.

    The result has at most one row per slice.
    """
    slice_stats_df = sliced_df.groupBy("conv_id", PARTITION_ID_COL).agg(
        count("*").alias("turns"), max_by("role", ROW_ID_COL).alias("last_role")
    )
    window = Window.partitionBy("conv_id").orderBy(PARTITION_ID_COL)
    return slice_stats_df.select(
        "conv_id",
        PARTITION_ID_COL,
        (F.sum("turns").over(window) - col("turns")).alias("turns_before"),
        lag("last_role").over(window).alias("state_before"),
    ).filter("turns_before > 0")
