"""All conversations in this file are synthetic test data."""

import random
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql.functions import spark_partition_id

from tablecraft.llm.chat import (
    INSTRUCT_TEMPLATE,
    REJECTED,
    START,
    TurnFormat,
    format_conversations,
    format_turns,
)
from tablecraft.llm.jobs import conversation_digests
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    session_settings,
    get_forced_split_settings,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "-": None}


def test_loss_mask_includes_only_assistant_text(table):
    rows = [(1, 1, "assistant", "a\\b</s>"), (1, 0, "user", "[INST]?")]
    formatted_df = format_conversations(table(rows, TURNS_SCHEMA))
    (conversation,) = formatted_df.collect()
    assert conversation.text == r"<s>[INST][\INST]?[/INST][REPLY]a\\b<\/s></s>"
    assert [segment.text for segment in conversation.segments if segment.loss] == [
        r"a\\b<\/s>"
    ]
    assert not any(
        operator in get_physical_plan(formatted_df)
        for operator in ("Python", "Pandas", "Arrow")
    )


def test_state_machine_stays_rejected_after_invalid_transition(table):
    role_sequences = ["suaua", "uatta", "uau", "au", "uuaua", "uas", "u-a"]
    rows = [
        (conv_id, i, ROLES[code], "")
        for conv_id, sequence in enumerate(role_sequences)
        for i, code in enumerate(sequence)
    ]
    formatted_df = format_conversations(table(rows, TURNS_SCHEMA))
    assert_rows(
        formatted_df.select(
            "conv_id", "final_state", "first_bad_position", "valid", "complete"
        ),
        [
            (0, "assistant", None, True, True),
            (1, "assistant", None, True, True),
            (2, "user", None, True, False),
            *(
                (conv_id, REJECTED, position, False, False)
                for conv_id, position in [(3, 1), (4, 2), (5, 3), (6, 2)]
            ),
        ],
    )


def plain_conversation(turns):
    """Run the state machine and build the segments in pure Python, as a reference implementation."""
    state = START
    first_bad_position = None
    segments = []
    markers = ("\\", *INSTRUCT_TEMPLATE.markers)
    for position, (role, text) in enumerate(turns, start=1):
        state = (
            role
            if role in INSTRUCT_TEMPLATE.machine.transitions.get(state, ())
            else REJECTED
        )
        first_bad_position = first_bad_position or (
            position if state == REJECTED else None
        )
        turn_format = INSTRUCT_TEMPLATE.roles.get(
            role, TurnFormat(f"[ROLE]{role}[/ROLE]", "[/TURN]")
        )
        escaped = (
            char + "\\" * text.startswith(markers, i) for i, char in enumerate(text)
        )
        segments += [
            ("<s>" * (position == 1) + turn_format.opening, False),
            ("".join(escaped), role == "assistant"),
            (turn_format.closing, False),
        ]
    return segments, state, first_bad_position


def test_all_short_role_sequences_match_reference(table):
    rng = random.Random(4)
    fragments = [*INSTRUCT_TEMPLATE.markers, "\\", "[", "<", "s>", "é "]
    roles = [*INSTRUCT_TEMPLATE.roles, "narrator"]
    conversations = [
        [
            (role, "".join(rng.choices(fragments, k=rng.randrange(5))))
            for role in sequence
        ]
        for length in range(1, 5)
        for sequence in product(roles, repeat=length)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    formatted_rows = (
        format_conversations(table(rows[::-1], TURNS_SCHEMA))
        .orderBy("conv_id")
        .collect()
    )
    actual = [
        (row.segments, row.final_state, row.first_bad_position)
        for row in formatted_rows
    ]
    assert actual == [*map(plain_conversation, conversations)]


def test_template_can_include_closing_marker_in_loss_mask(table):
    assistant_format = TurnFormat(
        "<|bot|>", "<|end|>", learn_text=True, learn_closing=True
    )
    template = replace(INSTRUCT_TEMPLATE, roles={"assistant": assistant_format})
    (row,) = format_conversations(
        table([(1, 0, "assistant", "hi")], TURNS_SCHEMA), template
    ).collect()
    assert [*map(tuple, row.segments)] == [
        ("<s><|bot|>", False),
        ("hi", True),
        ("<|end|>", True),
    ]


@pytest.mark.parametrize("opening", ["##", "[INST]", "[INST]!", "x", "<\\>"])
def test_rejects_markers_vulnerable_to_injection(opening):
    with pytest.raises(ValueError):
        replace(INSTRUCT_TEMPLATE, other=TurnFormat(opening, "[/TURN]"))


@pytest.mark.parametrize("max_series_rows", [7, 10_000])
def test_arbitrary_turns_round_trip(spark, table, tmp_path, max_series_rows):
    rng = random.Random(5)
    fragments = [
        *INSTRUCT_TEMPLATE.markers,
        "\\",
        "[",
        "<",
        "INST]",
        "/s>",
        "\n",
        "🙂",
        "$1",
        "%s",
        " ",
    ]

    def generate_turn_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conv_ids = [1, 1, 1, 2, 3, None]
    turns = [*range(9), None]
    roles = [*ROLES.values(), "[/ROLE]"]
    rows = [
        (*map(rng.choice, (conv_ids, turns, roles)), generate_turn_text())
        for _ in range(150)
    ]
    rows += [
        *rows[:20],
        (4, 0, "assistant", None),
        (5, 0, "assistant", "long </s> " * 50_000),
    ]
    table(rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS position", "2 AS state"
    ).write.parquet(f"{tmp_path}/conversations.parquet")
    with session_settings(spark, get_forced_split_settings(max_series_rows)):
        digests_df = conversation_digests(spark, str(tmp_path)).drop("formatted_chars")
        assert_matches_sql(digests_df, "turn_digests", tmp_path)


@pytest.mark.parametrize(
    "turn, allowed", [("id", 3_000), ("0", 1)], ids=["numbered", "copies"]
)
def test_large_conversation_is_spread_across_partitions(
    spark, many_slices, turn, allowed
):
    turns = spark.range(3_000, numPartitions=8).selectExpr(
        "1 AS conv_id",
        f"{turn} AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "'' text",
    )
    formatted_pdf = (
        format_turns(turns).withColumn("task", spark_partition_id()).toPandas()
    )
    assert sorted(formatted_pdf.position) == list(range(1, 3_001))
    assert formatted_pdf.allowed.sum() == allowed
    assert formatted_pdf.task.nunique() > 3


def test_empty_input_returns_no_conversations(table):
    assert format_conversations(table([], TURNS_SCHEMA)).collect() == []
