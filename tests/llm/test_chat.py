"""Tests for rendering conversations from each participant's perspective. All turns are synthetic."""

import re
from itertools import groupby

from lapsewatch.llm import queries
from lapsewatch.llm.chat import TURN_END, build_chat_perspectives
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import with_conflicting_columns
from tests.rows import frame

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def trained_on(row) -> list[str]:
    return [row.text[span.start : span.end] for span in row.loss_spans]


def test_renders_each_participant_as_assistant_once(spark):
    messages = [
        ("system", "Be brief."),
        ("Ann", "Hi 👋"),
        ("Bo Li", "Tea?"),
        ("Cy", "Yes"),
        ("Ann", "Me too"),
    ]
    turns_df = frame(
        spark,
        TURNS_SCHEMA,
        *reversed([(1, i, *turn) for i, turn in enumerate(messages)]),
    )
    result = {
        row.perspective: row
        for row in build_chat_perspectives(with_conflicting_columns(turns_df)).collect()
    }
    assert result["Ann"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nHi 👋<|im_end|>\n"
        "<|im_start|>user name=Bo_Li\nTea?<|im_end|>\n"
        "<|im_start|>user name=Cy\nYes<|im_end|>\n"
        "<|im_start|>assistant\nMe too<|im_end|>\n"
    )
    assert {name: trained_on(row) for name, row in result.items()} == {
        "Ann": ["Hi 👋<|im_end|>", "Me too<|im_end|>"],
        "Bo Li": ["Tea?<|im_end|>"],
        "Cy": ["Yes<|im_end|>"],
    }


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    rows = [
        (1, None, "a", "last"),
        (1, 0, "b", None),
        (1, 0, "a", "x"),
        (1, 0, "a", "x"),
        (2, 0, "system", "alone"),
    ]
    rows += [(None, 0, None, f"stop{TURN_END}" + "y" * 500_000)]
    rendered_df = build_chat_perspectives(frame(spark, TURNS_SCHEMA, *rows))
    assert_same_rows(
        rendered_df.selectExpr(
            "conv_id", "perspective", "messages.content", "size(loss_spans)"
        ),
        [
            (1, "a", ["x", "", "last"], 2),
            (1, "b", ["x", "", "last"], 1),
            (2, None, ["alone"], 0),
            (None, "unknown", ["stop< |im_end|>" + "y" * 500_000], 1),
        ],
    )
    assert collect_rows(build_chat_perspectives(frame(spark, TURNS_SCHEMA))) == []


def test_splitting_long_conversations_preserves_all_turns_including_ties(
    spark, either_join
):
    rows = [
        (conv_id, i * (conv_id == 1), "ab"[i % 2], f"{conv_id}.{i}")
        for conv_id in (1, 2)
        for i in range(500)
    ]
    result = build_chat_perspectives(
        frame(spark, TURNS_SCHEMA, *rows), turns_per_part=20
    ).collect()
    assert max(len(row.messages) for row in result) == 20
    assert sorted(text for row in result for text in trained_on(row)) == sorted(
        row[3] + TURN_END for row in rows
    )
    sorted_parts = sorted(
        row for row in result if (row.conv_id, row.perspective) == (1, "a")
    )
    assert [message.content for row in sorted_parts for message in row.messages] == [
        row[3] for row in rows[:500]
    ]


def test_concatenated_parts_match_unsplit_rendering(spark, either_join):
    rows = [(1, i, "ab"[i % 2], str(i)) for i in range(513)]
    rows += [
        (None, i, {0: "system", 600: "late"}.get(i, "a"), str(i)) for i in range(1100)
    ]
    rows += [
        (conv_id, 0, role, str(i))
        for conv_id, role in ((2, "tied"), (3, "system"))
        for i in range(520)
    ]
    turns_df = frame(spark, TURNS_SCHEMA, *rows, (4, 0, "short", "Hi"))

    def concat_parts(rendered_df) -> dict:
        result = {}
        for row in sorted(rendered_df.collect(), key=lambda row: row.part):
            text, loss_texts = result.get((row.conv_id, row.perspective), ("", []))
            result[row.conv_id, row.perspective] = (
                text + row.text,
                loss_texts + trained_on(row),
            )
        return result

    assert concat_parts(build_chat_perspectives(turns_df)) == concat_parts(
        build_chat_perspectives(turns_df, turns_per_part=len(rows))
    )


def test_short_conversation_is_not_split_despite_turn_gaps_or_duplicates(spark):
    turns = [
        (-1, "system", "Be brief."),
        (511, "a", "Tea?"),
        (512, "b", "Yes"),
        (2**62, "a", "Here"),
    ]
    turns_df = frame(
        spark,
        TURNS_SCHEMA,
        *((1, *turn) for turn in turns),
        *((None, *turn) for turn in turns * 600),
    )
    assert_same_rows(
        build_chat_perspectives(turns_df).select(
            "conv_id", "part", "perspective", "messages.content"
        ),
        [
            (conv_id, 0, name, [text for _, _, text in turns])
            for conv_id in (1, None)
            for name in "ab"
        ],
    )


def test_parts_are_full_and_ordered_despite_turn_gaps(
    spark, either_join, as_if_tables_were_large
):
    rows = [
        (conv_id, i * 10**9 if i < 49 else None, "a", str(i))
        for conv_id in (1, None)
        for i in range(50)
    ]
    rendered_df = build_chat_perspectives(
        frame(spark, TURNS_SCHEMA, *rows * 2), turns_per_part=20
    )
    texts = list(map(str, range(50)))
    assert_same_rows(
        rendered_df.select("conv_id", "part", "messages.content"),
        [
            (conv_id, part, texts[20 * part : 20 * part + 20])
            for conv_id in (1, None)
            for part in range(3)
        ],
    )


def test_rendered_text_round_trips_to_source_conversation(spark, data_dir, plan_of):
    turns = sorted(collect_rows(queries.read_table(spark, data_dir, "conversations")))
    conv_turns = {
        conv_id: [turn[2:] for turn in group]
        for conv_id, group in groupby(turns, lambda turn: turn[0])
    }
    rendered_df = queries.chat_perspectives(spark, data_dir)
    assert not re.search("Python|Arrow|Pandas", plan_of(rendered_df))
    for row in (result := rendered_df.collect()):
        parsed = re.findall(
            r"<\|im_start\|>(\w+)(?: name=(\S+))?\n(.*?)<\|im_end\|>\n",
            row.text,
            re.DOTALL,
        )
        speaker_by_role = {"system": "system", "assistant": row.perspective}
        assert [
            (speaker_by_role.get(role, name), text) for role, name, text in parsed
        ] == conv_turns[row.conv_id]
        assert trained_on(row) == [
            text + TURN_END
            for role, text in conv_turns[row.conv_id]
            if role == row.perspective
        ]
    expected = {(conv_id, role) for conv_id, _, role, _ in turns if role != "system"}
    assert sorted((row.conv_id, row.perspective) for row in result) == sorted(expected)
