"""Tests for turn order validation and round-trip chat formatting. All turns are synthetic."""

import random

import pytest

from shutterhouse.frames import create_local_df
from shutterhouse.llm.chat import ChatTemplate, chat_segments, format_chats
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns

DDL = "conv_id bigint, turn bigint, role string, text string"
PIPE_TEMPLATE = ChatTemplate(
    turn_start="<|start|>", text_start="<|sep|>", turn_end="<|end|>"
)


def test_loss_mask_covers_only_assistant_text(spark):
    turns_df = create_local_df(
        spark, [(1, 1, "assistant", "🙂 </turn>"), (1, 0, "user", "hi")], DDL
    )
    expected_text = (
        "<turn>user<says>hi</turn>\n<turn>assistant<says>🙂 <\\/turn></turn>\n"
    )
    assert collect_sorted_rows(format_chats(turns_df)) == [
        (1, 0, 1, expected_text, [{"start": 47, "end": 57}], 0, True)
    ]
    segments_df = chat_segments(turns_df, ChatTemplate(loss_on_turn_end=True))
    assert collect_sorted_rows(segments_df.select("segments.loss")) == [
        ([False] * 3,),
        ([False, True, True],),
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), PIPE_TEMPLATE])
def test_round_trip_preserves_injected_markers(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.markers,
        *"\\\n<>|/$é",
        *(m[:3] for m in template.markers),
        "turn>",
        "\\\\",
    ]
    roles = ["user", "assistant", template.text_start]
    messages = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=n % 7)))
        for n in range(900)
    ]
    messages.append(("assistant", "long " * 300_000))
    turns_df = create_local_df(
        spark, [(1, 3 * n - 50, *turn) for n, turn in enumerate(messages)], DDL
    )
    parts = collect_sorted_rows(
        format_chats(turns_df, template, 64),
        "part",
        "formatted",
        "loss_spans",
        "n_parts",
    )
    assert [part[0] for part in parts] == list(range(parts[0][-1]))
    assert template.parse("".join(part[1] for part in parts)) == messages
    loss_texts = [
        text[s["start"] : s["end"]] for _, text, spans, _ in parts for s in spans
    ]
    assert list(map(template.unescape, loss_texts)) == [
        t for role, t in messages if role == "assistant"
    ]


@pytest.mark.parametrize("turns_per_part", [2, 256])
def test_validates_turn_order_across_block_boundaries(spark, turns_per_part):
    rng = random.Random(1)
    template = ChatTemplate()
    initial_roles = ("system", "user")
    chats = [
        rng.choices(["system", "user", "assistant", "tool", "?"], k=9)
        for _ in range(60)
    ]
    rows = [
        (conv_id, pos, role, "")
        for conv_id, roles in enumerate(chats)
        for pos, role in enumerate(roles)
    ]
    expected = [
        (
            conv_id,
            pos,
            role
            in (
                template.next_roles.get(chats[conv_id][pos - 1], ())
                if pos
                else initial_roles
            ),
        )
        for conv_id, pos, role, _ in rows
    ]
    result_df = chat_segments(
        create_local_df(spark, rows, DDL), template, turns_per_part
    )
    assert collect_sorted_rows(result_df, "conv_id", "position", "in_order") == expected


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, None, None, "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", None),
        (1, 0, "user", "b"),
    ]
    turns_df = with_conflicting_columns(
        create_local_df(spark, [*rows, (None, 0, "user", "")], DDL), "part", "block"
    )
    parts = collect_sorted_rows(
        format_chats(turns_df, turns_per_part=2), "part", "formatted", "n_out_of_order"
    )
    assert [
        (ChatTemplate().parse(text), n_out_of_order)
        for _, text, n_out_of_order in parts
    ] == [
        ([("user", ""), ("user", "b")], 1),
        ([("user", "b")], 1),
        ([("", "last")], 1),
    ]
    assert format_chats(create_local_df(spark, [], DDL)).isEmpty()


@pytest.mark.parametrize("marker", ["#", "##", "<turn>", "a\\b", ">x"])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(turn_end=marker)
