"""Tests for chat event replay and chat template round trips. All chat turns are synthetic."""

import random
import re

import pyarrow.parquet as pq
import pytest

from afterbill import Journal
from afterbill.llm import chat
from afterbill.llm.chat import (
    ChatTemplate,
    replay_events,
    format_conversations,
    extract_masked_texts,
    parse_turns,
    render_conversations,
)
from afterbill.llm.cli import main
from tests.llm.corpus import create_df, get_physical_plan, table, with_colliding_columns

EVENTS_SCHEMA = (
    "conv_id long, seq long, message_id long, kind string, role string, text string"
)
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(
    params=[chat.MAX_WHOLE_BYTES, 2_000, 0],
    ids=["none_huge", "long_ones_huge", "all_huge"],
)
def any_layout(request, monkeypatch, as_if_huge):
    monkeypatch.setattr(chat, "MAX_WHOLE_BYTES", request.param)


def replay(events):
    """Apply one conversation's events sequentially and return its final messages."""
    messages = {}
    for _, _, message_id, kind, role, text in sorted(set(events)):
        message = messages.setdefault(
            message_id, {"role": None, "text": "", "deleted": False, "abandoned": False}
        )
        message["role"] = role or message["role"]
        if kind == "delta":
            message["text"] += text
        else:
            message.update(text=text, deleted=kind == "delete")
        if kind == "regenerate":
            for later_id in list(messages)[list(messages).index(message_id) + 1 :]:
                messages[later_id]["abandoned"] = True
    return [
        (msg["role"], msg["text"])
        for msg in messages.values()
        if not msg["deleted"] and not msg["abandoned"]
    ]


def collect_final_messages(spark, events):
    messages_by_conv = {}
    for row in (
        replay_events(with_colliding_columns(create_df(spark, events, EVENTS_SCHEMA)))
        .orderBy("turn")
        .collect()
    ):
        assert row.turn == len(messages_by_conv.setdefault(row.conv_id, []))
        messages_by_conv[row.conv_id].append((row.role, row.text))
    return messages_by_conv


def test_replay_matches_reference_with_unordered_duplicate_and_skewed_events(
    spark, any_layout
):
    rng, logs = random.Random(11), {}
    for conv_id, num_events in [(None, 400), *((i, 12) for i in range(30))]:
        kinds = rng.choices(
            ["message", "delta", "edit", "regenerate", "delete"],
            [3, 9, 2, 1, 1],
            k=num_events,
        )
        logs[conv_id] = [
            (
                conv_id,
                seq,
                seq // 3 - rng.randrange(3),
                kind,
                rng.choice([None, "user", "assistant"]),
                f"{seq};",
            )
            for seq, kind in enumerate(kinds)
        ]
    events = [event for log in logs.values() for event in log + log[::5]]
    rng.shuffle(events)
    assert collect_final_messages(spark, events) == {
        conv_id: replay(log) for conv_id, log in logs.items() if replay(log)
    }


def test_replay_handles_nulls_ties_and_unknown_event_kinds(spark, any_layout):
    events = [
        (1, None, 7, "message", "user", "last"),
        (1, 1, None, "delta", None, "b"),
        (1, 1, None, "delta", None, "a"),
        (1, 1, None, "message", "assistant", None),
        (1, 2, None, "delta", None, None),
        (1, 3, None, "typing", "user", "ignored"),
        (1, 4, 8, None, "user", "ignored"),
        (2, 1, 1, "delete", None, None),
    ]
    assert collect_final_messages(spark, events) == {
        1: [("assistant", "ab"), ("user", "last")]
    }


def test_render_produces_escaped_text_and_loss_mask(spark, any_layout):
    turns = [
        (1, None, "assistant", r"😀 </s> <\/s> \n"),
        (1, 5, None, None),
        *[(1, 0, "user", "[INST]")] * 2,
    ]
    result_df = render_conversations(
        with_colliding_columns(create_df(spark, turns, TURNS_SCHEMA))
    )
    ((_, part, formatted, (span,)),) = result_df.collect()
    user_turn = r"[ROLE]user[/ROLE][\INST]</s>"
    answer = r"😀 <\/s> <\\/s> \n"
    assert (part, formatted) == (
        0,
        f"{user_turn}{user_turn}[ROLE][/ROLE]</s>[ROLE]assistant[/ROLE]{answer}</s>",
    )
    assert formatted[span.start : span.start + span.length] == answer
    assert not re.search("Python|Arrow", get_physical_plan(result_df))


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|a|>", "<|b|>", "<|end|>", ("[INST]",))]
)
def test_adversarial_texts_round_trip_through_size_limited_parts(
    spark, any_layout, template
):
    rng = random.Random(12)
    fragments = [
        "</s>",
        "[ROLE]",
        "[/ROLE]",
        "[INST]",
        "<|end|>",
        "<|b|>",
        "<",
        "[",
        "\\",
        "/s>",
        "INST]",
        "$1",
        "\n",
        "é",
    ]
    turns = [
        (
            rng.choice(["user", "assistant", "[/ROLE]<|b|>"]),
            "".join(rng.choices(fragments, k=rng.randrange(9))),
        )
        for _ in range(300)
    ]
    turns.append(("assistant", "long </s>" * 20_000))
    turns_df = create_df(
        spark, [(None, i, *turn) for i, turn in enumerate(turns)], TURNS_SCHEMA
    )
    parts = (
        render_conversations(turns_df, template, part_chars=500)
        .withColumn("turns", parse_turns("formatted", template))
        .withColumn("masked", extract_masked_texts("formatted", "loss_spans", template))
        .orderBy("part")
        .collect()
    )
    assert [turn for part in parts for turn in part.turns] == turns
    assert [text for part in parts for text in part.masked] == [
        text for role, text in turns if role == "assistant"
    ]
    assert all(
        len(part.formatted) < 650 and "[INST]" not in part.formatted
        for part in parts[:-1]
    )


def test_formatting_events_matches_rendering_final_messages(spark, any_layout):
    kinds = ["message", "delta", "regenerate", "delta", "edit"]
    long_log = [
        (1, seq, seq // 4, kinds[seq % 5], "assistant", f"</s>{seq}")
        for seq in range(60)
    ]
    short_log = [(None, *event[1:]) for event in long_log[:9]]
    messages = [
        (log[0][0], turn, *message)
        for log in (long_log, short_log)
        for turn, message in enumerate(replay(log))
    ]
    actual_df = format_conversations(
        create_df(spark, long_log + short_log, EVENTS_SCHEMA), part_chars=200
    )
    expected_df = render_conversations(
        create_df(spark, messages, TURNS_SCHEMA), part_chars=200
    )
    assert sorted(actual_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )


def test_replay_and_rendering_share_one_shuffle(spark):
    result_df = format_conversations(
        create_df(spark, [(1, 1, 1, "message", "user", "hello")], EVENTS_SCHEMA)
    )
    assert get_physical_plan(result_df).count("Exchange hashpartitioning") == 1
    assert not re.search("Python|Arrow", get_physical_plan(result_df))


@pytest.mark.parametrize("job", ["rendered_conversations", "formatted_chat_logs"])
def test_cli_formats_turns_and_event_logs(spark, tmp_path, job):
    events = [(1, 1, 9, "message", "assistant", "he"), (1, 2, 9, "delta", None, "llo")]
    pq.write_table(table(events, EVENTS_SCHEMA), tmp_path / "chat_events.parquet")
    pq.write_table(
        table([(1, 0, "assistant", "hello")], TURNS_SCHEMA),
        tmp_path / "conversations.parquet",
    )
    main([job, str(tmp_path), str(tmp_path / "out")], spark)
    published_df = spark.read.parquet(Journal(spark, tmp_path / "out").current(job))
    assert published_df.collect() == [
        (1, 0, "[ROLE]assistant[/ROLE]hello</s>", [(22, 5)])
    ]


def test_empty_event_log_produces_no_rows(spark):
    assert format_conversations(create_df(spark, [], EVENTS_SCHEMA)).collect() == []
    assert (
        render_conversations(
            replay_events(create_df(spark, [], EVENTS_SCHEMA))
        ).collect()
        == []
    )


@pytest.mark.parametrize("reserved", ["<<SYS>>", "[ROLE", "x", "", "\\a", "</s>"])
def test_template_rejects_unescapable_control_strings(reserved):
    with pytest.raises(ValueError, match="reversibly"):
        ChatTemplate(reserved=(reserved,))
