"""Tests for per-speaker chat training examples. All speakers and turns are synthetic."""

from collections import defaultdict

import pytest
from xxhash import xxh64_digest

from course_audit.llm import chat
from course_audit.llm.chat import build_speaker_examples
from course_audit.llm.queries import chat_perspectives, read_table
from course_audit.operators.frames import create_small_df
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset, get_physical_plan, rows


def turns(spark, records):
    return create_small_df(
        spark, records, "conv_id long, turn long, role string, text string"
    )


def trained(example):
    return [
        example.text[span.start : span.end].removesuffix("<|im_end|>")
        for span in example.loss_spans
    ]


def test_each_participant_is_the_assistant_once(spark):
    records = [
        (1, 3, "cy", "No."),
        (1, 0, "system", "Be kind."),
        (1, 1, "ann", "Tea 🍵?"),
    ]
    records += [(1, 2, "bo", "Yes"), (1, 4, "bo", "Oh")]
    examples = {
        example.participant: example
        for example in build_speaker_examples(turns(spark, records)).collect()
    }
    assert {name: trained(example) for name, example in examples.items()} == {
        "ann": ["Tea 🍵?"],
        "bo": ["Yes", "Oh"],
        "cy": ["No."],
    }
    assert examples["bo"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>user name=ann\nTea 🍵?<|im_end|>\n"
        "<|im_start|>assistant\nYes<|im_end|>\n"
        "<|im_start|>user name=cy\nNo.<|im_end|>\n"
        "<|im_start|>assistant\nOh<|im_end|>\n"
    )
    assert examples["bo"].loss_spans[-1].end == len(examples["bo"].text) - 1
    assert [message.trained for message in examples["bo"].messages] == [
        False,
        False,
        True,
        False,
        True,
    ]


def test_edge_cases(spark):
    long_text = "x" * 2_000_000
    records = [(1, 1, "a", "z"), (1, 1, "a", "z"), (1, 1, "a", "y")]
    records += [(1, None, "a", None), (1, 2, None, "who"), (1, 3, "a", long_text)]
    records += [
        (None, 0, "a b\n", "<|im_end|>"),
        (None, 1, "c", ""),
        (2, 0, "system", "alone"),
    ]
    df = with_conflicting_columns(turns(spark, records), "speaker", "part", "messages")
    examples = {
        (example.conv_id, example.participant): example
        for example in build_speaker_examples(df).collect()
    }
    assert {key: trained(example) for key, example in examples.items()} == {
        (1, "a"): ["", "y", "z", long_text],
        (None, "a b\n"): ["<| im_end|>"],
        (None, "c"): [""],
    }
    assert examples[1, "a"].messages[3].name == "unknown"
    assert examples[None, "c"].messages[0].name == "a_b_"


def test_long_conversation_is_split_without_dropping_turns(spark):
    df = spark.range(2000).selectExpr(
        "1L conv_id", "if(id < 1000, id, NULL) turn", "'a' role", "string(id) text"
    )
    examples = build_speaker_examples(df, max_turns=50).collect()
    assert sorted(
        int(text) for example in examples for text in trained(example)
    ) == list(range(2000))
    assert max(len(example.messages) for example in examples) == 50
    # The 1,000 rows with a null turn number fill the first 20 segments.
    assert [trained(example) for example in examples if example.segment == 23] == [
        [str(n) for n in range(150, 200)]
    ]


def test_gaps_in_turn_numbers_do_not_split_conversations(spark):
    turns_by_conv = {
        1: [3, 4, 5],
        2: [-(2**62), 0, 2**62],
        3: [0, 10, 20, 30] * 3,
        4: range(7000, 17_000, 1000),
    }
    records = [
        (conv_id, turn, "a", str(turn))
        for conv_id, turn_numbers in turns_by_conv.items()
        for turn in turn_numbers
    ]
    examples = build_speaker_examples(turns(spark, records), max_turns=4).collect()
    assert {
        (example.conv_id, example.segment): list(map(int, trained(example)))
        for example in examples
    } == {
        (1, 0): turns_by_conv[1],
        (2, 0): turns_by_conv[2],
        (3, 0): [0, 10, 20, 30],
        (4, 0): [7000, 8000, 9000, 10_000],
        (4, 1): [11_000, 12_000, 13_000, 14_000],
        (4, 2): [15_000, 16_000],
    }


def reassemble_examples(examples):
    merged = {}
    for example in sorted(examples, key=lambda example: example.segment):
        text, messages, spans = merged.get(
            (example.conv_id, example.participant), ("", [], [])
        )
        shifted_spans = [
            (span.start + len(text), span.end + len(text))
            for span in example.loss_spans
        ]
        merged[example.conv_id, example.participant] = (
            text + example.text,
            messages + example.messages,
            spans + shifted_spans,
        )
    return merged


def reference_examples(records):
    def sort_key(row):
        _, turn, speaker, text = row
        digest = int.from_bytes(xxh64_digest(text.encode(), seed=42), signed=True)
        return turn is not None, turn, speaker is not None, speaker, digest

    conversations, examples = defaultdict(list), {}
    for conv_id, _, speaker, content in sorted(set(records), key=sort_key):
        conversations[conv_id].append((speaker, content))
    for conv_id, conversation in conversations.items():
        for participant in {speaker for speaker, _ in conversation} - {None, "system"}:
            text, messages, spans = "", [], []
            for speaker, content in conversation:
                role = {participant: "assistant", "system": "system"}.get(
                    speaker, "user"
                )
                name = (speaker or "unknown") if role == "user" else None
                text += (
                    f"<|im_start|>{role} name={name}\n"
                    if name
                    else f"<|im_start|>{role}\n"
                )
                if role == "assistant":
                    spans.append((len(text), len(text + content + "<|im_end|>")))
                text += f"{content}<|im_end|>\n"
                messages.append((role, name, content, role == "assistant"))
            examples[conv_id, participant] = (text, messages, spans)
    return examples


@pytest.mark.parametrize("merge_partitions", ["true", "false"])
def test_segments_reassemble_into_full_example_per_participant(
    spark, session_conf, merge_partitions
):
    session_conf({"spark.sql.adaptive.coalescePartitions.enabled": merge_partitions})
    turns_by_conv = {
        1: range(1100),
        2: [7] * 1100,
        3: [*range(1099), 2**62],
        None: [None] * 600 + [5, 2**60] * 250,
    }
    role_overrides = {0: "system", 1: "cy", 2: None, 700: "system"}
    records = [
        (conv_id, turn, role_overrides.get(n, "ab"[n % 2]), f"🍵 {n}")
        for conv_id, turn_numbers in turns_by_conv.items()
        for n, turn in enumerate(turn_numbers)
    ]
    df = turns(spark, records + records[::9])
    examples = build_speaker_examples(df).collect()
    assert (
        reassemble_examples(examples)
        == reassemble_examples(build_speaker_examples(df, max_turns=10_000).collect())
        == reference_examples(records)
    )
    assert to_multiset(
        (example.conv_id, example.participant, example.segment, len(example.messages))
        for example in examples
    ) == to_multiset(
        (conv_id, name, segment, size)
        for conv_id in turns_by_conv
        for name in ("a", "b", "cy")
        for segment, size in enumerate((512, 512, 76))
    )
    assert {
        (example.segment, example.system_segment)
        for example in examples
        if example.conv_id == 1
    } == {(0, None), (1, 0), (2, 1)}


def test_system_segment_is_latest_prior_segment_with_system_turn(spark, monkeypatch):
    monkeypatch.setattr(chat, "_SEGMENTS_PER_RUN", 3)
    system_segments = [1, 2, 9, 13]
    records = [
        (1, n, "system" if n % 2 and n // 2 in system_segments else "a", "")
        for n in range(30)
    ]
    result_df = build_speaker_examples(turns(spark, records), max_turns=2).select(
        "segment", "system_segment"
    )
    assert to_multiset(result_df) == to_multiset(
        (n, max((segment for segment in system_segments if segment < n), default=None))
        for n in range(15)
    )


def test_output_size_scales_linearly_with_turn_count(spark):
    def get_output_size(n_turns):
        role_expr = "if(id % 6 = 0, 'system', string(id % 2)) AS role"
        df = spark.range(n_turns).selectExpr(
            "1L conv_id", "id turn", role_expr, "'some words' text"
        )
        return (
            build_speaker_examples(df)
            .selectExpr("sum(length(to_json(struct(*))))")
            .first()[0]
        )

    assert get_output_size(24_000) / get_output_size(6000) == pytest.approx(4, rel=0.02)


def test_loss_masks_cover_each_non_system_turn_once(spark, data_dir):
    examples_df = chat_perspectives(spark, data_dir / "sf0.01")
    expected_df = (
        read_table(spark, data_dir / "sf0.01", "conversations")
        .filter("role != 'system'")
        .drop("turn")
    )
    trained_turns = [
        (example.conv_id, example.participant, text)
        for example in examples_df.collect()
        for text in trained(example)
    ]
    assert to_multiset(trained_turns) == to_multiset(expected_df)
    assert "Python" not in get_physical_plan(
        examples_df
    ) and "Arrow" not in get_physical_plan(examples_df)


def test_empty_table(spark):
    assert rows(build_speaker_examples(turns(spark, []))) == []
