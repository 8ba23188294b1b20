"""Build chat training examples from multi-speaker dialogues using Spark SQL expressions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from course_audit.llm.texts import null_to_empty
from course_audit.operators.frames import evaluate_once
from course_audit.operators.joins import fan_out, skew_join
from course_audit.operators.ranking import sort_distinct
from course_audit.workspace import materialize

# ChatML message delimiters.
MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"

# Running aggregates over a dialogue are computed within runs of this many segments, then across runs.
_SEGMENTS_PER_RUN = 4096


def build_speaker_examples(
    turns: DataFrame,
    speaker: str = "role",
    system_speaker: str = "system",
    max_turns: int = 512,
) -> DataFrame:
    """Build one example per dialogue and participant, with that participant as the assistant.

    `turns` must have `conv_id`, `turn`, `text` and the column named by `speaker`. The output has `conv_id`,
    `segment`, `participant`, `system_segment`, `messages` (`role`, `name`, `content`, `trained`), the rendered
    ChatML `text`, and `loss_spans`: the [`start`, `end`) code point ranges of `text` to train on. The spans
    cover the participant's own message content and end delimiters. Other speakers appear as named users.
    `system_speaker` gets the system role and is not a participant.

    Each example is split into segments of up to `max_turns` turns, one row each, numbered from 0. Every
    participant gets every segment, including those in which they do not speak. Concatenating the segments in
    order reproduces the full example, once each span is offset by the length of the preceding segments' text.
    `system_segment` is the most recent earlier segment with a system turn, or null. Following these references
    back visits every such segment.

    Turns are ordered by turn number and speaker (nulls first), then by the `xxhash64` of their text. Duplicate
    rows count once. Null text is treated as empty, a null speaker becomes the user `unknown` and is not a
    participant, and rows with a null `conv_id` form a single dialogue. ChatML delimiters inside a text are
    escaped by inserting a space. Other columns are ignored, and empty input returns no rows.
    """
    text = null_to_empty("text")
    key = F.struct(
        "turn", F.col(speaker).alias("speaker"), F.xxhash64(text).alias("digest")
    )
    keyed_turns = turns.select(
        F.struct("conv_id").alias("dialogue"), key.alias("key"), text.alias("text")
    )
    # Only the step that collects each segment's turns needs the text; everything else uses the keys.
    segmented_keys = materialize(_assign_segments(keyed_turns.drop("text"), max_turns))
    segment_turns = (
        skew_join(
            keyed_turns,
            materialize(segmented_keys.filter("segment > 0"), narrow=True),
            ["dialogue", "key"],
            "left",
        )
        .fillna(0, "segment")
        .groupBy("dialogue", "segment")
        .agg(F.sort_array(F.collect_set(F.struct("key.*", "text"))).alias("turns"))
    )
    participants = segmented_keys.select(
        "dialogue", F.col("key.speaker").alias("participant")
    ).distinct()
    participants = participants.filter(F.col("participant") != system_speaker)
    participant_segments = fan_out(
        _build_segment_table(segmented_keys, system_speaker), participants, "dialogue"
    )

    messages = F.transform(
        "turns", lambda turn: _build_message(turn, F.col("participant"), system_speaker)
    )
    end_offsets = F.aggregate(
        "rendered",
        F.array(F.lit(0)),
        lambda acc, x: F.array_append(acc, _last_element(acc) + F.length(x)),
    )
    return (
        segment_turns.join(participant_segments, ["dialogue", "segment"])
        .withColumn("messages", evaluate_once(messages))
        .withColumn("rendered", evaluate_once(F.transform("messages", _render_message)))
        .withColumn("ends", evaluate_once(end_offsets))
        .select(
            "dialogue.conv_id",
            "segment",
            "participant",
            "system_segment",
            "messages",
            F.array_join("rendered", "").alias("text"),
            _loss_spans(F.col("messages"), F.col("ends")).alias("loss_spans"),
        )
    )


def _assign_segments(keys: DataFrame, max_turns: int) -> DataFrame:
    """Assign each distinct `key` a `segment`: its rank within the `dialogue`, integer-divided by `max_turns`.

    Keys are sorted into buckets so that no single task has to rank an entire dialogue. A key's rank is the
    row count of the preceding buckets plus its offset in its own bucket. The buckets are materialized
    because their boundaries vary between executions.
    """
    position_cols = {
        "bucket": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    sorted_keys = materialize(
        sort_distinct(keys, "dialogue").withColumns(position_cols)
    )
    bucket_offset = F.sum("size").over(
        Window.partitionBy("dialogue").orderBy("bucket")
    ) - F.col("size")
    buckets = sorted_keys.groupBy("dialogue", "bucket").agg(
        F.count("*").alias("size"), F.min("place").alias("first")
    )
    with_offsets = skew_join(
        sorted_keys, buckets.withColumn("before", bucket_offset), ["dialogue", "bucket"]
    )
    return with_offsets.selectExpr(
        "dialogue", "key", f"(before + place - first) DIV {max_turns:d} AS segment"
    )


def _build_segment_table(segmented_keys: DataFrame, system_speaker: str) -> DataFrame:
    """Return one row per `dialogue` and `segment`, with its `system_segment`."""
    segment_if_system = F.max(
        F.when(F.col("key.speaker") == system_speaker, F.col("segment"))
    ).alias("briefing")
    run = F.expr(f"segment DIV {_SEGMENTS_PER_RUN:d}")
    segments = (
        segmented_keys.groupBy("dialogue", "segment")
        .agg(segment_if_system)
        .withColumn("run", run)
    )

    def previous_system_segment(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("briefing").over(window)

    runs = segments.groupBy("dialogue", "run").agg(F.max("briefing").alias("briefing"))
    inherited = runs.select(
        "dialogue", "run", previous_system_segment("run", "dialogue").alias("inherited")
    )
    latest = F.coalesce(
        previous_system_segment("segment", "dialogue", "run"), "inherited"
    )
    return segments.join(inherited, ["dialogue", "run"]).select(
        "dialogue", "segment", latest.alias("system_segment")
    )


def _build_message(turn: Column, participant: Column, system_speaker: str) -> Column:
    is_assistant = turn["speaker"].eqNullSafe(participant)
    is_system = turn["speaker"].eqNullSafe(system_speaker)
    name = F.regexp_replace(
        F.coalesce(turn["speaker"], F.lit(UNKNOWN_SPEAKER)), r"[\s<|>]", "_"
    )
    return F.struct(
        F.when(is_assistant, "assistant")
        .when(is_system, "system")
        .otherwise("user")
        .alias("role"),
        F.when(~is_assistant & ~is_system, name).alias("name"),
        F.replace(turn["text"], F.lit("<|im_"), F.lit("<| im_")).alias("content"),
        is_assistant.alias("trained"),
    )


def _render_message(message: Column) -> Column:
    header = F.concat_ws(" name=", message["role"], message["name"])
    return F.concat(
        F.lit(MESSAGE_START),
        header,
        F.lit("\n"),
        message["content"],
        F.lit(MESSAGE_END + "\n"),
    )


def _loss_spans(messages: Column, end_offsets: Column) -> Column:
    def build_span(message: Column, index: Column) -> Column:
        end = end_offsets[index + 1] - len("\n")
        start = end - len(MESSAGE_END) - F.length(message["content"])
        return F.when(
            message["trained"], F.struct(start.alias("start"), end.alias("end"))
        )

    return F.array_compact(F.transform(messages, build_span))


def _last_element(values: Column) -> Column:
    return F.element_at(values, -1)
