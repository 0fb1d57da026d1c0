"""Render a conversation once per participant, with that participant as the assistant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.algorithms.joins import skew_join
from stayledger.algorithms.ranking import with_row_number
from stayledger.functions.barriers import with_pushdown_barrier
from stayledger.llm.frames import broadcast_if_small, saved, text_or_empty

# ChatML special tokens.
MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"
# Matches the `<` of a special token, even an already escaped one, to insert a backslash after it.
SPECIAL_TOKEN_START_PATTERN = r"<(?=\\*\|im_(?:start|end)\|>)"
UNSAFE_NAME_PATTERN = r"(?U)[\s<|>%+]"


def render_chat_perspectives(
    turns: DataFrame,
    *,
    system_speakers: Sequence[str] = ("system",),
    turns_per_part: int = 512,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Render each conversation in ChatML from the perspective of each participant.

    That participant's turns become `assistant` messages, turns by `system_speakers` stay `system`,
    and all others become `user` messages with the speaker's name. Uses only built-in functions.

    Returns `conv_id`, `perspective` (the speaker), `part`, `n_parts`, `offset`, `messages` (`role`,
    `name`, `content`), the rendered `text`, its loss mask as `loss_spans`, and their total length
    `n_loss_chars`. Each span `[start, end)` covers the content and end token of one assistant
    message. Spans and `offset` are in code points from the start of the full conversation.

    Conversations with more than `turns_per_part` turns are split into parts, so that no row or task
    has to hold a very large one. A part is the segment starting at `offset`, not a standalone
    example: `concat_conversation_parts` returns the same conversation and mask for any part size.

    Rows are deduplicated on all four columns. Distinct turns with the same turn number are ordered
    deterministically by hash, and null turn numbers sort last. Null text is treated as empty, and
    text is never truncated. A blank speaker becomes the user `unknown` and has no perspective, so a
    conversation with only blank and system speakers yields no rows. Rows with a null conversation
    id form one conversation. Other columns are ignored, and empty input yields empty output.

    To prevent special token injection, special tokens in a text are escaped with a backslash after
    the `<`, and whitespace and `<|>%+` in a name are URL-encoded. Both escapes are reversible, and
    everything else is unchanged.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    turn_number, speaker, text = F.col(turn_column), *map(
        text_or_empty, (speaker_column, text_column)
    )
    # Struct join keys are null-safe: they compare equal even if their fields are null.
    turns = turns.select(
        F.struct(F.col(conversation_column).alias("id")).alias("conversation"),
        F.struct(turn_number.isNull(), turn_number, F.xxhash64(speaker, text)).alias(
            "order"
        ),
        speaker.alias("speaker"),
        text.alias("text"),
        speaker.isin(list(system_speakers)).alias("is_system"),
    )
    part_assignments = saved(_split_long_conversations(turns, turns_per_part))
    part_lookup = broadcast_if_small(part_assignments).drop("n_parts")

    def group_turns_by_part(how: str) -> DataFrame:
        return (
            turns.join(part_lookup, ["conversation", "order"], how)
            .fillna({"part": 1})
            .groupBy("conversation", "part")
            .agg(
                F.sort_array(F.collect_set(F.struct(*turns.columns[1:]))).alias("turns")
            )
        )

    participants = turns.filter(~F.col("is_system") & (F.col("speaker") != "")).select(
        "conversation", F.col("speaker").alias("perspective")
    )
    part_counts = part_assignments.select("conversation", "n_parts").distinct()
    perspectives = (
        skew_join(participants.distinct(), part_counts, ["conversation"], "left")
        .fillna({"n_parts": 1})
        .withColumn("part", F.explode(F.sequence(F.lit(1), "n_parts")))
    )
    if part_assignments.isEmpty():
        with_offsets = perspectives.withColumn("offset", F.lit(0).cast("long"))
    else:
        offsets = _compute_part_offsets(
            _build_part_messages(group_turns_by_part("inner"), perspectives)
        )
        with_offsets = perspectives.join(
            offsets, ["conversation", "perspective", "part"], "left"
        ).fillna(0)
    return _select_rendered_parts(
        _build_part_messages(group_turns_by_part("left"), with_offsets)
    )


def concat_conversation_parts(parts: DataFrame) -> DataFrame:
    """Concatenate `render_chat_perspectives` parts into one row per `conv_id` and `perspective`.

    Each full conversation must fit in a single row.
    """
    part = F.struct("part", "messages", "text", "loss_spans")
    sorted_parts = F.sort_array(F.collect_list(part))
    return parts.groupBy("conv_id", "perspective").agg(
        F.flatten(sorted_parts["messages"]).alias("messages"),
        F.array_join(sorted_parts["text"], "").alias("text"),
        F.flatten(sorted_parts["loss_spans"]).alias("loss_spans"),
        F.sum("n_loss_chars").alias("n_loss_chars"),
    )


def _split_long_conversations(turns: DataFrame, size: int) -> DataFrame:
    """Assign `part` and `n_parts` to each turn of conversations with more than `size` rows."""
    keys = turns.select("conversation", "order")
    long_conversations = (
        keys.groupBy("conversation").count().filter(F.col("count") > size)
    )
    keys_to_split = skew_join(
        keys, long_conversations, ["conversation"], "left_semi"
    ).distinct()
    return with_row_number(
        keys_to_split, ["conversation"], ["order"], "place", "n_turns"
    ).select(
        *keys.columns,
        F.ceil(F.col("place") / size).alias("part"),
        F.ceil(F.col("n_turns") / size).alias("n_parts"),
    )


def _build_message(turn: Column) -> Column:
    role = (
        F.when(turn["is_system"], "system")
        .when(turn["speaker"] == F.col("perspective"), "assistant")
        .otherwise("user")
    )
    name = F.when(turn["speaker"] == "", UNKNOWN_SPEAKER).otherwise(turn["speaker"])
    return F.struct(
        role.alias("role"),
        F.when(role == "user", _escape_name(name)).alias("name"),
        F.regexp_replace(turn["text"], SPECIAL_TOKEN_START_PATTERN, r"<\\").alias(
            "content"
        ),
    )


def _escape_name(name: Column) -> Column:
    def escape_char(char: Column) -> Column:
        return F.when(char.rlike(UNSAFE_NAME_PATTERN), F.url_encode(char)).otherwise(
            char
        )

    escaped_chars = F.transform(
        F.regexp_extract_all(name, F.lit("(?s)."), 0), escape_char
    )
    return F.when(
        name.rlike(UNSAFE_NAME_PATTERN), F.array_join(escaped_chars, "")
    ).otherwise(name)


def _render_header(message: Column) -> Column:
    speaker = F.concat_ws(" name=", message["role"], message["name"])
    return F.concat(F.lit(MESSAGE_START), speaker, F.lit("\n"))


def _render_body(message: Column) -> Column:
    return F.concat(message["content"], F.lit(MESSAGE_END))


def _compute_loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + F.length(_render_header(message))
        end = start + F.length(_render_body(message))
        with_span = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["role"] == "assistant", with_span).otherwise(
            acc["spans"]
        )
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: long, end: long>>")
    initial = F.struct(F.col("offset").alias("length"), empty_spans.alias("spans"))
    return F.aggregate(messages, initial, accumulate_spans, lambda acc: acc["spans"])


def _build_part_messages(parts: DataFrame, perspectives: DataFrame) -> DataFrame:
    """Build the `messages` and rendered `text` of each part for each perspective."""
    lines = F.transform(
        "messages",
        lambda msg: F.concat(_render_header(msg), _render_body(msg), F.lit("\n")),
    )
    return (
        parts.join(perspectives.hint("merge"), ["conversation", "part"])
        .select(
            *perspectives.columns,
            with_pushdown_barrier(messages=F.transform("turns", _build_message)),
        )
        .withColumn("text", F.array_join(lines, ""))
    )


def _compute_part_offsets(parts: DataFrame) -> DataFrame:
    """Compute each part's start offset. Only part lengths, not texts, go through the window."""
    partition_keys = ["conversation", "perspective"]
    length = F.col("length")
    offset = (
        F.sum(length).over(Window.partitionBy(*partition_keys).orderBy("part")) - length
    )
    part_lengths = parts.select(
        *partition_keys, "part", F.length("text").alias("length")
    )
    return part_lengths.select(*partition_keys, "part", offset.alias("offset"))


def _select_rendered_parts(parts: DataFrame) -> DataFrame:
    n_loss_chars = F.aggregate(
        "loss_spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return parts.select(
        F.col("conversation.id").alias("conv_id"),
        *("perspective", "part", "n_parts", "offset", "messages", "text"),
        _compute_loss_spans(F.col("messages")).alias("loss_spans"),
    ).withColumn("n_loss_chars", n_loss_chars)
