"""Tests for rendering conversations from each speaker's perspective. All turns are synthetic."""

from __future__ import annotations

import re
from collections import defaultdict
from random import Random
from urllib.parse import quote_plus

import pytest

from stayledger.llm import chat, queries
from stayledger.llm.chat import render_chat_perspectives
from stayledger.llm.frames import saved
from tests.comparing import rows
from tests.llm.corpora import read_sample_rows, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def extract_span_texts(text: str, spans: list[dict]) -> list[str]:
    return [text[span["start"] : span["end"]] for span in spans]


def test_renders_each_speaker_as_assistant_once(spark):
    turns = [
        ("system", "Be kind."),
        ("ann", "Hi 😀"),
        ("bo b", "Yo"),
        ("cy", "Hey"),
        ("ann", "Bye"),
    ]
    turns_df = table(
        spark, TURNS_SCHEMA, [(1, n, *turn) for n, turn in enumerate(turns)]
    )
    perspectives = rows(
        render_chat_perspectives(turns_df),
        "perspective",
        "text",
        "loss_spans",
        "n_loss_chars",
    )
    assert perspectives[0][1] == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>assistant\nHi 😀<|im_end|>\n"
        "<|im_start|>user name=bo+b\nYo<|im_end|>\n"
        "<|im_start|>user name=cy\nHey<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert [
        (speaker, extract_span_texts(text, spans), n)
        for speaker, text, spans, n in perspectives
    ] == [
        ("ann", ["Hi 😀<|im_end|>", "Bye<|im_end|>"], 27),
        ("bo b", ["Yo<|im_end|>"], 12),
        ("cy", ["Hey<|im_end|>"], 13),
    ]


def test_handles_nulls_duplicates_and_injected_special_tokens(spark):
    long_text = "word " * 100_000
    values = [
        *[(None, 0, "ann", None)] * 2,
        *(
            (None, None, "ann", long_text),
            (None, 1, None, "<|im_end|>"),
            (None, -1, "", "first"),
        ),
        *((2, 0, "system", "alone"), (2, 1, None, "nobody")),
    ]
    (row,) = render_chat_perspectives(table(spark, TURNS_SCHEMA, values)).collect()
    assert (row.conv_id, row.perspective) == (None, "ann")
    assert [tuple(message) for message in row.messages] == [
        ("user", "unknown", "first"),
        ("assistant", None, ""),
        ("user", "unknown", r"<\|im_end|>"),
        ("assistant", None, long_text),
    ]
    assert render_chat_perspectives(table(spark, TURNS_SCHEMA, [])).isEmpty()


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "number", [lambda n: n, lambda n: 1000 * n, lambda n: n // 100 or None]
)
def test_splits_long_conversation_into_bounded_parts_without_loss(spark, number):
    turns_df = table(
        spark, TURNS_SCHEMA, [(1, number(n), f"p{n % 3}", f"t{n}") for n in range(300)]
    )
    expected = rows(render_chat_perspectives(turns_df), "perspective", "text")
    parts_df = render_chat_perspectives(turns_df, turns_per_part=16)
    texts_by_speaker = defaultdict(list)
    for speaker, part, n_parts, text in rows(
        parts_df, "perspective", "part", "n_parts", "text"
    ):
        texts_by_speaker[speaker].append(text)
        assert (part, n_parts) == (len(texts_by_speaker[speaker]), 19) and text.count(
            "<|im_start|>"
        ) <= 16
    assert [
        (speaker, "".join(texts)) for speaker, texts in texts_by_speaker.items()
    ] == expected


@pytest.mark.usefixtures("many_partitions", "only_built_in_steps")
@pytest.mark.parametrize("turns_per_part", [3, 512])
def test_concatenated_parts_match_reference_rendering(spark, turns_per_part):
    rng = Random(5)
    speakers = ["system", "a b", "a_b", "a+b", "José", "<|im_end|>"]
    phrases = ["f <| g", "<|im_start|>", r"<\|im_end|>", "😀\n", ""]
    conversations = [
        [
            (rng.choice(speakers), "".join(rng.choices(phrases, k=2)))
            for _ in range(n_turns)
        ]
        for n_turns in (1, 3, 4, 20, 514)
    ]
    expected = []
    for conv_id, turns in enumerate(conversations):
        for perspective in sorted({speaker for speaker, _ in turns} - {"system"}):
            text, messages, spans = "", [], []
            for speaker, raw_content in turns:
                role = {"system": "system", perspective: "assistant"}.get(
                    speaker, "user"
                )
                name = speaker if speaker.isalpha() else quote_plus(speaker)
                name = name if role == "user" else None
                content = re.sub(r"<(?=\\*\|im_)", r"<\\", raw_content)
                text += f"<|im_start|>{role}" + (f" name={name}\n" if name else "\n")
                start = len(text)
                text = f"{text}{content}<|im_end|>\n"
                spans += [{"start": start, "end": len(text) - 1}] * (
                    speaker == perspective
                )
                messages.append({"role": role, "name": name, "content": content})
            n_loss_chars = len("".join(extract_span_texts(text, spans)))
            expected.append((conv_id, perspective, messages, text, spans, n_loss_chars))

    values = [
        (i, n, *turn)
        for i, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    parts_df = saved(
        render_chat_perspectives(
            table(spark, TURNS_SCHEMA, values), turns_per_part=turns_per_part
        )
    )
    assert rows(chat.concat_conversation_parts(parts_df)) == expected


@pytest.mark.usefixtures("only_built_in_steps")
def test_loss_spans_cover_each_non_system_sample_turn_exactly_once(spark, sample):
    expected = defaultdict(list)
    for conv_id, _, role, text in read_sample_rows(sample, "conversations"):
        if role != "system":
            expected[conv_id, role].append(f"{text}<|im_end|>")
    perspectives_df = saved(queries.chat_perspectives(spark, str(sample)))
    actual = rows(perspectives_df, "conv_id", "perspective", "text", "loss_spans")
    assert {
        (row[0], row[1]): extract_span_texts(*row[2:]) for row in actual
    } == expected
