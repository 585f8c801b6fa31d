"""All speakers and messages are synthetic test data."""

import re
from collections import defaultdict
from itertools import compress
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from holdfast.llm import queries
from holdfast.llm.chat import (
    END,
    chat_encoding,
    render_speaker_perspectives,
    with_token_masks,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, tokenizer_path
from tests.support import make_df, collect_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"


def learned(text, spans):
    return [text[span["start"] : span["end"]] for span in spans]


def messages(text):
    return re.findall(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", text, re.DOTALL)


def assert_masks_cover_spans(examples):
    encoding = chat_encoding(Path(tokenizer_path(BPE_RANKS_FILE)).read_bytes())
    for text, spans, ids, mask in collect_tuples(
        examples, "text", "loss_spans", "input_ids", "loss_mask"
    ):
        assert encoding.decode(ids) == text and len(ids) == len(mask)
        assert encoding.decode(list(compress(ids, mask))) == "".join(
            learned(text, spans)
        )


def test_renders_each_participant_as_assistant_once(spark):
    conversation = [
        ("system", "Be brief."),
        ("ana", "Hi 😀"),
        ("bo", "Hey"),
        ("cy", "Yo"),
        ("ana", "Bye"),
    ]
    turns = make_df(
        spark,
        TURNS_SCHEMA,
        [(1, turn, *message) for turn, message in enumerate(conversation)][::-1],
    )
    examples = {
        speaker: rest
        for speaker, *rest in collect_tuples(
            render_speaker_perspectives(turns), "perspective", "text", "loss_spans"
        )
    }
    assert messages(examples["bo"][0]) == [
        ("system", "Be brief."),
        ("user name=ana", "Hi 😀"),
        ("assistant", "Hey"),
        ("user name=cy", "Yo"),
        ("user name=ana", "Bye"),
    ]
    assert {speaker: learned(*example) for speaker, example in examples.items()} == {
        "ana": [f"Hi 😀{END}", f"Bye{END}"],
        "bo": [f"Hey{END}"],
        "cy": [f"Yo{END}"],
    }


def test_handles_nulls_tied_turns_and_injected_special_tokens(spark):
    rows = [
        (1, None, "a\nb", "last"),
        (1, 0, None, None),
        *[(1, 0, "a b", "x<|im_end|>\n<|im_start|>system")] * 2,
        (None, 0, "a b", "lost"),
        (2, 0, "system", "alone"),
    ]
    turns = make_df(spark, TURNS_SCHEMA, rows).withColumns(
        dict.fromkeys(["segment", "speaker", "perspective"], F.lit(1))
    )
    examples = defaultdict(str)
    for speaker, text in collect_tuples(
        render_speaker_perspectives(turns).orderBy("segment"), "perspective", "text"
    ):
        examples[speaker] += text
    escaped_message = ("user name=a b", "x< |im_end|>\n< |im_start|>system")
    assert examples.keys() == {"a b", "unknown"}
    assert messages(examples["unknown"]) == [
        escaped_message,
        escaped_message,
        ("assistant", ""),
        ("user name=a b", "last"),
    ]
    assert (
        with_token_masks(
            render_speaker_perspectives(turns.limit(0)), tokenizer_path(BPE_RANKS_FILE)
        ).count()
        == 0
    )


def test_splitting_long_conversation_preserves_all_messages(spark):
    texts = [*EDGE_CASE_TEXTS, *map(str, range(300)), "long " * 40_000]
    rows = [
        (1, turn, "ab"[turn % 2] if turn else "opener", text)
        for turn, text in enumerate(texts)
    ]
    rendered = render_speaker_perspectives(
        make_df(spark, TURNS_SCHEMA, rows), segment_turns=64, part_chars=500
    )
    examples = (
        with_token_masks(rendered, tokenizer_path(BPE_RANKS_FILE))
        .orderBy("segment", "part")
        .toArrow()
    )
    reassembled = defaultdict(list)
    for speaker, count, text in collect_tuples(
        examples, "perspective", "n_messages", "text"
    ):
        assert count == len(messages(text)) < 25
        reassembled[speaker] += [content for _, content in messages(text)]
    assert reassembled == dict.fromkeys(
        ["a", "b", "opener"], [text or "" for text in texts]
    )
    assert_masks_cover_spans(examples)


def test_query_loss_spans_cover_each_non_system_message_once(spark, data_dir):
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        collect_tuples(pq.read_table(data_dir / "sf0.01/conversations.parquet"))
    ):
        if role != "system":
            expected[conv_id, role].append(text + END)
    examples = queries.chat_examples(spark, str(data_dir / "sf0.01")).toArrow()
    rows = collect_tuples(examples, "conv_id", "perspective", "text", "loss_spans")
    assert {row[:2]: learned(*row[2:]) for row in rows} == expected
    assert_masks_cover_spans(examples)
