"""Build training examples from multi-party conversations, one from each participant's perspective.

The participant's own messages become ``assistant`` messages, on which the loss is computed. Every other speaker
becomes a named ``user``, and system messages keep their role::

    <|im_start|>user name=ana
    Hello<|im_end|>
    <|im_start|>assistant
    Hi<|im_end|>

Long conversations are split at message boundaries into bounded segments that separate tasks can render. Message
text is shuffled only once, before the join that replicates it for each perspective.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.tasks import map_batches, text_chunks
from holdfast.llm.text import decode_strings
from holdfast.operators.ranking import rows_before_current

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"
# Standard pre-tokenisation pattern for byte-level BPE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LAST_TURN = (1 << 63) - 1
EXAMPLE_COLUMNS = (
    "conv_id",
    "perspective",
    "segment",
    "part",
    "n_messages",
    "text",
    "loss_spans",
)


def render_speaker_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    segment_turns: int = 256,
    part_chars: int = 1 << 18,
) -> DataFrame:
    """Render the ``(conv_id, turn, <speaker_col>, text)`` messages once for every speaker other than ``system``.

    Output rows have ``conv_id``, ``perspective``, ``segment``, ``part``, ``n_messages``, the rendered ``text``, and
    ``loss_spans``: the ``[start, end)`` character ranges of assistant messages, including their end tokens. A segment
    covers ``segment_turns`` turn numbers and starts a new part after every ``part_chars`` characters. Ordering one
    perspective's rows by segment and part reconstructs the whole conversation.

    Null text is treated as empty, a null or blank speaker becomes ``unknown``, and null turns sort last. Messages
    with the same turn, including duplicates, are all kept and ordered by speaker and text. Rows with a null
    ``conv_id`` and conversations with only system messages are dropped. Special tokens in text and speaker names are
    escaped with a space after the ``<``. Other columns are ignored.
    """
    if segment_turns < 1 or part_chars < 1:
        raise ValueError("segment_turns and part_chars must be positive")
    speaker_name = F.trim(
        F.regexp_replace(F.col(speaker_col).cast("string"), r"\s+", " ")
    )
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(LAST_TURN))
    messages = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.call_function("div", turn, F.lit(segment_turns)).alias("segment"),
        turn.alias("turn"),
        _escape_special_tokens(
            F.coalesce(F.nullif(speaker_name, F.lit("")), F.lit(UNKNOWN_SPEAKER))
        ).alias("speaker"),
        _escape_special_tokens(F.coalesce("text", F.lit(""))).alias("text"),
    )
    participants = messages.filter(F.col("speaker") != SYSTEM).select(
        "conv_id", F.col("speaker").alias("perspective")
    )
    perspectives = (
        messages.select("conv_id", "segment")
        .distinct()
        .join(participants.distinct(), "conv_id")
    )

    preceding_rows = rows_before_current(
        Window.partitionBy("conv_id", "segment").orderBy("turn", "speaker", "text")
    )
    n_chars = F.length("text") + F.length("speaker") + len(START + END)
    parts = (
        messages.withColumn(
            "part",
            F.floor(
                F.coalesce(F.sum(n_chars).over(preceding_rows), F.lit(0)) / part_chars
            ),
        )
        .groupBy("conv_id", "segment", "part")
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias(
                "messages"
            )
        )
    )
    rendered = parts.join(perspectives, ["conv_id", "segment"]).withColumn(
        "messages", F.transform("messages", _render_message)
    )
    lines = F.transform(
        "messages",
        lambda message: F.concat(message["header"], message["body"], F.lit("\n")),
    )
    return rendered.withColumns(
        {
            "n_messages": F.size("messages"),
            "text": F.array_join(lines, ""),
            "loss_spans": _loss_spans("messages"),
        }
    ).select(*EXAMPLE_COLUMNS)


def with_token_masks(examples: DataFrame, ranks_file: str) -> DataFrame:
    """Tokenise the rendered examples, adding ``input_ids`` and a ``loss_mask`` of the same length.

    ``ranks_file`` is a byte-level BPE vocabulary in tiktoken's format. The two special tokens take the ids after its
    highest rank. No token crosses a loss span boundary.
    """
    broadcast_ranks = examples.sparkSession.sparkContext.broadcast(
        Path(ranks_file).read_bytes()
    )
    examples = examples.select(*EXAMPLE_COLUMNS)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = chat_encoding(broadcast_ranks.value)
        for batch, texts in text_chunks(batches):
            texts_with_spans = zip(
                decode_strings(texts), batch["loss_spans"].to_pylist()
            )
            input_ids, masks = zip(
                *(
                    _encode_with_loss_mask(encoding, text, spans)
                    for text, spans in texts_with_spans
                )
            )
            batch = batch.append_column(
                "input_ids", pa.array(input_ids, pa.list_(pa.int32()))
            )
            yield batch.append_column(
                "loss_mask", pa.array(masks, pa.list_(pa.bool_()))
            )

    return map_batches(
        examples,
        tokenize,
        f"{examples.schema.toDDL()}, input_ids array<int>, loss_mask array<boolean>",
    )


@cache
def chat_encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks.splitlines())
    }
    special_tokens = {
        token: token_id
        for token_id, token in enumerate((START, END), max(merges.values()) + 1)
    }
    return tiktoken.Encoding(
        "chat",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=merges,
        special_tokens=special_tokens,
    )


def _encode_with_loss_mask(
    encoding: tiktoken.Encoding, text: str, spans: list[dict]
) -> tuple[np.ndarray, np.ndarray]:
    offsets = [
        0,
        *(span[field] for span in spans for field in ("start", "end")),
        len(text),
    ]
    chunks = [
        encoding.encode_to_numpy(text[start:end], allowed_special="all")
        for start, end in pairwise(offsets)
    ]
    in_span = np.arange(len(chunks)) % 2 == 1
    return np.concatenate(chunks).astype(np.int32), np.repeat(
        in_span, [len(ids) for ids in chunks]
    )


def _escape_special_tokens(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\|im_(?:start|end)\|>)", "< $1")


def _render_message(message: Column) -> Column:
    is_assistant = message["speaker"] == F.col("perspective")
    role = (
        F.when(is_assistant, "assistant")
        .when(message["speaker"] == SYSTEM, SYSTEM)
        .otherwise(F.concat(F.lit("user name="), message["speaker"]))
    )
    header = F.concat(F.lit(START), role, F.lit("\n"))
    body = F.concat(message["text"], F.lit(END))
    return F.struct(
        header.alias("header"), body.alias("body"), is_assistant.alias("own")
    )


def _loss_spans(messages_col: str) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + F.length(message["header"])
        end = start + F.length(message["body"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["own"], extended_spans).otherwise(acc["spans"])
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).alias("length"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
    )
    return F.aggregate(messages_col, initial, accumulate_spans)["spans"]
