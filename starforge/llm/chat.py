"""Conversations as tokens for chat training, with a loss mask.

Every part of a turn is encoded by itself. Turn marks are reserved ids that no text can
produce, and control strings that occur in a text are escaped, so the decoded form is
unambiguous too. A turn reads ``<|im_start|>role\\ntext<|im_end|>\\n``. Only the texts of
the assistant count for the loss.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.shards import encode_text, encoder

START, END = "<|im_start|>", "<|im_end|>"
START_ID, END_ID = 50257, 50258
TURNS = "conv_id long, turn long, start long, tokens array<int>, loss_from int, loss_to int"
_CONTROL, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """Put a backslash into each ``<|``, and one more where there are some already."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def escape_role(role: str) -> str:
    """Escape control strings, and keep the role on one line."""
    return escape(role).replace("\\", "\\\\").replace("\n", "\\n")


def unescape_role(line: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], line))


def format_conversations(turns: DataFrame, ranks_file: str) -> DataFrame:
    """Tokens of every turn, in order within each conversation.

    Reads conv_id, turn, role and text. Returns conv_id, turn, start (the position of the
    turn's first token in its conversation), tokens, and the range of tokens under the loss
    mask, which is empty for other roles. All turns of a conversation lie together, in one
    partition. They are read as a stream, so a long conversation needs no more memory.
    Nulls in role and text count as empty. Line breaks and backslashes in a role are escaped. Turns with equal
    numbers, repeated rows too, follow each other by role and text. A null conv_id is a
    conversation of its own.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(encode_text, encoder(ranks_file))
        newline = encode("\n")
        last, total = None, 0
        for batch in batches:
            columns = {name: batch.column(name).to_pylist() for name in batch.schema.names}
            tokens, masks = [], []
            for role, text in zip(columns["role"], columns["text"], strict=True):
                head = [START_ID, *encode(escape_role(role)), *newline]
                body = encode(escape(text))
                tokens.append([*head, *body, END_ID, *newline])
                masks.append((len(head), len(head) + len(body) if role == "assistant" else len(head)))
            ends = np.cumsum([len(t) for t in tokens])
            starts = []
            before = total
            for k, conv in enumerate(columns["conv_id"]):
                if (conv,) != last:
                    last, before = (conv,), -int(ends[k - 1]) if k else 0
                starts.append(before + (int(ends[k - 1]) if k else 0))
            total = before + (int(ends[-1]) if len(ends) else 0)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("conv_id"),
                    batch.column("turn"),
                    pa.array(starts, pa.int64()),
                    pa.array(tokens, pa.list_(pa.int32())),
                    pa.array([a for a, _ in masks], pa.int32()),
                    pa.array([b for _, b in masks], pa.int32()),
                ],
                ["conv_id", "turn", "start", "tokens", "loss_from", "loss_to"],
            )

    return (
        turns.select(
            F.col("conv_id").cast("long").alias("conv_id"),
            F.col("turn").cast("long").alias("turn"),
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(formatted, TURNS)
    )


def read_back(formatted: DataFrame, ranks_file: str) -> DataFrame:
    """Decode the output of ``format_conversations`` and digest each conversation.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break of each turn),
    loss_chars and loss_sha256 (the unescaped text under the mask) and formatted_chars.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoder(ranks_file).decode
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, own in itertools.groupby(rows, key=lambda row: row["conv_id"]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            count = loss_chars = chars = 0
            for row in own:
                tokens = row["tokens"]
                end = tokens.index(END_ID)
                inner, after = decode(tokens[1:end]), decode(tokens[end + 1 :])
                role, _, text = inner.partition("\n")
                turns.update(f"{unescape_role(role)}\n{unescape(text)}\n".encode())
                masked = unescape(decode(tokens[row["loss_from"] : row["loss_to"]]))
                loss.update(masked.encode())
                count += 1
                loss_chars += len(masked)
                chars += len(START) + len(inner) + len(END) + len(after)
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "conv_id": conv_id,
                        "n_turns": count,
                        "turns_sha256": turns.hexdigest(),
                        "loss_chars": loss_chars,
                        "loss_sha256": loss.hexdigest(),
                        "formatted_chars": chars,
                    }
                ],
                schema=pa.schema(
                    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string())]
                    + [("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
                ),
            )

    return formatted.mapInArrow(
        digested,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
