"""Chat turns as token ids with a loss mask.

A turn is ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
The two marks are ids of their own, just beyond the tokenizer's vocabulary, and
are spliced between segments that are encoded separately, so no text can
produce them.  For readers of the rendered string, control strings inside a text
are escaped as well: ``<|`` gets a backslash in between, and one that already
has backslashes gets one more, which can be undone exactly.

Every turn is a row of its own, so a conversation of any length is never
gathered; its rows in order are its sequence.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_arrays import gather, slices
from tessera.llm.token_encoder import default_tokenizer, encoder, read_tokenizer
from tessera.session import output_root
from tessera.sources.tables import publish

START, END = "<|im_start|>", "<|im_end|>"
ANSWER_ROLE = "assistant"


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(roles: pa.Array) -> pa.Array:
    """As :func:`escape`, and on one line."""
    return pc.replace_substring(pc.replace_substring(escape(roles), "\\", "\\\\"), "\n", "\\n")


def _unescape_role(role: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role))


def format_turns(turns: DataFrame, tokenizer_path: str, conversation_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text", answer_role: str = ANSWER_ROLE) -> DataFrame:
    """Every turn as ids: conversation, turn, input_ids, loss_mask.

    The mask is true on the text of turns of ``answer_role`` and nowhere else.
    A null role or text counts as empty.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(tokenizer_json)
        marks = len(tool.token_bytes)
        newline = tool.encode(pa.array(["\n"]))[0]
        fixed = np.concatenate([[marks], newline, [marks + 1], newline]).astype(np.int32)
        for batch in batches:
            for rows in slices(batch, "text"):
                n = rows.num_rows
                role_ids, role_counts = tool.encode(_escape_role(rows.column("role").fill_null("")))
                text_ids, text_counts = tool.encode(escape(rows.column("text").fill_null("")))
                # Segments of all turns: start, role, newline, text, end and newline.
                flat = np.concatenate([fixed, role_ids, text_ids])
                role_at = len(fixed) + np.cumsum(role_counts) - role_counts
                text_at = len(fixed) + len(role_ids) + np.cumsum(text_counts) - text_counts
                one = np.ones(n, np.int64)
                starts = np.stack([0 * one, role_at, one, text_at, (1 + len(newline)) * one], axis=1)
                lengths = np.stack([one, role_counts, len(newline) * one, text_counts, (1 + len(newline)) * one], axis=1)
                bounds = np.concatenate([[0], np.cumsum(lengths)])
                edge = np.zeros(bounds[-1] + 1, np.int32)
                answers = np.flatnonzero(pc.equal(rows.column("role"), answer_role).fill_null(False).to_numpy(zero_copy_only=False))
                np.add.at(edge, bounds[5 * answers + 3], 1)
                np.add.at(edge, bounds[5 * answers + 4], -1)
                offsets = bounds[::5].astype(np.int32)
                yield pa.record_batch({
                    "conversation": rows.column("conversation"), "turn": rows.column("turn"),
                    "input_ids": pa.ListArray.from_arrays(offsets, gather(flat, starts.ravel(), lengths.ravel())),
                    "loss_mask": pa.ListArray.from_arrays(offsets, np.cumsum(edge[:-1]).astype(bool))})

    rows = turns.select(F.col(conversation_col).alias("conversation"), F.col(turn_col).alias("turn"),
                        F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    kinds = [rows.schema[c].dataType.simpleString() for c in ("conversation", "turn")]
    return rows.mapInArrow(assemble, f"conversation {kinds[0]}, turn {kinds[1]}, input_ids array<int>, loss_mask array<boolean>")


def read_turns(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Turns decoded from :func:`format_turns`: conversation, turn, role, text, loss_text, formatted_chars.

    ``loss_text`` is the text under the loss mask, and ``formatted_chars`` the
    length of the turn as a string with its control strings written out.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(tokenizer_json)
        marks = len(tool.token_bytes)
        spell = lambda parts: tool.tokenizer.decode_batch(parts, skip_special_tokens=False)
        for batch in batches:
            ids, masks = ([x.values.to_numpy(zero_copy_only=False) for x in batch.column(c)] for c in ("input_ids", "loss_mask"))
            ends = [int(np.flatnonzero(x == marks + 1)[0]) for x in ids]
            inner = spell([x[1:end].tolist() for x, end in zip(ids, ends, strict=True)])
            tails = spell([x[end + 1:].tolist() for x, end in zip(ids, ends, strict=True)])
            loss = spell([x[m].tolist() for x, m in zip(ids, masks, strict=True)])
            parts = [x.split("\n", 1) for x in inner]
            yield pa.record_batch({
                "conversation": batch.column("conversation"), "turn": batch.column("turn"),
                "role": [_unescape_role(x[0]) for x in parts], "text": [unescape(x[1]) for x in parts],
                "loss_text": [unescape(x) for x in loss],
                "formatted_chars": [len(START) + len(x) + len(END) + len(y) for x, y in zip(inner, tails, strict=True)]})

    kinds = [formatted.schema[c].dataType.simpleString() for c in ("conversation", "turn")]
    return formatted.select("conversation", "turn", "input_ids", "loss_mask").mapInArrow(
        decode, f"conversation {kinds[0]}, turn {kinds[1]}, role string, text string, loss_text string, formatted_chars bigint")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Running digests of each conversation's sorted turns; only the open conversation is kept, as two hash states."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind, now, turns, loss, sums = None, None, None, None, [0, 0, 0]
    close = lambda: (now, sums[0], turns.hexdigest(), sums[1], loss.hexdigest(), sums[2])
    for batch in batches:
        done, kind = [], batch.schema.field("conversation").type
        for row in batch.to_pylist():
            if turns is None or row["conversation"] != now:
                if turns is not None:
                    done.append(close())
                now, turns, loss, sums = row["conversation"], hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            turns.update(f"{row['role']}\n{row['text']}\n".encode())
            loss.update(row["loss_text"].encode())
            sums = [sums[0] + 1, sums[1] + len(row["loss_text"]), sums[2] + row["formatted_chars"]]
        yield _rows(done, names, kind)
    if turns is not None:
        yield _rows([close()], names, kind)


def _rows(done: list[tuple], names: list[str], kind: pa.DataType) -> pa.RecordBatch:
    kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.record_batch([pa.array([x[i] for x in done], k) for i, k in enumerate(kinds)], names=names)


def conversation_digests(turns: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Format ``turns`` as a table, read it back, and digest every conversation.

    Turns of one conversation with equal numbers are ordered by role and text.
    """
    path = tokenizer_path or default_tokenizer()
    spark = turns.sparkSession
    formatted = spark.read.parquet(publish(format_turns(turns, path), output_root(spark, "chat"), "turns"))
    kind = formatted.schema["conversation"].dataType.simpleString()
    return (read_turns(formatted, path).repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")
            .mapInArrow(_digest, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"))
