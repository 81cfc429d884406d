"""Render conversations as training text that is verified to parse back into the original turns.

The grammar is `(turn_start role role_end text turn_end)*`, where neither field contains a control string.
Turns are first rendered verbatim, then parsed and compared. Any that fail the round trip are escaped with
increasing strictness until all pass. Ordinary text is therefore left unchanged, and no text can inject a turn.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from acequia.llm.batches import BATCH_BYTES, split_batch_by_bytes
from acequia.llm.corpus import null_as_empty

SEGMENT_SCHEMA = "conv_id bigint, block bigint, part int, text string, loss_spans array<struct<start: int, end: int>>"
DIGEST_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
LOSS_ROLE = "assistant"
# Estimated size of a row excluding its text, so that batches of empty texts are also bounded.
ROW_OVERHEAD_CHARS = 64


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class ParsedConversation(NamedTuple):
    """The turns parsed from a rendered string, with the start and end offsets of each turn's text."""

    turns: list[Turn]
    spans: list[tuple[int, int]]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and the control strings (`controls`) that a tokenizer would treat as special tokens."""

    turn_start: str
    role_end: str
    turn_end: str
    controls: tuple[str, ...]


INSTRUCT_TEMPLATE = ChatTemplate(
    "[INST]", "[/INST]", "</s>", ("<s>", "</s>", "[INST]", "[/INST]")
)
CHATML_TEMPLATE = ChatTemplate(
    "<|im_start|>",
    "\n",
    "<|im_end|>\n",
    ("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
)


class TemplateCodec:
    """Renderer and parser for a chat template. Characters are escaped as `&#N;`, where N is the code point."""

    def __init__(self, template: ChatTemplate):
        self.template = template
        markers = (
            template.turn_start,
            template.role_end,
            template.turn_end,
            *template.controls,
        )
        leading_chars = sorted({"&", *(marker[0] for marker in markers)})
        self.control = re.compile(
            "|".join(map(re.escape, (template.turn_start, *template.controls)))
        )
        self.entity = re.compile(
            f"&#({'|'.join(str(ord(char)) for char in leading_chars)});"
        )
        # Escape levels: the first character of each control string or entity, then any character that could start one.
        self.escapes = (
            re.compile(f"(?={self.control.pattern}|{self.entity.pattern}).", re.DOTALL),
            re.compile("|".join(map(re.escape, leading_chars))),
        )

    def parse(self, rendered: str) -> ParsedConversation | None:
        """Parse rendered text from left to right, returning None if it does not match the grammar."""
        template = self.template
        parsed = ParsedConversation([], [])
        pos = 0
        while pos < len(rendered):
            role_start = pos + len(template.turn_start)
            role_end = rendered.find(template.role_end, role_start)
            start = role_end + len(template.role_end)
            end = rendered.find(template.turn_end, start)
            if (
                not rendered.startswith(template.turn_start, pos)
                or role_end < 0
                or end < 0
            ):
                return None
            fields = rendered[role_start:role_end], rendered[start:end]
            if any(map(self.control.search, fields)):
                return None
            parsed.turns.append(Turn(*map(self.unescape, fields)))
            parsed.spans.append((start, end))
            pos = end + len(template.turn_end)
        return parsed

    def unescape(self, field: str) -> str:
        """Decode the escaped characters in a rendered role or text."""
        return self.entity.sub(lambda match: chr(int(match[1])), field)

    def render(self, turns: Sequence[Turn]) -> tuple[str, ParsedConversation]:
        """Render turns as text that round-trips exactly, and return it with its parse result."""
        rendered_turns = [self._frame(*turn) for turn in turns]
        escape_patterns = iter(self.escapes)
        while not (parsed := self._reads_as("".join(rendered_turns), turns)):
            if (pattern := next(escape_patterns, None)) is None:
                raise ValueError(
                    f"the markers of {self.template} cannot be told from escaped text"
                )
            for i, turn in enumerate(turns):
                if not self._reads_as(rendered_turns[i], [turn]):
                    rendered_turns[i] = self._frame(
                        *(pattern.sub(_escape_char, field) for field in turn)
                    )
        return "".join(rendered_turns), parsed

    def _frame(self, role: str, text: str) -> str:
        return f"{self.template.turn_start}{role}{self.template.role_end}{text}{self.template.turn_end}"

    def _reads_as(
        self, rendered: str, turns: Sequence[Turn]
    ) -> ParsedConversation | None:
        parsed = self.parse(rendered)
        return parsed if parsed and parsed.turns == list(turns) else None


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    block_turns: int = 1024,
    segment_chars: int = 2**20,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as `conv_id`, `block`, `part`, `text` and `loss_spans`.

    Loss spans mark the assistant's text as end-exclusive code point offsets within the segment. A typical
    conversation produces one row. A very large one is split across tasks into blocks of `block_turns` turn
    numbers, and each block is split at turn boundaries into parts of about `segment_chars` characters.
    To reconstruct the full text, concatenate its rows ordered by `block` (nulls last) and `part`.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows are all rendered. Rows with a null `conv_id` form a single conversation.
    """
    schema = StructType.fromDDL(SEGMENT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def render_segments(rows: Iterator[dict]) -> Iterator[dict]:
        codec = TemplateCodec(template)
        for (conv_id, block), block_rows in groupby(
            rows, itemgetter("conv_id", "block")
        ):
            for part, part_rows in enumerate(_chunk_rows(block_rows, segment_chars)):
                text, parsed = codec.render(
                    [Turn(row["role"], row["text"]) for row in part_rows]
                )
                loss_spans = [
                    span for turn, span in zip(*parsed) if turn.role == LOSS_ROLE
                ]
                yield {
                    "conv_id": conv_id,
                    "block": block,
                    "part": part,
                    "text": text,
                    "loss_spans": loss_spans,
                }

    blocks_df = turns_df.select(
        F.col("conv_id").cast("bigint"),
        F.floor(F.col("turn") / block_turns).alias("block"),
        F.col("turn").cast("bigint"),
        *(null_as_empty(F.col(name)).alias(name) for name in ("role", "text")),
    )
    sort_keys = "conv_id", F.asc_nulls_last("turn"), "role", "text"
    sorted_df = blocks_df.repartition("conv_id", "block").sortWithinPartitions(
        *sort_keys
    )
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(
            render_segments(_iter_rows(batches)), arrow_schema
        ),
        schema,
    )


def digest_conversations(
    segments_df: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Parse each formatted conversation and compute checksums for reconciliation against the source.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_chars` and `loss_sha256`
    cover the unescaped text within the loss spans. Partial SHA-256 digests cannot be merged, so each
    conversation's segments are streamed sequentially through a single task in constant memory.
    """
    schema = StructType.fromDDL(DIGEST_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def compute_digests(rows: Iterator[dict]) -> Iterator[dict]:
        codec = TemplateCodec(template)
        for conv_id, segments in groupby(rows, itemgetter("conv_id")):
            yield {"conv_id": conv_id, **_digest_conversation(segments, codec)}

    sorted_df = segments_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("block"), "part"
    )
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(
            compute_digests(_iter_rows(batches)), arrow_schema
        ),
        schema,
    )


def _digest_conversation(segments: Iterable[dict], codec: TemplateCodec) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for segment in segments:
        text = segment["text"]
        if (parsed := codec.parse(text)) is None:
            raise ValueError(
                f"conversation {segment['conv_id']} does not follow the template"
            )
        loss_text = "".join(
            codec.unescape(text[span["start"] : span["end"]])
            for span in segment["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{turn.role}\n{turn.text}\n" for turn in parsed.turns).encode()
        )
        loss_hash.update(loss_text.encode())
        counts["n_turns"] += len(parsed.turns)
        counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(text)
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _escape_char(match: re.Match) -> str:
    return f"&#{ord(match[0])};"


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        row
        for batch in batches
        for chunk in split_batch_by_bytes(batch)
        for row in chunk.to_pylist()
    )


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(chunk, schema)
        for chunk in _chunk_rows(rows, BATCH_BYTES)
    )


def _chunk_rows(rows: Iterable[dict], target_chars: int) -> Iterator[list[dict]]:
    """Group consecutive rows into chunks, ending each once its text and row overhead reach `target_chars`."""
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += ROW_OVERHEAD_CHARS + len(row.get("text", ""))
        if size >= target_chars:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
