"""Convert conversations to and from training text with a loss mask, using only Spark expressions.

Consecutive turns with the same role are merged into one message, where each keeps its own marker:

    <s><|role|>user<|text|>Hi<|text|>Anyone there?<|end|><|role|>assistant<|text|>Yes<|end|></s>

Control tokens in the text are escaped with a backslash after their first character, and backslashes
are doubled. This prevents text from being parsed as a marker, so turns round-trip exactly.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from edgewright.llm.expressions import let, null_to_empty
from edgewright.runtime.ordering import number_rows_per_group
from edgewright.runtime.scratch import materialize
from edgewright.runtime.skew import join_lookup

# Longer conversations are split into multiple examples to bound the row size.
TURNS_PER_EXAMPLE = 1000

# Control tokens from common chat templates, which a tokenizer may treat as special.
RESERVED_CONTROL_TOKENS = (
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
)


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format's markers, additional tokens to escape, and roles included in the loss."""

    begin: str = "<s>"
    role: str = "<|role|>"
    text: str = "<|text|>"
    end_message: str = "<|end|>"
    end: str = "</s>"
    reserved: Sequence[str] = RESERVED_CONTROL_TOKENS
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        first_chars = {marker[0] for marker in self.markers}
        for marker in self.markers:
            prefix_matches = [
                other for other in self.markers if other.startswith(marker)
            ]
            if len(prefix_matches) > 1 or first_chars & set(marker[1:]):
                raise ValueError(f"The marker {marker} could overlap with another")

    @property
    def markers(self) -> tuple[str, ...]:
        """The delimiter tokens emitted by this template."""
        return self.begin, self.role, self.text, self.end_message, self.end

    @property
    def controls(self) -> tuple[str, ...]:
        """All control tokens that must be escaped."""
        return *self.markers, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape every control token and backslash in `text`."""
        patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        ]
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Undo `escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_example: int = TURNS_PER_EXAMPLE,
) -> DataFrame:
    """Format (`conv_id`, `turn`, `role`, `text`) rows as training examples.

    Each example has `conv_id`, a 0-based `part`, `n_parts`, the `formatted` text, and `loss_spans`:
    the 0-based `start` and the `length`, in code points, of each text from a trained role.

    A null role or text is treated as empty. Rows with a null id form one conversation. Null turn
    numbers sort last, and ties are broken by role and text. Duplicate rows are separate turns, and
    text is never truncated. Other columns are ignored, and empty input produces empty output.
    """
    turn = struct(
        col("turn").isNull().alias("unnumbered"),
        col("turn").alias("number"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    rows = turns.select(struct("conv_id").alias("conversation"), turn.alias("turn"))
    grouped = (
        _with_parts(rows, turns_per_example)
        .groupBy("conversation.conv_id", "part", "n_parts")
        .agg(sort_array(collect_list("turn")).alias("turns"))
    )
    segments = _build_segments(_merge_adjacent(col("turns")), template)
    return grouped.withColumn("pieces", segments).select(
        "conv_id",
        "part",
        "n_parts",
        concat_ws("", "pieces.text").alias("formatted"),
        _loss_spans(col("pieces")).alias("loss_spans"),
    )


def _with_parts(rows: DataFrame, limit: int) -> DataFrame:
    """Add `part` and `n_parts`. Only conversations over `limit` need distributed row numbering."""
    sizes = rows.groupBy("conversation").agg(ceil(count("*") / limit).alias("n_parts"))
    oversized = materialize(sizes.filter("n_parts > 1"))
    single_part_cols = {"part": lit(0).cast("bigint"), "n_parts": lit(1).cast("bigint")}
    if oversized.isEmpty():
        return rows.withColumns(single_part_cols)
    rows = rows.withColumn("lot", F.hash("turn"))
    unsplit = join_lookup(rows, oversized, "conversation", "anti").withColumns(
        single_part_cols
    )
    numbered = number_rows_per_group(
        join_lookup(rows, oversized, "conversation"), "conversation", ["turn"], "n"
    )
    return unsplit.unionByName(
        numbered.withColumn("part", expr(f"(n - 1) DIV {limit}")).drop("n")
    )


def _merge_adjacent(turns: Column) -> Column:
    """Merge sorted turns into messages, each with a `role` and its consecutive `texts`."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        same_role = last["role"].eqNullSafe(turn["role"])
        texts = array_append(
            when(same_role, last["texts"]).otherwise(array()), turn["text"]
        )
        previous = F.slice(messages, 1, size(messages) - same_role.cast("int"))
        return array_append(
            previous, struct(turn["role"].alias("role"), texts.alias("texts"))
        )

    empty_messages = array().cast("array<struct<role string, texts array<string>>>")
    return aggregate(turns, empty_messages, append_turn)


def _build_segments(messages: Column, template: ChatTemplate) -> Column:
    """Render messages as consecutive `text` segments, each with a `trained` flag."""

    def make_segment(text: Column, is_trained: Column | bool = False) -> Column:
        return array(struct(text.alias("text"), lit(is_trained).alias("trained")))

    def render_message(message: Column) -> Column:
        is_trained = message["role"].isin(list(template.trained_roles))
        texts = transform(
            message["texts"],
            lambda text: concat(
                make_segment(lit(template.text)),
                make_segment(template.escape(text), is_trained),
            ),
        )
        header = make_segment(
            concat(lit(template.role), template.escape(message["role"]))
        )
        return concat(header, flatten(texts), make_segment(lit(template.end_message)))

    body = flatten(transform(messages, render_message))
    return concat(
        make_segment(lit(template.begin)), body, make_segment(lit(template.end))
    )


def _loss_spans(segments: Column) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        length = F.length(segment["text"])
        span = struct(acc["offset"].alias("start"), length.alias("length"))
        spans = when(segment["trained"], array_append(acc["spans"], span))
        return struct(
            (acc["offset"] + length).alias("offset"),
            spans.otherwise(acc["spans"]).alias("spans"),
        )

    empty_spans = array().cast("array<struct<start int, length int>>")
    initial = struct(lit(0).alias("offset"), empty_spans.alias("spans"))
    return aggregate(segments, initial, add_segment)["spans"]


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted example into the original `role` and `text` of each turn."""

    def split(text: Column, marker: str) -> Column:
        return F.split(text, re.escape(marker))

    def drop_first(items: Column) -> Column:
        return F.slice(items, 2, size(items))

    def build_turns(fields: Column) -> Column:
        role = template.unescape(fields[0]).alias("role")
        return transform(
            drop_first(fields),
            lambda text: struct(role, template.unescape(text).alias("text")),
        )

    def parse_message(message: Column) -> Column:
        body = substring_index(message, template.end_message, 1)
        return let(split(body, template.text), build_turns)

    return flatten(
        transform(let(split(formatted, template.role), drop_first), parse_message)
    )


def extract_loss_text(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    parts = transform(
        spans, lambda span: substr(formatted, span["start"] + 1, span["length"])
    )
    return template.unescape(concat_ws("", parts))


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation using only its formatted examples.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_sha256`
    hashes the output of `extract_loss_text`. SHA-256 digests cannot be merged, so all parts of a
    conversation are collected into one row.
    """

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    part = struct("part", "formatted", "loss_spans")
    single_part = examples.filter("n_parts = 1").select(
        "conv_id", array(part).alias("parts")
    )
    multi_part = examples.filter("n_parts > 1").groupBy("conv_id")
    merged = single_part.unionByName(
        multi_part.agg(sort_array(collect_list(part)).alias("parts"))
    )
    turns = transform(
        "parts.formatted", lambda formatted: parse_turns(formatted, template)
    )
    loss_texts = transform(
        "parts",
        lambda part: extract_loss_text(part["formatted"], part["loss_spans"], template),
    )
    parsed = merged.withColumns(
        {"turns": flatten(turns), "loss": concat_ws("", loss_texts)}
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(concat_ws("", transform("turns", serialize_turn)), 256).alias(
            "turns_sha256"
        ),
        F.length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        F.length(concat_ws("", "parts.formatted"))
        .cast("bigint")
        .alias("formatted_chars"),
    )
