"""Render conversations of typed content parts as training text with a loss mask, entirely in the JVM.

A turn has ``conv_id``, ``turn``, ``role`` and ``parts``, an array of :data:`PART_SCHEMA`. A visitor flattens each part
by type: text is escaped, while an image, audio clip or document becomes a placeholder whose URI and expanded token
count are recorded alongside the text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from passbook.llm.columns import let, running_totals

PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"

ATTACHMENT_TYPES = ("image", "audio", "document")

TURNS_PER_SECTION = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Control tokens that format a turn: ``turn_start``, the role, ``role_end``, one part per line, ``turn_end``.

    ``reserved`` lists the tokenizer's other special tokens. Every control token must start with ``<`` or ``[`` and
    contain no second such character, backslash or newline, so that concatenating rendered pieces cannot form one.
    """

    turn_start: str = "<s>"
    role_end: str = "<|says|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if invalid := [
            control
            for control in self.controls
            if not re.fullmatch(r"[<\[][^<\[\\\n]+", control)
        ]:
            raise ValueError(f"These control strings cannot be escaped: {invalid}")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control tokens that must be escaped in input text."""
        placeholders = map(self.placeholder, (*ATTACHMENT_TYPES, "unknown"))
        return (
            self.turn_start,
            self.role_end,
            self.turn_end,
            *placeholders,
            *self.reserved,
        )

    def placeholder(self, part_type: str) -> str:
        """Return the placeholder token for an attachment type."""
        return f"<|{part_type}|>"

    def escape(self, text: Column) -> Column:
        """Insert a backslash after the first character of each control token, including already escaped ones."""
        return regexp_replace(text, self._opening_of_control(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Undo :meth:`escape`."""
        return regexp_replace(text, self._opening_of_control(r"\\"), "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with unescaped ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            body = substr(turn, lit(len(self.turn_start) + 1))
            role, text = (
                self.unescape(substring_index(body, self.role_end, side))
                for side in (1, -1)
            )
            return struct(role.alias("role"), text.alias("text"))

        return transform(
            array_remove(split(formatted, rf"\Q{self.turn_end}\E"), ""), parse_turn
        )

    def read_masked(self, formatted: Column, spans: Column) -> Column:
        """Extract the text in the loss mask spans, unescape it and concatenate it without a separator."""
        masked = transform(
            spans,
            lambda span: substring(
                formatted, span["start"] + 1, span["end"] - span["start"]
            ),
        )
        return array_join(transform(masked, self.unescape), "")

    def _opening_of_control(self, suffix: str) -> str:
        alternatives = "|".join(
            rf"(?<=\{control[0]})\\*+\Q{control[1:]}\E" for control in self.controls
        )
        return rf"([<\[])(?={alternatives}){suffix}"


@dataclass(frozen=True)
class PartVisitor:
    """Flattens a part to its rendered ``text`` and, for an attachment, its ``type``, ``uri`` and ``tokens``.

    Token counts are based on patches for images, duration for audio and pages for documents. The count is at least
    one, or null if the size is unknown. An unrecognized type becomes a one-token placeholder. A null type is treated
    as text, and null text as empty. Override a ``visit_`` method to customize token counting or rendering.
    """

    template: ChatTemplate = ChatTemplate()
    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type."""
        flattened = when(
            coalesce(part["type"], lit("text")) == "text", self.visit_text(part)
        )
        for part_type in ATTACHMENT_TYPES:
            flattened = flattened.when(
                part["type"] == part_type, getattr(self, f"visit_{part_type}")(part)
            )
        return flattened.otherwise(self._attachment(part, "unknown", lit(1)))

    def visit_text(self, part: Column) -> Column:
        """Flatten a text part, escaping any control tokens."""
        return _flat_part_struct(
            self.template.escape(coalesce(part["text"], lit(""))),
            lit(None),
            lit(None),
            lit(None),
        )

    def visit_image(self, part: Column) -> Column:
        """Flatten an image part, counting one token per full or partial patch."""
        patch_cols, patch_rows = (
            ceil(part[dimension] / self.patch_pixels)
            for dimension in ("width", "height")
        )
        return self._attachment(part, "image", patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        """Flatten an audio part, counting a fixed number of tokens per second."""
        seconds = when(F.abs(part["seconds"]) < float("inf"), part["seconds"])
        return self._attachment(part, "audio", ceil(seconds * self.tokens_per_second))

    def visit_document(self, part: Column) -> Column:
        """Flatten a document part, counting a fixed number of tokens per page."""
        return self._attachment(
            part, "document", part["pages"].cast("bigint") * self.tokens_per_page
        )

    def _attachment(self, part: Column, part_type: str, token_count: Column) -> Column:
        clamped_count = when(token_count < 1, 1).otherwise(token_count)
        return _flat_part_struct(
            lit(self.template.placeholder(part_type)),
            part["type"],
            part["uri"],
            clamped_count,
        )


def text_parts(text: Column | str) -> Column:
    """Wrap plain text in a single-element parts array."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_SCHEMA))


def section_of_turn(turns_per_section: int = TURNS_PER_SECTION) -> Column:
    """Return the section index of ``turn``, which is 0 for every turn of a typical conversation."""
    return expr(f"cast(turn AS bigint) div {turns_per_section}")


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_section: int = TURNS_PER_SECTION,
) -> DataFrame:
    """Render turns as one row per ``conv_id`` and ``section``, a range of ``turns_per_section`` turn numbers.

    A typical conversation fits in one section, while longer ones are distributed across tasks. Concatenating the
    sections in order gives the full text. Each row has ``n_turns``, the ``formatted`` text, ``loss_spans`` covering
    the text parts of ``trained_roles``, the ordered ``attachments`` with the ``start`` of each placeholder, and the
    total ``attachment_tokens`` (null if any count is unknown). Offsets are code points in ``formatted``, end exclusive.

    Rows are not deduplicated. Ties on ``turn`` are broken by role and content, and turns with a null number go last,
    in a null section. Null ``role`` and ``parts`` are treated as empty. Rows with a null ``conv_id`` form one
    conversation. Empty input returns no rows, and other columns are ignored.
    """
    template = visitor.template
    role = coalesce("role", lit(""))
    flat_df = turns_df.select(
        "conv_id",
        "turn",
        section_of_turn(turns_per_section).alias("section"),
        role.alias("role"),
        transform(coalesce("parts", array()), visitor.visit).alias("parts"),
    )
    header = concat(
        lit(template.turn_start), template.escape(col("role")), lit(template.role_end)
    )
    rendered = concat(header, array_join("parts.text", "\n"), lit(template.turn_end))
    flat_df = flat_df.withColumns(
        {
            "rendered": rendered,
            "parts": _with_part_offsets(col("parts"), length(header)),
        }
    )

    window = Window.partitionBy("conv_id", "section").orderBy(
        asc_nulls_last("turn"), "role", "rendered", "parts"
    )
    end_offset = F.sum(length("rendered")).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets_df = flat_df.withColumn("origin", end_offset - length("rendered"))

    def to_section_part(part: Column) -> Column:
        shifted = part.withField("start", part["start"] + col("origin")).withField(
            "end", part["end"] + col("origin")
        )
        return shifted.withField(
            "trained", col("role").isin(list(trained_roles)) & part["type"].isNull()
        )

    turn = struct(
        "origin", "rendered", transform("parts", to_section_part).alias("parts")
    )
    sections_df = offsets_df.groupBy("conv_id", "section").agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    parts = flatten("turns.parts")
    loss_parts = F.filter(
        parts, lambda part: part["trained"] & (part["end"] > part["start"])
    )
    attachments = F.filter(parts, lambda part: part["type"].isNotNull())
    return sections_df.select(
        "conv_id",
        "section",
        size("turns").alias("n_turns"),
        array_join("turns.rendered", "").alias("formatted"),
        transform(
            loss_parts, lambda part: part.dropFields("type", "uri", "tokens", "trained")
        ).alias("loss_spans"),
        transform(attachments, lambda part: part.dropFields("end", "trained")).alias(
            "attachments"
        ),
        aggregate(
            attachments, lit(0).cast("bigint"), lambda acc, x: acc + x["tokens"]
        ).alias("attachment_tokens"),
    )


def _flat_part_struct(
    text: Column, part_type: Column, uri: Column, tokens: Column
) -> Column:
    return struct(text, part_type, uri, tokens).cast(
        "struct<text: string, type: string, uri: string, tokens: bigint>"
    )


def _with_part_offsets(parts: Column, header_length: Column) -> Column:
    """Replace the text of each flattened part with its ``start`` and ``end`` offsets within the turn."""

    def add_offsets(base_offset: Column) -> Column:
        def to_span(part: Column, cumulative_length: Column) -> Column:
            end = base_offset + cumulative_length - 1
            return (
                part.withField("start", end - length(part["text"]))
                .withField("end", end)
                .dropFields("text")
            )

        return zip_with(
            parts,
            running_totals(transform(parts, lambda part: length(part["text"]) + 1)),
            to_span,
        )

    return let(header_length, add_offsets)
