"""ChatML formatting for multimodal conversations, using only native Spark expressions.

A turn is rendered as ``<|im_start|>role``, a newline, its content, ``<|im_end|>`` and a newline.
Content parts are visited in order: text is escaped, while images, audio and documents become
placeholders, each with a record of its URI and the number of tokens it will expand to.

Escaping adds a backslash before every backslash, and before every pipe that follows ``<`` or starts
a part. This prevents text from forming a special token, even across adjacent parts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.expressions import (
    ColumnOrName,
    as_column,
    with_pushdown_barrier,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
_ROLE_NEWLINE_TOKEN = "<|newline|>"

TURNS_PER_EXAMPLE = 1024

# Schema of a content part. Fields that do not apply to the part's type are null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "long",
    "height": "long",
    "seconds": "double",
    "pages": "long",
}

_ATTACHMENTS_SCHEMA = "array<struct<start:long,type:string,uri:string,tokens:long>>"


def content_part(part_type: str, **fields: ColumnOrName) -> Column:
    """Build a content part struct of type ``text``, ``image``, ``audio`` or ``document``."""
    columns = {
        "type": F.lit(part_type),
        **{name: as_column(value) for name, value in fields.items()},
    }
    return F.struct(
        *(columns.get(n, F.lit(None)).cast(t).alias(n) for n, t in PART_FIELDS.items())
    )


def escape(text: Column) -> Column:
    """Escape ``text`` so that it contains no special tokens. Null is treated as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"\\|\|(?<![^<]\|)", r"\\$0")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, r"\\([\\|])", "$1")


@dataclass(frozen=True)
class PartVisitor:
    """Renders each type of content part. Subclass it for models that count tokens differently.

    An image uses one token per patch, capped at the limit above which it would be downscaled. An
    attachment with a missing or invalid size counts as a single placeholder token.
    """

    patch_pixels: int = 28
    max_image_tokens: int = 4096
    tokens_per_second: int = 25
    tokens_per_page: int = 1024

    def visit_text(self, part: Column) -> Column:
        """Render a text part as escaped text."""
        return self._fragment(part, escape(part["text"]), F.lit(None))

    def visit_image(self, part: Column) -> Column:
        """Render an image placeholder, with a token count based on the patch grid."""
        rows, columns = (
            F.ceil(part[dim] / self.patch_pixels) for dim in ("height", "width")
        )
        num_patches = F.when(
            rows > 0, F.zeroifnull(rows.cast("double") * columns)
        ).otherwise(0)
        return self._attachment(
            part, "image", F.least(num_patches, F.lit(self.max_image_tokens))
        )

    def visit_audio(self, part: Column) -> Column:
        """Render an audio placeholder, with a token count based on the duration."""
        return self._attachment(part, "audio", part["seconds"] * self.tokens_per_second)

    def visit_document(self, part: Column) -> Column:
        """Render a document placeholder, with a token count based on the number of pages."""
        return self._attachment(
            part, "document", part["pages"] * float(self.tokens_per_page)
        )

    def visit(self, part: Column) -> Column:
        """Render a part as a struct of ``text``, ``type``, ``uri`` and ``tokens``.

        Unknown types are treated as text.
        """
        return (
            F.when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def _attachment(self, part: Column, name: str, tokens: Column) -> Column:
        token_count = F.when(tokens.between(1, 2**31), F.ceil(tokens)).otherwise(1)
        return self._fragment(part, F.lit(f"<|{name}|>"), token_count)

    @staticmethod
    def _fragment(part: Column, text: Column, tokens: Column) -> Column:
        metadata = (part[name].alias(name) for name in ("type", "uri"))
        return F.struct(
            text.alias("text"), *metadata, tokens.cast("long").alias("tokens")
        )


def _extract_attachments(fragments: Column) -> Column:
    """Extract the attachments from a turn's fragments, with their offsets in its content."""

    def merge(acc: Column, fragment: Column) -> Column:
        metadata = (fragment[name].alias(name) for name in ("type", "uri", "tokens"))
        appended = F.array_append(
            acc["found"], F.struct(acc["at"].alias("start"), *metadata)
        )
        attachments = F.when(fragment["tokens"].isNull(), acc["found"]).otherwise(
            appended
        )
        end_offset = acc["at"] + F.length(fragment["text"])
        return F.struct(end_offset.alias("at"), attachments.alias("found"))

    initial = F.struct(
        F.lit(0).cast("long").alias("at"),
        F.array().cast(_ATTACHMENTS_SCHEMA).alias("found"),
    )
    return F.aggregate(fragments, initial, merge)["found"]


def format_turns(turns: DataFrame, parts: Column, visitor: PartVisitor) -> DataFrame:
    """Format each turn as ``conv_id``, ``turn``, ``role``, ``content`` and ``attachments``.

    ``parts`` is the turn's array of :func:`content_part` structs. Null roles and parts are treated
    as empty. No shuffle is required.
    """
    fragments = F.transform(
        F.coalesce(parts, F.array()), lambda part: visitor.visit(part)
    )
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(_ROLE_NEWLINE_TOKEN))
    rendered_parts = with_pushdown_barrier(fragments).alias("visited")
    return turns.select("conv_id", "turn", role.alias("role"), rendered_parts).select(
        "conv_id",
        "turn",
        "role",
        F.array_join("visited.text", "").alias("content"),
        _extract_attachments(F.col("visited")).alias("attachments"),
    )


def get_example_index(
    turn: ColumnOrName, turns_per_example: int = TURNS_PER_EXAMPLE
) -> Column:
    """Return the index, within its conversation, of the training example containing ``turn``."""
    return F.zeroifnull((as_column(turn) / turns_per_example).try_cast("long"))


def format_conversations(
    turns: DataFrame,
    parts: Column | None = None,
    visitor: PartVisitor = PartVisitor(),
    target_role: str = "assistant",
    turns_per_example: int = TURNS_PER_EXAMPLE,
) -> DataFrame:
    """Build training examples from turns with ``conv_id``, ``turn`` and ``role`` columns.

    ``parts`` defaults to the ``text`` column as a single part. The output has ``conv_id``,
    ``example``, the formatted ``text``, ``loss_spans`` covering the content of ``target_role``
    turns, ``attachments`` in placeholder order, and their total ``attachment_tokens``. Offsets are
    zero-based and measured in code points.

    Each example is a single value, so it is limited to ``turns_per_example`` turn numbers. Longer
    conversations continue in examples 1, 2 and so on, which are built in different tasks.

    Null texts and roles are treated as empty. Turns with a null number sort last in example 0, ties
    are broken by role and content, and duplicate rows are kept as separate turns. Rows with a null
    ``conv_id`` form one conversation. Text is never truncated, and other columns are ignored.
    """
    parts = F.array(content_part("text", text="text")) if parts is None else parts
    example_index = get_example_index("turn", turns_per_example)
    formatted = format_turns(turns, parts, visitor).withColumn("example", example_index)

    header = F.concat(F.lit(TURN_START), "role", F.lit("\n"))
    turn_length = F.length(header) + F.length("content") + len(TURN_END)
    sort_keys = F.asc_nulls_last("turn"), "role", "content", "attachments"
    window = Window.partitionBy("conv_id", "example").orderBy(*sort_keys)
    turn_offset = F.sum(turn_length).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.col("at") + F.length(header)
    span = F.struct(
        start.alias("start"), F.length("content").cast("long").alias("length")
    )
    shifted_attachments = F.transform(
        "attachments", lambda x: x.withField("start", start + x["start"])
    )
    turn_struct = F.struct(
        "at",
        F.concat(header, "content", F.lit(TURN_END)).alias("text"),
        F.when(F.col("role") == escape(F.lit(target_role)), span).alias("span"),
        shifted_attachments.alias("attached"),
    )
    grouped = formatted.withColumn("at", F.zeroifnull(turn_offset)).groupBy(
        "conv_id", "example"
    )
    attachments = F.flatten("turns.attached")
    token_count = F.aggregate(
        attachments, F.lit(0).cast("long"), lambda acc, x: acc + x["tokens"]
    )
    return grouped.agg(F.sort_array(F.collect_list(turn_struct)).alias("turns")).select(
        "conv_id",
        "example",
        F.array_join("turns.text", "").alias("text"),
        F.array_compact("turns.span").alias("loss_spans"),
        attachments.alias("attachments"),
        token_count.alias("attachment_tokens"),
    )


def parse_turns(text: ColumnOrName) -> Column:
    """Parse a formatted example into each turn's ``role`` and ``text``, keeping placeholders."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        role = F.replace(header, F.lit(_ROLE_NEWLINE_TOKEN), F.lit("\n"))
        content_length = F.length(turn) - F.length(header) - 1 - len(TURN_END)
        content = F.substring(turn, F.length(header) + 2, content_length)
        return F.struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def extract_loss_text(text: ColumnOrName, loss_spans: ColumnOrName) -> Column:
    """Return the text covered by a formatted example's loss spans, unescaped and concatenated."""

    def extract_span(span: Column) -> Column:
        start, length = (span[name].cast("int") for name in ("start", "length"))
        return unescape(F.substring(text, start + 1, length))

    return F.array_join(F.transform(loss_spans, extract_span), "")
