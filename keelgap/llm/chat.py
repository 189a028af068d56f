"""Apply a chat template to conversations containing text, images, audio and documents.

Each turn is rendered as ``<|role|>user<|content|>...</s>``. A visitor flattens its typed parts in
order, one per line. Text is escaped; any other part is replaced by a placeholder and added to the
attachments list with its URI and token count.
Only DataFrame operations are used.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    floor,
    length,
    lit,
    lower,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

ROLE = "<|role|>"
CONTENT = "<|content|>"
END = "</s>"
PLACEHOLDERS = {
    "image": "<|image|>",
    "audio": "<|audio|>",
    "document": "<|document|>",
    "unknown": "<|attachment|>",
}
# Template markers, plus strings that common tokenizers treat as special tokens.
CONTROL_STRINGS = (
    ROLE,
    CONTENT,
    END,
    *PLACEHOLDERS.values(),
    "<s>",
    "[INST]",
    "[/INST]",
)

# Schema of a content part. Fields missing from the input are treated as null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "double",
    "height": "double",
    "seconds": "double",
    "pages": "double",
}

TURNS_PER_RECORD = 256


def _control_prefix_pattern(backslashes: str) -> str:
    """Build a regex matching a control string's first character when ``backslashes`` follow it."""
    alternatives = (
        f"{re.escape(control[0])}(?={backslashes}{re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )
    return f"({'|'.join(alternatives)})"


def escape(text: Column) -> Column:
    """Insert a backslash after each control string's first character, even if already escaped."""
    return regexp_replace(text, _control_prefix_pattern(r"\\*+"), r"$1\\")


def unescape(text: Column) -> Column:
    """Remove the backslashes added by :func:`escape`."""
    return regexp_replace(text, _control_prefix_pattern(r"\\++") + r"\\", "$1")


@dataclass(frozen=True)
class PartVisitor:
    """Converts a typed part to a struct of rendered ``text``, ``kind``, ``uri`` and ``n_tokens``.

    Missing or invalid attachment sizes default to one patch, second or page. Override a
    ``visit_`` method to match another model's token counts.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 258

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's ``type``, defaulting to text when it is null."""
        kind = coalesce(lower(part["type"]), lit("text"))
        return (
            when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(self.attachment("unknown", part, lit(1)))
        )

    def visit_text(self, part: Column) -> Column:
        """Render escaped text, with no URI or attachment tokens."""
        return struct(
            escape(coalesce(part["text"], lit(""))).alias("text"),
            lit("text").alias("kind"),
            lit(None).cast("string").alias("uri"),
            lit(0).cast("long").alias("n_tokens"),
        )

    def visit_image(self, part: Column) -> Column:
        """Render an image attachment with one token per full or partial square patch."""
        patch_cols = ceil(_size_or_default(part["width"]) / self.patch_pixels)
        patch_rows = ceil(_size_or_default(part["height"]) / self.patch_pixels)
        return self.attachment("image", part, patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        """Render an audio attachment with a token count proportional to its duration."""
        seconds = _size_or_default(part["seconds"])
        return self.attachment("audio", part, ceil(seconds * self.tokens_per_second))

    def visit_document(self, part: Column) -> Column:
        """Render a document attachment with a fixed number of tokens per page."""
        pages = ceil(_size_or_default(part["pages"]))
        return self.attachment("document", part, pages * self.tokens_per_page)

    @staticmethod
    def attachment(kind: str, part: Column, n_tokens: Column) -> Column:
        """Build the struct that a ``visit_`` method returns for a part rendered as a placeholder."""
        return struct(
            lit(PLACEHOLDERS[kind]).alias("text"),
            lit(kind).alias("kind"),
            part["uri"].alias("uri"),
            n_tokens.cast("long").alias("n_tokens"),
        )


def _size_or_default(size: Column) -> Column:
    return when((size > 0) & (size < 2**31), size).otherwise(1.0)


def format_conversations(
    turns: DataFrame,
    content: str = "text",
    visitor: PartVisitor = PartVisitor(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_record: int = TURNS_PER_RECORD,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``content`` (text or an array of parts).

    Each conversation produces one row per ``record`` of ``turns_per_record`` turn numbers, so very
    long conversations are spread across tasks. Each row has the formatted ``text``, ``n_turns``,
    ``loss_spans`` (zero-based ``start`` and ``length``, in code points) covering the content from
    ``loss_roles``, ``attachments`` in placeholder order, and their total ``attachment_tokens``.

    Null roles, content and parts are treated as empty, and a null ``conv_id`` forms its own group.
    Turns without a number come last. Duplicate turn numbers are kept, ordered by role and content.
    """
    flattened = turns.select(
        "conv_id",
        col("turn").cast("long").alias("turn"),
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        transform(
            _normalise_parts(turns, content), lambda part: visitor.visit(part)
        ).alias("pieces"),
    )
    rendered = flattened.select(
        "conv_id",
        floor(col("turn") / turns_per_record).alias("record"),
        "turn",
        "role",
        concat(lit(ROLE), escape(col("role")), lit(CONTENT)).alias("head"),
        array_join("pieces.text", "\n").alias("body"),
        expr("""filter(
                transform(pieces, (piece, part) ->
                    struct(turn, part, piece.kind, piece.uri, piece.n_tokens)),
                piece -> piece.kind != 'text') AS attachments"""),
    )
    preceding_turns = (
        Window.partitionBy("conv_id", "record")
        .orderBy("turn", "role", "body", "attachments")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    turn_text = concat("head", "body", lit(END))
    with_offsets = rendered.withColumn(
        "start", coalesce(F.sum(length(turn_text)).over(preceding_turns), lit(0))
    )
    span = struct(
        (col("start") + length("head")).alias("start"), length("body").alias("length")
    )
    entry = struct(
        "start",
        turn_text.alias("text"),
        when(col("role").isin(*loss_roles), span).alias("span"),
        "attachments",
    )
    records = with_offsets.groupBy("conv_id", "record").agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    return records.selectExpr(
        "conv_id",
        "record",
        "array_join(entries.text, '') AS text",
        "CAST(size(entries) AS BIGINT) AS n_turns",
        "array_compact(entries.span) AS loss_spans",
        "flatten(entries.attachments) AS attachments",
    ).withColumn(
        "attachment_tokens",
        expr("aggregate(attachments.n_tokens, 0L, (sum, n) -> sum + n)"),
    )


def _normalise_parts(turns: DataFrame, content: str) -> Column:
    """Convert the content column to an array of parts matching the ``PART_FIELDS`` schema."""
    data_type = turns.schema[content].dataType
    if data_type.typeName() == "array":
        parts, input_fields = col(content), data_type.elementType.names
    else:
        parts, input_fields = array(struct(col(content).alias("text"))), ["text"]

    def conform_to_schema(part: Column) -> Column:
        return struct(
            *(
                (part[name] if name in input_fields else lit(None))
                .try_cast(field_type)
                .alias(name)
                for name, field_type in PART_FIELDS.items()
            )
        )

    return coalesce(transform(parts, conform_to_schema), array())


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of ``role`` and ``text`` structs, keeping placeholders."""

    def parse_turn(turn: Column) -> Column:
        body = substring_index(substring_index(turn, CONTENT, -1), END, 1)
        role = substring_index(turn, CONTENT, 1)
        return struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return transform(array_remove(split(text, re.escape(ROLE)), ""), parse_turn)


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and joined without a separator."""
    span_texts = transform(
        loss_spans,
        lambda span: unescape(
            substr(text, (span["start"] + 1).cast("int"), span["length"])
        ),
    )
    return array_join(span_texts, "")
