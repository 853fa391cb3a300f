"""Formatting conversations of text, images, audio and documents for training, with built-in functions.

A turn reads `<s>role<|body|>content</s>`, and an attachment stands in it as `<|image:1|>`. A control
string inside a text gets a backslash after its first character, as in `<\\/s>`; one that has some
already gets one more. So no text can forge a turn, and all other text is left as it is.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<s>"
BODY_START = "<|body|>"
TURN_END = "</s>"
PART_SCHEMA = "struct<type string, text string, uri string, width int, height int, seconds double, pages int>"

# What follows the first character of a control string: the template's own and instruction markers.
_CONTROL_REST = r"(?:(?<=<)(?=\\*+(?:/?s>|\|))|(?<=\[)(?=\\*+/?INST\]))"


def escape(text: Column) -> Column:
    """The text with its control strings broken up. A null is empty."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), rf"([<\[]){_CONTROL_REST}", r"$1\\"
    )


def unescape(text: Column) -> Column:
    """The exact inverse of `escape`."""
    return F.regexp_replace(text, rf"([<\[]){_CONTROL_REST}\\", "$1")


def text_to_parts(text: Column) -> Column:
    """A plain text as a list of one typed part."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART_SCHEMA))


class PartVisitor(ABC):
    """Builds one expression over a content part, with a method for each type of part."""

    def visit(self, part: Column) -> Column:
        """The value of the method that the part's type selects."""
        kind = part["type"]
        return (
            F.when(_is_text(part), self.text(part))
            .when(kind == "image", self.image(part))
            .when(kind == "audio", self.audio(part))
            .otherwise(self.document(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column:
        """For text, and for a part without a type."""

    @abstractmethod
    def image(self, part: Column) -> Column:
        """For an image."""

    @abstractmethod
    def audio(self, part: Column) -> Column:
        """For a recording."""

    @abstractmethod
    def document(self, part: Column) -> Column:
        """For a document, and for a file of any unknown type."""


@dataclass(frozen=True)
class PartFormatter(PartVisitor):
    """What stands for a part in the formatted text; `number` is its place among the attachments."""

    number: Column

    def text(self, part: Column) -> Column:
        return escape(part["text"])

    def image(self, part: Column) -> Column:
        return F.format_string("<|image:%d|>", self.number)

    def audio(self, part: Column) -> Column:
        return F.format_string("<|audio:%d|>", self.number)

    def document(self, part: Column) -> Column:
        return F.format_string("<|document:%d|>", self.number)


@dataclass(frozen=True)
class TokenCosts(PartVisitor):
    """How many tokens a model's encoders expand a placeholder to; `unknown` if its size is not given."""

    patch_pixels: int = 28
    per_second: float = 25.0
    per_page: int = 768
    unknown: int = 256

    def text(self, part: Column) -> Column:
        return F.lit(0).cast("long")

    def image(self, part: Column) -> Column:
        across, down = (
            F.ceil(_positive_or_null(part[side]) / self.patch_pixels)
            for side in ("width", "height")
        )
        return self._or_unknown(across * down)

    def audio(self, part: Column) -> Column:
        return self._or_unknown(
            F.ceil(_positive_or_null(part["seconds"]) * self.per_second)
        )

    def document(self, part: Column) -> Column:
        return self._or_unknown(
            _positive_or_null(part["pages"]).cast("long") * self.per_page
        )

    def _or_unknown(self, tokens: Column) -> Column:
        return F.coalesce(tokens, F.lit(self.unknown))


def format_conversations(
    turns: DataFrame,
    costs: PartVisitor = TokenCosts(),
    trained_role: str = "assistant",
    exchanges_per_example: int | None = None,
) -> DataFrame:
    """Flatten rows of `conv_id`, `turn`, `role` and `parts` (of `PART_SCHEMA`) into training examples.

    A row of the result has `conv_id`, `example`, `formatted`, `loss_spans`, `attachments` and
    `attachment_tokens`. Spans are UTF-8 byte offsets, end exclusive, of the text parts of `trained_role`.
    Attachments list each placeholder's `number`, `type`, `uri`, byte `offset` and expanded `tokens`.
    A conversation is one `example`, number 0. `exchanges_per_example` cuts a long one into several without
    loss; an exchange is a prompt together with its answer, so the two are never parted.

    Turns are ordered by `turn`, nulls last, then by role and content; a repeated row is a repeated turn.
    Null roles, texts and part lists are empty. Rows without `conv_id` form one conversation. Text parts
    that follow each other are put on separate lines. Other columns are ignored.
    """
    keys = ["conv_id", "example"]
    turn_order = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "parts"
    )
    numbered = turns.select(
        "conv_id", "role", "parts", F.row_number().over(turn_order).alias("turn_no")
    )
    part_order = Window.partitionBy(*keys).orderBy("turn_no", "part_no")
    so_far = part_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    part = F.col("part")
    part_no = F.coalesce("part_no", F.lit(0))
    is_text = _is_text(part)

    opening = (
        F.when(
            part_no == 0,
            F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(BODY_START)),
        )
        .when(is_text & F.lag(is_text).over(part_order), "\n")
        .otherwise("")
    )
    closing = F.when(part_no + 1 < F.col("n_parts"), "").otherwise(TURN_END)
    end = F.sum(F.octet_length("piece")).over(so_far) - F.octet_length(closing)
    pieces = (
        _assign_examples(numbered, trained_role, exchanges_per_example)
        .withColumn("n_parts", F.array_size("parts"))
        .select(
            *keys,
            "turn_no",
            "role",
            "n_parts",
            F.posexplode_outer("parts").alias("part_no", "part"),
        )
        .withColumns({"number": F.count_if(~is_text).over(so_far), "opening": opening})
        .withColumn("content", PartFormatter(F.col("number")).visit(part))
        .withColumns(
            {
                "piece": F.concat("opening", "content", closing),
                "size": F.octet_length("content"),
            }
        )
        .withColumn("end", end)
        .withColumns(
            {"start": F.col("end") - F.col("size"), "tokens": costs.visit(part)}
        )
    )

    def in_order(wanted: Column, *fields: Column | str) -> Column:
        return F.sort_array(F.collect_list(F.when(wanted, F.struct(*fields))))

    is_trained = is_text & (F.col("role") == trained_role) & (F.col("size") > 0)
    attachment = [
        "number",
        "part.type",
        "part.uri",
        F.col("start").alias("offset"),
        "tokens",
    ]
    return pieces.groupBy(*keys).agg(
        F.array_join(
            in_order(F.lit(True), "turn_no", "part_no", "piece")["piece"], ""
        ).alias("formatted"),
        in_order(is_trained, "start", "end").alias("loss_spans"),
        in_order(~is_text, *attachment).alias("attachments"),
        F.sum("tokens").alias("attachment_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """The `role` and `text` of each turn, parsed back out of a formatted example."""

    def parse(turn: Column) -> Column:
        role = F.substring_index(turn, BODY_START, 1).substr(
            len(TURN_START) + 1, 2**31 - 1
        )
        text = F.substring_index(turn, BODY_START, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse)


def extract_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""

    def under_mask(data: Column) -> Column:
        def cut(span: Column) -> Column:
            size = (span["end"] - span["start"]).cast("int")
            return unescape(
                data.substr(span["start"].cast("int") + 1, size).cast("string")
            )

        return F.array_join(F.transform(loss_spans, cut), "")

    # As a lambda variable the text is encoded once, not once per span.
    return F.transform(F.array(formatted.cast("binary")), under_mask)[0]


def _assign_examples(
    turns: DataFrame, trained_role: str, exchanges: int | None
) -> DataFrame:
    if exchanges is None:
        return turns.withColumn("example", F.lit(0).cast("long"))
    in_order = Window.partitionBy("conv_id").orderBy("turn_no")
    answers = F.col("role").eqNullSafe(trained_role)
    marked = turns.withColumn("opens", ~answers & F.lag(answers).over(in_order))
    return marked.withColumn(
        "example", F.floor(F.count_if("opens").over(in_order) / exchanges)
    )


def _is_text(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")) == "text"


def _positive_or_null(size: Column) -> Column:
    return F.when((size > 0) & (size < 2**31), size)
