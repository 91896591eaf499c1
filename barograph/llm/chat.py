"""Render normalised turns as training text with a loss mask, and parse that text back to turns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_PART_CHARS = 2**18
MAX_PART_TURNS = 1_024


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format that renders each turn as ``start``, role, ``says``, text and ``end``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character
    of each delimiter and ``reserved`` string. This prevents delimiter injection and is reversible.
    """

    start: str = "<s>"
    says: str = "<|says|>"
    end: str = "</s>"
    # Control strings of common chat formats, which a tokenizer may treat as special tokens.
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        first_chars = {"\\", *(token[:1] for token in self.controls)}
        if any(
            len(token) < 2 or token[0] == "\\" or first_chars & set(token[1:])
            for token in self.controls
        ):
            raise ValueError(
                "Control strings need a first character that none has further on"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """The delimiters and reserved strings, none of which appear in escaped content."""
        return self.start, self.says, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in ``text``."""
        patterns = [rf"\Q{token[0]}\E(?=\Q{token[1:]}\E)" for token in self.controls]
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``role`` and ``text`` structs, one per turn."""

        def parse_turn(turn: Column) -> Column:
            fields = F.split(
                F.substr(turn, F.lit(len(self.start) + 1)), rf"\Q{self.says}\E", 2
            )
            role = self.unescape(fields[0])
            text = self.unescape(fields[1])
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.array_remove(F.split(formatted, rf"\Q{self.end}\E"), ""), parse_turn
        )

    def masked_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the text in ``loss_spans``, unescaped and concatenated without a separator."""

        def extract_span(span: Column) -> Column:
            length = span["end"] - span["start"]
            return self.unescape(F.substr(formatted, span["start"] + 1, length))

        return F.array_join(F.transform(loss_spans, extract_span), "")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = MAX_PART_CHARS,
    part_turns: int = MAX_PART_TURNS,
) -> DataFrame:
    """Render the output of ``normalise_turns``, skipping records that it could not parse.

    Returns ``conv_id``, ``part``, ``text`` and ``loss_spans``: the ``start`` and ``end``, in code
    points, of each assistant turn's text. Each conversation is one row unless it is very long, in
    which case it is split at turn boundaries, every ``part_turns`` turn numbers and roughly every
    ``part_chars`` characters, so that no task or row holds all of it. Its rows sort by ``part``.

    Turns are ordered by ``turn`` with nulls last, then by step, role and text. Duplicate rows are
    all rendered. Rows with a null ``conv_id`` form one conversation.
    """
    header = F.concat(
        F.lit(template.start), template.escape(F.col("role")), F.lit(template.says)
    )
    turn_bucket = F.call_function("div", F.col("turn"), F.lit(part_turns))
    valid_turns = turns.filter(F.col("role").isNotNull()).select(
        *("conv_id", "turn", "step", "role", "text"),
        F.coalesce(turn_bucket, F.lit(2**63 - 1)).alias("stretch"),
    )

    body = template.escape(F.col("text"))
    sort_cols = F.asc_nulls_last("turn"), "step", "role", "text"
    window = Window.partitionBy("conv_id", "stretch").orderBy(*sort_cols)
    preceding_chars = F.sum(F.length("segment")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    segments = (
        valid_turns.repartition("conv_id", "stretch")
        .withColumn("segment", F.concat(header, body, F.lit(template.end)))
        .withColumn("offset", F.zeroifnull(preceding_chars))
        .withColumn("part", F.floor(F.col("offset") / part_chars))
    )
    parts = segments.groupBy("conv_id", "stretch", "part").agg(
        F.sort_array(F.collect_list(F.struct("offset", "role", "segment"))).alias(
            "turns"
        ),
        F.min("offset").alias("origin"),
    )

    def build_loss_span(turn: Column) -> Column:
        offset = (turn["offset"] - F.col("origin")).cast("int")
        start = offset + len(f"{template.start}assistant{template.says}")
        end = offset + F.length(turn["segment"]) - len(template.end)
        return F.struct(start.alias("start"), end.alias("end"))

    assistant_turns = F.filter("turns", lambda turn: turn["role"] == "assistant")
    return parts.select(
        "conv_id",
        F.array("stretch", "part").alias("part"),
        F.array_join("turns.segment", "").alias("text"),
        F.transform(assistant_turns, build_loss_span).alias("loss_spans"),
    )
