"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

Implemented entirely with column expressions. Offsets are 0-based, and both offsets and lengths
are measured in code points.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    get,
    isnotnull,
    lit,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from ratewright.llm.frames import let

_ESCAPE = "\\"
_UTF32_BOM = b"\x00\x00\xfe\xff"
_PREFIX_SUM_CHUNK_SIZE = 128


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    Control strings in a role or text are escaped, so a message cannot inject a turn. Escaping
    inserts a backslash after the control string's first character and doubles literal backslashes.
    ``reserved`` lists additional strings that the tokenizer would treat as control tokens.

    A null turns array renders as null and an empty one as an empty string. A null role or text is
    treated as empty.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        markers = (self.turn_start, self.text_start, self.turn_end)
        leading_chars = {control[:1] for control in self.controls} | {_ESCAPE}
        for control in self.controls:
            if (
                len(control) < 2
                or control[0] == _ESCAPE
                or leading_chars & set(control[1:])
            ):
                raise ValueError(
                    f"{control!r} must open with a character that only opens controls"
                )
        if any(
            sum(other.startswith(marker) for other in markers) > 1 for marker in markers
        ):
            raise ValueError("no marker may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that must be escaped."""
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape all control strings and backslashes in ``text``."""
        lookaheads = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        ]
        pattern = "|".join([re.escape(_ESCAPE), *lookaheads])
        return regexp_replace(coalesce(text, lit("")), pattern, r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turns: Column | str) -> Column:
        """Render turns as a struct of ``text`` and ``loss_spans``.

        Each trained turn has one ``(start, length)`` span, which covers its escaped text and
        excludes the surrounding markers.
        """

        def format_turn(turn: Column) -> Column:
            role = self.escape(turn["role"])
            return struct(
                concat(lit(self.turn_start), role, lit(self.text_start)).alias("head"),
                self.escape(turn["text"]).alias("body"),
                turn["role"].isin(*self.trained_roles).alias("trained"),
            )

        def concat_turn(turn: Column) -> Column:
            return concat(turn["head"], turn["body"], lit(self.turn_end))

        def loss_span(turn: Column, offset: Column) -> Column:
            start = offset + F.length(turn["head"])
            length = F.length(turn["body"]).cast("long")
            return when(
                turn["trained"], struct(start.alias("start"), length.alias("length"))
            )

        def assemble(formatted: Column) -> Column:
            offsets = _exclusive_prefix_sums(
                transform(formatted, lambda turn: F.length(concat_turn(turn)))
            )
            spans = F.filter(zip_with(formatted, offsets, loss_span), isnotnull).alias(
                "loss_spans"
            )
            text = array_join(transform(formatted, concat_turn), "").alias("text")
            return when(isnotnull(formatted), struct(text, spans))

        return let(transform(turns, format_turn), assemble)

    def parse(self, text: Column | str) -> Column:
        """Parse rendered text back into turns."""

        def parse_turn(fields: Column) -> Column:
            role = substr(get(fields, 0), lit(len(self.turn_start) + 1))
            role = self.unescape(role)
            body = self.unescape(get(fields, 1))
            return struct(role.alias("role"), body.alias("text"))

        raw_turns = array_remove(split(text, re.escape(self.turn_end)), "")
        turn_fields = transform(
            raw_turns, lambda turn: split(turn, re.escape(self.text_start))
        )
        return transform(turn_fields, parse_turn)

    def trained_texts(self, rendered: Column) -> Column:
        """Extract the unescaped text of each loss span in a ``render`` result."""

        def extract_spans(utf32_bytes: Column) -> Column:
            def decode_span(span: Column) -> Column:
                span_bytes = substring(
                    utf32_bytes, 4 * span["start"] + 1, 4 * span["length"]
                )
                return self.unescape(
                    decode(concat(lit(_UTF32_BOM), span_bytes), "UTF-32")
                )

            return transform(rendered["loss_spans"], decode_span)

        # UTF-32 is fixed-width, so a span can be located without scanning from the start.
        return let(encode(rendered["text"], "UTF-32"), extract_spans)


def _exclusive_prefix_sums(sizes: Column) -> Column:
    """Return the sum of the preceding elements for each element of an array.

    Appending to an array copies it, so the sums are computed in small chunks, each offset by the
    total of the preceding chunks.
    """

    def prefix_sums(values: Column, start: Column) -> Column:
        def append_sum(sums: Column, value: Column) -> Column:
            return concat(sums, array(element_at(sums, -1) + value))

        sums = aggregate(values, array(start).cast("array<long>"), append_sum)
        return F.slice(sums, 1, size(values))

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0).cast("long"), lambda acc, value: acc + value)

    def split_chunks(values: Column) -> Column:
        starts = sequence(lit(1), size(values) + 1, lit(_PREFIX_SUM_CHUNK_SIZE))
        return transform(
            starts, lambda start: F.slice(values, start, _PREFIX_SUM_CHUNK_SIZE)
        )

    def scan_chunks(chunks: Column) -> Column:
        return flatten(
            zip_with(
                chunks, prefix_sums(transform(chunks, array_sum), lit(0)), prefix_sums
            )
        )

    return let(let(sizes, split_chunks), scan_chunks)
