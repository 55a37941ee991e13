"""A chat template as Spark column expressions: escaping, writing and reading back.

A turn is ``<|im_start|>role``, a line break, the text and ``<|im_end|>`` with a line break.
Control strings inside texts, those of this template and of other common ones, are broken up
with a backslash after their first character; backslashes are doubled. Removing each
backslash that stands before a character gives the original text back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

START = "<|im_start|>"
END = "<|im_end|>\n"

# The first character of <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST] and [/INST].
_CONTROL = r"<(?=\|)|<(?=/?s>)|<(?=</?SYS>>)|\[(?=/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), f"({_CONTROL})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def escape_role(role: Column) -> Column:
    """A role ends at the first line break, so its own line breaks are escaped too."""
    return F.regexp_replace(escape(role), "\n", "\\\\\n")


def turn_head(role: Column) -> Column:
    return F.concat(F.lit(START), escape_role(role), F.lit("\n"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role, text``."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda x: x != "")
    role = r"(?s)^<\|im_start\|>((?:\\.|[^\\\n])*+)\n"

    def read(piece: Column) -> Column:
        raw = F.regexp_extract(piece, role, 1)
        text = F.substr(piece, F.length(raw) + len(START) + 2)
        return F.struct(unescape(raw).alias("role"), unescape(text).alias("text"))

    return F.transform(pieces, read)


def read_spans(formatted: Column, spans: Column) -> Column:
    """The unescaped text under each ``start, length`` span, counted in characters."""
    return F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"])))
