"""Text columns: the scored input text, the post type and the blank test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.isspace() set: Unicode White_Space plus the separators U+001C..U+001F.
# A text is non-blank when it holds any other character.
NON_BLANK_PATTERN = r"(?U)[^\s\x1c-\x1f]"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(text: str | Column) -> Column:
    """True for null text and for text made only of whitespace characters."""
    t = col_(text)
    return t.isNull() | ~t.rlike(NON_BLANK_PATTERN)


def has_body(text: str | Column) -> Column:
    """A body is any text that is not null and not exactly '' (whitespace counts)."""
    t = col_(text)
    return t.isNotNull() & (t != F.lit(""))


def input_text(text: str | Column = "text", title: str | Column = "title") -> Column:
    """The text a post is scored on: its body, else its title. No trimming."""
    return F.when(has_body(text), col_(text)).otherwise(col_(title))


def post_type(text: str | Column = "text") -> Column:
    """'self' for posts with a body, 'link' otherwise."""
    return F.when(has_body(text), F.lit("self")).otherwise(F.lit("link"))
