"""Column expressions for words and for comparing texts, shared by the corpus operators.

A word is a run of characters other than the ASCII white space characters
(space, and tab to carriage return).
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"


def whole_text(text: Column) -> Column:
    """The text, or the empty text for null."""
    return F.coalesce(text.cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order; an empty list for null."""
    return F.array_remove(F.split(whole_text(text), WORD_BREAK), "")


def fold_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it was."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)
