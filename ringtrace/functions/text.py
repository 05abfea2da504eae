"""Column expressions for tokenization, field parsing, text normalization and XML escaping."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only non-ASCII characters whose lowercase form contains an ASCII letter: dotted I and the Kelvin sign.
_LOWER_CASE_INTO_ASCII = {
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}": "i\N{COMBINING DOT ABOVE}",
    "\N{KELVIN SIGN}": "k",
}

# Characters that must be escaped in an XML attribute. Parsers turn raw tabs and line breaks into spaces.
_XML_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}
_NOT_XML_CHARACTER = r"[^\t\n\r\x{20}-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"


def _replace_all(column: Column | str, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        column = F.replace(column, F.lit(old), F.lit(new))
    return column


def ascii_words(column: Column | str) -> Column:
    """Split text into ASCII tokens of characters that lowercase to a-z, 0-9 or underscore, preserving case.

    Lowercasing the tokens, rather than the input text, gives the same result in every locale.
    The array may begin or end with an empty string.
    """
    return F.split(_replace_all(column, _LOWER_CASE_INTO_ASCII), r"\W+")


def first_two_fields(column: Column | str, separator: str) -> tuple[Column, Column]:
    """Return the first two delimited fields without unquoting or trimming; a missing field is an empty string."""
    prefix = F.substring_index(F.concat(column, F.lit(separator)), separator, 2)
    return F.substring_index(column, separator, 1), F.substring_index(
        prefix, separator, -1
    )


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def normalize_text(column: Column | str) -> Column:
    """Lowercase A-Z and remove spaces and hyphens."""
    return F.translate(column, string.ascii_uppercase + " -", string.ascii_lowercase)


def is_xml_safe(column: str) -> Column:
    """Check whether the text contains only valid XML 1.0 characters."""
    return ~F.col(column).rlike(_NOT_XML_CHARACTER)


def xml_escape(column: Column | str) -> Column:
    return _replace_all(column, _XML_ESCAPES)
