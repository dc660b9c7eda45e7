"""SQL expressions for parsing a single CSV line.

A field is quoted if its first non-space character is a quote. A quoted field may contain commas and escapes
quotes by doubling them. Quotes elsewhere and backslashes are literal. A line is malformed if a quoted field is
unterminated, or if anything but spaces follows its closing quote. Spark's CSV reader parses such lines on a
best-effort basis instead of reporting them, so the fields are matched with regexes here. All patterns are
possessive, so they run in one pass over lines of any length.
"""

from __future__ import annotations

# Field values treated as null, whether quoted or not.
NULL_TOKENS = ("", "NULL", "null")

_FIELD_PATTERN = r' *+(?:"(?:[^"]++|"")*+" *+|(?!")[^,]*+)'


def is_well_formed(line: str) -> str:
    """Check whether the line is well-formed CSV."""
    return rf"{line} RLIKE r'^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z'"


def split_fields(line: str) -> str:
    """Split a well-formed line into fields, preserving their spaces and quotes."""
    return rf"regexp_extract_all(concat({line}, ','), r'\G({_FIELD_PATTERN}),', 1)"


def unquote(field: str) -> str:
    """Strip the enclosing quotes from an already trimmed field and unescape the doubled quotes inside them."""
    inner = f"substr({field}, 2, length({field}) - 2)"
    return f"""if(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def null_if_token(value: str) -> str:
    tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    return f"if({value} IN ({tokens}), NULL, {value})"
