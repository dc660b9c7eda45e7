"""Safe casts from raw strings to typed values.

Leading and trailing spaces are ignored. Unsupported formats and invalid dates or times yield null and never
fail a job. Spark's built-in casts are more lenient (they accept ``2021`` as a date and ``1d`` as a number), so
each cast first validates its input against a regex.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

# Accepted boolean strings (case-insensitive).
TRUE_VALUES = ("true", "t", "yes", "y", "on", "1")
FALSE_VALUES = ("false", "f", "no", "n", "off", "0")

_YEAR_PATTERN = r"(?!0000)\d{4}"

# Accepted date formats, each mapped to the regex its input must match.
DATE_FORMATS = {
    "yyyy-MM-dd": rf"{_YEAR_PATTERN}-\d\d-\d\d",
    "MM/dd/yyyy": rf"\d\d/\d\d/{_YEAR_PATTERN}",
    "dd-MMM-yyyy": rf"\d\d-[A-Za-z]{{3}}-{_YEAR_PATTERN}",
}

_TIMESTAMP_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?Z?"

# Restricted to these characters, Spark's cast accepts exactly: sign, digits with an optional decimal point, exponent.
_NUMBER_PATTERN = r"[-+.0-9eE]++"
_PLAIN_INTEGER_PATTERN = r"\d++"


def _matches_pattern_sql(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'^ *+(?:{pattern}) *+\z'"


def split_part_sql(text: str, part_number: int) -> str:
    """Extract a comma-separated part (1-based, empty if absent). Avoids ``split_part``'s per-row regex compilation."""
    padded = f"concat({text}, '{',' * (part_number - 1)}')"
    return f"substring_index(substring_index({padded}, ',', {part_number}), ',', -1)"


def number_sql(text: str) -> str:
    """Parse a finite double. Taking it modulo infinity preserves finite values and turns infinite ones into NaN."""
    finite_value = f"nanvl(try_cast({text} AS DOUBLE) % double('inf'), NULL)"
    return f"CASE WHEN {_matches_pattern_sql(text, _NUMBER_PATTERN)} THEN {finite_value} END"


def integer_sql(text: str) -> str:
    """Parse a number and round it half away from zero, returning null on 64-bit overflow.

    Rounding uses decimal arithmetic, so it is exact. The double only guards the decimal cast against extreme exponents.
    """
    magnitude = f"abs(try_cast({text} AS DOUBLE))"
    return (
        f"CASE WHEN {_matches_pattern_sql(text, _PLAIN_INTEGER_PATTERN)} THEN try_cast({text} AS BIGINT) "
        f"WHEN NOT {_matches_pattern_sql(text, _NUMBER_PATTERN)} THEN NULL WHEN {magnitude} < 0.25D THEN 0L "
        f"WHEN {magnitude} < 1e19D THEN try_cast(try_cast({text} AS DECIMAL(20, 0)) AS BIGINT) END"
    )


def boolean_sql(text: str) -> str:
    is_true, is_false = (
        _matches_pattern_sql(text, "(?i)" + "|".join(values))
        for values in (TRUE_VALUES, FALSE_VALUES)
    )
    return f"CASE WHEN {is_false} THEN false WHEN {is_true} THEN true END"


def date_sql(text: str, formats: Mapping[str, str] = DATE_FORMATS) -> str:
    branches = (
        f"WHEN {_matches_pattern_sql(text, pattern)} THEN try_to_date(trim({text}), '{date_format}')"
        for date_format, pattern in formats.items()
    )
    return f"CASE {' '.join(branches)} END"


def time_sql(text: str) -> str:
    """Parse an ISO 8601 UTC timestamp with a space or ``T``, up to six fractional digits and an optional ``Z``."""
    return f"CASE WHEN {_matches_pattern_sql(text, _TIMESTAMP_PATTERN)} THEN try_cast(trim({text}) AS TIMESTAMP) END"


@dataclass(frozen=True)
class Cast:
    """A target data type and a function that builds the SQL to parse it from a string column."""

    data_type: DataType
    sql: Callable[[str], str]


TEXT = Cast(StringType(), str)
NUMBER = Cast(DoubleType(), number_sql)
INTEGER = Cast(LongType(), integer_sql)
BOOLEAN = Cast(BooleanType(), boolean_sql)
DATE = Cast(DateType(), date_sql)
TIME = Cast(TimestampType(), time_sql)
