"""Strict parsing of individual CSV lines.

``from_csv`` tolerates stray quotes, padding and loose number formats, and does not report why a
line failed to parse. These expressions accept exactly one dialect: a field either contains no
double quotes or is fully quoted with inner quotes doubled. Whitespace is never trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# Accepted format for each data type, narrowest type first.
VALUE_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-5][0-9])?",
}


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN),
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")),
    )


def unquoted(field: Column) -> Column:
    """Unquote and unescape a field. Return null if it is empty, whether quoted or not."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def parse_value(text: Column, data_type: str) -> Column:
    """Parse text as ``data_type``. Return null if malformed, out of range or an invalid date."""
    if data_type == "string":
        return text
    return when(
        text.rlike(rf"\A{VALUE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )
