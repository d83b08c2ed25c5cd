"""Strict string parsing. Every parser returns null for malformed input.

Spark's casts are lenient: they trim white space and accept '1.5d' as a number and '2026' as a
timestamp. Input is therefore validated with a regex, and the cast only does the conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    is_valid_utf8,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from wellbook.functions.numbers import finite_or_null
from wellbook.functions.text import is_full_match

_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# A CSV field is an optional quoted part followed by unquoted text in which quotes are literal.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED = r'(?:"[^"]*+")*+'
_CSV_FIELD = rf'{_QUOTED}(?!")[^,]*+'


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    return when(is_full_match(text, _DECIMAL), finite_or_null(text.try_cast("double")))


def parse_bigint(text: Column) -> Column:
    """Parse an integer without loss of precision, including forms such as '7.0' and '7e2'."""
    mantissa = regexp_extract(text, r"[\d.]+", 0)
    exponent_text = regexp_extract(text, "[eE](.+)", 1)
    exponent = when(exponent_text == "", 0.0).otherwise(
        exponent_text.try_cast("double")
    )
    significant_digits = length(rtrim(replace(mantissa, lit(".")), lit("0")))
    integer_digits = length(substring_index(mantissa, ".", 1)) + exponent
    return (
        when(is_full_match(text, r"[+-]?\d+"), text.try_cast("bigint"))
        .when(~is_full_match(text, _DECIMAL), None)
        .when(significant_digits == 0, 0)
        .when(
            significant_digits <= integer_digits,
            text.try_cast("decimal(19,0)").try_cast("bigint"),
        )
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return when(is_full_match(text, _DATE), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse a timestamp; the time defaults to midnight and the offset defaults to UTC."""
    with_offset = (
        when(is_full_match(text, _DATE), concat(text, lit("T00:00:00Z")))
        .when(is_full_match(text, _DATE + _TIME), concat(text, lit("Z")))
        .when(is_full_match(text, _DATE + _TIME + _ZONE), text)
    )
    return with_offset.try_cast("timestamp")


def has_unclosed_quote(text: Column) -> Column:
    """Check whether a partial CSV record ends inside a quoted field."""
    return text.contains('"') & ~is_full_match(text, f"{_CSV_FIELD}(?:,{_CSV_FIELD})*+")


def csv_fields(record: Column) -> Column:
    """Split an RFC 4180 record into fields and unquote them, leaving them otherwise unchanged.

    As in common CSV readers, an opening quote is only recognised at the start of a field, and text
    after the closing quote is part of the same field.
    """
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_CSV_FIELD}),"))
    return (
        when(~is_valid_utf8(record), None)
        .when(~record.contains('"'), split(record, ",", -1))
        .when(~has_unclosed_quote(record), transform(raw_fields, _unquote))
    )


def _unquote(field: Column) -> Column:
    quoted_length = length(regexp_extract(field, _QUOTED, 0))
    unescaped = replace(substr(field, lit(2), quoted_length - 2), lit('""'), lit('"'))
    unquoted = concat(unescaped, substr(field, quoted_length + 1))
    return when(field.startswith('"'), unquoted).otherwise(field)
