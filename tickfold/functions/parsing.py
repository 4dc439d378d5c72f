"""Parse stored strings into numbers, dates and booleans. Invalid input parses to null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    rtrim,
    when,
)
from pyspark.sql.types import BooleanType, DataType, DateType, DecimalType, IntegralType

NUMBER_TYPE = "decimal(28,8)"
WIDE_NUMBER_TYPE = "decimal(37,17)"

# Registry type names, grouped by how their values are parsed.
NUMERIC_TYPES = ("DECIMAL", "BIGINT", "INT")
TEXT_TYPES = ("VARCHAR", "CHAR")

_PLAIN_NUMBER_PATTERN = "-?[0-9]{1,20}([.][0-9]{1,8})?"
_ANY_NUMBER_PATTERN = "-?[0-9]{1,20}([.,][0-9]{1,8})?(E-[0-9])?"
_LONG_NUMBER_PATTERN = "-?([0-9]+)(?:[.,]([0-9]+))?(?:E-([0-9]{1,2}))?"
_ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DAY_FIRST_DATE_PATTERN = "([0-9]{2})/([0-9]{2})/([0-9]{4})"


def _full_match(text: Column, pattern: str) -> Column:
    # Unlike $, the anchor \z does not accept a trailing newline.
    return text.rlike(rf"\A(?:{pattern})\z")


def is_number(text: Column) -> Column:
    """Check whether the text is a number in the format written by the load jobs."""
    return _full_match(text, _PLAIN_NUMBER_PATTERN)


def parse_number(text: Column, decimal_type: str = NUMBER_TYPE) -> Column:
    """Parse a number in the current format or a legacy one (decimal comma, negative exponent)."""
    return when(
        _full_match(text, _ANY_NUMBER_PATTERN),
        replace(text, lit(","), lit(".")).try_cast(decimal_type),
    )


def parse_date(text: Column) -> Column:
    """Parse a valid, zero-padded yyyy-mm-dd or dd/mm/yyyy date in the years 1 to 9999."""
    iso = when(_full_match(text, _ISO_DATE_PATTERN), text).when(
        _full_match(text, _DAY_FIRST_DATE_PATTERN),
        regexp_replace(text, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1"),
    )
    return when(~iso.startswith("0000"), iso.try_cast("date"))


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``, case-insensitively."""
    return when(_full_match(text, "(?i)true|false"), text.try_cast("boolean"))


def parse_lossless(text: Column, data_type: DataType) -> Column | None:
    """Parse any supported format as ``data_type``, giving null if it would round or overflow.

    Only decimals, integers, dates and booleans have multiple formats; other types return None.
    """
    if isinstance(data_type, DecimalType | IntegralType):
        number = parse_number(text, WIDE_NUMBER_TYPE)
        converted = number.try_cast(data_type)
        return when(converted.try_cast(WIDE_NUMBER_TYPE) == number, converted)
    if isinstance(data_type, DateType):
        return parse_date(text)
    return parse_boolean(text) if isinstance(data_type, BooleanType) else None


def normalize_number(text: Column) -> Column:
    """Normalize a numeric string of any length to plain notation without redundant zeros or sign.

    Accepts any supported format. The decimal point is shifted in the string, so nothing is rounded.
    """
    integer, fraction, exponent = (
        regexp_extract(text, _LONG_NUMBER_PATTERN, n) for n in (1, 2, 3)
    )
    zeros = repeat(lit("0"), concat(lit("0"), exponent).cast("int"))
    shifted = overlay(
        concat(zeros, integer, fraction), lit("."), length(integer) + 1, 0
    )
    trimmed = rtrim(btrim(shifted, lit("0")), lit("."))
    sign = when(text.startswith("-") & (trimmed != ""), "-").otherwise("")
    normalized = concat(sign, regexp_replace(trimmed, "^(?![0-9])", "0"))
    return when(_full_match(text, _LONG_NUMBER_PATTERN), normalized)


def normalize_value(text: Column, data_type: DataType) -> Column:
    """Convert text to the canonical format for its type. Unparseable text is left unchanged."""
    if isinstance(data_type, DecimalType | IntegralType):
        return coalesce(normalize_number(text), text)
    parsed = parse_lossless(text, data_type)
    return text if parsed is None else coalesce(parsed.cast("string"), text)
