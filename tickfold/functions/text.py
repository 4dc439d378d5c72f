"""String serialization for the values stored in the long-format table."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    concat_ws,
    expr,
    floor,
    regexp_replace,
    substring_index,
    translate,
    trim,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    MapType,
    StringType,
    StructType,
    UserDefinedType,
    VariantType,
)

# Options that preserve microsecond precision in Spark's JSON and CSV writers.
TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

_NON_TEXT_SERIALIZABLE_TYPES = (
    ArrayType,
    BinaryType,
    MapType,
    StructType,
    UserDefinedType,
    VariantType,
)


def quoted(name: str) -> str:
    """Quote a column name so Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal ``name``."""
    return expr(quoted(name))


def is_text_serializable(data_type: DataType) -> bool:
    """Check whether values of this type can round-trip through a string."""
    return not isinstance(data_type, _NON_TEXT_SERIALIZABLE_TYPES)


def type_name(data_type: DataType) -> str:
    """Return the unparameterized SQL type name used in the registry, such as DECIMAL or VARCHAR."""
    if isinstance(data_type, StringType):
        return "VARCHAR"
    return data_type.simpleString().partition("(")[0].upper()


def as_text(value: Column, data_type: DataType) -> Column:
    """Serialize a value: plain decimals at their scale, ISO dates, true/false, strings unchanged.

    Uses ``try_cast`` because a regular cast formats a zero of scale 8 as ``0E-8`` when
    ANSI mode is disabled.
    """
    if isinstance(data_type, DoubleType):
        return _format_double(value)
    return value if data_type == StringType() else value.try_cast("string")


def _format_double(value: Column) -> Column:
    """Format a double as its shortest round-trip representation.

    Before Java 19 the cast can produce too many digits in scientific notation, such as
    ``1.9999999999999998E23`` for ``2.0E23``. These values are retried with a shorter mantissa.
    """
    text = value.cast("string")
    mantissa = substring_index(text, "E", 1).try_cast("decimal(20,18)")
    exponent = substring_index(text, "E", -1)
    rounded = [
        F.round(mantissa, 14),
        F.round(mantissa, 15),
        floor(mantissa, 15),
        ceil(mantissa, 15),
        F.round(mantissa, 16),
    ]
    candidates = [concat_ws("E", digits.cast("string"), exponent) for digits in rounded]
    shortest = coalesce(*[when(s.try_cast("double") == value, s) for s in candidates])
    trimmed = regexp_replace(shortest, r"(\.\d+?)0*E", "$1E")
    return when(text.rlike(r"\.\d{15,}E"), coalesce(trimmed, text)).otherwise(text)


def normalize_code(text: Column) -> Column:
    """Trim spaces from a name or code and uppercase its ASCII letters."""
    return translate(trim(text), ascii_lowercase, ascii_uppercase)
