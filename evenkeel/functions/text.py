"""Column expressions for string conversion and text normalization."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# The string that a missing value becomes when a DataFrame library casts a column to string.
NAN_TEXT = "nan"


def null_if_marker(text: Column, markers: Collection[str]) -> Column:
    """Replace text that exactly matches one of the null markers with null."""
    return F.when(~text.isin(*markers), text)


def as_text(value: Column, data_type: DataType) -> Column:
    """Cast a value to string. Null, NaN and the string ``nan`` become null, never a placeholder."""
    text = value.cast("string")
    match data_type:
        case StringType():
            return null_if_marker(value, [NAN_TEXT])
        case BooleanType():
            return F.when(value, "True").when(~value, "False")
        case FloatType() | DoubleType():
            return F.when(~F.isnan(value), text)
        case TimestampNTZType() | TimestampType():
            # Avoid date_format: it uses the session time zone and shifts times in the DST gap.
            fraction = F.rpad(F.split_part(text, F.lit("."), F.lit(2)), 6, "0")
            return F.concat(F.substring_index(text, ".", 1), F.lit("."), fraction)
    return text


def normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC.

    Spark has no built-in for this, so its bundled ICU library is called through JVM reflection.
    ASCII text, which includes every valid code, is already normalized and skips the call.
    """
    nfc_text = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    return F.when(F.octet_length(text) > F.length(text), nfc_text).otherwise(text)


def lower_case(text: Column) -> Column:
    """Lowercase text using Unicode rules, since plain ``lower`` depends on the JVM locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def normalize_text(text: Column) -> Column:
    """Normalize to NFC, lowercase, and collapse and trim whitespace. Return null if empty."""
    collapsed = F.regexp_replace(
        lower_case(normalize_nfc(text)), "[ \t\r\n\N{NO-BREAK SPACE}]+", " "
    )
    return F.nullif(F.trim(collapsed), F.lit(""))
