"""Safe parsing of numbers and dates from strings.

Every cast is guarded by a regex, so invalid values cannot fail a job in ANSI mode. The guard
also avoids the cost of the exception that ``try_cast`` throws and catches for each invalid value.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgate.functions.columns import ColumnOrName, as_column

# Match exactly the strings Spark can cast to double: Java's number syntax, plus case-insensitive Inf and NaN.
_DECIMAL_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?"
_HEXADECIMAL_PATTERN = r"0x(?:[0-9a-f]++\.?+[0-9a-f]*+|\.[0-9a-f]++)p[+-]?[0-9]++"
_DOUBLE_PATTERN = rf"(?i)\A[\x00-\x20]*+(?:[+-]?(?:(?:{_DECIMAL_PATTERN}|{_HEXADECIMAL_PATTERN})[fd]?|inf(?:inity)?|(?-i:NaN))|nan)[\x00-\x20]*+\z"
# Match only an optional minus sign, digits and an optional fractional part.
_PLAIN_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_INTEGER_PATTERN = r"\A[+-]?0*[0-9]{1,38}\z"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

_CONTROLS_AND_SPACE = "".join(map(chr, range(0x21)))

INT_RANGE = (-(2**31), 2**31 - 1)
BIGINT_RANGE = (-(2**63), 2**63 - 1)


def is_castable_to_double(text: ColumnOrName) -> Column:
    """Return whether the string can be cast to double, or null for null input."""
    return as_column(text).rlike(_DOUBLE_PATTERN)


def is_plain_number(text: ColumnOrName) -> Column:
    """Return whether the entire string is a plain number like ``42`` or ``-3.5``, or null for null input."""
    return as_column(text).rlike(_PLAIN_NUMBER_PATTERN)


def is_whole_number(text: ColumnOrName) -> Column:
    """Return whether the string is an optionally signed integer of up to 38 significant digits, or null for null input."""
    return as_column(text).rlike(_INTEGER_PATTERN)


def is_finite(number: ColumnOrName) -> Column:
    """Return false for NaN and +/-infinity. Spark orders NaN above infinity, so one comparison covers all three."""
    return F.abs(number) < float("inf")


def as_double(text: ColumnOrName) -> Column:
    """Parse the string as a double, or return null if invalid."""
    text = as_column(text)
    return F.when(is_castable_to_double(text), text.cast("double"))


def as_finite_double(text: ColumnOrName) -> Column:
    """Parse the string as a double, or return null if invalid, NaN or infinite."""
    text = as_column(text)
    number = text.cast("double")
    return F.when(is_castable_to_double(text), F.when(is_finite(number), number))


def as_int(text: ColumnOrName) -> Column:
    """Parse an optionally signed 32-bit integer, or return null if invalid. Whitespace and ``42.0`` are rejected."""
    text = as_column(text)
    return F.when(is_whole_number(text), text.try_cast("int"))


def as_bigint(text: ColumnOrName) -> Column:
    """Parse an optionally signed 64-bit integer, or return null if invalid."""
    text = as_column(text)
    return F.when(is_whole_number(text), text.try_cast("bigint"))


def as_boolean(text: ColumnOrName) -> Column:
    """Parse case-insensitive ``true`` or ``false`` as a boolean, or return null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(r"(?i)\A(?:true|false)\z"), text.cast("boolean"))


def as_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd date from year 0001 onward, or return null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def as_timestamp(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd[ HH:mm:ss]`` string as ``timestamp_ntz``, or return null if invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}(?: {_TIME_PATTERN})?\z"),
        text.try_cast("timestamp_ntz"),
    )


def empty_as_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def trim_controls(text: ColumnOrName) -> Column:
    """Strip leading and trailing characters up to U+0020, matching the standard feed format."""
    return F.btrim(text, F.lit(_CONTROLS_AND_SPACE))


def fold_spelling(text: ColumnOrName) -> Column:
    """Trim spaces and lowercase only ASCII letters, so that the result is locale-independent."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)
