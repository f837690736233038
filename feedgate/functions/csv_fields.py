r"""Parse and format individual CSV lines whose field count is not known in advance.

``from_csv`` requires a fixed schema and pads or truncates every line to match, so it cannot count
fields or handle files with different layouts in one job.

A field that starts with ``"`` is quoted: it may contain the separator, ``\"`` escapes a quote,
``\\`` escapes a backslash, and an unclosed quote extends to the end of the line. A field with text
after its closing quote is kept verbatim. Elsewhere, quotes and backslashes are literal characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgate.functions.columns import ColumnOrName, as_column
from feedgate.functions.values import empty_as_null, trim_controls

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_TEXT = r'(?:[^"\\]++|\\.?)*+'


def split_raw_fields(line: ColumnOrName, separator: str = ",") -> Column:
    """Split a line into raw fields, keeping quotes. Use :func:`field_value` to parse the ones you need."""
    line = as_column(line)
    sep_pattern = rf"\x{{{ord(separator):x}}}"
    field_pattern = rf'(?s){sep_pattern}((?:"{_QUOTED_TEXT}"?)?+[^{sep_pattern}]*+)'
    quote_aware_split = F.regexp_extract_all(
        F.concat(F.lit(separator), line), F.lit(field_pattern)
    )
    split_pattern = (
        separator if separator.isalnum() or separator == "," else "\\" + separator
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(
        F.split(line, split_pattern)
    )


def field_value(raw_field: ColumnOrName) -> Column:
    """Unquote and unescape a raw field without trimming it. Empty fields become null."""
    raw_field = as_column(raw_field)
    unquoted = F.regexp_extract(raw_field, rf'(?s)\A"({_QUOTED_TEXT})', 1)
    is_quoted = raw_field.startswith('"') & raw_field.rlike(
        rf'(?s)\A"{_QUOTED_TEXT}"?\z'
    )
    return F.when(
        is_quoted, empty_as_null(F.regexp_replace(unquoted, r'\\(["\\])', "$1"))
    ).when(raw_field != "", raw_field)


def field_values(line: ColumnOrName, separator: str = ",") -> Column:
    """Parse a line into an array of field values."""
    return F.transform(split_raw_fields(line, separator), field_value)


def value_at(fields: ColumnOrName, field_no: ColumnOrName) -> Column:
    """Parse the raw field at a 1-based position. Return null if the position is null or past the end."""
    return field_value(F.try_element_at(fields, field_no))


def find_column_position(header: ColumnOrName, name: ColumnOrName) -> Column:
    """Return the 1-based position of the first column that exactly matches ``name``, or null if none does."""
    return F.nullif(F.array_position(header, as_column(name)), F.lit(0)).cast("int")


def has_unclosed_quote(fields: ColumnOrName) -> Column:
    """Return whether the last raw field has an unclosed quote."""
    return F.element_at(fields, -1).rlike(rf'(?s)\A"{_QUOTED_TEXT}\z')


def format_feed_line(values: ColumnOrName) -> Column:
    """Format an array of values as a standard feed line: trimmed, pipe-delimited and quoted where needed."""

    def quote_if_needed(value: Column) -> Column:
        quoted_value = F.concat(
            F.lit('"'), F.regexp_replace(value, r'["\\]', r"\\$0"), F.lit('"')
        )
        # Readers strip a byte order mark at the start of a file, but not one inside quotes.
        return F.when(value.rlike(r'[|"\r\n]|\A\x{FEFF}'), quoted_value).otherwise(
            value
        )

    return F.array_join(
        F.transform(F.transform(values, trim_controls), quote_if_needed), "|", ""
    )
