"""Tests for splitting CSV lines into fields, checked against a character-by-character reference parser."""

import itertools
import random

from feedgate.functions.csv_fields import (
    has_unclosed_quote,
    field_values,
    split_raw_fields,
)
from tests.support import create_df


def reference_parse_line(line: str) -> tuple[list[str | None], bool]:
    """Return the line's field values and whether it has an unclosed quote."""
    values, start = [], 0
    while True:
        pos, unescaped = start, None
        if line[start : start + 1] == '"':
            pos, unescaped = start + 1, ""
            while pos < len(line) and line[pos] != '"':
                pos += line[pos] == "\\" and line[pos + 1 : pos + 2] in ('"', "\\")
                unescaped, pos = unescaped + line[pos], pos + 1
            if pos == len(line):
                return [*values, unescaped or None], True
            pos += 1
        end = line.index(",", pos) if "," in line[pos:] else len(line)
        values.append(
            (unescaped if unescaped is not None and end == pos else line[start:end])
            or None
        )
        if end == len(line):
            return values, False
        start = end + 1


def split(spark, lines):
    lines_df = create_df(spark, [(line,) for line in lines], "line string")
    parsed_rows = lines_df.select(
        "line", field_values("line"), has_unclosed_quote(split_raw_fields("line"))
    ).collect()
    return {line: (values, is_unclosed) for line, values, is_unclosed in parsed_rows}


def test_all_short_lines_match_reference_parser(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product('a,"\\', repeat=length)
    ]
    assert split(spark, lines) == {line: reference_parse_line(line) for line in lines}


def test_handles_quotes_escapes_and_empty_fields(spark):
    assert split(
        spark, ['a,"b,c",', ' "x,y"', '"q\\"q","\\\\"', '"a"b,"\r\\n', '"",🌱']
    ) == {
        'a,"b,c",': (["a", "b,c", None], False),
        ' "x,y"': ([' "x', 'y"'], False),
        '"q\\"q","\\\\"': (['q"q', "\\"], False),
        '"a"b,"\r\\n': (['"a"b', "\r\\n"], True),
        '"",🌱': ([None, "🌱"], False),
    }


def test_splits_very_long_line_without_truncation(spark):
    line = '"' + 'x\\"y,' * 200_000 + '",end'
    assert split(spark, [line])[line] == (['x"y,' * 200_000, "end"], False)
