"""Tests for value validation rules and their underlying type conversions."""

import itertools
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedgate import Suite, report
from feedgate.functions import values
from feedgate.plans.rules import BUILT_IN_RULES
from tests.support import create_df, settings

ALL_RULES = ["not_null", "mandatory_values", "numeric_values", "is_numeric"]
EXPECTED_VIOLATIONS = {
    None: ALL_RULES[:3],
    "": ALL_RULES[1:],
    **dict.fromkeys(
        [" ", "abc", "1,000", "1.2.3", "-", ".", "1e", "４２", "NULL", "1_000"],
        ALL_RULES[2:],
    ),
    **dict.fromkeys(
        [
            "+1",
            ".5",
            "5.",
            "1e3",
            " 7 ",
            "12\n",
            "NaN",
            "Infinity",
            "-inf",
            "1d",
            "0x1p3",
        ],
        ["is_numeric"],
    ),
    **dict.fromkeys(["42", "-3.5", "007"], []),
}


def apply_conversion(spark, conversion, texts):
    df = create_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", conversion("text")).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_built_in_rules_flag_expected_strings(spark, ansi):
    def get_violated_rules(column):
        return F.array_compact(
            F.array(
                *[
                    F.when(rule.violated(F.col(column)), rule.name)
                    for rule in BUILT_IN_RULES
                ]
            )
        )

    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            apply_conversion(spark, get_violated_rules, EXPECTED_VIOLATIONS)
            == EXPECTED_VIOLATIONS
        )


def test_is_castable_to_double_matches_spark_try_cast(spark):
    rng = random.Random(1)
    tokens = [
        *"0019..++--eEdfxpa \t\n\x00",
        "0x",
        "inf",
        "Infinity",
        "INFINITY",
        "NaN",
        "nan",
        "\x7f",
        "\xa0",
        "４",
    ]
    texts = {"".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(60_000)}
    parts = [
        ["", " ", "\x01"],
        ["", "+", "-"],
        ["", "0x", "0X"],
        ["", "1", "a"],
        ["", "."],
        ["", "5"],
    ]
    texts |= set(
        map(
            "".join,
            itertools.product(
                *parts, ["", "e3", "E-", "p+1"], ["", "f", "D"], ["", "\n"]
            ),
        )
    )
    df = create_df(spark, [(text,) for text in texts], "text string")
    assert df.filter(values.is_castable_to_double("text")).count() > 1000
    assert (
        df.filter(
            values.is_castable_to_double("text")
            != F.col("text").try_cast("double").isNotNull()
        ).collect()
        == []
    )


def test_typed_columns_are_validated_by_value_not_string_representation(spark):
    df = create_df(
        spark,
        [
            (0, 1e7, Decimal("1E-7"), False, date(2023, 8, 31)),
            (None, float("nan"), None, None, None),
        ],
        "i int, d double, m decimal(10,8), b boolean, t date",
    )
    results = report(
        df, Suite.from_entry(dict.fromkeys(ALL_RULES, df.columns))
    ).collect()
    observed = {
        rule: [row.observed for row in results if row.check_name == rule]
        for rule in ALL_RULES
    }
    assert observed == {
        "not_null": [1, 0, 1, 1, 1],
        "mandatory_values": [1, 0, 1, 1, 1],
        "numeric_values": [1, 0, 1, 2, 2],
        "is_numeric": [0, 1, 0, 1, 1],
    }


@pytest.mark.parametrize(
    ("conversion", "expected"),
    [
        (
            values.as_int,
            {
                "007": 7,
                "+7": 7,
                "0" * 60 + "1": 1,
                "-2147483648": -(2**31),
                "2147483648": None,
                " 7": None,
                "42.0": None,
            },
        ),
        (
            values.as_bigint,
            {
                "9223372036854775807": 2**63 - 1,
                "9223372036854775808": None,
                "7\n": None,
            },
        ),
        (
            values.is_whole_number,
            {"00" + "9" * 38: True, "9" * 39: False, "-0": True, "+": False},
        ),
        (
            values.as_finite_double,
            {"1e3": 1000.0, "1e999": None, "NaN": None, "-Inf": None, "x": None},
        ),
        (values.as_boolean, {"TRUE": True, "false": False, "t": None, " true": None}),
        (
            values.as_date,
            {
                "2024-02-29": date(2024, 2, 29),
                "2023-02-29": None,
                "0000-01-01": None,
                "2023-2-3": None,
            },
        ),
        (
            values.as_timestamp,
            {
                "2023-08-31 23:59:59": datetime(2023, 8, 31, 23, 59, 59),
                "2023-08-31 24:00:00": None,
            },
        ),
        (values.trim_controls, {"\x00\t a b\r\n": "a b", "\xa0a": "\xa0a", "  ": ""}),
        (values.fold_spelling, {" ÄNN ": "Änn", "\tA": "\ta"}),
    ],
)
def test_conversions_handle_edge_cases(spark, conversion, expected):
    assert apply_conversion(spark, conversion, expected) == expected
