"""Tests that compare approximate profiling and outlier clipping with exact reference results."""

import json
import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from feedgate import NOT_NULL, Suite
from feedgate.contacts import NUMERIC_COLUMNS, TEXT_COLUMNS
from feedgate.profiling import approximate
from feedgate.profiling.bounds import clip_outliers
from feedgate.profiling.suggestions import write_rule_sets
from tests.support import (
    assert_same_rows,
    data_folder,
    connect_duckdb,
    create_df,
    collect_sorted,
    read_visible_files,
)


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request):
    return (
        data_folder("sf0.1")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_folder")
    )


def load_column_values(folder, columns):
    """Return the non-null values in the contacts table, keyed by (dataset, column)."""
    column_values = defaultdict(list)
    for dataset, *row in (
        connect_duckdb(folder)
        .sql(f"SELECT dataset_name, {', '.join(columns)} FROM contacts")
        .fetchall()
    ):
        for column, value in zip(columns, row):
            column_values[dataset, column] += [] if value is None else [value]
    return column_values


def as_number(text):
    try:
        return float(text) if text.isascii() else None
    except ValueError:
        return None


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    column_values = load_column_values(folder, TEXT_COLUMNS)
    for (_, column), values in list(column_values.items()):
        column_values[None, column] += values
    estimates = approximate.approx_distinct_profile(spark, folder).collect()
    assert len(estimates) == len(column_values)
    for dataset, column, value_count, estimate in estimates:
        distinct_count = len(set(column_values[dataset, column]))
        assert value_count == len(column_values[dataset, column]) >= estimate
        assert abs(estimate - distinct_count) <= 0.05 * distinct_count


def test_approx_quantiles_are_within_rank_error_tolerance(spark, folder):
    column_values = load_column_values(folder, NUMERIC_COLUMNS)
    estimates = approximate.approx_numeric_quantiles(spark, folder).collect()
    assert len(estimates) == len(column_values)
    for dataset, column, count, *quantiles in estimates:
        numbers = sorted(
            n
            for n in map(as_number, column_values[dataset, column])
            if n is not None and math.isfinite(n)
        )
        assert count == len(numbers)
        for probability, estimate in zip((0.01, 0.5, 0.99), quantiles):
            assert bisect_left(numbers, estimate) <= (probability + 0.002) * count + 1
            assert bisect_right(numbers, estimate) >= max(
                (probability - 0.002) * count - 1, bisect_left(numbers, estimate) + 1
            )


def assert_frequent_values_match(reported, exact_counts):
    total = exact_counts.total()
    assert {
        value for value, count in exact_counts.items() if count >= 0.02 * total
    } <= {row.bad_value for row in reported}
    for row in reported:
        assert row.bad_total == total and exact_counts[row.bad_value] >= 0.01 * total
        assert abs(row.approx_count - exact_counts[row.bad_value]) <= 0.005 * total


def test_finds_frequent_bad_values(spark, folder):
    exact_counts = defaultdict(Counter)
    for (_, column), values in load_column_values(folder, NUMERIC_COLUMNS).items():
        exact_counts[column].update(
            value for value in values if as_number(value) is None
        )
    reported = approximate.approx_frequent_bad_values(spark, folder).collect()
    for column in NUMERIC_COLUMNS:
        assert_frequent_values_match(
            [row for row in reported if row.column_name == column], exact_counts[column]
        )


def test_finds_frequent_bad_values_when_cardinality_exceeds_sketch_capacity(spark):
    values_df = spark.range(200_000, numPartitions=6).selectExpr(
        "'c' AS column_name",
        "CASE WHEN id % 50 = 0 THEN '' WHEN id % 120 = 1 THEN 'rare' ELSE 'x' || id END AS value",
    )
    reported = approximate.estimate_frequent_non_numeric_values(
        values_df, ["column_name"]
    ).collect()
    assert_frequent_values_match(
        reported, Counter(row.value for row in values_df.collect())
    )


def test_sampled_violation_rates_are_within_sampling_error(spark, folder):
    contact_rows = (
        connect_duckdb(folder).sql("SELECT name, age FROM contacts").fetchall()
    )
    violation_predicates = {
        "not_null": lambda name, age: name is None,
        "mandatory_values": lambda name, age: not name,
        "numeric_values": lambda name, age: age is None or as_number(age) is None,
    }
    estimates = {
        row.check_name: row
        for row in approximate.sampled_violation_rates(spark, folder).collect()
    }
    (sample_size,) = {row.sampled_rows for row in estimates.values()}
    assert len(estimates) == 4 and abs(
        sample_size - len(contact_rows) / 10
    ) <= 5 * math.sqrt(0.09 * len(contact_rows))
    for check_name, is_violation in violation_predicates.items():
        if not contact_rows:
            assert estimates[check_name].estimated_rate is None
            continue
        exact_rate = sum(is_violation(*row) for row in contact_rows) / len(contact_rows)
        assert (
            abs(estimates[check_name].estimated_rate - exact_rate)
            <= 5 * math.sqrt(exact_rate * (1 - exact_rate) / sample_size)
            + 5 / sample_size
        )


def test_sampling_is_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr("id", "nullif(id % 7, 0) AS v")
    suite = Suite.on_columns(NOT_NULL, ["v"])
    first_df, second_df = (
        approximate.estimate_violation_rates(df.repartition(n), suite, "id", 0.1)
        for n in (1, 9)
    )
    assert collect_sorted(first_df) == collect_sorted(second_df)


def reference_clip_outliers(numbers):
    retained, iterations = list(map(Fraction, numbers)), 0
    while iterations < 20:
        mean = sum(retained) / len(retained)
        variance = sum((number - mean) ** 2 for number in retained) / len(retained)
        inliers = [
            number for number in retained if (number - mean) ** 2 <= 16 * variance
        ]
        if len(inliers) == len(retained):
            break
        retained, iterations = inliers, iterations + 1
    return (
        len(numbers),
        len(retained),
        iterations,
        float(min(retained)),
        float(max(retained)),
        float(sum(retained) / len(retained)),
    )


def test_clip_outliers_matches_exact_reference(spark):
    rng = random.Random(5)
    groups = {
        "equal": [0.1] * 30,
        "single": [3.0],
        "on the limit": [0.1] * 16 + [0.7],
        "just beyond": [0.1] * 17 + [0.7],
        "skewed": [round(rng.lognormvariate(5, 1.5), 2) for _ in range(400)],
        "endless": [1.0] * 40 + [30.0**power for power in range(1, 30)],
        "huge": [1.7e308, -1.7e308, 1e200, *(rng.uniform(20, 60) for _ in range(80))],
        "tiny": [1e-190, *(rng.uniform(1, 2) * 1e-200 for _ in range(50))],
        "far from zero": [1e15 + 5000, *(1e15 + rng.randrange(9) for _ in range(50))],
    }
    rows = [
        (name, number) for name, numbers in groups.items() for number in numbers
    ] + [("none", None)]
    clipped_df = clip_outliers(
        create_df(spark, rows, "name string, number double"), ["name"]
    )
    assert_same_rows(
        map(tuple, clipped_df.collect()),
        [(name, *reference_clip_outliers(numbers)) for name, numbers in groups.items()],
    )


def test_writes_suggestions_as_loadable_rule_sets(spark, tmp_path):
    suggestions = [
        ("north", "age", "not_null"),
        ("north", "age", "is_numeric"),
        ("south", "name", "not_null"),
    ]
    write_rule_sets(
        create_df(
            spark,
            suggestions,
            "dataset_name string, column_name string, check_name string",
        ),
        str(tmp_path / "out"),
    )
    rule_sets = {
        path.split("/")[0]: json.loads(text)
        for path, text in read_visible_files(tmp_path / "out").items()
    }
    assert rule_sets == {
        "dataset_name=north": {"age": ["is_numeric", "not_null"]},
        "dataset_name=south": {"name": ["not_null"]},
    }
    assert len(Suite.from_column_rules(rule_sets["dataset_name=north"]).checks) == 2
