"""Tests for the models, evaluated on held-out data."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from feedgate import LandingArea
from feedgate.landing.rule_entries import datasets
from feedgate.models.column_matching import match_columns, renamed_column_matching
from feedgate.models.rejection import file_rejection_model, rank_by_risk
from feedgate.models.volume import daily_volume_forecast, forecast_volumes
from feedgate.sources.tables import SCHEMAS, read_table
from tests.support import (
    data_folder,
    connect_duckdb,
    create_df,
    create_landing_area,
    collect_sorted,
)

TRAINING = (date(2023, 3, 1), date(2023, 7, 31))
AUGUST = (date(2023, 8, 1), date(2023, 8, 31))
TRAINING_END = date(2023, 7, 15)


def test_rejection_model_meets_auc_threshold_on_test_set(spark):
    folder = data_folder("sf0.1")
    labels = dict(connect_duckdb(folder).sql("FROM file_reviews").fetchall())
    scored = [
        row
        for row in file_rejection_model(spark, folder).collect()
        if row.subset == "test"
    ]
    positives, negatives = (
        [row.reject_probability for row in scored if labels[row.file_id] is label]
        for label in (True, False)
    )
    auc = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))
    assert len(scored) >= 200 and auc >= 0.75


def test_labels_after_training_cutoff_do_not_affect_scores(spark, odd_folder, tmp_path):
    area = LandingArea.open(spark, odd_folder)
    reviews_df = read_table(spark, odd_folder, "file_reviews")
    flipped_df = reviews_df.join(area.files, "file_id").selectExpr(
        "file_id",
        f"if(landed_at < DATE '{TRAINING_END}', rejected, NOT rejected) AS rejected",
    )
    original_scores, flipped_scores = (
        collect_sorted(
            rank_by_risk(area, labels_df, TRAINING_END, str(tmp_path / name))
        )
        for name, labels_df in (("first", reviews_df), ("second", flipped_df))
    )
    assert (
        original_scores == flipped_scores and len(original_scores) == area.files.count()
    )
    assert {subset for _, subset, _ in original_scores} == {
        "train",
        "test",
        "unlabelled",
    }
    assert all(0 <= probability <= 1 for _, _, probability in original_scores)


def test_single_class_labels_yield_constant_score(spark, odd_folder, tmp_path):
    rejected_df = read_table(spark, odd_folder, "file_reviews").filter("rejected")
    scored_df = rank_by_risk(
        LandingArea.open(spark, odd_folder),
        rejected_df,
        TRAINING_END,
        str(tmp_path / "model"),
    )
    assert {row.reject_probability for row in scored_df.collect()} == {0.5}


def compute_relative_squared_error(forecast, training_counts):
    num_days = (TRAINING[1] - TRAINING[0]).days + 1
    squared_error = sum((row.expected_rows - row.actual_rows) ** 2 for row in forecast)
    return squared_error / sum(
        (training_counts[row.dataset_name] / num_days - row.actual_rows) ** 2
        for row in forecast
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_is_no_worse_than_mean_baseline(spark, scale):
    folder = data_folder(scale)
    counts = connect_duckdb(folder).sql(
        "SELECT dataset_name, count(*) FROM contacts WHERE landed_at < '2023-08-01' GROUP BY 1"
    )
    training_counts = dict(counts.fetchall())
    forecast = daily_volume_forecast(spark, folder).collect()
    assert (
        len(forecast) == 31 * len(training_counts)
        and compute_relative_squared_error(forecast, training_counts) <= 1.05
    )


def test_forecast_learns_seasonality_without_data_leakage(spark):
    rng, volumes = random.Random(6), []
    for offset in range(184):
        day = datetime(2023, 3, 1) + timedelta(days=offset)
        seasonal_factor = (0.2 if day.weekday() >= 5 else 1) * (
            3 if day.day >= 26 or day.day <= 2 else 1
        )
        volumes += [
            (name, day, round(base_volume * seasonal_factor * rng.uniform(0.7, 1.3)))
            for name, base_volume in (("a", 20), ("b", 200))
        ]
    volumes_df = create_df(
        spark, volumes, "dataset_name string, landed_at timestamp_ntz, n int"
    )
    records_df = volumes_df.selectExpr("*", "explode(sequence(1, n))")
    forecast_df = forecast_volumes(records_df, TRAINING, AUGUST)
    training_counts = {
        name: sum(n for dataset, day, n in volumes if dataset == name and day.month < 8)
        for name in "ab"
    }
    assert compute_relative_squared_error(forecast_df.collect(), training_counts) < 0.2
    train_only_forecast_df = forecast_volumes(
        records_df.filter(F.month("landed_at") < 8), TRAINING, AUGUST
    )
    assert collect_sorted(train_only_forecast_df.drop("actual_rows")) == collect_sorted(
        forecast_df.drop("actual_rows")
    )


def test_forecast_outperforms_mean_baseline_on_million_rows(spark):
    rng, batches = random.Random(8), []
    for offset in range(184):
        day = datetime(2023, 3, 1) + timedelta(days=offset)
        seasonal_factor = (0.2 if day.weekday() >= 5 else 1) * (
            2 if day.day >= 26 or day.day <= 2 else 1
        )
        dataset_names = [
            f"set_{rng.randrange(12)}"
            for _ in range(round(90 * seasonal_factor * rng.uniform(0.7, 1.3)))
        ]
        batches += [
            (name, day, 1 + int(rng.lognormvariate(4, 1))) for name in dataset_names
        ]
    training_counts = Counter()
    for name, day, n in batches:
        training_counts[name] += n * (day.month < 8)
    assert sum(training_counts.values()) > 1_000_000
    batches_df = create_df(
        spark, batches, "dataset_name string, landed_at timestamp_ntz, n int"
    )
    forecast_df = forecast_volumes(
        batches_df.selectExpr("*", "explode(sequence(1, n))"), TRAINING, AUGUST
    )
    assert compute_relative_squared_error(forecast_df.collect(), training_counts) <= 0.9


def test_matches_columns_when_headers_are_masked(spark):
    folder = data_folder("sf0.1")
    area = LandingArea.open(spark, folder)
    configs_df = read_table(spark, folder, "dataset_configs")
    north_datasets_df = datasets(configs_df).filter("dataset LIKE '%north'")
    valid_files_df = area.catalog.join(north_datasets_df, "folder").filter(
        "header = expected_columns AND record_count > 0"
    )
    masked_files = {row.file_id: row for row in valid_files_df.collect()[::4]}
    headers = [row.header_text for row in masked_files.values()]
    should_mask = F.col("file_id").isin(list(masked_files)) & F.col("line_text").isin(
        headers
    )
    lines_df = area.lines.withColumn(
        "line_text",
        F.when(should_mask, F.regexp_replace("line_text", "[^,]+", "?")).otherwise(
            F.col("line_text")
        ),
    )
    matched = [
        row
        for row in match_columns(
            LandingArea(area.files, lines_df), north_datasets_df
        ).collect()
        if row.file_id in masked_files
    ]
    correct = [
        row.matched_column == masked_files[row.file_id].header[row.field_no - 1]
        for row in matched
    ]
    assert len(correct) > 400 and sum(correct) / len(correct) >= 0.95


def test_matches_by_name_before_content_and_leaves_unknown_columns_unmatched(spark):
    area = create_landing_area(
        spark,
        {
            "in/sound": ["Name,Age", "Ann Lee,30", "Bo Day,41"],
            "in/headerless": ["52,Cy Ode,2023-08-31", "33,Di Fay,2023-08-30"],
            "in/respelled": ["Years, AGE", "30,x"],
            "in/empty": [],
        },
    )
    configs_df = create_df(
        spark,
        [(1, "people", "in/", None, ["Name", "Age", "Zip"], None, None)],
        SCHEMAS["dataset_configs"],
    )
    matched_df = match_columns(area, datasets(configs_df))
    assert collect_sorted(
        matched_df.select("file_id", "field_no", "matched_column", "method")
    ) == [
        (2, 1, "Age", "content"),
        (2, 2, "Name", "content"),
        (2, 3, None, None),
        (3, 1, None, None),
        (3, 2, "Age", "spelling"),
    ]


def test_models_handle_edge_case_and_empty_tables(spark, odd_folder, empty_folder):
    for job in (file_rejection_model, daily_volume_forecast, renamed_column_matching):
        assert job(spark, empty_folder).count() == 0
    forecast = daily_volume_forecast(spark, odd_folder).collect()
    assert all(
        math.isfinite(row.expected_rows) and row.expected_rows >= 0 for row in forecast
    )
    matched = [
        row
        for row in renamed_column_matching(spark, odd_folder).collect()
        if row.matched_column
    ]
    assert (
        len({(row.dataset, row.file_id, row.matched_column) for row in matched})
        == len(matched)
        > 0
    )
