from datetime import date

from feedgate.functions import paths
from tests.support import create_df

DAY = date(2023, 8, 31)


def test_adds_date_suffix_to_feed_and_copy_names(spark):
    expected = {
        "source.csv": ("source_20230831.csv", "source_20230831.csv"),
        "a.csv.gz": ("a_20230831.csv.gz", "a.csv_20230831.gz"),
        "a.csv.csv": ("a_20230831.csv_20230831.csv", "a.csv_20230831.csv"),
        "DATA.CSV": ("DATA.CSV", "DATA_20230831.CSV"),
        "README": ("README", "README_20230831"),
        ".x": (".x", "_20230831.x"),
        "x.": ("x.", "x_20230831."),
        "$1\n.é": ("$1\n.é", "$1\n_20230831.é"),
        "": ("", "_20230831"),
    }
    names_df = create_df(spark, [(name,) for name in expected], "name string")
    dated_names = names_df.select(
        "name", paths.feed_name("name", DAY), paths.copy_name("name", DAY)
    ).collect()
    assert {
        name: (feed_name, copy_name) for name, feed_name, copy_name in dated_names
    } == expected


def test_dated_names_ignore_trailing_slash_and_dots_in_parent_directories(spark):
    assert (
        paths.dated_copy_name(spark, "s3://in/v1.2/README/", DAY) == "README_20230831"
    )
    assert paths.dated_feed_name(spark, "s3://in/a.csv/b.csv/", DAY) == "b_20230831.csv"


def test_sanitize_path_segment_prevents_path_traversal(spark):
    unsafe_names = [
        "",
        ".",
        "..",
        "../x",
        "a\0",
        "é" * 128,
        "_feedgate-records",
        "%" + "0" * 64,
    ]
    safe_names = [".x", "_x", "é +%"]
    names_df = create_df(
        spark, [(name,) for name in unsafe_names + safe_names], "name string"
    )
    sanitized = dict(
        names_df.select("name", paths.sanitize_path_segment("name")).collect()
    )
    assert all(sanitized[name] == name for name in safe_names)
    assert all(
        sanitized[name][0] == "%"
        and len(sanitized[name]) == 65
        and sanitized[name] != name
        for name in unsafe_names
    )
    assert len(set(sanitized.values())) == len(sanitized)
