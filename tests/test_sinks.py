"""Tests for feed formats, named output directories and files, and tables persisted across runs."""

import random

import pytest
from pyspark.sql import functions as F
from feedgate.sinks.keyed_table import KeyedTable
from tests.support import create_df, collect_sorted, write_text

PADDING = "".join(map(chr, range(0x21)))


def generate_random_texts():
    rng = random.Random(3)
    tokens = [*'ab "\\,|\n\r\t#\x00é\ufeff', "\\N", "NULL"]
    return [
        (
            (
                None
                if rng.random() < 0.05
                else "".join(rng.choices(tokens, k=rng.randrange(5)))
            ),
            row_id,
        )
        for row_id in range(5000)
    ]


def create_df_failing_on_last_row(spark):
    return spark.range(100, numPartitions=4).filter("assert_true(id < 99) IS NULL")


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    rng, expected = random.Random(4), {}
    table = KeyedTable(
        spark, str(tmp_path), "key int, value int", ["key"], snapshot_every=3
    )
    assert table.read().count() == 0
    for _ in range(8):
        updates = {
            key: rng.choice([None, rng.randrange(100)])
            for key in rng.sample(range(10), 4)
        }
        table.upsert(
            create_df(spark, updates.items(), "key int, value int"),
            deleted=F.isnull("value"),
        )
        expected = {
            key: value
            for key, value in (expected | updates).items()
            if value is not None
        }
        assert collect_sorted(table.read()) == sorted(expected.items())
    assert sorted(path.name for path in (tmp_path / "snapshots").iterdir()) == [
        "version=2",
        "version=5",
    ]


def test_failed_or_replayed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.upsert(spark.range(2), version=0)
    table.upsert(spark.range(50), version=0)
    with pytest.raises(Exception, match="is not true"):
        table.upsert(create_df_failing_on_last_row(spark))
    # Simulate a partial file left by a writer that was killed mid-commit.
    write_text(tmp_path / "changes" / "version=1" / "part-0.parquet", "half a file")
    assert collect_sorted(table.read()) == [(0,), (1,)]
    table.upsert(spark.range(2, 3))
    assert collect_sorted(table.read()) == [(0,), (1,), (2,)]
