import random
import zlib
from collections import Counter

import numpy as np
import pytest

from feedgate.errors import ConfigurationError
from feedgate.llm.sharding import (
    assign_shards,
    balanced_shards,
    compute_shard_stats,
    write_shards,
)
from feedgate.operators import sequence
from tests.llm.corpora import (
    build_edge_case_rows,
    load_sample_texts,
    texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_folder, create_df, collect_sorted


def test_sample_shards_are_balanced_with_contiguous_slots(spark):
    rows = balanced_shards(spark, data_folder("sf0.01")).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in load_sample_texts("sf0.01")
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    for shard in range(8):
        shard_rows = sorted(
            (row for row in rows if row.shard == shard), key=lambda row: row.doc_id
        )
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(
            sum(row.size for row in shard_rows) - sum(row.size for row in rows) / 8
        ) <= max(row.size for row in rows)


def reference_shard_assignment(rows, first_shard, n_leaves, global_ranges):
    """Partition (doc_id, size, x, y) rows with a recursive k-d tree and return (doc_id, shard) pairs."""
    if n_leaves == 1:
        return [(row[0], first_shard) for row in rows]
    axis = max(
        (2, 3), key=lambda dim: np.ptp([row[dim] for row in rows]) / global_ranges[dim]
    )
    rows, n_left = sorted(rows, key=lambda row: row[axis]), (n_leaves + 1) // 2
    sizes = np.array([row[1] for row in rows])
    split_index = np.count_nonzero(
        np.cumsum(sizes) - sizes / 2 <= sizes.sum() * n_left / n_leaves
    )
    left = reference_shard_assignment(
        rows[:split_index], first_shard, n_left, global_ranges
    )
    return left + reference_shard_assignment(
        rows[split_index:], first_shard + n_left, n_leaves - n_left, global_ranges
    )


def test_shard_assignment_matches_reference_kd_tree(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.randint(1, 99), rng.expovariate(1), rng.gauss(0, 50))
        for doc_id in range(300)
    ]
    documents_df = create_df(spark, rows, "doc_id bigint, n int, x double, y double")
    assignment_df = assign_shards(
        documents_df.selectExpr("*", "repeat('a', n - 1) AS text"),
        ["x", "y"],
        n_shards=7,
    )
    assert_same_rows(
        collect_sorted(assignment_df.select("doc_id", "shard")),
        reference_shard_assignment(rows, 0, 7, np.ptp(rows, axis=0)),
    )


def test_nodes_split_at_median_of_widest_dimension(spark):
    # After the split on x, the left half still spans nearly the full x range and the right half the full y range.
    rng = random.Random(0)
    points = [(x, rng.random()) for x in range(-4000, 0, 100)] + [
        (x / 100, float(x * 37 % 40)) for x in range(40)
    ]
    rows = [(doc_id, "abc", float(x), y) for doc_id, (x, y) in enumerate(points)]
    documents_df = create_df(
        spark, rows, "doc_id bigint, text string, x double, y double"
    )
    assignment_df = assign_shards(documents_df, ["x", "y"], target_bytes=80)
    stats = {row.shard: row for row in compute_shard_stats(assignment_df).collect()}
    assert [(stats[shard].n_rows, stats[shard].size) for shard in range(4)] == [
        (20, 80)
    ] * 4
    assert stats[0].greatest.x < stats[1].least.x and stats[1].greatest.x < min(
        stats[2].least.x, stats[3].least.x
    )
    assert stats[2].greatest.y < stats[3].least.y


def test_ties_and_edge_case_rows_are_all_assigned_and_written(spark, tmp_path):
    rows = (
        build_edge_case_rows()[:8]
        + build_edge_case_rows()[12:]
        + [(doc_id, "x" * 99) for doc_id in range(90)]
    )
    documents_df = with_conflicting_columns(
        texts(spark, rows), "shard", "size", "metadata"
    )
    documents_df = documents_df.selectExpr(
        "*", "if(doc_id % 2 = 0, double('nan'), NULL) AS broken"
    )
    assignment_df = assign_shards(
        documents_df, ["size", "broken", "odd.name"], n_shards=3
    )
    assigned_rows = assignment_df.collect()
    shard_sizes = Counter()
    for row in assigned_rows:
        shard_sizes[row.shard] += row.size
    assert len({(row.shard, row.slot) for row in assigned_rows}) == len(rows)
    assert (
        len(shard_sizes) == 3
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 200
    )
    assert_same_rows(
        collect_sorted(
            write_shards(documents_df, assignment_df, str(tmp_path / "out")).select(
                "doc_id", "text"
            )
        ),
        rows,
    )


def test_target_bytes_and_n_shards_are_mutually_exclusive(spark):
    with pytest.raises(ConfigurationError):
        assign_shards(texts(spark, []), ["text"], target_bytes=1, n_shards=1)


def test_every_tree_level_uses_an_equi_join(spark, monkeypatch):
    plans, materialize = [], sequence.materialize

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(sequence, "materialize", materialize_spy)
    documents_df = spark.range(8).selectExpr(
        "id AS doc_id", "'text' AS text", "id AS year"
    )
    assignment_df = assign_shards(documents_df, ["year"], n_shards=4)
    assert [row.shard for row in assignment_df.orderBy("doc_id").collect()] == [
        0,
        0,
        1,
        1,
        2,
        2,
        3,
        3,
    ]
    assert any("HashJoin" in plan for plan in plans)
    assert not any("NestedLoop" in plan or "Cartesian" in plan for plan in plans)
