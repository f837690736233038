"""Compare the filter audit with applying the filters sequentially in every order. All texts are synthetic."""

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedgate import ConfigurationError
from feedgate.llm import transducer
from feedgate.llm.filter_audit import (
    SYMBOLS,
    audit_filters,
    filter_interactions,
    profile_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    build_edge_case_rows,
    generate_text,
    texts,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_corpus_definitions import assert_matches_definition
from tests.support import (
    assert_same_rows,
    data_folder,
    create_df,
    get_physical_plan,
    collect_sorted,
)
from tests.support import settings as spark_settings

TRANSITION_TABLE = transducer.build_transition_table(SYMBOLS.encode())


def plain_statistics(text):
    text = text or ""
    words = text.encode().split()
    return (
        len(words),
        len(set(words)),
        len(text),
        sum("A" <= c <= "Z" for c in text),
        sum(c in SYMBOLS for c in text),
    )


def compute_stats_rows(corpus, window_bytes=transducer.WINDOW_BYTES):
    return list(
        zip(
            *(
                counts.tolist()
                for counts in transducer.compute_text_stats(
                    corpus, TRANSITION_TABLE, window_bytes
                ).values()
            )
        )
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.text("aAZ@[ \n\x0b\x1c#|é中🙂\xa0\x00", max_size=150) | st.text()
    ),
    st.integers(1, 300),
)
def test_transducer_matches_reference_for_any_window_size(corpus, window_bytes):
    assert compute_stats_rows(pa.array(corpus, pa.string()), window_bytes) == list(
        map(plain_statistics, corpus)
    )


def test_hash_collisions_do_not_affect_counts(monkeypatch):
    monkeypatch.setattr(transducer, "mix", np.zeros_like)
    similar_words = [
        f"{'x' * before}{letter}{'x' * after}"
        for before in (0, 7, 8, 20)
        for after in (0, 9)
        for letter in "ab"
    ]
    corpus = [
        " ".join(similar_words * 2),
        " ".join(similar_words),
        generate_text(1, 200, 50),
        *EDGE_CASE_TEXTS,
    ]
    assert compute_stats_rows(pa.array(corpus), 500) == list(
        map(plain_statistics, corpus)
    )


def test_handles_multi_window_text_and_invalid_utf8():
    long_text = f"{generate_text(1, 400_000)} {'é' * 600_000} {'é' * 600_000}"
    assert compute_stats_rows(pa.array([long_text, "A"])) == [
        plain_statistics(long_text),
        (1, 1, 1, 1, 0),
    ]
    # Deliberately invalid UTF-8: a truncated sequence and unexpected continuation bytes.
    invalid_utf8 = pa.array([b"a\xf0\x9f", b"\x80\x80 B\xe4 c"], pa.binary())
    assert compute_stats_rows(invalid_utf8) == [(1, 1, 2, 0, 0), (3, 3, 7, 1, 0)]


def test_profiles_edge_case_rows(spark):
    rows = build_edge_case_rows() + [(None, "x"), (5, "no id")]
    profiles = profile_documents(
        with_conflicting_columns(
            texts(spark, rows), "n_words", "is_copy", "first", "last"
        )
    )
    assert collect_sorted(
        profiles.select("first", "last", "`odd.name`").distinct()
    ) == [("first", "last", "odd.name")]
    statistics = profiles.select(
        "doc_id",
        "n_words",
        "n_distinct_words",
        "n_code_points",
        "n_capitals",
        "n_symbols",
    )
    assert_same_rows(
        collect_sorted(statistics),
        [(doc_id, *plain_statistics(text)) for doc_id, text in rows],
    )
    assert collect_sorted(profiles.filter("is_copy").select("doc_id")) == [
        (1001,),
        (1010,),
    ]


def test_skewed_text_is_spread_across_partitions(spark):
    documents = spark.range(200_000).selectExpr(
        "id AS doc_id", "string(if(id % 2 = 0, 0, id)) AS text"
    )
    large_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with spark_settings(spark, large_scale_conf):
        duplicate_counts = collect_sorted(
            profile_documents(documents)
            .filter("is_copy")
            .groupBy(F.spark_partition_id())
            .count()
        )
    assert (
        sum(count for _, count in duplicate_counts) == 99_999
        and len(duplicate_counts) > 2
    )


def test_audit_matches_sequential_filtering_in_every_order(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["x", "y", None]), *rng.choices([True, False, False, None], k=4))
        for _ in range(200)
    ]
    rows.append(("clean", False, False, False, True))
    column_index = {"p": 1, "q": 2, "r": 3}
    expected = []
    shapley = Counter()
    for group in {row[0] for row in rows}:
        for order in map("".join, permutations(column_index)):
            remaining, dropped = [row for row in rows if row[0] == group], []
            for step, name in enumerate(order, 1):
                n_exclusive = sum(
                    bool(row[column_index[name]]) and row[1:4].count(True) == 1
                    for row in remaining + dropped
                )
                removed, redundant = (
                    [row for row in subset if row[column_index[name]]]
                    for subset in (remaining, dropped)
                )
                remaining, dropped = [
                    row for row in remaining if not row[column_index[name]]
                ], dropped + removed
                counts = (
                    len(remaining),
                    len(removed),
                    len(redundant),
                    n_exclusive,
                    sum(bool(row[4]) for row in removed),
                )
                expected.append((group, order, step, *counts, name))
                shapley[group, name] += len(removed)
    df = create_df(
        spark, rows, "step string, failed boolean, part boolean, n boolean, own boolean"
    )
    fail_conditions = {"p": F.col("failed"), "q": F.col("part"), "r": F.col("n")}
    audit = audit_filters(df, fail_conditions, F.col("step"), {"prized": F.col("own")})
    assert "Join" not in get_physical_plan(audit)
    assert_same_rows(
        collect_sorted(audit),
        [(*row[:-1], shapley[row[0], row[-1]], row[-1]) for row in expected],
    )
    with pytest.raises(ConfigurationError):
        audit_filters(df, {"short": F.col("n")}, F.col("step"))


def test_job_matches_sql_on_sample_data(spark):
    assert_matches_definition(spark, filter_interactions, data_folder("sf0.01"))


def test_job_matches_sql_on_edge_cases_and_threshold_boundaries(spark, tmp_path):
    words = [f"w{i}" for i in range(100)]
    boundary_cases = [
        words,
        words[:99],
        words[:80] + words[:20],
        words[:79] + words[:21],
        ["A" + "é" * 9],
        ["A" + "é" * 8],
    ]
    rows = [
        *enumerate(map(" ".join, boundary_cases)),
        *enumerate(SYMBOLS, 10),
        *build_edge_case_rows(),
    ]
    labels = [
        (1, 1, 0),
        (1, 0, 1),
        (3, None, 1),
        (1005, 1, None),
        (None, 1, 1),
        (77, 1, 1),
    ]
    assert_matches_definition(
        spark, filter_interactions, write_corpus(tmp_path, rows, labels=labels)
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert filter_interactions(spark, write_corpus(tmp_path)).collect() == []
