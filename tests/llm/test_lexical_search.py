"""Compare BM25 search with brute-force integer scoring of every item-document pair. All texts are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from feedgate import ConfigurationError
from feedgate.llm.impact_tiles import (
    IMPACT_BITS,
    DocumentTile,
    TopKAccumulator,
    build_item_tiles,
)
from feedgate.llm.lexical_search import Bm25, ranked_documents, search
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    build_edge_case_rows,
    generate_text,
    texts,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_corpus_definitions import assert_matches_definition
from tests.support import assert_same_rows, data_folder, create_df, collect_sorted


def terms(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_bm25_search(documents, items, top_k, k1, b):
    doc_stats = [
        (doc_id, counts, counts.total())
        for doc_id, text in documents
        if (counts := terms(text))
    ]
    doc_freq = Counter(term for _, counts, _ in doc_stats for term in counts)
    n_documents = len(doc_stats)
    n_terms = sum(length for *_, length in doc_stats)
    for item_id, text in items:
        weights = {
            term: query_freq
            * math.floor(
                1000 * math.log((2 * n_documents + 2) / (2 * doc_freq[term] + 1))
            )
            for term, query_freq in terms(text).items()
        }
        scored = []
        for doc_id, counts, length in doc_stats:
            norm = 100 - b + b * length * n_documents // n_terms
            shared_terms = weights.keys() & counts.keys()
            score = sum(
                weights[term]
                * (10**9 * counts[term] // (1000 * counts[term] + k1 * norm))
                for term in shared_terms
            )
            scored += [(-score, doc_id is None, doc_id or 0, doc_id)] * (score > 0)
        yield from (
            (item_id, rank, hit[3], -hit[0])
            for rank, hit in enumerate(sorted(scored)[:top_k], 1)
        )


@pytest.mark.parametrize(
    ("max_batch_bytes", "top_k", "k1", "b"), [(1 << 20, 10, 8, 75), (15_000, 3, 0, 100)]
)
def test_ranks_match_brute_force_for_any_batch_size(
    spark, max_batch_bytes, top_k, k1, b
):
    duplicates = [(doc_id, "tied copy") for doc_id in (*range(9000, 7000, -1), None)]
    documents = (
        [(doc_id, generate_text(doc_id, doc_id % 70, 3000)) for doc_id in range(700)]
        + duplicates
        + build_edge_case_rows()
    )
    documents.append((6000, generate_text(1, 450_000, 5000)))
    items = [(f"item {i}", generate_text(-i, 40, 3000)) for i in range(150)]
    items += [
        (f"odd {i}", text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "Tied, tied COPY", "absent", "id"])
    ]
    result = search(
        with_conflicting_columns(texts(spark, documents), "item", "score", "terms"),
        with_conflicting_columns(
            create_df(spark, items, "item_id string, text string"),
            "item",
            "rank",
            "doc_id",
            "all",
        ),
        top_k,
        Bm25(k1, b),
        max_batch_bytes,
    )
    assert_same_rows(
        collect_sorted(result), reference_bm25_search(documents, items, top_k, k1, b)
    )


def test_scores_are_exact_beyond_double_precision():
    rng = np.random.default_rng(0)
    weights = rng.integers(1, 2**31, (3, 1500))
    impacts = rng.integers(2**19, 2**IMPACT_BITS, (5, 1500))
    (tile,) = build_item_tiles(
        *np.indices(weights.shape).reshape(2, -1), weights.ravel()
    )
    scores = DocumentTile(
        5, *np.indices(impacts.shape).reshape(2, -1), impacts.ravel()
    ).scores(tile)
    exact = weights.astype(object) @ impacts.astype(object).T
    assert scores.tolist() == exact.tolist() and exact.min() > 2**53
    assert (weights.astype(float) @ impacts.astype(float).T).astype(
        np.int64
    ).tolist() != exact.tolist()


def test_top_k_breaks_ties_by_smallest_id_across_tiles():
    accumulator = TopKAccumulator(n_items=2, size=2, n_tie_breakers=1)
    accumulator.offer(np.array([[5, 5, 5], [0, 0, 1]]), np.array([[9, 7, 8]]))
    accumulator.offer(np.array([[5, 4], [0, 0]]), np.array([[3, 1]]))
    assert accumulator.entries.T.tolist() == [[0, -5, 3], [0, -5, 7], [1, -1, 8]]


def test_job_matches_sql_on_sample_data(spark):
    assert_matches_definition(spark, ranked_documents, data_folder("sf0.01"))


@pytest.mark.parametrize(
    ("documents", "items"),
    [
        (
            build_edge_case_rows(),
            [
                (1, "same TEXT"),
                (1, "same TEXT"),
                (1, "x"),
                (None, "id"),
                (2, None),
                (3, EDGE_CASE_TEXTS[5]),
            ],
        ),
        ([], [(1, "x")]),
        ([(1, "x")], []),
        ([(1, "x"), (2, None)], [(1, "..."), (2, None)]),
    ],
    ids=["odd rows", "no documents", "no items", "no terms"],
)
def test_job_matches_sql_on_edge_cases(spark, tmp_path, documents, items):
    assert_matches_definition(
        spark, ranked_documents, write_corpus(tmp_path, documents, benchmark=items)
    )


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ConfigurationError):
        Bm25(b=101)
    with pytest.raises(ConfigurationError):
        search(texts(spark, []), texts(spark, []), top_k=0)
