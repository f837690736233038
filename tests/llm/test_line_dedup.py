import hashlib

import numpy as np
import pytest

from feedgate.llm import line_dedup
from feedgate.llm.cuckoo import CuckooFilter
from feedgate.llm.journal import CommitLog
from feedgate.llm.line_dedup import LineLedger, deduplicated_lines, drop_shared_lines
from tests.llm.corpora import (
    build_edge_case_rows,
    load_sample_texts,
    texts,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_sorted


def brute_force_line_dedup(documents):
    def normalize(line):
        return line.strip(" \t\n\v\f\r").encode().lower().decode()

    doc_ids_by_line = {}
    for doc_id, text in documents:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 10:
                doc_ids_by_line.setdefault(normalize(line), set()).add(doc_id)
    for doc_id, text in documents:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None
            or min(doc_ids_by_line.get(normalize(line), [doc_id])) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def test_sample_and_edge_case_rows_match_brute_force(spark, tmp_path):
    documents = load_sample_texts() + build_edge_case_rows()
    documents += [
        (2000, "ten points\nninepoint\nééééééééé\nten points"),
        (None, "ten points"),
    ]
    documents += [
        (2001, "\t TEN Points\r\nninepoint\nééééééééé\n\nten points\n"),
        (2001, "first\nten points"),
    ]
    expected = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in brute_force_line_dedup(documents)
    ]
    assert_same_rows(
        collect_sorted(deduplicated_lines(spark, write_corpus(tmp_path, documents))),
        expected,
    )


def test_incremental_inserts_and_deletes_match_full_recompute(
    spark, tmp_path, monkeypatch
):
    # With two shards, the second batch exceeds the filters' capacity and forces a rebuild from the exact counts.
    monkeypatch.setattr(line_dedup, "_SHARDS", 2)
    shared_lines = "\n".join(f"shared line {i}" for i in range(200))
    first_batch = [
        (5, "a common line\nonly in five"),
        (6, "a common line\nin six and seven"),
    ]
    second_batch = [
        (1, f"a common line\n{shared_lines}"),
        (7, f"in six and seven\n{shared_lines}\na common line"),
    ]

    def assert_matches_brute_force(documents, **options):
        result_df = LineLedger(spark, str(tmp_path), **options).deduplicate(
            texts(spark, documents)
        )
        assert_same_rows(
            collect_sorted(result_df.drop("text")), brute_force_line_dedup(documents)
        )

    ledger = LineLedger(spark, str(tmp_path), snapshot_every=3)
    ledger.insert(texts(spark, first_batch))
    ledger.insert(texts(spark, second_batch + first_batch))
    assert_matches_brute_force(first_batch + second_batch, max_broadcast_bytes=0)
    ledger.delete(texts(spark, [(1, None), (6, None), (99, None), (None, None)]))
    assert_matches_brute_force([first_batch[0], second_batch[1]])
    filters = [np.frombuffer(row.slots, "<u2") for row in ledger._filters().collect()]
    assert sum(map(np.count_nonzero, filters)) == 1
    ledger.insert(texts(spark, [(6, "only in five")]))
    assert_matches_brute_force([first_batch[0], (6, "only in five"), second_batch[1]])
    assert collect_sorted(
        ledger.counts().filter("n_docs > 1").select("n_docs", "owner")
    ) == [(2, 5), (2, 5)]
    assert len(CommitLog(spark, str(tmp_path)).commits()) == 2
    ledger.delete(texts(spark, first_batch[:1]))
    assert_matches_brute_force([(6, "only in five"), second_batch[1]])


def test_drop_shared_lines_preserves_columns_and_updates_n_chars(spark):
    rows = [(1, "a common line"), (2, "own\na common line"), (3, None)]
    documents_df = with_conflicting_columns(
        texts(spark, rows).selectExpr("*", "7L AS n_chars"), "kept_text", "high"
    )
    passthrough_values = ("kept_text", "high", "odd.name")
    expected = [(1, "a common line", 7), (2, "own", 3), (3, None, 7)]
    assert collect_sorted(drop_shared_lines(documents_df)) == [
        (*row, *passthrough_values) for row in expected
    ]


def test_cuckoo_filter_has_no_false_negatives_and_supports_removal():
    high, low = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, (2, 60_000))
    high[1], low[1] = high[0], low[0] + (1 << 40)
    cuckoo = CuckooFilter(CuckooFilter.of(high[:10_000], low[:10_000]).to_bytes())
    assert cuckoo.add(high[10_000:15_000], low[10_000:15_000])
    assert cuckoo.contains(high[:15_000], low[:15_000]).all()
    assert cuckoo.contains(high[15_000:], low[15_000:]).mean() < 0.001
    cuckoo.remove(high[1:7000], low[1:7000])
    assert (
        cuckoo.contains(high[:1], low[:1]).all()
        and cuckoo.contains(high[7000:15_000], low[7000:15_000]).all()
    )
    assert cuckoo.contains(high[2:7000], low[2:7000]).mean() < 0.002
    with pytest.raises(KeyError):
        cuckoo.remove(high[20_000:20_010], low[20_000:20_010])
    assert not cuckoo.add(high[15_000:], low[15_000:])
