import hashlib
import re
from fractions import Fraction

import pytest

import corpus_pipeline
from feedgate.llm.corpus import read_corpus_table
from feedgate.workspace import materialize
from tests.llm.corpora import (
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_jaccard_join import brute_force_groups, generate_near_duplicates
from tests.llm.test_tokens import packed, tiktoken_bpe
from tests.support import assert_same_rows, collect_sorted


def test_each_stage_filters_expected_documents(spark, tmp_path):
    # The toxic term and the benchmark item are synthetic test data.
    labeled_docs = [
        (
            doc_id,
            generate_text(doc_id, 20, 50) + (" blockhead" if doc_id % 4 == 0 else ""),
        )
        for doc_id in range(100, 200)
    ]
    labels = [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id, _ in labeled_docs]
    benchmark_item = generate_text(1, 30)
    text = generate_text(2, 200)
    injected_docs = [
        (1, f"{text}\nsubscribe to us"),
        (2, f"{text} again\nSubscribe to us"),
        (3, f"{benchmark_item} {generate_text(3, 99)}"),
    ]
    data_dir = write_corpus(
        tmp_path,
        injected_docs + labeled_docs + build_edge_case_rows(),
        labels=labels,
        benchmark=[(1, benchmark_item)],
    )
    conflicting_columns = (
        "score",
        "kept_text",
        "n_dropped",
        "component_id",
        "count",
        "contaminated",
        "n_tokens",
    )
    documents_df = materialize(
        with_conflicting_columns(
            read_corpus_table(spark, data_dir, "documents"), *conflicting_columns
        )
    )
    schema = documents_df.schema
    rows_by_stage = [{(row.doc_id, row.text) for row in documents_df.collect()}]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = materialize(stage(spark, documents_df, data_dir))
        assert documents_df.schema == schema
        rows_by_stage.append({(row.doc_id, row.text) for row in documents_df.collect()})
    affected_ids = [
        {doc_id for doc_id, _ in before - after}
        for before, after in zip(rows_by_stage, rows_by_stage[1:])
    ]
    assert affected_ids == [set(range(100, 200, 4)), {2, 1010}, {2, 1009}, {3}]
    assert (
        (2, f"{text} again") in rows_by_stage[2]
        and 1010 not in dict(rows_by_stage[2])
        and (1001, "") in rows_by_stage[-1]
    )
    assert collect_sorted(documents_df.select(*conflicting_columns).distinct()) == [
        conflicting_columns
    ]
    assert corpus_pipeline.STAGES[-1][1](spark, documents_df, data_dir).count() == len(
        rows_by_stage[-1]
    )


def deduplicate_lines(documents):
    first_doc_ids = {}
    for doc_id, text in documents:
        keyed_lines = [
            (line, line.encode().strip().lower().decode()) for line in text.split("\n")
        ]
        deduped_text = "\n".join(
            line
            for line, key in keyed_lines
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        )
        if deduped_text == text or deduped_text.strip():
            yield doc_id, deduped_text


def is_contaminated(text, benchmark_item):
    words, benchmark_words = (
        re.findall(r"[0-9a-z]+", content.lower()) for content in (text, benchmark_item)
    )
    ngrams = [
        benchmark_words[start : start + 13]
        for start in range(len(benchmark_words) - 12)
    ]
    matched_positions = {
        start + offset
        for start in range(len(words))
        if words[start : start + 13] in ngrams
        for offset in range(13)
    }
    return bool(matched_positions) and 20 * len(matched_positions) >= len(words)


def test_end_to_end_run_matches_reference_pipeline(spark, tmp_path):
    # The toxic term and the benchmark item are synthetic test data.
    benchmark_item = generate_text(1, 30)
    labeled_texts = [
        generate_text(doc_id, 20, 50) + " blockhead" * (doc_id % 4 == 0)
        for doc_id in range(100)
    ]
    near_duplicates = [
        text + "\nSubscribe to us" * (len(text) % 2)
        for text in generate_near_duplicates(2, 8, 120, 6)
    ]
    leaked_texts = [
        f"{benchmark_item} {generate_text(n_words, n_words)}"
        for n_words in (100, 570, 571)
    ]
    documents = list(
        enumerate(
            [
                *labeled_texts,
                *near_duplicates,
                *leaked_texts,
                "",
                f"{near_duplicates[0]}\n\n",
            ]
        )
    )
    labels = [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in range(100)]

    deduped_docs = list(
        deduplicate_lines(row for row in documents if "blockhead" not in row[1])
    )
    canonical_ids = {
        component_id
        for *_, component_id in brute_force_groups(deduped_docs, 5, Fraction(4, 5))
    }
    clean_docs = [
        (doc_id, text)
        for doc_id, text in deduped_docs
        if doc_id in canonical_ids and not is_contaminated(text, benchmark_item)
    ]
    assert (
        len(clean_docs) + 2
        == len(canonical_ids)
        < len(deduped_docs)
        < len(documents) - 25
    )
    expected = [
        (
            doc_id,
            packed(tiktoken_bpe().encode_ordinary(text)),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in clean_docs
    ]
    result_df = corpus_pipeline.run(
        spark,
        write_corpus(
            tmp_path, documents, labels=labels, benchmark=[(1, benchmark_item)]
        ),
    )
    assert_same_rows(
        collect_sorted(result_df.select("doc_id", "packed_ids", "decoded_sha256")),
        expected,
    )
