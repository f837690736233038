import hashlib
import re

import numpy as np
import pyarrow as pa

from feedgate.llm import decontamination
from feedgate.llm.decontamination import (
    benchmark_overlap,
    decontaminate,
    find_contamination,
)
from tests.llm.corpora import (
    build_edge_case_rows,
    generate_text,
    load_sample_rows,
    load_sample_texts,
    texts,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, create_df, get_physical_plan, collect_sorted

ITEMS_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_overlap(documents, items):
    windows = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 12, min(len(words), 1))):
            windows.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    for doc_id, text in documents:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in {len(window) for window in windows}:
            for start in range(len(words) - length + 1):
                if (window := tuple(words[start : start + length])) in windows:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= windows[window] - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        yield doc_id, len(words), len(hit_positions), len(matched_ids), digest, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def test_sample_and_edge_case_rows_match_brute_force(spark, tmp_path):
    items = load_sample_rows("benchmark") + [
        (900, "X"),
        (1000, "straße, ſ"),
        (None, "no id"),
        (902, None),
        (903, "?!"),
    ]
    items += [(904, "Text twice"), (904, "text-twice"), (905, "text twice")]
    documents = load_sample_texts() + build_edge_case_rows()
    result = benchmark_overlap(
        spark, write_corpus(tmp_path, documents, benchmark=items)
    )
    assert "Exchange" not in get_physical_plan(result)
    expected = list(brute_force_overlap(documents, items))
    assert sum(row[-1] for row in expected) > 5
    assert_same_rows(collect_sorted(result), expected)


def test_flags_five_percent_overlap_and_windows_do_not_span_documents(spark):
    item = generate_text(1, 13)
    halves = item.split()[:6], item.split()[6:]
    rows = [
        (1, f"{item} {generate_text(2, 247)}"),
        (2, f"{item} {generate_text(2, 248)}"),
        (3, " ".join(halves[0])),
    ]
    documents = create_df(
        spark, [*rows, (4, " ".join(halves[1]))], "doc_id bigint, text string"
    ).coalesce(1)
    result = find_contamination(documents, create_df(spark, [(7, item)], ITEMS_SCHEMA))
    assert collect_sorted(result.select("doc_id", "n_hit", "contaminated")) == [
        (1, 13, True),
        (2, 13, False),
        (3, 0, False),
        (4, 0, False),
    ]


def test_multi_pass_span_removal_preserves_other_columns(spark):
    filler = generate_text(3, 200)
    rows = [(1, f"é🙂 Red, GREEN blue! {filler} cyan"), (2, "red green"), (3, None)]
    documents = with_conflicting_columns(
        texts(spark, rows), "contaminated", "clean_text", "n_hit"
    )
    items = create_df(
        spark, [(1, "red green"), (2, "green blue"), (3, "cyan")], ITEMS_SCHEMA
    )
    clean_df = decontaminate(
        documents, items, remove_spans=True, max_broadcast_bytes=90
    )
    passthrough_values = ("contaminated", "clean_text", "n_hit", "odd.name")
    assert clean_df.columns == documents.columns
    assert collect_sorted(clean_df) == [
        (1, f"é🙂 ! {filler} ", *passthrough_values),
        (3, None, *passthrough_values),
    ]


def test_hash_collision_is_not_a_match():
    index = decontamination._WindowIndex(
        pa.table({"window": ["red green"], "item_id": ["1"]})
    )
    index.spellings = pa.array([b"other words"])
    no_prior_hits = pa.array([[]], pa.list_(pa.int32())), pa.array(
        [[]], pa.list_(pa.string())
    )
    result = decontamination._find_hits(index, pa.array(["red green"]), *no_prior_hits)
    assert result["item_ids"] == [[]] and np.array_equal(result["n_words"], [2])


def test_empty_benchmark_matches_nothing(spark, tmp_path):
    documents = [(1, "some words"), (2, None)]
    assert_same_rows(
        collect_sorted(benchmark_overlap(spark, write_corpus(tmp_path, documents))),
        brute_force_overlap(documents, []),
    )
