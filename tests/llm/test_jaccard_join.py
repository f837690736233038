import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feedgate.llm import hot_keys, jaccard_join
from feedgate.llm.arrays import counts_to_offsets
from feedgate.llm.components import connected_components
from feedgate.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_groups,
)
from feedgate.llm.shingle_sets import PartEnum, cluster_block, build_shingle_sets
from tests.llm.corpora import (
    build_edge_case_rows,
    generate_text,
    load_sample_texts,
    texts,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, create_df, collect_sorted


def get_shingles(text, length):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, min(len(words), 1)))
    }


def is_similar(left, right, threshold):
    return bool(left) and len(left & right) >= threshold * (
        len(left) + len(right) - len(left & right)
    )


def brute_force_groups(documents, length, threshold):
    sets = [(doc_id, get_shingles(text, length)) for doc_id, text in documents]
    component = {doc_id: doc_id for doc_id, _ in sets}
    for (left_id, left), (right_id, right) in combinations(sets, 2):
        if None not in (left_id, right_id) and is_similar(left, right, threshold):
            low, high = sorted((component[left_id], component[right_id]))
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return [(doc_id, len(shingles), component[doc_id]) for doc_id, shingles in sets]


def generate_near_duplicates(seed, n_clusters, max_words, variants_per_cluster):
    """Generate clusters of texts by randomly editing earlier members, so many pairs fall near any threshold."""
    rng, corpus = random.Random(seed), []
    for cluster in range(n_clusters):
        members = [
            generate_text(100 * seed + cluster, rng.randint(1, max_words)).split()
        ]
        for _ in range(variants_per_cluster):
            words = list(rng.choice(members))
            for _ in range(rng.randint(0, 1 + len(words) // 25)):
                pos = rng.choice([len(words), rng.randrange(len(words) + 1)])
                words[pos : pos + rng.randint(0, 2)] = generate_text(
                    rng.random(), rng.randint(0, 3)
                ).split()
            members.append(words)
        corpus += map(" ".join, members)
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "length, threshold", [(1, "1/2"), (1, "9/10"), (3, "9/10"), (5, "4/5"), (2, "1")]
)
def test_similar_sets_meet_signature_overlap_bound_and_cluster_together(
    length, threshold
):
    threshold = Fraction(threshold)
    corpus = generate_near_duplicates(length, 30, 250, 8)
    shingles, offsets = build_shingle_sets(pa.array(corpus), length)
    signatures_by_set = [[] for _ in corpus]
    for set_ids, signatures, bounds, overlaps in PartEnum(threshold).sign(
        shingles, offsets
    ):
        for set_id, start, end, overlap in zip(set_ids, bounds, bounds[1:], overlaps):
            signatures_by_set[set_id].append((set(signatures[start:end]), overlap))
    exact_sets = [get_shingles(text, length) for text in corpus]
    for left, right in combinations(range(len(corpus)), 2):
        if exact_sets[left] != exact_sets[right] and is_similar(
            exact_sets[left], exact_sets[right], threshold
        ):
            assert any(
                len(a & b) >= max(1, m, n)
                for a, m in signatures_by_set[left]
                for b, n in signatures_by_set[right]
            )
    for block in (corpus, generate_near_duplicates(length, 1, 250, 60)):
        block = [text for text in block if text]
        shingles, offsets = build_shingle_sets(pa.array(block), length)
        actual = zip(
            range(len(block)),
            np.diff(offsets),
            cluster_block(shingles, offsets, threshold),
        )
        assert list(actual) == brute_force_groups(
            list(enumerate(block)), length, threshold
        )


def test_sample_and_edge_case_rows_match_brute_force(spark, tmp_path):
    pair_at_threshold = [
        (3000, generate_text(7, 12)),
        (3001, " ".join(generate_text(7, 12).upper().split()[:-1])),
    ]
    documents = (
        load_sample_texts()
        + build_edge_case_rows()
        + pair_at_threshold
        + [(3002, "Other\tTEXT"), (3003, "no id")]
    )
    expected = brute_force_groups(documents, 3, Fraction(9, 10))
    assert (3001, 9, 3000) in expected
    assert_same_rows(
        collect_sorted(near_duplicate_groups(spark, write_corpus(tmp_path, documents))),
        expected,
    )


def test_cluster_block_accepts_symmetric_differences_from_any_template():
    block = [text for text in generate_near_duplicates(3, 1, 250, 60) if text]
    shingles, offsets = build_shingle_sets(pa.array(block), 3)
    template = np.append(shingles[: offsets[1] : 2], np.uint64(1))
    differences = [
        np.setxor1d(shingle_set, template)
        for shingle_set in np.split(shingles, offsets[1:-1])
    ]
    delta_encoded = np.concatenate(differences), counts_to_offsets(
        list(map(len, differences))
    )
    actual = cluster_block(*delta_encoded, Fraction(9, 10), np.diff(offsets))
    assert actual.tolist() == [
        root
        for *_, root in brute_force_groups(list(enumerate(block)), 3, Fraction(9, 10))
    ]


def test_template_variants_are_each_compared_about_twice(spark, monkeypatch):
    rng = random.Random(0)
    template = generate_text(1, 300).split()
    documents = []
    row_counts = []
    for doc_id in range(4000):
        changed_positions = rng.sample(range(300), 4 if doc_id % 200 else 2)
        words = (
            f"x{doc_id}-{pos}" if pos in changed_positions else word
            for pos, word in enumerate(template)
        )
        documents.append((doc_id, " ".join(words)))
    comparer_cls = jaccard_join._Comparer
    original_link = jaccard_join._Comparer._link
    monkeypatch.setattr(
        comparer_cls,
        "_link",
        lambda self, df: row_counts.append(df.count()) or original_link(self, df),
    )
    actual = dict(
        collect_sorted(
            similar_groups(texts(spark, documents), 3, 0.9).select(
                "doc_id", "component_id"
            )
        )
    )
    assert sum(row_counts) < 2.5 * len(documents)

    # Replacement words are unique, so two documents share exactly the template shingles that both retain.
    template_shingles = list(get_shingles(" ".join(template), 3))
    sets = [get_shingles(text, 3) for _, text in documents]
    membership = np.array(
        [
            [shingle in shingle_set for shingle in template_shingles]
            for shingle_set in sets
        ],
        np.float32,
    )
    intersection_sizes = membership @ membership.T
    labels = np.arange(len(documents))
    left, right = np.nonzero(
        10 * intersection_sizes >= 9 * (2 * len(template_shingles) - intersection_sizes)
    )
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
    assert actual == dict(enumerate(labels)) and 100 < len(set(labels)) < 3500


def test_small_blocks_and_split_hot_keys_preserve_all_matches(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "MIN_SLICE_ROWS", 40)
    passage = generate_text(8, 120)
    shared_prefix_texts = [
        f"{passage} {generate_text(seed, 5 + seed % 30)}" for seed in range(60)
    ]
    documents = list(
        enumerate(generate_near_duplicates(1, 5, 200, 50) + shared_prefix_texts)
    )
    groups = similar_groups(texts(spark, documents), block_shingles=600)
    assert_same_rows(
        collect_sorted(groups), brute_force_groups(documents, 5, Fraction(4, 5))
    )


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_text(1, 100)
    rows = [
        (2, text),
        (2, text),
        (3, f"{text} more"),
        (4, ""),
        (5, ""),
        (None, text),
        (None, text),
    ]
    documents = with_conflicting_columns(
        texts(spark, rows), "component_id", "n_shingles"
    )
    expected = [
        (*row, "component_id", "n_shingles", "odd.name") for row in rows[:1] + rows[3:]
    ]
    assert_same_rows(collect_sorted(drop_near_duplicates(documents)), expected)


def test_connected_components_of_shuffled_chain(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = create_df(
        spark,
        [*zip(chain, chain[1:]), (200, 201), (201, 200), (300, 300)],
        "a bigint, b bigint",
    )
    assert_same_rows(
        collect_sorted(connected_components(edges)),
        [*((node, 0) for node in range(1, 100)), (201, 200)],
    )
