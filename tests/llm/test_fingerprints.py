import pytest
from pyspark.sql import functions as F

from feedgate.llm import fingerprints as prints
from tests.llm.corpora import (
    build_edge_case_rows,
    generate_text,
    texts,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, collect_sorted


def test_estimates_are_accurate_for_very_different_text_lengths(spark):
    long = generate_text(1, 40_000)
    unique_suffix = generate_text(2, 1000)
    short = " ".join(long.split()[:3000]) + " " + unique_suffix
    pair_df = create_df(spark, [(short, long)], "short string, long string")
    sketches = pair_df.select(
        *(prints.sketch(F.col(name)).alias(name) for name in ("short", "long"))
    )
    short, long = F.col("short"), F.col("long")
    estimates = prints.containment(short, long), prints.estimate_jaccard(short, long)
    result = sketches.select(
        *estimates, F.size(long), F.size(prints.merge(short, long))
    )
    assert not any(
        operator in get_physical_plan(result) for operator in ("Python", "Exchange")
    )
    assert tuple(result.first()) == pytest.approx(
        (0.75, 3000 / 41_000, 5000, 5125), rel=0.1
    )


def test_sketch_contains_exactly_the_shingle_hashes_below_threshold(spark):
    text = F.col("text")
    sketches = (
        prints.sketch(text, scale=1),
        prints.sketch(text, scale=16),
        prints.downsample_sketch(prints.sketch(text), 16),
    )
    for text, all_hashes, scaled, downsampled in (
        texts(spark, build_edge_case_rows()).select(text, *sketches).collect()
    ):
        words = (text or "").lower().encode().split()
        shingles = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, min(len(words), 1)))
        }
        assert len(all_hashes) == len(shingles)
        assert scaled == downsampled == [value for value in all_hashes if value < 2**59]


def test_estimates_containment_in_merged_collection(spark):
    collection = texts(
        spark,
        [
            (1, generate_text(1, 500)),
            (2, generate_text(2, 500)),
            (2, generate_text(2, 500)),
        ],
    )
    rows = [
        (1, generate_text(1, 200).upper()),
        (2, f"{generate_text(2, 500)} {generate_text(3, 500)}"),
        (3, generate_text(4, 500)),
        (4, None),
    ]
    documents = with_conflicting_columns(texts(spark, rows), "sketch", "hash")
    merged = prints.merge_sketches(prints.with_sketches(collection))
    actual = dict(
        collect_sorted(
            prints.estimate_containment(prints.with_sketches(documents), merged)
        )
    )
    assert actual == {1: 1.0, 2: pytest.approx(0.5, abs=0.12), 3: 0.0, 4: None}
    assert (
        prints.estimate_containment(
            prints.with_sketches(texts(spark, [])), merged
        ).count()
        == 0
    )


def test_empty_sketches_fall_back_to_digest_comparison(spark):
    pairs = [
        ("Erinst resh.", "Erinst resh."),
        ("Erinst resh.", "SE!!"),
        (None, ""),
        (None, "x"),
    ]
    left, right = (prints.sketch(F.col(name), scale=2**40) for name in ("one", "other"))
    digests = prints.digest(F.col("one")), prints.digest(F.col("other"))
    same_fingerprint = prints.format_fingerprint(
        left, digests[0]
    ) == prints.format_fingerprint(right, digests[1])
    metrics = (
        prints.estimate_jaccard(left, right),
        prints.estimate_jaccard(left, right, digests),
        same_fingerprint,
    )
    actual = (
        create_df(spark, pairs, "one string, other string").select(*metrics).collect()
    )
    assert list(map(tuple, actual)) == [(None, 1.0, True), (None, 0.0, False)] * 2


def test_grouping_key_can_share_name_with_hash_column(spark):
    sketched = prints.with_sketches(
        with_conflicting_columns(texts(spark, [(1, "a")]), "hash"), scale=1
    )
    merged = prints.merge_sketches(sketched, ["hash", "odd.name"])
    assert collect_sorted(merged.select("group.*")) == [("hash", "odd.name")]
    assert collect_sorted(prints.estimate_containment(sketched, merged)) == [(1, 1.0)]
