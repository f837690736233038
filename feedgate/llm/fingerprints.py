"""FracMinHash (scaled MinHash) text sketches, implemented with built-in Spark functions only.

A sketch retains every shingle hash in the lowest ``1 / scale`` of the hash range. Shingles are therefore
sampled consistently across texts, sketch size grows with text length, and the fraction of a short text's
sketch found in a long text's sketch is an unbiased estimate of containment. Sketches are mergeable: the
union of sketches equals the sketch of the union.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.columns import quoted
from feedgate.llm.columns import let

SHINGLE_WORDS = 5
SCALE = 8


def sketch(
    text: Column, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> Column:
    """Return the text's sampled shingle hashes, deduplicated and sorted.

    Text is lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms a
    single shingle. Null or blank text yields an empty sketch, and short text may too.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")

    def sample_shingles(word_hashes: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(word_hashes) - shingle_words + 1, F.lit(1))
        )
        hashes = F.transform(
            starts,
            lambda start: F.shiftrightunsigned(
                F.xxhash64(F.slice(word_hashes, start, shingle_words)), 1
            ),
        )
        sampled_hashes = F.sort_array(
            F.array_distinct(downsample_sketch(hashes, scale))
        )
        return F.when(F.size(word_hashes) > 0, sampled_hashes).otherwise(
            F.array().cast("array<bigint>")
        )

    return let(F.transform(words, lambda word: F.xxhash64(word)), sample_shingles)


def digest(text: Column) -> Column:
    """Return a 64-bit hash of the full text, to distinguish texts too short to sketch. Null is treated as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def with_sketches(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> DataFrame:
    """Add ``sketch`` and ``digest`` columns computed from each row's text.

    Rows are processed independently of their ids, using memory proportional to a single text. Empty input
    returns no rows.
    """
    text = F.col("text")
    return documents.withColumns(
        {"sketch": sketch(text, shingle_words, scale), "digest": digest(text)}
    )


def downsample_sketch(hashes: Column, scale: int) -> Column:
    """Downsample a sketch to a larger ``scale`` so that sketches built at different scales can be compared."""
    return F.filter(hashes, lambda value: value <= (2**63 - 1) // scale)


def merge(left: Column, right: Column) -> Column:
    """Return the sorted union of two sketches."""
    return F.sort_array(F.array_union(left, right))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query``'s shingles found in ``reference``; null if ``query`` is an empty sketch."""
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def estimate_jaccard(
    left: Column, right: Column, digests: tuple[Column, Column] | None = None
) -> Column:
    """Estimate the Jaccard similarity of two sketches.

    If both are empty, fall back to comparing ``digests`` (1 if equal, otherwise 0), or return null if not given.
    """
    intersection_size = F.size(F.array_intersect(left, right))
    estimate = let(
        intersection_size, lambda n: F.try_divide(n, F.size(left) + F.size(right) - n)
    )
    return (
        F.coalesce(estimate, (digests[0] == digests[1]).cast("double"))
        if digests
        else estimate
    )


def format_fingerprint(hashes: Column, text_digest: Column) -> Column:
    """Format a sketch as comma-separated hex values, or as ``=`` followed by the digest if the sketch is empty."""
    hex_string = F.array_join(F.transform(hashes, lambda value: F.hex(value)), ",")
    return F.when(F.size(hashes) > 0, hex_string).otherwise(
        F.concat(F.lit("="), F.hex(text_digest))
    )


def merge_sketches(sketches_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge sketches per group, or globally, returning one row per ``hash`` so that sketch size is not limited.

    The grouping keys are nested in the ``group`` struct column, so they can have any name.
    """
    group_cols = [F.struct(*map(quoted, keys)).alias("group")] if keys else []
    return sketches_df.select(*group_cols, F.explode("sketch").alias("hash")).distinct()


def estimate_containment(sketches_df: DataFrame, merged_df: DataFrame) -> DataFrame:
    """Estimate the ``containment`` of each ``doc_id``'s shingles in a merged sketch from :func:`merge_sketches`.

    Rows with the same id, including null, are treated as one document. The estimate is null for an empty sketch.
    """
    reference_df = (
        merged_df.select("hash").distinct().withColumn("is_held", F.lit(True))
    )
    hashes_df = sketches_df.select(
        "doc_id", F.explode_outer("sketch").alias("hash")
    ).distinct()
    match_ratio = F.try_divide(F.count("is_held"), F.count("hash"))
    # Rebalance the reference side so the join can still split a partition skewed by a hash common to most documents.
    return (
        hashes_df.join(reference_df.hint("rebalance"), "hash", "left")
        .groupBy("doc_id")
        .agg(match_ratio.alias("containment"))
    )
