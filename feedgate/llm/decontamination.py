"""Detect benchmark contamination in training documents and remove the matching spans or documents.

The benchmark's normalised word n-grams (windows) are broadcast as a hash index. Each task hashes every
n-gram in its documents and verifies the few candidate matches word for word, so hash collisions
cannot cause false positives. The corpus is not shuffled.
"""

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.arrays import (
    lists,
    counts_to_offsets,
    ragged,
    segment_sums,
    unpack_lists,
)
from feedgate.llm.columns import let, temp_column_name, with_struct_fields
from feedgate.llm.corpus import read_corpus_table, with_text
from feedgate.llm.tasks import Columns, cache_per_worker, sliced_udf
from feedgate.llm.words import NOT_ALPHANUMERIC, Words, iter_ngram_hashes
from feedgate.workspace import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
MAX_BROADCAST_BYTES = 64 << 20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BYTES_PER_ENTRY = 32
_HITS_SCHEMA = (
    "n_words bigint, hit_words array<int>, item_ids array<string>, "
    "hit_spans array<struct<start: int, end: int>>, clean_text string"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    contaminated_percent: float = CONTAMINATED_PERCENT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with ``benchmark`` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter. A document
    word is a *hit* if it falls within any occurrence of a window. Adds the following columns:

    - ``n_words``, ``n_hit``: the total word count and the hit count;
    - ``item_ids``: the ids of items with a matching window, as sorted distinct strings;
    - ``hit_spans``: the runs of consecutive hits, as end-exclusive code point offsets;
    - ``clean_text``: the text with those spans removed;
    - ``contaminated``: true if there is a hit and at least ``contaminated_percent`` of the words are hits.

    Rows are evaluated independently, so null and duplicate ids have no effect. Null or empty text has no
    words, in both documents and items. Items with a null id produce hits but are omitted from ``item_ids``.
    A benchmark larger than ``max_broadcast_bytes`` is split into chunks, with one corpus scan per chunk.
    Each task holds one long text in memory at a time. An empty benchmark produces no hits, and an empty
    corpus returns no rows.
    """
    spark = documents.sparkSession
    hits_col = temp_column_name("found")
    empty_hits = F.struct(
        F.array().cast("array<int>").alias("hit_words"),
        F.array().cast("array<string>").alias("item_ids"),
    )
    scanned_df = documents.withColumn(hits_col, empty_hits)
    for i, chunk in enumerate(
        _split_by_size(
            build_benchmark_windows(benchmark, window_words), max_broadcast_bytes
        )
    ):
        # Materialize between passes; otherwise a single task would hold every chunk in memory at once.
        scanned_df = materialize(scanned_df) if i else scanned_df
        get_index = cache_per_worker(spark, _WindowIndex, chunk)
        prev_hits = F.col(hits_col)["hit_words"], F.col(hits_col)["item_ids"]
        hits = sliced_udf(
            lambda *arrays, get_index=get_index: _find_hits(get_index(), *arrays),
            _HITS_SCHEMA,
            F.col("text"),
            *prev_hits,
        )
        scanned_df = scanned_df.withColumn(hits_col, hits)
    hits = F.col(hits_col)
    n_hit = F.size(hits["hit_words"]).cast("bigint")
    result_struct = F.struct(
        hits["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        hits["item_ids"].alias("item_ids"),
        hits["hit_spans"].alias("hit_spans"),
        F.coalesce(hits["clean_text"], "text").alias("clean_text"),
        ((n_hit > 0) & (100 * n_hit >= contaminated_percent * hits["n_words"])).alias(
            "contaminated"
        ),
    )
    return with_struct_fields(scanned_df, result_struct).drop(hits_col)


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, remove_spans: bool = False, **options
) -> DataFrame:
    """Drop contaminated documents and, if ``remove_spans`` is set, strip matching spans from the rest.

    The input columns are preserved. See :func:`find_contamination` for ``options`` and edge cases.
    """
    original_col = temp_column_name("document")
    annotated_df = find_contamination(
        documents.select(F.struct("*").alias(original_col), "text"),
        benchmark,
        **options,
    )
    clean_col = temp_column_name("clean")
    filtered_df = annotated_df.filter(~F.col("contaminated")).select(
        f"{original_col}.*", F.col("clean_text").alias(clean_col)
    )
    return (
        with_text(filtered_df, F.col(clean_col)) if remove_spans else filtered_df
    ).drop(clean_col)


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the benchmark's distinct (window, item_id) pairs, where each window is a space-joined n-gram."""
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    windows = let(
        F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0),
        lambda words: F.transform(
            F.sequence(
                F.lit(1), F.greatest(F.size(words) - window_words + 1, F.lit(1))
            ),
            lambda start: F.array_join(F.slice(words, start, window_words), " "),
        ),
    )
    exploded_df = benchmark.select(
        F.explode(windows).alias("window"),
        F.col("item_id").cast("string").alias("item_id"),
    )
    return exploded_df.filter(F.col("window") != "").distinct()


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, a summary of the matched items, and its contamination flag."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _split_by_size(windows_df: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the windows into chunks of at most ``max_bytes``. A single-row chunk may exceed the limit."""
    windows_df = materialize(windows_df)
    row_bytes = (
        F.octet_length("window")
        + F.zeroifnull(F.octet_length("item_id"))
        + _BYTES_PER_ENTRY
    )
    total_bytes = windows_df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]
    n_chunks = max(1, math.ceil(total_bytes / max_bytes))
    while True:
        chunk_key = F.pmod(F.xxhash64("window", "item_id"), F.lit(n_chunks))
        chunk_stats = (
            windows_df.groupBy(chunk_key.alias("part"))
            .agg(F.sum(row_bytes).alias("size"), F.count("*").alias("n"))
            .collect()
        )
        if all(row.size <= max_bytes or row.n == 1 for row in chunk_stats):
            break
        n_chunks += math.ceil(n_chunks / 4)
    for chunk_id in sorted(row.part for row in chunk_stats) or [0]:
        yield windows_df.filter(chunk_key == chunk_id).toArrow()


class _WindowIndex:
    """Index of windows sorted by hash, with a bitmap prefilter that rejects most non-matches in one lookup."""

    def __init__(self, entries: pa.Table):
        grouped = entries.group_by("window", use_threads=False).aggregate(
            [("item_id", "distinct")]
        )
        window_texts = grouped["window"].combine_chunks()
        words = Words.of(window_texts, b" \n")
        self.lengths = set(words.counts.tolist())
        hashes = np.zeros(len(window_texts), np.uint64)
        for length, ngram_hashes in iter_ngram_hashes(
            words.hashes(), max(self.lengths, default=0)
        ):
            hashes[words.counts == length] = ngram_hashes[
                words.first[:-1][words.counts == length]
            ]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.spellings = window_texts.cast(pa.binary()).take(order)
        self.item_ids = grouped["item_id_distinct"].combine_chunks().take(order)
        bits = max(16, (32 * len(hashes)).bit_length())
        self._shift = np.uint64(64 - bits)
        self._bitmap = np.zeros(1 << bits, bool)
        self._bitmap[hashes >> self._shift] = True

    def occurrences(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (window length, start word indices, window indices) for the verified matches of each length."""
        for length, ngram_hashes in iter_ngram_hashes(
            words.hashes(), max(self.lengths, default=0)
        ):
            if length not in self.lengths:
                continue
            starts = np.flatnonzero(
                self._bitmap[(ngram_hashes >> self._shift).view(np.int64)]
            )
            starts = starts[starts + length <= words.first[words.text_of(starts) + 1]]
            low, high = (
                np.searchsorted(self.hashes, ngram_hashes[starts], side=side)
                for side in ("left", "right")
            )
            candidates, offsets = ragged(high - low)
            starts, window_ids = starts[candidates], low[candidates] + offsets
            if len(starts):
                is_match = pc.equal(
                    words.spell(starts, length), self.spellings.take(window_ids)
                ).to_numpy(zero_copy_only=False)
                yield length, starts[is_match], window_ids[is_match]


def _find_hits(
    window_index: _WindowIndex,
    texts: pa.Array,
    prev_hit_words: pa.Array,
    prev_item_ids: pa.Array,
) -> Columns:
    words = Words.of(texts, NOT_ALPHANUMERIC)
    is_hit = np.zeros(len(words.starts), bool)
    positions, offsets = unpack_lists(prev_hit_words)
    is_hit[np.repeat(words.first[:-1], np.diff(offsets)) + positions] = True
    item_ids = [set(items) for items in prev_item_ids.to_pylist()]
    for length, starts, window_ids in window_index.occurrences(words):
        is_hit[(starts[:, None] + np.arange(length)).ravel()] = True
        text_indices, window_ids = np.unique(
            [words.text_of(starts), window_ids], axis=1
        )
        for text_idx, items in zip(
            text_indices, window_index.item_ids.take(window_ids).to_pylist()
        ):
            item_ids[text_idx].update(items)

    hit_indices = np.flatnonzero(is_hit)
    hit_offsets = counts_to_offsets(segment_sums(is_hit, words.first))
    spans = [[] for _ in item_ids]
    clean_texts = [None] * len(texts)
    for text_idx in np.flatnonzero(np.diff(hit_offsets)):
        text_hits = hit_indices[hit_offsets[text_idx] : hit_offsets[text_idx + 1]]
        is_gap = np.diff(text_hits) > 1
        first_words = text_hits[np.r_[True, is_gap]]
        last_words = text_hits[np.r_[is_gap, True]]
        spans[text_idx] = words.code_point_spans(
            text_idx, words.starts[first_words], words.ends[last_words]
        )
        clean_texts[text_idx] = _remove_spans(texts[text_idx].as_py(), spans[text_idx])
    return {
        "n_words": words.counts,
        "hit_words": lists(
            hit_offsets, hit_indices - words.first[words.text_of(hit_indices)]
        ),
        "item_ids": [sorted(items - {None}) for items in item_ids],
        "hit_spans": spans,
        "clean_text": clean_texts,
    }


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
    return "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
