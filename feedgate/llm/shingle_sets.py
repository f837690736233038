"""Word shingle sets: construction, PartEnum signatures and exact Jaccard clustering within a small block."""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from feedgate.llm.arrays import (
    segment_unique,
    mix,
    counts_to_offsets,
    ragged,
    segment_sums,
)
from feedgate.llm.words import WHITE_SPACE, Words, iter_ngram_hashes

# The low bits of a signature hold its size band.
BAND_MASK = 0xFF

_PARTS = 3
_BAND_SIZE_RATIO = Fraction(7, 5)
_GROUP_SLACK_FACTOR = Fraction(13, 10)


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and the offsets of the sets."""
    words = Words.of(texts, WHITE_SPACE)
    # Pad each text so that one shorter than a shingle still yields a single shingle.
    padding = shingle_words - 1
    *_, (_, ngram_hashes) = iter_ngram_hashes(
        np.insert(words.hashes(), np.repeat(words.first[1:], padding), 0), shingle_words
    )
    counts = np.maximum(words.counts - padding, np.minimum(words.counts, 1))
    text_idx, position = ragged(counts)
    return segment_unique(
        mix(ngram_hashes[words.first[text_idx] + padding * text_idx + position]),
        counts_to_offsets(counts),
    )


class PartEnum:
    """Signature scheme in which any two distinct sets with Jaccard similarity >= ``threshold`` share a signature.

    Similar sets in the same size band differ in at most ``k`` shingles. The hash range is partitioned into more
    than ``k / 2`` groups of three parts, so some group contains at most one difference and the sets match on
    two of its parts. A signature is a hash of a set's shingles in one such pair of parts; all pairs are
    enumerated. A set near the upper bound of its band also gets signatures for the next band.

    Extra groups are used so that similar sets share many signatures and frequent ones can be dropped.
    """

    def __init__(self, threshold: Fraction):
        self._threshold = threshold
        upper_bounds = [1]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(_BAND_SIZE_RATIO, 1 / threshold))
            )
        self._tops = np.array([*upper_bounds, upper_bounds[-1]])
        max_differences = self._most_differences(2 * self._tops)
        self._groups = np.array(
            [math.ceil((int(k) + 1) * _GROUP_SLACK_FACTOR / 2) for k in max_differences]
        )

    def sign(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (set indices, signatures, offsets, minimum overlap) for each set's own band, then for the next band.

        The minimum overlap is a lower bound on the signatures a set shares with any similar set in the band.
        """
        sizes = np.diff(offsets)
        own_band = np.searchsorted(self._tops, sizes)
        max_match_size = (
            sizes * self._threshold.denominator // self._threshold.numerator
        )
        next_band_sets = np.flatnonzero(max_match_size > self._tops[own_band])
        for set_idx, bands in (
            (np.arange(len(sizes)), own_band),
            (next_band_sets, own_band[next_band_sets] + 1),
        ):
            max_differences = self._most_differences(
                sizes[set_idx] + np.minimum(max_match_size[set_idx], self._tops[bands])
            )
            # A set that can only match exact duplicates needs no signatures.
            n_groups = np.where(max_differences > 0, self._groups[bands], 0)
            # The first difference in a group changes all but one of its signatures; a second can change the last.
            min_overlap = np.maximum(
                _PARTS * n_groups - (_PARTS - 1) * max_differences,
                2 * n_groups - max_differences,
            )
            local_idx, position = ragged(np.where(n_groups > 0, sizes[set_idx], 0))
            signatures = _compute_signatures(
                shingles[offsets[set_idx][local_idx] + position],
                local_idx,
                _PARTS * n_groups,
                bands,
            )
            yield set_idx, signatures, counts_to_offsets(_PARTS * n_groups), min_overlap

    def _most_differences(self, size_sums: np.ndarray) -> np.ndarray:
        numerator, denominator = self._threshold.as_integer_ratio()
        return size_sums * (denominator - numerator) // (denominator + numerator)


def _compute_signatures(
    shingles: np.ndarray, set_idx: np.ndarray, n_parts: np.ndarray, bands: np.ndarray
) -> np.ndarray:
    # Parts are hash ranges, so a set's sorted shingles are already grouped by part.
    part_idx = ((shingles >> np.uint64(33)).astype(np.int64) * n_parts[set_idx]) >> 31
    counts = np.bincount(
        counts_to_offsets(n_parts)[set_idx] + part_idx, minlength=n_parts.sum()
    )
    digests = segment_sums(shingles, counts_to_offsets(counts)).reshape(-1, _PARTS)
    leave_one_out_sums = (digests.sum(axis=1, keepdims=True) - digests).ravel()
    signature_set_idx, position = ragged(n_parts)
    return (
        mix(leave_one_out_sums + mix(position.astype(np.uint64))).view(np.int64)
        & ~BAND_MASK
        | bands[signature_set_idx]
    )


def cluster_block(
    shingles: np.ndarray,
    offsets: np.ndarray,
    threshold: Fraction,
    sizes: np.ndarray | None = None,
) -> np.ndarray:
    """Label each set with the lowest index in its connected component, linking sets with Jaccard >= ``threshold``.

    If ``sizes`` is given, the sets may be passed as symmetric differences from any one reference set. Internally
    they are delta-encoded against the shingles present in most sets, which is compact for near-duplicates.
    The graph traversal compares each set with the unvisited sets through an inverted index of those deltas.
    """
    numerator, denominator = threshold.as_integer_ratio()
    sizes = np.diff(offsets) if sizes is None else sizes
    set_idx = np.repeat(np.arange(len(sizes)), np.diff(offsets))
    _, codes, frequencies = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = frequencies[codes] > 1
    is_majority = 2 * frequencies[codes] > len(sizes)
    # Shingles unique to a set lower its similarity to every other set, so prune sets with too many of them.
    unvisited = (
        numerator * np.bincount(set_idx[~is_shared], minlength=len(sizes))
        <= (denominator - numerator) * sizes
    )

    majority_codes = np.flatnonzero(2 * frequencies > len(sizes))
    is_missing = np.ones((len(sizes), len(majority_codes)), bool)
    is_missing[
        set_idx[is_majority], np.searchsorted(majority_codes, codes[is_majority])
    ] = False
    n_differences = is_missing.sum(axis=1) + np.bincount(
        set_idx[~is_majority], minlength=len(sizes)
    )
    missing_set_idx, missing_code_idx = np.nonzero(is_missing)
    is_extra = is_shared & ~is_majority
    set_idx = np.concatenate([set_idx[is_extra], missing_set_idx])
    codes = np.concatenate([codes[is_extra], majority_codes[missing_code_idx]])
    codes_by_set = np.split(
        codes[np.argsort(set_idx)],
        np.cumsum(np.bincount(set_idx, minlength=len(sizes))),
    )
    postings = set_idx[np.argsort(codes)]
    n_postings = np.bincount(codes, minlength=len(frequencies))
    posting_offsets = counts_to_offsets(n_postings)

    # Two sets meet the threshold if their shared differences offset their combined excess.
    excess = n_differences * (denominator + numerator) - sizes * (
        denominator - numerator
    )
    roots = np.arange(len(sizes))
    for seed in np.flatnonzero(unvisited):
        frontier, unvisited[seed] = [seed] * int(unvisited[seed]), False
        while frontier and unvisited.any():
            current_codes = codes_by_set[current := frontier.pop()]
            code_idx, position = ragged(n_postings[current_codes])
            n_shared = np.bincount(
                postings[posting_offsets[current_codes][code_idx] + position],
                minlength=len(sizes),
            )
            neighbors = np.flatnonzero(
                unvisited
                & (2 * (denominator + numerator) * n_shared >= excess + excess[current])
            )
            unvisited[neighbors], roots[neighbors] = False, seed
            frontier.extend(neighbors)
    return roots
