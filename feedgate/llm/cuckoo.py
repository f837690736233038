"""Cuckoo filter: an approximate set of 128-bit keys that uses about two bytes per key and supports deletion."""

import numpy as np

from feedgate.llm.arrays import mix

_SLOTS_PER_BUCKET = 4
_INITIAL_LOAD_FACTOR = 0.7
_MAX_KICKS = 500


class CuckooFilter:
    """Cuckoo filter with four 16-bit fingerprints per bucket and two candidate buckets per key.

    Keys are passed as two arrays of uniformly distributed 64-bit halves. There are no false negatives,
    and the false positive rate is about 1 in 10,000. Only previously added keys may be removed.
    """

    def __init__(self, slots: bytes):
        self._buckets = (
            np.frombuffer(slots, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()
        )

    @classmethod
    def of(cls, high: np.ndarray, low: np.ndarray) -> "CuckooFilter":
        """Build a filter from the given distinct keys, with spare capacity for later inserts."""
        n_buckets = (
            1 << int(len(high) / _SLOTS_PER_BUCKET / _INITIAL_LOAD_FACTOR).bit_length()
        )
        while not (cuckoo_filter := cls(bytes(2 * _SLOTS_PER_BUCKET * n_buckets))).add(
            high, low
        ):
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._buckets.tobytes()

    def contains(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        buckets, fingerprints = self._place(high, low)
        candidates = np.hstack(
            [self._buckets[buckets], self._buckets[self._other(buckets, fingerprints)]]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def add(self, high: np.ndarray, low: np.ndarray) -> bool:
        """Insert keys that are not already present. Return False if they do not fit; the filter must then be rebuilt."""
        buckets, fingerprints = self._place(high, low)
        if np.count_nonzero(self._buckets) + len(fingerprints) > self._buckets.size:
            return False
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(fingerprints):
                break
            # Insert one fingerprint per bucket, using a free slot or evicting an entry to its alternate bucket.
            _, first_idx = np.unique(buckets, return_index=True)
            is_free = self._buckets[buckets[first_idx]] == 0
            slot = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(_SLOTS_PER_BUCKET, size=len(first_idx)),
            )
            fingerprints[first_idx], self._buckets[buckets[first_idx], slot] = (
                self._buckets[buckets[first_idx], slot],
                fingerprints[first_idx],
            )
            buckets = self._other(buckets, fingerprints)[fingerprints != 0]
            fingerprints = fingerprints[fingerprints != 0]
        return not len(fingerprints)

    def remove(self, high: np.ndarray, low: np.ndarray) -> None:
        """Remove one copy of each key's fingerprint, so that other keys with the same fingerprint remain."""
        buckets, fingerprints = self._place(high, low)
        while len(fingerprints):
            in_bucket = (self._buckets[buckets] == fingerprints[:, None]).any(axis=1)
            buckets = np.where(in_bucket, buckets, self._other(buckets, fingerprints))
            matches = self._buckets[buckets] == fingerprints[:, None]
            if not matches.any(axis=1).all():
                raise KeyError("Only keys that were added can be removed.")
            slots, first_idx = np.unique(
                _SLOTS_PER_BUCKET * buckets + matches.argmax(axis=1), return_index=True
            )
            self._buckets.flat[slots] = 0
            buckets = np.delete(buckets, first_idx)
            fingerprints = np.delete(fingerprints, first_idx)

    def _place(
        self, high: np.ndarray, low: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return high & (len(self._buckets) - 1), np.maximum(low.astype(np.uint16), 1)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (
            mix(fingerprints.astype(np.uint64)).view(np.int64)
            & (len(self._buckets) - 1)
        )
