"""A per-worker cache of tokenized words, since most words in a corpus occur repeatedly."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedgate.llm.arrays import hash_spans, lists, unpack_binaries

MAX_BYTES = 48 << 20


class TokenCache:
    """Caches the results of ``tokenize``, which maps distinct binary strings to lists of 32-bit token ids.

    Words are looked up by hash and then compared in full to rule out collisions. When the cache exceeds
    ``max_bytes``, the least frequently used half is evicted.
    """

    def __init__(
        self, tokenize: Callable[[pa.Array], pa.ListArray], max_bytes: int = MAX_BYTES
    ):
        self._tokenize = tokenize
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)
        # Lookup index: word hashes in ascending order, and the cache row for each hash.
        self._hashes = np.zeros(0, np.uint64)
        self._rows = np.zeros(0, np.int32)

    def encode(self, words: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Return one list of token ids for each slice of ``words`` between consecutive ``offsets``."""
        encoded_words = words.cast(pa.binary()).dictionary_encode()
        rows = self._learn(encoded_words.dictionary)
        ids_per_word = self._ids.take(rows).take(encoded_words.indices)
        self._uses[rows] += 1
        if (
            self._words.nbytes + self._ids.nbytes + 16 * len(self._rows)
            > self._max_bytes
        ):
            self._forget()
        # Growing the arrays leaves their old buffers in the memory pool, so release them.
        pa.default_memory_pool().release_unused()
        return lists(ids_per_word.offsets.to_numpy()[offsets], ids_per_word.values)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache row for each of the distinct ``words``, tokenizing and inserting any cache misses."""
        data, offsets = unpack_binaries(words)
        hashes = hash_spans(data, offsets[:-1], offsets[1:])
        sort_order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[sort_order])
        rows = np.zeros(len(words), np.int32)
        is_new = np.ones(len(words), bool)
        if len(self._rows):
            clamped_slots = np.minimum(slots, len(self._rows) - 1)
            rows[sort_order] = self._rows[clamped_slots]
            # Compare only hash matches: fetching each miss's neighbour could copy one very long word thousands of times.
            hash_matches = np.sort(
                sort_order[self._hashes[clamped_slots] == hashes[sort_order]]
            )
            is_collision = pc.not_equal(
                self._words.take(rows[hash_matches]), words.take(hash_matches)
            )
            is_new[hash_matches] = is_collision.to_numpy(zero_copy_only=False)
        if is_new.any():
            new_words = words.filter(is_new)
            rows[is_new] = len(self._words) + np.arange(len(new_words))
            self._ids = pa.concat_arrays(
                [self._ids, self._tokenize(new_words).cast(self._ids.type)]
            )
            self._words = pa.concat_arrays([self._words, new_words])
            self._uses = np.concatenate(
                [self._uses, np.zeros(len(new_words), np.int32)]
            )
            is_new_sorted = is_new[sort_order]
            self._hashes = np.insert(
                self._hashes, slots[is_new_sorted], hashes[sort_order][is_new_sorted]
            )
            self._rows = np.insert(
                self._rows, slots[is_new_sorted], rows[sort_order][is_new_sorted]
            )
        return rows

    def _forget(self) -> None:
        keep_mask = np.zeros(len(self._uses), bool)
        keep_mask[
            np.argsort(self._uses, kind="stable")[(len(keep_mask) + 1) // 2 :]
        ] = True
        self._words, self._ids, self._uses = (
            self._words.filter(keep_mask),
            self._ids.filter(keep_mask),
            self._uses[keep_mask] // 2,
        )
        new_rows = (np.cumsum(keep_mask) - 1).astype(np.int32)
        self._hashes, self._rows = (
            self._hashes[keep_mask[self._rows]],
            new_rows[self._rows[keep_mask[self._rows]]],
        )
