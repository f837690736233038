"""Compute text statistics in a single pass of a table-driven finite-state transducer over UTF-8 bytes.

The state tracks whether the last code point is part of a word and how many continuation bytes remain. Each
transition emits flags for the start of a code point, a capital letter, a symbol and a word boundary. A state depends
on at most the last three bytes, so each window is split into lanes with a three-byte lookback, and NumPy advances
all lanes together. Each window's word spans are inserted into a hash table before the next window is read.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from feedgate.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_spans,
    mix,
    ragged,
    unpack_binaries,
)
from feedgate.llm.words import WHITE_SPACE

WINDOW_BYTES = 1 << 19

_CODE_POINT = 1
_CAPITAL = 2
_SYMBOL = 4
_WORD_EDGE = 8
_COUNTER_FLAGS = {
    "n_code_points": _CODE_POINT,
    "n_capitals": _CAPITAL,
    "n_symbols": _SYMBOL,
}
# State ``_IN_WORD + k`` expects k more continuation bytes.
_BETWEEN_WORDS, _IN_WORD = 0, 1
_LOOKBACK_BYTES = 3
_LANE_BYTES = 61
_SPAN_DTYPE = np.dtype(
    [
        ("hash", np.uint64),
        ("text", np.int32),
        ("start", np.uint32),
        ("length", np.uint32),
    ]
)


def build_transition_table(symbols: bytes) -> np.ndarray:
    """Build the lookup table that maps ``state << 8 | byte`` to ``next_state << 8 | flags``.

    Invalid UTF-8 is tolerated: an unexpected continuation byte and a truncated sequence each count as one code point.
    """
    table = np.zeros((_IN_WORD + _LOOKBACK_BYTES + 1, 256), np.uint16)
    for state, byte in np.ndindex(table.shape):
        if state > _IN_WORD and 0x80 <= byte < 0xC0:
            table[state, byte] = (state - 1) << 8
            continue
        remaining_bytes = sum(
            byte >= min_lead_byte for min_lead_byte in (0xC0, 0xE0, 0xF0)
        )
        next_state = (
            _BETWEEN_WORDS if byte in WHITE_SPACE else _IN_WORD + remaining_bytes
        )
        is_edge = (state == _BETWEEN_WORDS) != (next_state == _BETWEEN_WORDS)
        flags = (
            _CAPITAL * (ord("A") <= byte <= ord("Z"))
            | _SYMBOL * (byte in symbols)
            | _WORD_EDGE * is_edge
        )
        table[state, byte] = next_state << 8 | _CODE_POINT | flags
    return table.ravel()


def compute_text_stats(
    texts: pa.Array, table: np.ndarray, window_bytes: int = WINDOW_BYTES
) -> dict[str, np.ndarray]:
    """Return ``n_words``, ``n_distinct_words``, ``n_code_points``, ``n_capitals`` and ``n_symbols`` per text."""
    content, offsets = unpack_binaries(texts)
    # Append a space to each text to terminate its last word. The outer spaces provide lookback and padding.
    data = np.insert(
        content,
        np.concatenate([[0] * _LOOKBACK_BYTES, offsets[1:], [len(content)] * 8]),
        ord(" "),
    )
    offsets = offsets + _LOOKBACK_BYTES + np.arange(len(offsets))
    counts = {
        name: np.zeros(len(texts), np.int64)
        for name in ("n_words", "n_distinct_words", *_COUNTER_FLAGS)
    }
    counts["n_code_points"] -= 1
    seen_words = SpanHashTable(data)
    pending_edge = np.zeros(0, np.int64)
    for start in range(_LOOKBACK_BYTES, offsets[-1], window_bytes):
        end = min(start + window_bytes, offsets[-1])
        flags = _transduce(data[start - _LOOKBACK_BYTES : end], table)
        text_slice = slice(
            np.searchsorted(offsets, start, side="right") - 1,
            np.searchsorted(offsets, end),
        )
        local_offsets = np.maximum(offsets[text_slice] - start, 0)
        for name, flag in _COUNTER_FLAGS.items():
            counts[name][text_slice] += (
                np.add.reduceat(flags & flag, local_offsets, dtype=np.int64) // flag
            )
        edges = np.concatenate(
            [pending_edge, start + np.flatnonzero(flags >= _WORD_EDGE)]
        )
        starts = edges[:-1:2]
        ends = edges[1::2]
        pending_edge = edges[len(edges) & ~1 :]
        text_ids = np.searchsorted(offsets, starts, side="right") - 1
        counts["n_words"] += np.bincount(text_ids, minlength=len(texts))
        counts["n_distinct_words"] += np.bincount(
            text_ids[seen_words.insert(text_ids, starts, ends)], minlength=len(texts)
        )
    return counts


def _transduce(window: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return the flags for each byte of ``window`` after the first ``_LOOKBACK_BYTES``, which only set the state."""
    size = len(window) - _LOOKBACK_BYTES
    lanes = sliding_window_view(
        np.pad(window, (0, -size % _LANE_BYTES)), _LOOKBACK_BYTES + _LANE_BYTES
    )[::_LANE_BYTES]
    flags = np.empty(lanes.T.shape, np.uint8)
    transitions = np.zeros(len(lanes), np.uint16)
    for step, column in enumerate(lanes.T):
        transitions = table.take(transitions & 0xFF00 | column)
        flags[step] = transitions
    return flags[_LOOKBACK_BYTES:].T.ravel()[:size]


class SpanHashTable:
    """Vectorized hash set of each text's distinct spans in ``data``, using open addressing with linear probing.

    The hash only selects the slot. Spans are compared byte for byte, so collisions do not affect the counts.
    ``data`` must extend at least eight bytes past the last span.
    """

    def __init__(self, data: np.ndarray):
        self._data = data
        self._eight_from = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        self._slots = self._free_slots(1)
        self._n_spans = 0

    def insert(
        self, text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Insert non-empty, ascending spans and return a mask of one occurrence of each span new to its text."""
        if not len(starts):
            return np.zeros(0, bool)
        self._make_room(len(starts))
        hashes = hash_spans(
            self._data[starts[0] : ends[-1]], starts - starts[0], ends - starts[0]
        )
        hashes = mix(hashes + text_ids.astype(np.uint64) * GOLDEN_RATIO_64)
        is_new = self._place(
            {"hash": hashes, "text": text_ids, "start": starts, "length": ends - starts}
        )
        self._n_spans += np.count_nonzero(is_new)
        return is_new

    @staticmethod
    def _free_slots(capacity: int) -> dict[str, np.ndarray]:
        return {
            name: np.zeros(capacity, _SPAN_DTYPE[name]) for name in _SPAN_DTYPE.names
        }

    def _make_room(self, n_additional: int) -> None:
        min_capacity = 2 * int(self._n_spans + n_additional)
        if min_capacity > len(self._slots["hash"]):
            old_slots, self._slots = self._slots, self._free_slots(
                1 << min_capacity.bit_length()
            )
            for offset in range(0, len(old_slots["hash"]), WINDOW_BYTES):
                occupied = offset + np.flatnonzero(
                    old_slots["length"][offset : offset + WINDOW_BYTES]
                )
                self._place(
                    {name: values[occupied] for name, values in old_slots.items()}
                )

    def _place(self, spans: dict[str, np.ndarray]) -> np.ndarray:
        slots = self._slots
        mask = len(self._slots["hash"]) - 1
        is_new = np.zeros(len(spans["hash"]), bool)
        pending, slot_ids = np.arange(len(is_new)), spans["hash"].view(np.int64) & mask
        while len(pending):
            # When several spans target the same free slot, write all their starts and insert the one that reads back.
            free = np.flatnonzero(slots["length"][slot_ids] == 0)
            target_slots = slot_ids[free]
            candidate_starts = spans["start"][pending[free]]
            slots["start"][target_slots] = candidate_starts
            inserted = free[slots["start"][target_slots] == candidate_starts]
            inserted_spans = pending[inserted]
            filled_slots = slot_ids[inserted]
            for name in ("hash", "text", "length"):
                slots[name][filled_slots] = spans[name][inserted_spans]
            is_new[inserted_spans] = True
            unplaced = np.flatnonzero(~is_new[pending])
            collided = unplaced[
                ~self._holds(
                    slot_ids[unplaced],
                    {name: values[pending[unplaced]] for name, values in spans.items()},
                )
            ]
            pending, slot_ids = pending[collided], (slot_ids[collided] + 1) & mask
        return is_new

    def _holds(self, slot_ids: np.ndarray, spans: dict[str, np.ndarray]) -> np.ndarray:
        """Return whether each slot holds a span with the same text index and bytes as the corresponding input span."""
        is_match = np.logical_and.reduce(
            [
                self._slots[name][slot_ids] == spans[name]
                for name in ("hash", "text", "length")
            ]
        )
        candidates = np.flatnonzero(is_match)
        starts = spans["start"][candidates]
        stored_starts = self._slots["start"][slot_ids[candidates]]
        lengths = spans["length"][candidates]
        span_ids, chunk_ids = ragged((lengths + 7) // 8)
        diff_bits = (
            self._eight_from[starts[span_ids] + 8 * chunk_ids]
            ^ self._eight_from[stored_starts[span_ids] + 8 * chunk_ids]
        )
        excess_bits = 8 * np.maximum(8 * (chunk_ids + 1) - lengths[span_ids], 0).astype(
            np.uint64
        )
        is_match[candidates[span_ids[diff_bits << excess_bits != 0]]] = False
        return is_match
