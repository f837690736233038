"""NumPy utilities for ragged arrays and 64-bit hashing."""

import numpy as np
import pyarrow as pa

# The golden-ratio increment and finalizer multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment lengths, return each element's segment id and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - counts_to_offsets(counts)[segment_ids],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment, wrapping on overflow. An empty segment sums to 0."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def segment_unique(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's sorted distinct values and the new offsets. Sorts the segments of ``values`` in place."""
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], counts_to_offsets(
        segment_sums(is_first[:-1], offsets)
    )


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each of ``targets`` in ``sorted_values``, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_lists(values: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the list offsets. Null lists are treated as empty."""
    return values.flatten().to_numpy(zero_copy_only=False), counts_to_offsets(
        values.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the spans between consecutive byte ``offsets``, without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binaries(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the string offsets. Null strings are treated as empty."""
    values = values.cast(pa.binary()).fill_null(b"")
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32)[values.offset :][
        : len(values) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span of ``data``, processing eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix(
        (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    span_idx, chunk_idx = ragged(n_tail_chunks)
    chunk_starts = starts[long_spans][span_idx] + 8 * (chunk_idx + 1)
    chunks = (
        uint64_view[chunk_starts]
        & _LOW_BYTE_MASKS[np.minimum(ends[long_spans][span_idx] - chunk_starts, 8)]
    )
    tail_hashes = segment_sums(
        mix(mix(chunks) + chunk_idx.astype(np.uint64) * GOLDEN_RATIO_64),
        counts_to_offsets(n_tail_chunks),
    )
    hashes[long_spans] = mix(hashes[long_spans] * GOLDEN_RATIO_64 + tail_hashes)
    return hashes
