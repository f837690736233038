"""Elias-Fano encoding of sorted integers, with random access that scans only a fixed-size chunk."""

import struct
from dataclasses import dataclass

import numpy as np

_HEADER_FORMAT = "<IqB"
_CHUNK_BYTES = 32


@dataclass(frozen=True)
class EliasFano:
    """A sequence of ``count`` non-decreasing 64-bit integers, stored in about ``2 + log2(range / count)`` bits each.

    Each value is encoded as an offset from ``base``. The lowest ``low_width`` bits are bit-packed into ``low``.
    The remaining bits, plus the value's index, give the position of a set bit in ``high``. ``ones_before`` is
    a rank index holding the number of set bits before each 256-bit chunk of ``high``, which lets
    :meth:`select` locate the n-th set bit without decoding the whole sequence.
    """

    count: int
    base: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.int64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("The values must not decrease.")
        count = len(values)
        offsets = values.view(np.uint64) - values[:1].view(np.uint64)
        low_width = max(0, (int(offsets[-1]) // count).bit_length() - 1) if count else 0
        low_bits = (
            offsets[:, None] >> np.arange(low_width, dtype=np.uint64)
        ) & np.uint64(1)
        high_positions = (offsets >> np.uint64(low_width)).astype(np.int64) + np.arange(
            count
        )
        chunk_bits = 8 * _CHUNK_BYTES
        n_chunks = int(high_positions[-1]) // chunk_bits + 1 if count else 0
        high_bits = np.zeros(n_chunks * chunk_bits, np.uint8)
        high_bits[high_positions] = 1
        ones_before = np.searchsorted(
            high_positions, chunk_bits * np.arange(n_chunks)
        ).astype("<u4")
        low, high = (
            np.packbits(bits.astype(np.uint8).ravel(), bitorder="little")
            for bits in (low_bits, high_bits)
        )
        return cls(
            count, int(values[0]) if count else 0, low_width, low, high, ones_before
        )

    def to_bytes(self) -> bytes:
        """Serialize as a little-endian header (uint32 count, int64 base, uint8 low width) plus the three arrays."""
        header = struct.pack(_HEADER_FORMAT, self.count, self.base, self.low_width)
        return (
            header
            + self.low.tobytes()
            + self.high.tobytes()
            + self.ones_before.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        count, base, low_width = struct.unpack_from(_HEADER_FORMAT, data)
        payload = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        low, rest = np.split(payload, [(count * low_width + 7) // 8])
        high, ones_before = np.split(
            rest, [len(rest) // (_CHUNK_BYTES + 4) * _CHUNK_BYTES]
        )
        return cls(count, base, low_width, low, high, ones_before.view("<u4"))

    def select(self, indexes: np.ndarray) -> np.ndarray:
        """Decode and return the values at ``indexes``."""
        indexes = np.asarray(indexes, np.int64)
        if ((indexes < 0) | (indexes >= self.count)).any():
            raise IndexError(f"There are {self.count} values.")
        chunk_idx = np.searchsorted(self.ones_before, indexes, side="right") - 1
        bits = np.unpackbits(
            self.high.reshape(-1, _CHUNK_BYTES)[chunk_idx], axis=1, bitorder="little"
        )
        bit_offset = (
            bits.cumsum(axis=1, dtype=np.int16)
            <= (indexes - self.ones_before[chunk_idx])[:, None]
        ).sum(axis=1)
        high = (8 * _CHUNK_BYTES * chunk_idx + bit_offset - indexes).astype(np.uint64)
        low_positions = self.low_width * indexes[:, None] + np.arange(self.low_width)
        low_bits = ((self.low[low_positions >> 3] >> (low_positions & 7)) & 1).astype(
            np.uint64
        )
        low = (low_bits << np.arange(self.low_width, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64
        )
        return ((high << np.uint64(self.low_width)) | low).view(np.int64) + np.int64(
            self.base
        )
