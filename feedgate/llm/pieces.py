"""Split texts into bounded-size chunks so that a task's working memory does not scale with its longest text."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from feedgate.llm.arrays import to_binary_array, unpack_binaries
from feedgate.llm.tasks import SLICE_BYTES, get_byte_sizes, slice_by_size


class TextChunk(NamedTuple):
    """The complete ``texts`` of ``rows``, or part of one row's text. ``is_last`` is false if that text continues."""

    rows: slice
    texts: pa.StringArray
    is_last: bool


def separator_pattern(separators: bytes) -> bytes:
    """Return a regex that makes :func:`iter_chunks` split before any of the ASCII ``separators``."""
    return b"[" + re.escape(separators) + b"]"


def iter_chunks(
    texts: pa.Array, split_pattern: bytes, chunk_bytes: int = SLICE_BYTES
) -> Iterator[TextChunk]:
    """Yield ``texts`` in order, in chunks of about ``chunk_bytes`` bytes. Null texts are treated as empty.

    Longer texts are split before the first match of ``split_pattern`` after every ``chunk_bytes`` bytes.
    """
    find_split = re.compile(split_pattern).search
    for rows in slice_by_size(get_byte_sizes(texts), chunk_bytes):
        data, offsets = unpack_binaries(texts[rows])
        while offsets[0] + chunk_bytes < len(data) and (
            match := find_split(data, offsets[0] + chunk_bytes)
        ):
            yield TextChunk(
                rows,
                to_binary_array(np.array([offsets[0], match.start()]), data).view(
                    pa.string()
                ),
                False,
            )
            offsets[0] = match.start()
        yield TextChunk(rows, to_binary_array(offsets, data).view(pa.string()), True)
