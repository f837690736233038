"""Tokenize a batch of texts into words, stored as offsets into a single byte buffer."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedgate.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    hash_spans,
    lists,
    unpack_binaries,
)

# Word separators: either ASCII whitespace only, or all non-alphanumeric ASCII characters.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class Words:
    """Tokenized texts: word ``i`` is ``folded[starts[i]:ends[i]]``; text ``t`` has words ``first[t]:first[t + 1]``.

    ``raw`` holds the UTF-8 texts at the offsets in ``text_starts``, each followed by a line feed. ``folded``
    is the same buffer with A-Z lowercased and separators replaced by spaces.
    """

    raw: np.ndarray
    folded: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Tokenize ``texts`` on ``separators``. A null text yields no words."""
        raw, text_starts = unpack_binaries(
            pc.binary_join_element_wise(texts.fill_null(""), "", "\n")
        )
        upper = string.ascii_uppercase.encode()
        lower = string.ascii_lowercase.encode()
        translation_table = bytes.maketrans(
            upper + separators, lower + b" " * len(separators)
        )
        folded = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
        boundaries = np.flatnonzero(np.diff(folded != ord(" "), prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            raw, folded, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.folded, self.starts, self.ends)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, word_indices, side="right") - 1

    def spell(self, start_indices: np.ndarray, n: int) -> pa.BinaryArray:
        """Return the n-gram of normalized words starting at each of ``start_indices``, joined by single spaces."""
        words_and_gaps = to_binary_array(
            np.column_stack([self.starts, self.ends]).ravel(), self.folded
        )
        ngram_words = words_and_gaps.take(
            2 * (start_indices[:, None] + np.arange(n)).ravel()
        )
        return pc.binary_join(
            lists(n * np.arange(len(start_indices) + 1), ngram_words), b" "
        )

    def code_point_spans(
        self, text_index: int, starts: np.ndarray, ends: np.ndarray
    ) -> list[tuple[int, int]]:
        """Convert buffer byte spans within a single text to code point spans relative to that text."""
        base = self.text_starts[text_index]
        is_lead_byte = (
            self.raw[base : self.text_starts[text_index + 1]] & 0xC0
        ) != 0x80
        code_point_offsets = np.cumsum(is_lead_byte) - is_lead_byte
        return list(
            zip(
                code_point_offsets[starts - base].tolist(),
                code_point_offsets[ends - base].tolist(),
            )
        )


def iter_ngram_hashes(
    word_hashes: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n from 1 to ``max_n`` with the rolling hashes of all n-grams, indexed by their first word."""
    ngram_hashes = word_hashes
    for n in range(1, max_n + 1):
        yield n, ngram_hashes
        ngram_hashes = ngram_hashes[:-1] * GOLDEN_RATIO_64 + word_hashes[n:]
