"""Exact integer dot products of item weights and document impacts using dense float64 BLAS, with top-k selection.

A float64 represents every integer below 2**53 exactly. Impacts use ``IMPACT_BITS`` bits, a tile sums at most
``2**_TERM_BITS`` products, and weights are split into limbs that fit the remaining bits. Partial sums are therefore
never rounded, regardless of the BLAS summation order. Per-tile results are accumulated as 64-bit integers.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from feedgate.llm.arrays import ragged

IMPACT_BITS = 20
ITEMS_PER_TILE = 64

_TERM_BITS = 9
_LIMB_BITS = 53 - IMPACT_BITS - _TERM_BITS


class TermTile(NamedTuple):
    """A subset of an item tile's ``terms``, with weights in COO format (rows are items, columns are terms)."""

    terms: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray


class ItemTile(NamedTuple):
    """A batch of ``items`` with a local vocabulary, which keeps the dense matrices small."""

    items: np.ndarray
    term_tiles: list[TermTile]


def build_item_tiles(
    items: np.ndarray, terms: np.ndarray, weights: np.ndarray
) -> list[ItemTile]:
    """Partition distinct (item, term, weight) entries into tiles. Items must be numbered from 0."""
    tiles = []
    for entries in _group_indices(items // ITEMS_PER_TILE):
        tile_items, rows = np.unique(items[entries], return_inverse=True)
        vocabulary, term_indices = np.unique(terms[entries], return_inverse=True)
        columns, tile_weights = term_indices & ((1 << _TERM_BITS) - 1), weights[entries]
        term_tiles = [
            TermTile(
                vocabulary[np.unique(term_indices[block])],
                rows[block],
                columns[block],
                tile_weights[block],
            )
            for block in _group_indices(term_indices >> _TERM_BITS)
        ]
        tiles.append(ItemTile(tile_items, term_tiles))
    return tiles


class DocumentTile:
    """Term impacts for a batch of documents, built from distinct (document, term, impact) entries."""

    def __init__(
        self,
        n_documents: int,
        documents: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
    ):
        order = np.argsort(terms)
        self._n_documents = n_documents
        self._documents = documents[order]
        self._terms = terms[order]
        self._impacts = impacts[order]

    def scores(self, tile: ItemTile) -> np.ndarray:
        """Return the dot product of weights and impacts for each item (row) and document (column)."""
        scores = np.zeros((len(tile.items), self._n_documents), np.int64)
        for terms, rows, columns, weights in tile.term_tiles:
            impacts = self._dense(terms)
            limb = np.zeros((len(tile.items), len(terms)))
            for shift in range(0, int(weights.max()).bit_length(), _LIMB_BITS):
                limb[rows, columns] = (weights >> shift) & ((1 << _LIMB_BITS) - 1)
                scores += (limb @ impacts).astype(np.int64) << shift
        return scores

    def _dense(self, terms: np.ndarray) -> np.ndarray:
        starts, ends = (
            np.searchsorted(self._terms, terms, side) for side in ("left", "right")
        )
        rows, offsets = ragged(ends - starts)
        entries = starts[rows] + offsets
        dense = np.zeros((len(terms), self._n_documents))
        dense[rows, self._documents[entries]] = self._impacts[entries]
        return dense


class TopKAccumulator:
    """Track the top ``size`` documents with a positive score for each item in a tile.

    ``entries`` has one column per retained result: the item's row, the negated score, and the document's tie-breakers.
    """

    def __init__(self, n_items: int, size: int, n_tie_breakers: int):
        self._size = size
        self._floors = np.ones(n_items, np.int64)
        self.entries = np.zeros((2 + n_tie_breakers, 0), np.int64)

    def offer(self, scores: np.ndarray, tie_breakers: np.ndarray) -> None:
        """Merge in a tile's scores. Ties with an item's k-th score are considered, so tile order does not matter."""
        rows, documents = np.nonzero(scores >= self._floors[:, None])
        entries = np.hstack(
            [
                self.entries,
                np.vstack([rows, -scores[rows, documents], tie_breakers[:, documents]]),
            ]
        )
        entries = entries[:, np.lexsort(entries[::-1])]
        ranks = np.arange(entries.shape[1]) - np.searchsorted(entries[0], entries[0])
        kth_entries = entries[:, ranks == self._size - 1]
        self.entries, self._floors[kth_entries[0]] = (
            entries[:, ranks < self._size],
            -kth_entries[1],
        )


def _group_indices(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Return an iterator over the index arrays of each distinct key, in ascending key order."""
    order = np.argsort(keys, kind="stable")
    return filter(len, np.split(order, np.flatnonzero(np.diff(keys[order])) + 1))
