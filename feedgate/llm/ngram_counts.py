"""Compute training-set counts for the n-grams ending at each token of a corpus.

Texts are tokenized once, into blocks. For each order, a block pre-aggregates its n-grams and sends the counts to
hash-range shards as requests; each shard sums them and responds to every block with the totals. This avoids skew:
even an n-gram that makes up a third of the corpus costs one entry per block, with no broadcast and no pruning. All
entries from one block to one shard are packed into one row, and responses omit keys because they preserve order.

The shard totals can be persisted and used later to look up counts for other corpora.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from feedgate.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    mix,
    counts_to_offsets,
    unpack_binaries,
)
from feedgate.llm.pieces import TextChunk, separator_pattern, iter_chunks
from feedgate.llm.tasks import SLICE_BYTES, limit_arrow_batch_size
from feedgate.llm.words import WHITE_SPACE, Words
from feedgate.storage import literal_path
from feedgate.workspace import new_folder_path

BLOCK_TOKENS = 1 << 20

# Text roles: lookup only, counted, or counted but held out while fitting the mixture weights.
UNSEEN, RETAINED, DELETED = range(3)

_END_TOKEN = np.uint64(0)
# A block ID is the ID of its source partition, followed by this many bits for its position in that partition.
_POSITION_BITS = 32
_ROW_GROUP_BYTES = 8 << 20
_SEGMENTS_SCHEMA = "array<struct<row: bigint, doc_id: bigint, n_tokens: bigint>>"
_BLOCKS_SCHEMA = f"block bigint, role int, n_tokens bigint, n_texts bigint, segments {_SEGMENTS_SCHEMA}, words binary, codes binary"
# Each count takes one byte, plus eight overflow bytes if it is ``_LARGE`` or above.
_COUNTS = "struct<small: binary, large: binary>"
_LARGE = 255
_REQUESTS_SCHEMA = (
    f"shard bigint, block bigint, role int, ngrams binary, counts {_COUNTS}"
)
_RESPONSES_SCHEMA = f"shard bigint, block bigint, counts {_COUNTS}, retained {_COUNTS}, n_new bigint, n_retained_new bigint"
_STORED_COUNTS_SCHEMA = f"shard bigint, ngrams binary, counts {_COUNTS}"
_STORED_RESPONSES_SCHEMA = f"shard bigint, block bigint, counts {_COUNTS}"


class CorpusTotals(NamedTuple):
    """Size statistics for a set of training texts. End-of-text markers count as tokens."""

    n_tokens: int
    n_texts: int
    n_distinct: int


class CountedBlock(NamedTuple):
    """A token sequence from texts of one ``role``, split into per-text ``segments`` (row, doc_id, n_tokens).

    For each token, ``counts[k]`` is how often it follows its ``k`` preceding tokens in training, and ``contexts[k]``
    is how often any token follows them. Contexts do not cross text boundaries.
    """

    role: int
    segments: pa.StructArray
    counts: list[np.ndarray]
    contexts: list[np.ndarray]


class StoredCounts(NamedTuple):
    """Persisted training counts: one table path per n-gram length, with one row per shard in each table."""

    paths: Sequence[str]
    n_shards: int
    totals: CorpusTotals


class Corpus:
    """``texts`` (doc_id, text, role) tokenized into blocks in shared storage. Subclasses set counts and ``totals``."""

    totals: CorpusTotals
    _answers: DataFrame

    def __init__(self, texts: DataFrame, order: int, block_tokens: int):
        spark = texts.sparkSession
        limit_arrow_batch_size(spark)
        self._order = order
        self._blocks = _save_packed(_tokenize_to_blocks(texts, order, block_tokens))
        partition_id = F.shiftright("block", _POSITION_BITS)
        position = F.col("block") % (1 << _POSITION_BITS)
        stats_by_role = self._blocks.groupBy("role").agg(
            F.max(partition_id), F.sum("n_tokens"), F.sum("n_texts")
        )
        self._sizes = np.zeros((3, 2), np.int64)
        n_partitions = 0
        for role, max_partition_id, *size in stats_by_role.collect():
            self._sizes[role], n_partitions = size, max(
                n_partitions, max_partition_id + 1
            )
        # Order blocks by position, then by source partition, so full blocks come before trailing partial ones.
        self._block_turn = position * n_partitions + partition_id
        n_blocks = math.ceil(self._sizes[:, 0].sum() / block_tokens)
        self._n_tasks = max(
            n_blocks, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )

    def map_blocks(
        self, func: Callable[[CountedBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to every block, using counts from all training texts."""
        return self._map(
            self._blocks, self._answers, "counts", self.totals, func, schema
        )

    def _asked(self, length: int, n_shards: int) -> DataFrame:
        overlap = self._order - 1

        def generate_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx in range(len(batch)):
                    yield _build_requests(
                        batch.slice(row_idx, 1), length, overlap, n_shards
                    )

        return self._blocks.drop("segments").mapInArrow(
            generate_requests, _REQUESTS_SCHEMA
        )

    def _map(
        self,
        blocks: DataFrame,
        responses: DataFrame,
        counts_col: str,
        totals: CorpusTotals,
        func: Callable,
        schema: str,
    ) -> DataFrame:
        order = self._order

        def process_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            sorted_responses = block_responses.sort_by(
                [("length", "ascending"), ("shard", "ascending")]
            )
            return func(
                _build_counted_block(
                    block, _unpack_counts(sorted_responses[counts_col]), order, totals
                )
            )

        cogroup_inputs = blocks, responses.select(
            "block", "length", "shard", counts_col
        )
        blocks, responses = (
            _dealt(df, "block", self._block_turn, self._n_tasks)
            for df in cogroup_inputs
        )
        return blocks.cogroup(responses).applyInArrow(process_block, schema)


class CountedCorpus(Corpus):
    """A corpus whose n-gram counts, up to ``order``, are computed from its own training texts.

    ``totals`` covers all training texts, and ``retained_totals`` excludes the ``DELETED`` ones.
    """

    def __init__(self, texts: DataFrame, order: int, block_tokens: int = BLOCK_TOKENS):
        super().__init__(texts, order, block_tokens)
        # Process orders sequentially so that only one order's shuffle data is on disk at a time.
        responses = [
            _save_packed(self._answered(length)) for length in range(1, order + 1)
        ]
        self._answers = reduce(DataFrame.union, responses)
        vocab_sizes = (
            responses[0]
            .agg(*(F.zeroifnull(F.sum(name)) for name in ("n_new", "n_retained_new")))
            .first()
        )
        self.totals = CorpusTotals(
            *(self._sizes[RETAINED] + self._sizes[DELETED]).tolist(), vocab_sizes[0]
        )
        self.retained_totals = CorpusTotals(
            *self._sizes[RETAINED].tolist(), vocab_sizes[1]
        )

    def map_deleted_blocks(
        self, func: Callable[[CountedBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the blocks of ``DELETED`` texts, using counts from the ``RETAINED`` texts."""
        blocks = self._blocks.filter(F.col("role") == DELETED)
        responses = self._answers.filter(F.length("retained.small") > 0)
        return self._map(
            blocks, responses, "retained", self.retained_totals, func, schema
        )

    def store(self, paths: Sequence[str]) -> StoredCounts:
        """Write the counts of all training texts to ``paths``, one path per n-gram length."""
        for length, path in enumerate(paths, 1):
            requests = self._asked(length, self._n_tasks).filter(
                F.col("role") != UNSEEN
            )
            shards = _dealt(requests, "shard", F.col("shard"), self._n_tasks)
            _save_packed(
                shards.applyInArrow(_aggregate_shard_counts, _STORED_COUNTS_SCHEMA),
                path,
            )
        return StoredCounts(paths, self._n_tasks, self.totals)

    def _answered(self, length: int) -> DataFrame:
        shards = _dealt(
            self._asked(length, self._n_tasks), "shard", F.col("shard"), self._n_tasks
        )
        return shards.applyInArrow(_answers, _RESPONSES_SCHEMA).withColumn(
            "length", F.lit(length)
        )


class LookupCorpus(Corpus):
    """A corpus whose n-gram counts are looked up in ``stored`` counts.

    If it is larger than the training corpus, its blocks are salted (the ``lane`` column) and the shards are replicated
    for each salt value. Each task thus holds one shard and about one block of n-grams, whichever corpus is larger.
    """

    def __init__(
        self, texts: DataFrame, stored: StoredCounts, block_tokens: int = BLOCK_TOKENS
    ):
        super().__init__(texts, len(stored.paths), block_tokens)
        self.totals = stored.totals
        responses = (
            self._answered(length, path, stored.n_shards)
            for length, path in enumerate(stored.paths, 1)
        )
        self._answers = reduce(DataFrame.union, map(_save_packed, responses))

    def _answered(self, length: int, path: str, n_shards: int) -> DataFrame:
        n_replicas = math.ceil(self._n_tasks / n_shards)
        requests = self._asked(length, n_shards).withColumn(
            "lane", self._block_turn % n_replicas
        )
        shards = requests.sparkSession.read.schema(_STORED_COUNTS_SCHEMA).parquet(
            literal_path(path)
        )
        replicas = shards.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        partition_index = F.col("lane") * n_shards + F.col("shard")
        grouped_requests, grouped_replicas = (
            _dealt(df, "shard", partition_index, n_replicas * n_shards)
            for df in (requests, replicas)
        )
        responses = grouped_requests.cogroup(grouped_replicas).applyInArrow(
            _lookup_stored_counts, _STORED_RESPONSES_SCHEMA
        )
        return responses.withColumn("length", F.lit(length))


class _BlockBuilder:
    """Buffers the tokens of one role into blocks. Each block is prefixed with the preceding ``overlap`` tokens."""

    def __init__(self, role: int, overlap: int):
        self._role, self._lead = role, overlap
        self._tokens = [np.full(overlap, _END_TOKEN)]
        self._segments = []
        self.n_tokens = 0

    def add(self, rows: pa.RecordBatch, chunk: TextChunk) -> None:
        words = Words.of(chunk.texts, WHITE_SPACE)
        self._tokens.append(
            np.insert(words.hashes(), words.first[1:], _END_TOKEN)
            if chunk.is_last
            else words.hashes()
        )
        lengths = pa.array(words.counts + chunk.is_last)
        self._segments.append(
            rows[chunk.rows].append_column("n_tokens", lengths).to_struct_array()
        )
        self.n_tokens += len(self._tokens[-1])

    def take_block(self, block_id: int) -> pa.RecordBatch:
        tokens = np.concatenate(self._tokens)
        segments = pa.concat_arrays(self._segments)
        encoded = pa.array(tokens).dictionary_encode()
        block = {
            "block": [block_id],
            "role": pa.array([self._role], pa.int32()),
            "n_tokens": [self.n_tokens],
            "n_texts": [np.count_nonzero(tokens[self._lead :] == _END_TOKEN)],
            "segments": pa.ListArray.from_arrays([0, len(segments)], segments),
            "words": [encoded.dictionary.to_numpy().tobytes()],
            # Use a byte-stream-split layout, because the high bytes compress to almost nothing.
            "codes": [
                encoded.indices.to_numpy().view(np.uint8).reshape(-1, 4).T.tobytes()
            ],
        }
        self._tokens, self._segments, self.n_tokens = (
            [tokens[self.n_tokens :].copy()],
            [],
            0,
        )
        return pa.record_batch(block)


def _tokenize_to_blocks(texts: DataFrame, order: int, block_tokens: int) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = count(TaskContext.get().partitionId() << _POSITION_BITS)
        builders = {
            role: _BlockBuilder(role, order - 1) for role in (UNSEEN, RETAINED, DELETED)
        }
        for batch in batches:
            for role, builder in builders.items():
                role_batch = batch.filter(pc.equal(batch["role"], role))
                for chunk in iter_chunks(
                    role_batch["text"],
                    separator_pattern(WHITE_SPACE),
                    min(block_tokens, SLICE_BYTES),
                ):
                    builder.add(role_batch.select(["row", "doc_id"]), chunk)
                    if builder.n_tokens >= block_tokens:
                        yield builder.take_block(next(block_ids))
        yield from (
            builder.take_block(next(block_ids))
            for builder in builders.values()
            if builder.n_tokens
        )

    return texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        tokenize, _BLOCKS_SCHEMA
    )


def _dealt(
    rows: DataFrame, key: str, partition_index: Column, n_tasks: int
) -> GroupedData:
    """Group by ``key``, assigning groups to tasks round-robin by ``partition_index``.

    Hash partitioning would give some tasks several groups and leave about a third of them empty.
    """
    with_task = rows.withColumn("task", (partition_index % n_tasks).cast("int"))
    return with_task.repartitionById(n_tasks, "task").groupBy("task", key)


def _save_packed(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write rows to Parquet and read them back. Row groups are kept small because each row may be megabytes."""
    spark = rows.sparkSession
    path = path or new_folder_path(rows.sparkSession, "ngrams")
    options = {
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.page.size.row.check.min": 1,
    }
    rows.write.options(**options).parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(literal_path(path))


def _numbers(
    packed: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = unpack_binaries(pa.chunked_array(packed).combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _pack_numbers(numbers: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    return to_binary_array(offsets * numbers.itemsize, numbers)


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
    large_indices = np.flatnonzero(counts >= _LARGE)
    small = _pack_numbers(np.minimum(counts, _LARGE).astype(np.uint8), offsets)
    fields = small, _pack_numbers(
        counts[large_indices].astype(np.int64), np.searchsorted(large_indices, offsets)
    )
    return pa.StructArray.from_arrays(fields, ["small", "large"])


def _unpack_counts(packed: pa.ChunkedArray) -> np.ndarray:
    small, large = packed.flatten()
    counts = _numbers(small, np.uint8)[0].astype(np.int64)
    counts[counts == _LARGE] = _numbers(large, np.int64)[0]
    return counts


def _tokens(block: pa.RecordBatch | pa.Table) -> np.ndarray:
    codes = (
        np.column_stack(list(_numbers(block["codes"], np.uint8)[0].reshape(4, -1)))
        .view(np.int32)
        .ravel()
    )
    return _numbers(block["words"], np.uint64)[0][codes]


def _lag_values(values: np.ndarray, tokens: np.ndarray, default: int) -> np.ndarray:
    """Return the previous token's value for each token, or ``default`` for the first token of a text."""
    return np.roll(
        np.where(tokens == _END_TOKEN, values.dtype.type(default), values), 1
    )


def _iter_ngram_hashes(tokens: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token, one array per length up to ``order``."""
    hashes = tokens
    yield hashes
    for _ in range(1, order):
        hashes = mix(_lag_values(hashes, tokens, 0) * GOLDEN_RATIO_64 + tokens)
        yield hashes


def _build_requests(
    block: pa.RecordBatch, length: int, overlap: int, n_shards: int
) -> pa.RecordBatch:
    *_, hashes = _iter_ngram_hashes(_tokens(block), length)
    ngrams, counts = np.unique(hashes, return_counts=True)
    # Overlap tokens are looked up as context only; the previous block has already counted them.
    np.subtract.at(counts, np.searchsorted(ngrams, hashes[:overlap]), 1)
    shards = ((ngrams >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).view(
        np.int64
    )
    offsets = np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
    block_columns = {
        name: pa.repeat(block[name][0], len(offsets) - 1) for name in ("block", "role")
    }
    packed_columns = {
        "ngrams": _pack_numbers(ngrams, offsets),
        "counts": _pack_counts(counts, offsets),
    }
    return pa.record_batch(
        {"shard": shards[offsets[:-1]]} | block_columns | packed_columns
    )


def _answers(requests: pa.Table) -> pa.Table:
    """Return one response per request. The first row also holds the shard's number of distinct training n-grams."""
    (ngrams, offsets), counts = _numbers(requests["ngrams"], np.uint64), _unpack_counts(
        requests["counts"]
    )
    request_roles = requests["role"].to_numpy()
    sizes = np.diff(offsets)
    entry_roles = np.repeat(request_roles, sizes)
    inverse = np.unique(ngrams, return_inverse=True)[1]
    totals = np.bincount(inverse, counts * (entry_roles != UNSEEN))
    retained = np.bincount(inverse, counts * (entry_roles == RETAINED))
    is_first = np.arange(len(requests)) == 0
    return pa.table(
        {
            "shard": requests["shard"],
            "block": requests["block"],
            "counts": _pack_counts(totals[inverse], offsets),
            "retained": _pack_counts(
                retained[inverse[entry_roles == DELETED]],
                counts_to_offsets(sizes * (request_roles == DELETED)),
            ),
            "n_new": is_first * np.count_nonzero(totals),
            "n_retained_new": is_first * np.count_nonzero(retained),
        }
    )


def _aggregate_shard_counts(requests: pa.Table) -> pa.Table:
    """Aggregate a shard's requests into a single row of n-grams, sorted by hash, and their counts."""
    ngrams, inverse = np.unique(
        _numbers(requests["ngrams"], np.uint64)[0], return_inverse=True
    )
    totals = np.bincount(inverse, _unpack_counts(requests["counts"]))
    nonzero = np.flatnonzero(totals)
    offsets = np.array([0, len(nonzero)])
    packed_columns = {
        "ngrams": _pack_numbers(ngrams[nonzero], offsets),
        "counts": _pack_counts(totals[nonzero], offsets),
    }
    return pa.table({"shard": requests["shard"][:1]} | packed_columns)


def _lookup_stored_counts(requests: pa.Table, shard: pa.Table) -> pa.Table:
    """Return one response per request from the shard's stored counts. Either input may be empty."""
    if not len(requests):
        return requests.select(["shard", "block", "counts"])
    ngrams, offsets = _numbers(requests["ngrams"], np.uint64)
    counts = np.zeros(len(ngrams), np.int64)
    if len(shard) and len(stored_ngrams := _numbers(shard["ngrams"], np.uint64)[0]):
        indices = np.minimum(
            np.searchsorted(stored_ngrams, ngrams), len(stored_ngrams) - 1
        )
        counts = _unpack_counts(shard["counts"])[indices] * (
            stored_ngrams[indices] == ngrams
        )
    return requests.select(["shard", "block"]).append_column(
        "counts", _pack_counts(counts, offsets)
    )


def _build_counted_block(
    block: pa.Table, ngram_counts: np.ndarray, order: int, totals: CorpusTotals
) -> CountedBlock:
    """Map ``ngram_counts``, ordered by n-gram length and then by hash, back to the block's tokens."""
    tokens, counts = _tokens(block), []
    for hashes in _iter_ngram_hashes(tokens, order):
        ngrams, inverse = np.unique(hashes, return_inverse=True)
        counts.append(ngram_counts[inverse])
        ngram_counts = ngram_counts[len(ngrams) :]
    # Every word is followed by a token, so an n-gram's context count equals its occurrence count.
    contexts = [
        np.full(len(tokens), totals.n_tokens),
        *(
            _lag_values(order_counts, tokens, totals.n_texts)
            for order_counts in counts[:-1]
        ),
    ]
    counts, contexts = (
        [values[order - 1 :] for values in arrays] for arrays in (counts, contexts)
    )
    return CountedBlock(
        block["role"][0].as_py(), block["segments"][0].values, counts, contexts
    )
