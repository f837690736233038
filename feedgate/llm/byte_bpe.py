"""Byte-level BPE implemented as recursive SQL, run by an embedded DuckDB inside each Spark task.

Words are exploded into one row per token position. Each recursive step joins adjacent tokens to the merge
table and merges the leftmost lowest-ranked pair in every word at once, until no mergeable pairs remain.
Decoding joins ids to the vocabulary and concatenates their bytes in order. No shuffle is needed,
and each worker caches the words it has encoded.

Applying one merge per step is quadratic in word length, so words are queried in overlapping windows. The result
is still exact: a token sequence is a word's encoding if every adjacent pair is also adjacent in some text's encoding.
"""

import base64
from array import array
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.errors import ConfigurationError
from feedgate.llm.arrays import (
    to_binary_array,
    lists,
    counts_to_offsets,
    ragged,
    unpack_binaries,
    unpack_lists,
)
from feedgate.llm.columns import with_struct_fields
from feedgate.llm.corpus import read_corpus_table, get_vocabulary_path
from feedgate.llm.lexicon import TokenCache
from feedgate.llm.pieces import iter_chunks
from feedgate.llm.tasks import (
    Columns,
    cache_per_worker,
    get_byte_sizes,
    sliced_udf,
    slice_by_size,
)

# The published pre-tokenization pattern that byte-level vocabularies use to split text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

WINDOW_BYTES = 64

# Regex equivalent of ``_find_phrase_starts``.
_PHRASE_START_PATTERN = (
    rb"(?:(?<=[\x21-\x7f])|(?<=[^\x80\x81\x9a\xc2][\x80-\xff]))[ \n]"
)
_SLICE_BYTES = 1 << 20
_QUERY_ROWS = 1 << 18

CREATE_MERGES_SQL = """
CREATE TABLE merges AS
SELECT head.id AS token, tail.id AS next_token, cuts.id AS rank
FROM (SELECT id, hex(bytes) AS digits, unnest(range(2, 2 * octet_length(bytes), 2)) AS cut FROM vocabulary) cuts
JOIN vocabulary head ON hex(head.bytes) = cuts.digits[:cut]
JOIN vocabulary tail ON hex(tail.bytes) = cuts.digits[cut + 1:]
"""

# A merge drops the pair's left row, stores the merged token in its right row and updates the previous row's next_token.
APPLY_MERGES_SQL = """
WITH RECURSIVE steps(word, position, token, next_token, finished) AS (
    SELECT word, position, token, next_token, false FROM byte_rows
    UNION ALL
    SELECT word,
           CASE WHEN position > pair THEN position - 1 ELSE position END,
           CASE WHEN position = pair + 1 THEN rank ELSE token END,
           CASE WHEN position = pair - 1 THEN rank ELSE next_token END,
           pair IS NULL
    FROM steps LEFT JOIN (
        SELECT word, (best >> 32)::INTEGER AS rank, (best & 4294967295)::INTEGER AS pair
        FROM (
            SELECT word, min(rank::BIGINT << 32 | position) AS best
            FROM steps JOIN merges USING (token, next_token)
            WHERE NOT finished
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT finished AND position IS DISTINCT FROM pair
)
SELECT word, position, token FROM steps WHERE finished
"""

DECODE_TEXTS_SQL = """
SELECT text, list(bytes ORDER BY position) AS pieces
FROM id_rows JOIN vocabulary USING (id)
GROUP BY text
"""


def encode(documents: DataFrame, rank_file: str | Path) -> DataFrame:
    """Add ``token_ids`` by tokenizing each text with the ranks in ``rank_file``, matching tiktoken's output.

    There are no special tokens. A null or empty text yields no ids. Long texts are processed one megabyte at a
    time, so apart from the output ids, memory use depends only on the longest run without whitespace. Rows are
    encoded independently, regardless of their document ids, and an empty input returns no rows.
    """
    get_codec = _get_worker_codec(documents.sparkSession, rank_file)
    token_ids = sliced_udf(
        lambda texts: get_codec().encode(texts),
        "array<int>",
        F.col("text"),
        limit=_SLICE_BYTES,
    )
    return documents.withColumn("token_ids", token_ids)


def decode(encoded: DataFrame, rank_file: str | Path) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` decodes to, which may not be valid UTF-8.

    A null list decodes to empty bytes. A list containing a null or out-of-vocabulary id decodes to null.
    """
    get_codec = _get_worker_codec(encoded.sparkSession, rank_file)
    token_ids = F.col("token_ids").cast("array<int>")
    return encoded.withColumn(
        "decoded",
        sliced_udf(lambda batch: get_codec().decode(batch), "binary", token_ids),
    )


def round_trip(documents: DataFrame, rank_file: str | Path) -> DataFrame:
    """Encode and decode in a single task, adding ``n_tokens``, ``packed_ids`` and ``decoded``.

    ``packed_ids`` is a binary column of little-endian uint32 values. Edge cases are handled as in :func:`encode`.
    """
    get_codec = _get_worker_codec(documents.sparkSession, rank_file)

    def encode_and_decode(texts: pa.Array) -> Columns:
        encoded = get_codec().encode(texts)
        ids, offsets = unpack_lists(encoded)
        packed_ids = to_binary_array(4 * offsets, ids.astype("<u4"))
        return {
            "n_tokens": np.diff(offsets),
            "packed_ids": packed_ids,
            "decoded": get_codec().decode(encoded),
        }

    return_schema = "n_tokens bigint, packed_ids binary, decoded binary"
    return with_struct_fields(
        documents,
        sliced_udf(encode_and_decode, return_schema, F.col("text"), limit=_SLICE_BYTES),
    )


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    return round_trip(
        read_corpus_table(spark, data_dir, "documents"), get_vocabulary_path(RANK_FILE)
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def read_ranks(rank_file: str | Path) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a file with one base64-encoded token and its rank per line."""
    lines = (
        line.split()
        for line in Path(rank_file).read_bytes().splitlines()
        if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ConfigurationError(f"{rank_file} lacks a token for some single byte.")
    return ranks


def _get_worker_codec(spark: SparkSession, rank_file: str | Path):
    return cache_per_worker(spark, Codec, read_ranks(rank_file))


class Codec:
    """Per-worker BPE encoder and decoder, backed by a DuckDB database with the vocabulary and merge tables."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._spellings = {rank: token for token, rank in ranks.items()}
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._phrases = TokenCache(self._encode_phrases)
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(
            pa.table(
                {
                    "bytes": pa.array(list(ranks), pa.binary()),
                    "id": pa.array(list(ranks.values()), pa.int32()),
                }
            )
        ).create("vocabulary")
        self._database.execute(CREATE_MERGES_SQL)

    def encode(self, texts: pa.Array, piece_bytes: int = _SLICE_BYTES) -> pa.ListArray:
        token_counts = np.zeros(len(texts), np.int64)
        id_chunks = [pa.array([], pa.int32())]
        for chunk in iter_chunks(texts, _PHRASE_START_PATTERN, piece_bytes):
            data, text_offsets = unpack_binaries(chunk.texts)
            is_boundary = np.zeros(len(data) + 1, bool)
            is_boundary[_find_phrase_starts(data)] = is_boundary[text_offsets] = True
            boundaries = np.flatnonzero(is_boundary)
            encoded = self._phrases.encode(
                to_binary_array(boundaries, data),
                np.searchsorted(boundaries, text_offsets),
            )
            token_counts[chunk.rows] += encoded.value_lengths().to_numpy()
            id_chunks.append(encoded.flatten())
        return lists(counts_to_offsets(token_counts), pa.concat_arrays(id_chunks))

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        ids = encoded.flatten()
        offsets = counts_to_offsets(encoded.value_lengths().fill_null(0).to_numpy())
        (n_matched, n_bytes), decoded = np.zeros((2, len(encoded)), np.int64), [
            np.zeros(0, np.uint8)
        ]
        for start in range(0, len(ids), _QUERY_ROWS):
            batch_ids = ids[start : start + _QUERY_ROWS]
            position = np.arange(start, start + len(batch_ids), dtype=np.int32)
            text_idx = np.repeat(
                np.arange(len(encoded), dtype=np.int32),
                np.diff(offsets.clip(start, start + len(batch_ids))),
            )
            result = self._query(
                DECODE_TEXTS_SQL,
                id_rows=pa.table(
                    {"text": text_idx, "position": position, "id": batch_ids}
                ),
            )
            text_idx, tokens = (
                column.combine_chunks() for column in result.sort_by("text").columns
            )
            data, byte_offsets = unpack_binaries(pc.binary_join(tokens, b""))
            n_matched[text_idx.to_numpy()] += tokens.value_lengths().to_numpy()
            n_bytes[text_idx.to_numpy()] += np.diff(byte_offsets)
            decoded.append(data)
        return pc.if_else(
            n_matched == np.diff(offsets),
            to_binary_array(counts_to_offsets(n_bytes), np.concatenate(decoded)),
            None,
        )

    def _encode_phrases(self, phrases: pa.Array) -> pa.ListArray:
        phrase_strings = phrases.cast(pa.string()).to_numpy(zero_copy_only=False)
        word_lists = pa.array(
            [self._split(phrase) for phrase in phrase_strings], pa.list_(pa.string())
        )
        dict_encoded = word_lists.flatten().cast(pa.binary()).dictionary_encode()
        ids_per_word = self._encode_words(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ).take(dict_encoded.indices)
        return lists(
            ids_per_word.offsets.to_numpy()[word_lists.offsets.to_numpy()],
            ids_per_word.values,
        )

    def _encode_words(self, words: np.ndarray) -> pa.ListArray:
        """Encode each word. A word in the vocabulary maps to a single token, even if no merges produce it."""
        ids_by_word = {
            word: array("i", [self._ranks[word]])
            for word in words
            if word in self._ranks
        }
        pending, window_cache = [word for word in words if word not in ids_by_word], {}
        missing_windows = {word[:WINDOW_BYTES] for word in pending}
        while pending:
            window_cache.update(self._contract(list(missing_windows)))
            missing_windows.clear()
            ids_by_word.update(
                (word, ids)
                for word in pending
                if (ids := self._stitch(word, window_cache, missing_windows))
            )
            pending = [word for word in pending if word not in ids_by_word]
        ordered_ids = [ids_by_word[word] for word in words]
        return lists(
            counts_to_offsets(list(map(len, ordered_ids))),
            np.frombuffer(b"".join(ordered_ids), np.int32),
        )

    def _stitch(
        self, word: bytes, window_cache: dict[bytes, array], missing_windows: set[bytes]
    ) -> array | None:
        """Assemble a word's ids from ``window_cache``, or add cache misses to ``missing_windows`` and return None.

        Each window overlaps the last few tokens so far, and the overlap grows until re-encoding leaves its first
        token unchanged. After a cache miss, later windows are requested speculatively so that a word of any length
        needs only a few queries.
        """
        ids = window_cache[word[:WINDOW_BYTES]][:]
        is_complete = True
        for start in range(WINDOW_BYTES, len(word), WINDOW_BYTES):
            new_bytes, n_overlap = word[start : start + WINDOW_BYTES], 2
            while True:
                overlap_ids = ids[-n_overlap:]
                window = b"".join(map(self._spellings.get, overlap_ids)) + new_bytes
                if window not in window_cache:
                    missing_windows.update(
                        text for text in (window, new_bytes) if text not in window_cache
                    )
                    ids = array("i", window_cache.get(new_bytes, ()))
                    is_complete = False
                    break
                if n_overlap >= len(ids) or window_cache[window][0] == overlap_ids[0]:
                    ids[-n_overlap:] = window_cache[window]
                    break
                n_overlap *= 2
        return ids if is_complete else None

    def _contract(self, windows: list[bytes]) -> Iterator[tuple[bytes, array]]:
        window_array = pa.array(windows, pa.binary())
        for batch_slice in slice_by_size(get_byte_sizes(window_array), _QUERY_ROWS):
            data, offsets = unpack_binaries(window_array[batch_slice])
            word_idx, position = (
                values.astype(np.int32) for values in ragged(np.diff(offsets))
            )
            token = self._byte_ids[data]
            next_token = np.roll(token, -1)
            next_token[offsets[1:] - 1] = -1
            byte_rows = pa.table(
                {
                    "word": word_idx,
                    "position": position,
                    "token": token,
                    "next_token": next_token,
                }
            )
            merged = self._query(APPLY_MERGES_SQL, byte_rows=byte_rows)
            word_idx, position, token = (column.to_numpy() for column in merged.columns)
            token_offsets, ordered_ids = counts_to_offsets(
                np.bincount(word_idx)
            ), np.zeros(len(token), np.int32)
            ordered_ids[token_offsets[word_idx] + position] = token
            ids = array("i", ordered_ids.tobytes())
            yield from zip(
                windows[batch_slice],
                (ids[start:end] for start, end in pairwise(token_offsets.tolist())),
            )

    def _query(self, sql: str, **tables: pa.Table) -> pa.Table:
        for name, table in tables.items():
            self._database.register(name, table)
        return self._database.sql(sql).to_arrow_table()


def _find_phrase_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets where a space or line feed follows a character that is definitely not whitespace.

    No ``SPLIT_PATTERN`` match spans or looks past such a boundary, so the phrases between boundaries can be
    split and encoded independently.
    """
    candidates = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    last_byte = data[candidates - 1]
    second_last_byte = data[candidates - 2]
    # In UTF-8, every non-ASCII whitespace character has one of these values as its second-to-last byte.
    may_be_whitespace = (last_byte <= ord(" ")) | (
        (last_byte >= 0x80) & np.isin(second_last_byte, (0x80, 0x81, 0x9A, 0xC2))
    )
    return candidates[~may_be_whitespace]
