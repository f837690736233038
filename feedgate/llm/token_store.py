"""Store a corpus as a flat array of token ids, with Elias-Fano encoded document boundaries.

The array is split at document boundaries into blocks of about ``BLOCK_TOKENS`` ids. Blocks are stored as
Parquet rows, so Spark can commit them on any file system and a lost executor leaves no orphaned files:

- ``blocks/``: ``ids``, little-endian unsigned integers of ``id_bytes`` each; ``boundaries``, the
  :class:`EliasFano` encoding of the document offsets in the block plus its end offset; ``doc_ids``, the
  document ids in the same encoding. Each document needs a few bytes of index rather than a 64-bit offset.
- ``index/``: each block's ``first_token`` offset in the global array. Written last, it marks the store complete.
"""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from feedgate.errors import ConfigurationError
from feedgate.llm.arrays import (
    to_binary_array,
    lists,
    counts_to_offsets,
    unpack_binaries,
    unpack_lists,
)
from feedgate.llm.corpus import read_corpus_table, get_vocabulary_path
from feedgate.llm.elias_fano import EliasFano
from feedgate.llm.lexicon import TokenCache
from feedgate.llm.tasks import (
    limit_arrow_batch_size,
    cache_per_worker,
    get_byte_sizes,
    slice_by_size,
)
from feedgate.operators.sequence import running_sum
from feedgate.storage import join_path, literal_path
from feedgate.workspace import new_folder_path, save_table, scratch_tables

BLOCK_TOKENS = 1 << 17

_BLOCKS_SCHEMA = (
    "block bigint, least_doc_id bigint, greatest_doc_id bigint, n_tokens bigint, id_bytes int, "
    "doc_ids binary, boundaries binary, ids binary"
)
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_SLICE_BYTES = 4 << 20
_WORDS_PER_CALL = 128
_TOKEN_CACHE_BYTES = 128 << 20
_ROW_GROUP_BYTES = 8 << 20

# Lowest UTF-8 lead byte of any combining mark.
_FIRST_MARK_BYTE = 0xCC

# Tokenizer pipeline steps that are known to process each word independently.
_NORMAL_FORM = {"type": "NFC"}
_LOWER_CASE = {"type": "Lowercase"}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_WHITESPACE_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {"type": "BertPreTokenizer"},
)
_CHAR_CLASS_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    end_id: int,
    word_by_word: bool = False,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each text, append ``end_id`` and write the tokens to the new directory ``path`` in ``doc_id`` order.

    ``tokenizer_file`` is a ``tokenizers`` JSON file. No special tokens are added, and special token strings
    in the input are encoded as plain text. Set ``word_by_word`` if the tokenizer drops whitespace and never
    merges across it: the output is identical, but each worker encodes each distinct word only once. Raises
    ``ConfigurationError`` if the normalizer and pre-tokenizer are not known to be safe for this mode.

    A null or empty text is encoded as just ``end_id``. Rows with a null ``doc_id`` come first. Rows with a
    duplicate ``doc_id`` are all kept, in a deterministic order. Empty input produces an empty store.
    """
    spark = documents.sparkSession
    if not 0 <= end_id < 2**31:
        raise ConfigurationError(f"{end_id} is not a token id.")
    limit_arrow_batch_size(spark)
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    if word_by_word and not _supports_per_word_encoding(
        Tokenizer.from_str(tokenizer_json)
    ):
        raise ConfigurationError(
            f"{tokenizer_file} may keep white space or look across it. Encode whole texts."
        )
    get_encoder = cache_per_worker(
        spark, lambda config: _Encoder(config, word_by_word), tokenizer_json
    )

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_id = TaskContext.get().partitionId() << 32
        id_dtype = np.dtype(
            "<u2" if max(get_encoder().greatest_id, end_id) < 2**16 else "<u4"
        )
        for batch in batches:
            for row_slice in slice_by_size(get_byte_sizes(batch["text"]), _SLICE_BYTES):
                token_ids, offsets = unpack_lists(
                    get_encoder().encode(batch["text"][row_slice])
                )
                token_ids = np.insert(token_ids, offsets[1:], end_id).astype(id_dtype)
                offsets = offsets + np.arange(len(offsets))
                for block_slice in slice_by_size(np.diff(offsets), block_tokens):
                    yield _block(
                        block_id,
                        batch["doc_id"][row_slice][block_slice],
                        token_ids,
                        offsets[block_slice.start : block_slice.stop + 1],
                    )
                    block_id += 1

    # Sort before tokenizing, because range partitioning samples its input and so runs the upstream plan twice.
    order_by = ["doc_id", F.xxhash64("text")]
    sorted_df = (
        documents.select("doc_id", "text")
        .repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
    )
    with scratch_tables(spark):
        options = {
            "parquet.block.size": _ROW_GROUP_BYTES,
            "parquet.page.size.row.check.min": 1,
        }
        writer = sorted_df.mapInArrow(encode_blocks, _BLOCKS_SCHEMA).write.options(
            **options
        )
        writer.parquet(join_path(path, "blocks"), compression="zstd")
        sizes_df = _blocks(spark, path).select(
            "block", "n_tokens", F.lit(0).alias("store")
        )
        cumulative_df = running_sum(
            sizes_df,
            ["store"],
            ["block"],
            F.col("n_tokens"),
            "end",
            F.shiftright("block", 32),
        )
        save_table(
            cumulative_df.select(
                "block", F.expr("end - n_tokens").alias("first_token")
            ),
            join_path(path, "index"),
        )


def read_token_store(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read the stored documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values and includes the end id. With an inclusive
    ``id_range``, only blocks overlapping the range are read and only the matching documents' offsets are decoded.
    """
    blocks_df = _blocks(spark, path)
    if id_range:
        blocks_df = blocks_df.filter(
            (F.col("greatest_doc_id") >= id_range[0])
            & (F.col("least_doc_id") <= id_range[1])
        )
    index_df = spark.read.schema("block bigint, first_token bigint").parquet(
        literal_path(join_path(path, "index"))
    )

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield _documents(batch.slice(i, 1).to_pylist()[0], id_range)

    return blocks_df.join(index_df, "block").mapInArrow(
        decode_blocks, _DOCUMENTS_SCHEMA
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back each one's offset, token count and checksum."""
    path = new_folder_path(spark, "token-store")
    documents = read_corpus_table(spark, data_dir, "documents")
    write_token_store(
        documents,
        path,
        get_vocabulary_path("word_bpe_49k.json"),
        end_id=2,
        word_by_word=True,
    )
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


class _Encoder:
    def __init__(self, tokenizer_json: str, word_by_word: bool):
        # Disable tokenizer threading, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.greatest_id = max(self._tokenizer.get_vocab().values())
        self._lexicon = (
            TokenCache(self._encode_words, _TOKEN_CACHE_BYTES) if word_by_word else None
        )
        normalizers = _steps(self._tokenizer.normalizer)
        pre_tokenizers = _steps(self._tokenizer.pre_tokenizer)
        self._may_fold = _LOWER_CASE in normalizers and pre_tokenizers[:1] == [
            _CHAR_CLASS_PRE_TOKENIZER
        ]
        if word_by_word:
            # Words never contain a newline, so use it as a delimiter token. This is cheaper than tracking offsets.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        texts = texts.fill_null("")
        if self._lexicon is None:
            return self._encode_whole(texts)
        words = pc.ascii_split_whitespace(
            _prenormalize_texts(texts) if self._may_fold else texts
        )
        return self._lexicon.encode(
            words.flatten(), counts_to_offsets(words.value_lengths().to_numpy())
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False)
        id_chunks = []
        for start in range(0, len(strings), _WORDS_PER_CALL):
            text = "\n".join(strings[start : start + _WORDS_PER_CALL]) + "\n"
            id_chunks.append(
                np.array(
                    self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                        0
                    ].ids,
                    np.int32,
                )
            )
        token_ids = np.concatenate(id_chunks)
        is_delimiter = token_ids == self._tokenizer.token_to_id("\n")
        return lists(
            np.concatenate(
                [[0], np.flatnonzero(is_delimiter) - np.arange(len(strings))]
            ),
            token_ids[~is_delimiter],
        )


def _steps(component: Normalizer | PreTokenizer | None) -> list[dict]:
    """Return the config of each step in a normalizer or pre-tokenizer, in order."""
    if component is None:
        return []
    config = json.loads(component.__getstate__())
    return config.get("normalizers", config.get("pretokenizers", [config]))


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    first_step, *remaining_steps = _steps(tokenizer.pre_tokenizer) or [None]
    return (
        all(
            step in (_NORMAL_FORM, _LOWER_CASE, _COLLAPSE_WHITESPACE)
            for step in _steps(tokenizer.normalizer)
        )
        and first_step in (*_WHITESPACE_PRE_TOKENIZERS, _CHAR_CLASS_PRE_TOKENIZER)
        and all(
            step["type"] in ("ByteLevel", "Digits", "Punctuation", "Split")
            for step in remaining_steps
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _prenormalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and insert a space between such a letter and a following comma or period.

    For a tokenizer that does both itself, this leaves the tokens unchanged and cuts distinct words by a third.
    An uppercase letter that may precede a combining mark is kept, as its lowercase form could compose differently.
    """
    data, offsets = unpack_binaries(texts)
    data = np.append(data, np.uint8(0))
    upper_idx = np.flatnonzero((data >= ord("A")) & (data <= ord("Z")))
    data[upper_idx[data[upper_idx + 1] < _FIRST_MARK_BYTE]] += ord("a") - ord("A")
    punct_idx = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    punct_idx = punct_idx[
        (data[punct_idx - 1] >= ord("a")) & (data[punct_idx - 1] <= ord("z"))
    ]
    return to_binary_array(
        offsets + np.searchsorted(punct_idx, offsets),
        np.insert(data, punct_idx, ord(" ")),
    ).view(pa.string())


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCKS_SCHEMA).parquet(
        literal_path(join_path(path, "blocks"))
    )


def _block(
    block_id: int, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    doc_id_bounds = pc.min_max(doc_ids)
    return pa.record_batch(
        {
            "block": [block_id],
            "least_doc_id": pa.array([doc_id_bounds["min"]], pa.int64()),
            "greatest_doc_id": pa.array([doc_id_bounds["max"]], pa.int64()),
            "n_tokens": [int(offsets[-1] - offsets[0])],
            "id_bytes": pa.array([token_ids.itemsize], pa.int32()),
            "doc_ids": [EliasFano.of(doc_ids.drop_null().to_numpy()).to_bytes()],
            "boundaries": [EliasFano.of(offsets - offsets[0]).to_bytes()],
            "ids": [token_ids[offsets[0] : offsets[-1]].tobytes()],
        }
    )


def _documents(block: dict, id_range: tuple[int, int] | None) -> pa.RecordBatch:
    boundaries, encoded_doc_ids = (
        EliasFano.from_bytes(block[name]) for name in ("boundaries", "doc_ids")
    )
    non_null_ids = encoded_doc_ids.select(np.arange(encoded_doc_ids.count))
    n_null_ids = boundaries.count - 1 - len(non_null_ids)
    doc_ids = pa.concat_arrays(
        [pa.nulls(n_null_ids, pa.int64()), pa.array(non_null_ids)]
    )
    selected_idx = np.arange(len(doc_ids))
    if id_range:
        selected_idx = n_null_ids + np.flatnonzero(
            (non_null_ids >= id_range[0]) & (non_null_ids <= id_range[1])
        )
    starts = boundaries.select(selected_idx)
    lengths = boundaries.select(selected_idx + 1) - starts
    token_ids = np.frombuffer(block["ids"], f"<u{block['id_bytes']}")[
        starts[0] if len(selected_idx) else 0 :
    ][: lengths.sum()]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(selected_idx),
            "start": block["first_token"] + starts,
            "n_tokens": lengths,
            "ids": to_binary_array(
                4 * counts_to_offsets(lengths), token_ids.astype("<u4")
            ),
        }
    )
