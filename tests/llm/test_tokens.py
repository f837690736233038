import hashlib
import json
import random
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedgate import ConfigurationError
from feedgate.llm import byte_bpe, token_store
from feedgate.llm.corpus import get_vocabulary_path
from feedgate.llm.elias_fano import EliasFano
from feedgate.llm.lexicon import TokenCache
from feedgate.llm.token_store import (
    read_token_store,
    stored_token_ids,
    write_token_store,
)
from tests.llm.corpora import (
    build_edge_case_rows,
    generate_text,
    load_sample_texts,
    texts,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, create_df, get_physical_plan, collect_sorted

EDGE_CASE_TEXT_STRATEGY = (
    st.text(" \n\t\r\x0b\x1c\x85\xa0   　'stAΣİéà©́中1².,<|>🙂", max_size=40)
    | st.text()
)


@cache
def tiktoken_bpe():
    ranks = byte_bpe.read_ranks(get_vocabulary_path(byte_bpe.RANK_FILE))
    return tiktoken.Encoding(
        "expected",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@cache
def codec():
    return byte_bpe.Codec(byte_bpe.read_ranks(get_vocabulary_path(byte_bpe.RANK_FILE)))


@cache
def tokenizer(vocab_file):
    hf_tokenizer = Tokenizer.from_file(str(get_vocabulary_path(vocab_file)))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def reference_token_ids(text, vocab_file="word_bpe_49k.json"):
    return tokenizer(vocab_file).encode(text or "", add_special_tokens=False).ids


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        EDGE_CASE_TEXT_STRATEGY.filter(
            lambda text: all(ord(char) < 0x1FB00 for char in text)
        ),
        min_size=1,
        max_size=20,
    )
)
def test_byte_bpe_matches_tiktoken_and_round_trips(corpus):
    encoded = codec().encode(pa.array(corpus))
    assert encoded.to_pylist() == [
        tiktoken_bpe().encode_ordinary(text) for text in corpus
    ]
    assert codec().decode(encoded).to_pylist() == [text.encode() for text in corpus]


def test_single_and_multi_window_words_match_tiktoken():
    rng = random.Random(1)
    lengths = (byte_bpe.WINDOW_BYTES, byte_bpe.WINDOW_BYTES + 1, 777, 20_000)
    alphabets = ("a", "ab", "etaoinsh", "=-", "-", " ", "中文字", "0123456789")
    corpus = [
        prefix + "".join(rng.choices(alphabet, k=n))
        for n in lengths
        for alphabet in alphabets
        for prefix in ("", " ")
    ]
    assert codec().encode(pa.array(corpus)).to_pylist() == [
        tiktoken_bpe().encode_ordinary(text) for text in corpus
    ]


def test_merge_at_word_end_can_change_all_preceding_tokens():
    # Synthetic vocabulary in which later pairs merge first, forcing earlier windows to be re-encoded.
    letters = [chr(code) for code in range(0x100, 0x180)]
    tokens = [
        *(bytes([value]) for value in range(256)),
        *(letter.encode() for letter in letters),
    ]
    tokens += reversed(
        [(left + right).encode() for left, right in zip(letters, letters[1:])]
    )
    ranks = dict(zip(tokens, range(len(tokens))))
    corpus = ["".join(letters[:n]) for n in (127, 128)]
    reference_encoder = tiktoken.Encoding(
        "made up",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    assert byte_bpe.Codec(ranks).encode(
        pa.array(corpus)
    ).to_pylist() == reference_encoder.encode_ordinary_batch(corpus)


def test_long_text_is_encoded_and_decoded_in_chunks():
    corpus = [
        "before",
        " ".join(text or "" for _, text in build_edge_case_rows()) * 2,
        "after",
    ]
    encoded = codec().encode(pa.array(corpus), piece_bytes=100_000)
    assert encoded.to_pylist() == tiktoken_bpe().encode_ordinary_batch(corpus)
    assert codec().decode(encoded).to_pylist() == [text.encode() for text in corpus]
    short_corpus = pa.array([corpus[1][:300]])
    assert codec().encode(short_corpus, piece_bytes=1) == codec().encode(short_corpus)


def test_byte_bpe_digests_match_reference_for_sample_and_edge_case_rows(
    spark, tmp_path
):
    documents = load_sample_texts() + build_edge_case_rows()
    expected = []
    for doc_id, text in documents:
        ids = tiktoken_bpe().encode_ordinary(text or "")
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (packed(ids), (text or "").encode())
        )
        expected.append((doc_id, len(ids), *digests))
    result_df = byte_bpe.byte_bpe_digests(spark, write_corpus(tmp_path, documents))
    assert "Exchange" not in get_physical_plan(result_df)
    assert_same_rows(collect_sorted(result_df), expected)


def test_dataframe_encode_decode_and_round_trip(spark):
    ranks_path = get_vocabulary_path(byte_bpe.RANK_FILE)
    documents_df = with_conflicting_columns(
        texts(spark, [(1, "Grüße 🙂"), (2, None)]), "token_ids", "decoded"
    )
    decoded_df = byte_bpe.decode(byte_bpe.encode(documents_df, ranks_path), ranks_path)
    assert collect_sorted(decoded_df.select("doc_id", "decoded")) == [
        (1, "Grüße 🙂".encode()),
        (2, b""),
    ]
    round_trip_df = byte_bpe.round_trip(
        with_conflicting_columns(documents_df.drop("odd.name"), "n_tokens"), ranks_path
    )
    assert collect_sorted(
        round_trip_df.select("doc_id", "decoded", "token_ids", F.col("n_tokens") > 0)
    ) == [
        (1, "Grüße 🙂".encode(), "token_ids", True),
        (2, b"", "token_ids", False),
    ]
    invalid_ids_df = create_df(
        spark,
        [(1, None), (2, [0, 99_999]), (3, [None])],
        "doc_id bigint, token_ids array<int>",
    )
    assert collect_sorted(
        byte_bpe.decode(invalid_ids_df, ranks_path).select("doc_id", "decoded")
    ) == [(1, b""), (2, None), (3, None)]


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1))
    | st.lists(st.integers(0, 50), max_size=600)
)
def test_elias_fano_selects_every_value(values):
    values = sorted(values)
    encoded = EliasFano.from_bytes(EliasFano.of(values).to_bytes())
    assert encoded.select(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_elias_fano_has_near_optimal_size_and_validates_input():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 10_000))
    encoded = EliasFano.of(offsets)
    assert 8 * len(encoded.to_bytes()) / len(offsets) < np.log2(1000) + 2.5
    assert np.array_equal(encoded.select(np.arange(10_000)), offsets)
    with pytest.raises(IndexError):
        encoded.select([10_000])
    with pytest.raises(ValueError):
        EliasFano.of([2, 1])


def test_word_by_word_encoding_matches_full_text_encoding():
    encoder = token_store._Encoder(
        get_vocabulary_path("word_bpe_49k.json").read_text("utf-8"), word_by_word=True
    )

    @settings(max_examples=100, deadline=None, derandomize=True, database=None)
    @given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=20))
    def assert_matches_reference(corpus):
        assert encoder.encode(pa.array(corpus)).to_pylist() == [
            reference_token_ids(text) for text in corpus
        ]

    assert_matches_reference()


def test_case_and_punctuation_normalization_preserves_token_ids():
    # Synthetic cases: leading, trailing and repeated punctuation, and uppercase letters whose lowercase forms
    # compose with combining marks.
    punctuation_cases = [
        ".a",
        "B",
        ",C.",
        "",
        "IT'S.'S a..b,.c 1.5 É.",
        "e.\u0301 <|ENDOFTEXT|>.",
        "Z",
    ]
    corpus = [
        *punctuation_cases,
        "J\u030c W\u030a. J\u1dc2\u030c,",
        *(text for _, text in load_sample_texts()),
    ]
    encoder = token_store._Encoder(
        get_vocabulary_path("word_bpe_49k.json").read_text("utf-8"), word_by_word=True
    )
    assert encoder._may_fold
    assert encoder.encode(pa.array(corpus)).to_pylist() == [
        reference_token_ids(text) for text in corpus
    ]


def test_word_by_word_mode_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    with pytest.raises(ConfigurationError, match="white space"):
        write_token_store(
            texts(spark, []),
            str(tmp_path / "store"),
            get_vocabulary_path("byte_bpe_50k.json"),
            2,
            True,
        )


def test_case_folding_is_skipped_for_case_sensitive_tokenizer():
    tokenizer_json = json.dumps(
        json.loads(get_vocabulary_path("word_bpe_49k.json").read_text("utf-8"))
        | {"normalizer": None}
    )
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("The END.", add_special_tokens=False)
        .ids
    )
    assert token_store._Encoder(tokenizer_json, word_by_word=True).encode(
        pa.array(["The END."])
    ).to_pylist() == [expected]


def test_token_cache_eviction_does_not_change_results():
    token_cache = TokenCache(
        lambda words: pa.array([list(word) for word in words.to_pylist()]),
        max_bytes=3000,
    )
    for seed in range(20):
        words = generate_text(seed, 100, 300).split()
        assert token_cache.encode(pa.array(words), np.array([0, 100])).to_pylist() == [
            list("".join(words).encode())
        ]


def test_token_cache_does_not_copy_long_word_for_each_new_entry():
    token_cache = TokenCache(
        lambda words: pa.array([[len(word)] for word in words.to_pylist()])
    )
    token_cache.encode(pa.array(["a" * 1_000_000]), np.array([0, 1]))
    allocated_before = pa.default_memory_pool().total_bytes_allocated()
    token_cache.encode(pa.array(generate_text(1, 200).split()), np.array([0, 200]))
    assert (
        pa.default_memory_pool().total_bytes_allocated() - allocated_before < 20_000_000
    )


def test_stored_token_ids_are_ordered_by_doc_id(spark, tmp_path):
    documents = load_sample_texts() + build_edge_case_rows()[:12]
    expected = []
    offset = 0
    for doc_id, text in sorted(documents):
        ids = [*reference_token_ids(text), 2]
        expected.append((doc_id, offset, len(ids), zlib.crc32(packed(ids))))
        offset += len(ids)
    assert_same_rows(
        collect_sorted(
            stored_token_ids(spark, write_corpus(tmp_path, documents[::-1]))
        ),
        expected,
    )


def test_edge_case_rows_round_trip_with_small_blocks_and_32_bit_ids(spark, tmp_path):
    path = str(tmp_path / "store")
    vocab_file = "byte_bpe_50k.json"
    documents_df = with_conflicting_columns(
        texts(spark, build_edge_case_rows()), "ids", "block"
    )
    write_token_store(
        documents_df,
        path,
        get_vocabulary_path(vocab_file),
        end_id=70_000,
        block_tokens=40,
    )
    stored_rows = sorted(
        read_token_store(spark, path).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, packed([*reference_token_ids(text, vocab_file), 70_000]))
        for doc_id, text in build_edge_case_rows()
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in stored_rows], expected)
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in build_edge_case_rows()[:-1]),
    ]
    assert [row.start for row in stored_rows[1:]] == [
        row.start + row.n_tokens for row in stored_rows[:-1]
    ]
    rows_in_range = [
        tuple(row) for row in stored_rows if row.doc_id in (1002, 1003, 1004)
    ]
    assert_same_rows(
        collect_sorted(read_token_store(spark, path, (1002, 1004))), rows_in_range
    )
