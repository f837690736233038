"""Exact BM25 ranking of all documents for a set of query items, using integer scores.

Items are processed in batches of bounded size. One corpus scan per batch records each document's length and its
frequencies of the batch's terms, which also provides the corpus statistics. Each task then multiplies tiles of
document impacts by tiles of item weights and emits only its local top-k per item. Document texts and postings are
never shuffled, so a term that occurs in every document does not become a hot key.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.errors import ConfigurationError
from feedgate.llm.arrays import to_binary_array, lists, ragged, unpack_lists
from feedgate.llm.corpus import read_corpus_table
from feedgate.llm.impact_tiles import (
    IMPACT_BITS,
    DocumentTile,
    ItemTile,
    TopKAccumulator,
    build_item_tiles,
)
from feedgate.llm.pieces import separator_pattern, iter_chunks
from feedgate.llm.tasks import Columns, flat_map_texts, cache_per_worker
from feedgate.llm.words import NOT_ALPHANUMERIC, Words
from feedgate.operators.ranking import get_top_n_rows
from feedgate.operators.sequence import running_sum
from feedgate.storage import join_path, literal_path
from feedgate.workspace import materialize, new_folder_path, save_table, scratch_tables

TOP_K = 10
MAX_BATCH_BYTES = 4 << 20

_DOCUMENTS_PER_TILE = 512
_HITS_SCHEMA = "item bigint, doc_id bigint, score bigint"


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 parameters: ``k1`` in tenths and ``b`` in hundredths. With ``div`` as floor division:

    - a term's IDF weight is ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``;
    - a document's length norm is ``m = 100 - b + (b * n * N) div L``;
    - a term's impact on a document is ``(10**9 * tf) div (1000 * tf + k1 * m)``, at most one million.

    ``N`` is the number of documents with at least one term, ``L`` their total length and ``n`` the length of
    one document, both in terms.
    """

    k1: int = 8
    b: int = 75

    def __post_init__(self):
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise ConfigurationError(
                "k1 must not be negative, and b must be from 0 to 100."
            )


def search(
    documents: DataFrame,
    items: DataFrame,
    top_k: int = TOP_K,
    scoring: Bm25 = Bm25(),
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Return the ``top_k`` documents for each of ``items`` (item_id, text) as (item_id, rank, doc_id, score).

    Text is split on non-alphanumeric ASCII characters and A-Z is lowercased. A score is the sum of weight times
    impact over the item's terms, including repeats; only positive scores are returned. Ties are broken by ascending
    ``doc_id``, nulls last. A batch holds up to ``max_batch_bytes`` of item text plus at most one more item. This
    bounds the broadcast size, but each batch requires a full corpus scan.

    A null or empty text has no terms, and long documents are processed in chunks. Duplicate document rows and rows
    with a repeated id are each counted and ranked. Item rows with the same id, including null, are merged into one
    item with the terms of their distinct texts. Other columns are ignored. Returns no rows if either input is empty.
    """
    if top_k < 1:
        raise ConfigurationError("top_k must be at least 1.")
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    indexed_items = materialize(_assign_item_offsets(items))
    output_dir = new_folder_path(spark, "search-hits")
    batch_expr = F.expr(f"item div {int(max_batch_bytes)}")
    paths = {
        batch_id: join_path(output_dir, str(batch_id))
        for (batch_id,) in indexed_items.select(batch_expr).distinct().collect()
    }
    for batch_id, path in paths.items():
        with scratch_tables(spark):
            hits = _search_batch(
                texts, indexed_items.filter(batch_expr == batch_id), top_k, scoring
            )
            save_table(
                get_top_n_rows(
                    hits,
                    ["item"],
                    [F.desc("score"), F.asc_nulls_last("doc_id")],
                    top_k,
                    "rank",
                ),
                path,
            )
    ranked = spark.read.schema(f"{_HITS_SCHEMA}, rank int").parquet(
        *map(literal_path, paths.values())
    )
    return ranked.join(indexed_items, "item").select(
        "item_id", "rank", "doc_id", "score"
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, as candidates for paraphrased contamination."""
    return search(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def _assign_item_offsets(items: DataFrame) -> DataFrame:
    """Merge the texts of each ``item_id`` and add its cumulative byte offset as the surrogate key ``item``."""
    texts = items.groupBy("item_id").agg(
        F.array_join(F.collect_set("text"), " ").alias("text")
    )
    size_bytes = F.octet_length("text") + 1
    with_end_offsets = running_sum(
        texts.withColumn("all", F.lit(0)), ["all"], ["item_id"], size_bytes, "end"
    )
    return with_end_offsets.select(
        "item_id", "text", (F.col("end") - size_bytes).alias("item")
    )


def _terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.DictionaryArray]]:
    """Tokenize ``texts`` in chunks, yielding each term's row index and the dictionary-encoded terms."""
    for chunk in iter_chunks(texts, separator_pattern(NOT_ALPHANUMERIC)):
        words = Words.of(chunk.texts, NOT_ALPHANUMERIC)
        offsets = np.append(
            np.column_stack([words.starts, words.ends]), len(words.folded)
        )
        terms = to_binary_array(offsets, words.folded).take(
            2 * np.arange(len(words.starts))
        )
        yield np.repeat(
            np.arange(chunk.rows.start, chunk.rows.stop), words.counts
        ), terms.dictionary_encode()


def _search_batch(
    texts: DataFrame, items: DataFrame, top_k: int, scoring: Bm25
) -> DataFrame:
    """Return each partition's ``top_k`` documents for every item in the batch."""

    def explode_terms(batch: pa.RecordBatch) -> Columns:
        row_indices, term_chunks = zip(*_terms(batch["text"]))
        terms = pa.concat_arrays([chunk.dictionary_decode() for chunk in term_chunks])
        return {"item": batch["item"].take(np.concatenate(row_indices)), "term": terms}

    occurrences = flat_map_texts(
        items.select("item", "text"), explode_terms, "item bigint, term binary"
    )
    term_counts = occurrences.groupBy("item", "term").count().toArrow()
    encoded_terms = term_counts["term"].combine_chunks().dictionary_encode()
    postings = materialize(_build_postings(texts, encoded_terms.dictionary))
    n_documents, n_terms = postings.agg(
        F.count("*"), F.zeroifnull(F.sum("n_terms"))
    ).first()
    doc_freqs = (
        postings.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )

    term_weights = np.zeros(len(encoded_terms.dictionary), np.int64)
    term_ids = encoded_terms.indices.to_numpy()
    idf_ratio = (2 * n_documents + 2) / (2 * doc_freqs["count"].to_numpy() + 1)
    term_weights[doc_freqs["term"].to_numpy()] = np.floor(1000 * np.log(idf_ratio))
    item_keys, item_indices = np.unique(
        term_counts["item"].to_numpy(), return_inverse=True
    )
    weights = term_weights[term_ids] * term_counts["count"].to_numpy()
    if np.bincount(item_indices, weights).max(initial=0) >= 2 ** (63 - IMPACT_BITS):
        raise ConfigurationError(
            "An item is so long that its scores may not fit 64 bits."
        )
    tiles = build_item_tiles(
        item_indices[weights > 0], term_ids[weights > 0], weights[weights > 0]
    )

    # Use decimal arithmetic: on a very large corpus the product overflows 64 bits, although the quotient fits.
    norm = F.expr(
        f"{100 - scoring.b} + ({scoring.b * n_documents}BD * n_terms) div {max(n_terms, 1)}"
    )
    matching_docs = postings.filter(F.size("terms") > 0).select(
        "doc_id", norm.alias("norm"), "terms", "counts"
    )
    return _top_k_per_partition(
        matching_docs,
        [tile._replace(items=item_keys[tile.items]) for tile in tiles],
        top_k,
        scoring.k1,
    )


def _build_postings(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return the length (``n_terms``), in-vocabulary ``terms`` and their ``counts`` for each document with terms."""
    get_term_index = cache_per_worker(
        texts.sparkSession,
        lambda vocab: dict(zip(vocab.to_pylist(), range(len(vocab)))),
        vocabulary,
    )

    def count_terms(batch: pa.RecordBatch) -> Columns:
        lengths = np.zeros(len(batch), np.int64)
        chunk_counts = []
        for row_indices, encoded_terms in _terms(batch["text"]):
            distinct_terms = encoded_terms.dictionary.to_numpy(zero_copy_only=False)
            term_ids = np.fromiter(
                map(get_term_index().get, distinct_terms, repeat(-1)), np.int64
            )[encoded_terms.indices.to_numpy()]
            lengths += np.bincount(row_indices, minlength=len(batch))
            chunk_counts.append(
                np.unique(
                    (row_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
                )
            )
        keys, counts = map(np.concatenate, zip(*chunk_counts))
        keys, key_indices = np.unique(keys, return_inverse=True)
        offsets = np.searchsorted(keys >> 32, np.arange(len(batch) + 1))
        flat_cols = {
            "terms": keys & 0xFFFFFFFF,
            "counts": np.bincount(key_indices, counts),
        }
        list_cols = {
            name: lists(offsets, values.astype(np.int32))
            for name, values in flat_cols.items()
        }
        return {"doc_id": batch["doc_id"], "n_terms": lengths} | list_cols

    output_schema = "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>"
    return flat_map_texts(texts, count_terms, output_schema).filter("n_terms > 0")


def _top_k_per_partition(
    postings: DataFrame, tiles: list[ItemTile], top_k: int, k1: int
) -> DataFrame:
    get_tiles = cache_per_worker(postings.sparkSession, list, tiles)

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_accumulators = [
            (tile, TopKAccumulator(len(tile.items), top_k, n_tie_breakers=2))
            for tile in get_tiles()
        ]
        for batch in batches:
            for start in range(0, len(batch), _DOCUMENTS_PER_TILE):
                rows = batch.slice(start, _DOCUMENTS_PER_TILE)
                impacts, ids = _impacts(rows, k1), rows["doc_id"]
                tie_breakers = np.vstack(
                    [
                        ids.is_null().to_numpy(zero_copy_only=False),
                        ids.fill_null(0).to_numpy(),
                    ]
                )
                for tile, accumulator in tile_accumulators:
                    accumulator.offer(impacts.scores(tile), tie_breakers)
        for tile, accumulator in tile_accumulators:
            item_indices, negated_scores, is_null_id, ids = accumulator.entries
            doc_ids = pa.array(ids, mask=is_null_id == 1)
            yield pa.record_batch(
                {
                    "item": tile.items[item_indices],
                    "doc_id": doc_ids,
                    "score": -negated_scores,
                }
            )

    return postings.mapInArrow(rank_partition, _HITS_SCHEMA)


def _impacts(postings: pa.RecordBatch, k1: int) -> DocumentTile:
    term_ids, offsets = unpack_lists(postings["terms"])
    term_freqs, (doc_indices, _) = unpack_lists(postings["counts"])[0].astype(
        np.int64
    ), ragged(np.diff(offsets))
    impacts = (
        10**9
        * term_freqs
        // (1000 * term_freqs + k1 * postings["norm"].to_numpy()[doc_indices])
    )
    return DocumentTile(len(postings), doc_indices, term_ids, impacts)
