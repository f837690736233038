"""Incremental, reversible deduplication of lines across documents.

A ledger tracks which documents reference each line, along with an exact reference count table. Lines
with two or more references are also indexed in sharded cuckoo filters: a line is added to its filter when its
count reaches two and removed when it drops to one. Deduplication probes the filters first, so only the few
candidate duplicates are looked up in the exact table. Texts are never stored or modified, so after a
document is deleted, the next document containing its lines retains them again.
"""

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.arrays import ragged
from feedgate.llm.columns import let, temp_column_name, with_struct_fields
from feedgate.llm.corpus import read_corpus_table, with_text
from feedgate.llm.cuckoo import CuckooFilter
from feedgate.llm.journal import SNAPSHOT_INTERVAL, CommitLog
from feedgate.llm.tasks import Columns, flat_map_texts, cache_per_worker
from feedgate.llm.words import WHITE_SPACE
from feedgate.operators.skew import salted_join
from feedgate.storage import join_path
from feedgate.workspace import materialize, new_folder_path, save_table, scratch_tables

MIN_KEY_LENGTH = 10
MAX_BROADCAST_BYTES = 64 << 20

_SHARDS = 1024
_SLICE_BYTES = 8 << 20
_KEY_COLUMNS = ["high", "low"]
_KEYS = "high bigint, low bigint"
_LINES_SCHEMA = f"{_KEYS}, doc_id bigint, text_hash bigint, line_no int"
_FILTERS_SCHEMA = "shard int, slots binary"

ShardFilters = dict[int, CuckooFilter]


class LineLedger:
    """Line reference index stored in ``folder``, which need not exist yet. Each commit writes only what changed.

    Texts are split on line feeds; a null or empty text counts as one empty line. A line's key is the 128-bit
    digest of the line after trimming ASCII whitespace and lowercasing A-Z. Normalized lines shorter than
    ``MIN_KEY_LENGTH`` code points are ignored. Rows with the same ``doc_id`` form one document, and rows with
    a null ``doc_id`` are excluded from deduplication. Empty input is a no-op and produces no rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ):
        self._spark = spark
        self._journal = CommitLog(spark, folder, snapshot_every)
        self._max_broadcast_bytes = max_broadcast_bytes

    def insert(self, documents: DataFrame) -> None:
        """Index the documents' lines. Inserts are idempotent; to update a document, delete it first."""
        self._journal.compact_if_due(self._state)
        references = (
            _extract_keyed_lines(documents).select(*_KEY_COLUMNS, "doc_id").distinct()
        )
        with scratch_tables(self._spark), self._journal.commit() as commit_dir:
            new_refs = references.join(
                self._references(), [*_KEY_COLUMNS, "doc_id"], "left_anti"
            )
            added_refs = save_table(new_refs, join_path(commit_dir, "references"))
            deltas = added_refs.groupBy(*_KEY_COLUMNS).agg(
                F.count("*").alias("change"), F.min("doc_id").alias("first")
            )
            self._recount(commit_dir, deltas, F.least("owner", "first"))

    def delete(self, documents: DataFrame) -> None:
        """Remove documents by ``doc_id``; their texts are not required. Unknown IDs are ignored."""
        self._journal.compact_if_due(self._state)
        with scratch_tables(self._spark), self._journal.commit() as commit_dir:
            deleted_ids = save_table(
                documents.select(F.col("doc_id").cast("bigint")).distinct(),
                join_path(commit_dir, "deleted"),
            )
            removed_refs = self._references().join(deleted_ids, "doc_id", "left_semi")
            deltas = materialize(
                removed_refs.groupBy(*_KEY_COLUMNS).agg((-F.count("*")).alias("change"))
            )
            remaining_refs = self._references().join(deleted_ids, "doc_id", "left_anti")
            affected_refs = salted_join(
                remaining_refs, deltas, _KEY_COLUMNS, ["doc_id"], "left_semi"
            )
            new_owners = affected_refs.groupBy(*_KEY_COLUMNS).agg(
                F.min("doc_id").alias("heir")
            )
            self._recount(
                commit_dir, deltas.join(new_owners, _KEY_COLUMNS, "left"), F.col("heir")
            )

    def counts(self) -> DataFrame:
        """Return each referenced key (``high``, ``low``) with its ``n_docs`` and ``owner``, the lowest ``doc_id``."""
        return self._counts().filter("n_docs > 0")

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Add ``n_lines``, ``n_dropped`` and ``kept_text`` columns. ``kept_text`` is null for a null text.

        Lines whose key occurs in two or more indexed documents are dropped from every document but the key's owner.
        """
        doc_id_col, text_hash_col, dropped_col = (
            temp_column_name(label) for label in ("doc_id", "text_hash", "dropped")
        )
        path = new_folder_path(self._spark, "dropped-lines")
        with scratch_tables(self._spark):
            candidates = materialize(self._suspects(documents))
            shared_keys = materialize(
                self._counts(candidates.select(*_KEY_COLUMNS).distinct()).filter(
                    "n_docs > 1"
                )
            )
            duplicates = salted_join(
                candidates, shared_keys, _KEY_COLUMNS, ["doc_id"]
            ).filter("doc_id != owner")
            duplicates_by_text = duplicates.groupBy("doc_id", "text_hash").agg(
                F.collect_set("line_no")
            )
            lines_to_drop = save_table(
                duplicates_by_text.toDF(doc_id_col, text_hash_col, dropped_col), path
            )
        join_condition = (F.col("doc_id") == F.col(doc_id_col)) & (
            F.xxhash64("text") == F.col(text_hash_col)
        )

        def build_result(lines: Column) -> Column:
            kept_indices = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), F.col(dropped_col)
            )
            kept_text = F.array_join(
                F.transform(kept_indices, lambda i: lines[i]), "\n"
            )
            return F.struct(
                F.size(lines).cast("bigint").alias("n_lines"),
                F.zeroifnull(F.array_size(dropped_col))
                .cast("bigint")
                .alias("n_dropped"),
                F.when(F.col(dropped_col).isNull(), F.col("text"))
                .otherwise(kept_text)
                .alias("kept_text"),
            )

        result_struct = let(F.split(F.coalesce("text", F.lit("")), "\n"), build_result)
        # The table of lines to drop grows with the corpus, so use a sort-merge join at every size.
        joined = documents.join(lines_to_drop.hint("merge"), join_condition, "left")
        return with_struct_fields(joined, result_struct).drop(
            doc_id_col, text_hash_col, dropped_col
        )

    def _state(self) -> dict[str, DataFrame]:
        return {
            "references": self._references(),
            "counts": self.counts(),
            "filters": self._filters(),
        }

    def _references(self) -> DataFrame:
        added_refs = self._journal.read("references", f"{_KEYS}, doc_id bigint")
        tombstones = self._journal.read("deleted", "doc_id bigint").toDF(
            "deleted_id", "deleted_in"
        )
        is_deleted_later = (F.col("doc_id") == F.col("deleted_id")) & (
            F.col("deleted_in") > F.col("commit")
        )
        return added_refs.join(tombstones, is_deleted_later, "left_anti").drop("commit")

    def _counts(
        self, keys: DataFrame | None = None, commits: list[str] | None = None
    ) -> DataFrame:
        rows = self._journal.read(
            "counts", f"{_KEYS}, n_docs bigint, owner bigint", commits
        )
        rows = rows if keys is None else rows.join(keys, _KEY_COLUMNS, "left_semi")
        return rows.groupBy(*_KEY_COLUMNS).agg(
            *(F.max_by(name, "commit").alias(name) for name in ("n_docs", "owner"))
        )

    def _filters(self) -> DataFrame:
        rows = self._journal.read("filters", _FILTERS_SCHEMA)
        latest_commits = rows.groupBy("shard").agg(F.max("commit").alias("commit"))
        return rows.join(latest_commits, ["shard", "commit"], "left_semi").drop(
            "commit"
        )

    def _recount(self, commit_dir: str, deltas: DataFrame, owner: Column) -> None:
        """Write updated counts for changed keys, and filters for shards where a key became or stopped being shared."""
        previous_count = F.zeroifnull("n_docs")
        updated_counts = deltas.join(
            self._counts(deltas.select(*_KEY_COLUMNS)), _KEY_COLUMNS, "left"
        ).select(
            *_KEY_COLUMNS,
            (previous_count + F.col("change")).alias("n_docs"),
            owner.alias("owner"),
            (previous_count > 1).alias("was_shared"),
        )
        transitions = save_table(
            updated_counts, join_path(commit_dir, "counts")
        ).filter("was_shared != (n_docs > 1)")
        filters = (
            _group_by_shard(transitions)
            .cogroup(self._filters().groupBy("shard"))
            .applyInArrow(_update_filter, _FILTERS_SCHEMA)
        )
        filters = materialize(filters)
        full_shards = filters.filter("slots IS NULL").select("shard")
        if not full_shards.isEmpty():
            shared_keys = self._counts(
                commits=[*self._journal.commits(), commit_dir]
            ).filter("n_docs > 1")
            rebuild_keys = shared_keys.join(
                full_shards, _shard_id() == F.col("shard"), "left_semi"
            )
            filters = filters.filter("slots IS NOT NULL").union(
                _group_by_shard(rebuild_keys).applyInArrow(
                    _build_filter, _FILTERS_SCHEMA
                )
            )
        save_table(filters, join_path(commit_dir, "filters"))

    def _suspects(self, documents: DataFrame) -> DataFrame:
        """Return candidate duplicate lines. Broadcast the filters if they are small; otherwise shuffle keys by shard."""
        filters = self._filters()
        if (
            filters.agg(F.zeroifnull(F.sum(F.length("slots")))).first()[0]
            <= self._max_broadcast_bytes
        ):
            return _extract_keyed_lines(
                documents,
                cache_per_worker(self._spark, _load_filters, filters.toArrow()),
            )
        lines = materialize(_extract_keyed_lines(documents))
        candidate_keys = (
            _group_by_shard(lines.select(*_KEY_COLUMNS).distinct())
            .cogroup(filters.groupBy("shard"))
            .applyInArrow(_probe_filters, _KEYS)
        )
        return salted_join(
            lines, materialize(candidate_keys), _KEY_COLUMNS, ["doc_id"], "left_semi"
        )


def drop_shared_lines(documents: DataFrame, drop_emptied: bool = False) -> DataFrame:
    """Keep each shared line only in the document with the lowest ``doc_id``, preserving the input columns.

    With ``drop_emptied``, also drop documents that lost lines and now contain only whitespace.
    Uses a new :class:`LineLedger`; see that class for edge case handling.
    """
    original_col = temp_column_name("document")
    kept_text_col = temp_column_name("kept")
    deduplicated = _create_ledger(documents).deduplicate(
        documents.select(F.struct("*").alias(original_col), "doc_id", "text")
    )
    # The generator blocks predicate pushdown, which would evaluate the deduplication twice per text.
    deduplicated = deduplicated.select(
        original_col, F.inline(F.array(F.struct("n_dropped", "kept_text")))
    )
    if drop_emptied:
        deduplicated = deduplicated.filter(
            (F.col("n_dropped") == 0) | F.col("kept_text").rlike(r"\S")
        )
    return with_text(
        deduplicated.select(
            f"{original_col}.*", F.col("kept_text").alias(kept_text_col)
        ),
        F.col(kept_text_col),
    ).drop(kept_text_col)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, number of duplicate lines dropped, and SHA-256 of the remaining text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    digest = F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256")
    return (
        _create_ledger(documents)
        .deduplicate(documents)
        .select("doc_id", "n_lines", "n_dropped", digest)
    )


def _create_ledger(documents: DataFrame) -> LineLedger:
    ledger = LineLedger(
        documents.sparkSession, new_folder_path(documents.sparkSession, "line-ledger")
    )
    ledger.insert(documents)
    return ledger


def _extract_keyed_lines(
    documents: DataFrame, filters: Callable[[], ShardFilters] | None = None
) -> DataFrame:
    """Return one row per line long enough to have a key, restricted to lines matching ``filters`` if given."""

    def extract_lines(batch: pa.RecordBatch) -> Columns:
        lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
        trimmed = pc.ascii_trim(lines.flatten(), WHITE_SPACE.decode())
        is_long_enough = pc.greater_equal(
            pc.utf8_length(trimmed), MIN_KEY_LENGTH
        ).to_numpy(zero_copy_only=False)
        normalized = (
            pc.ascii_lower(trimmed.filter(is_long_enough))
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        digests = b"".join(
            hashlib.blake2b(line, digest_size=16).digest() for line in normalized
        )
        high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
        mask = (
            _might_contain(filters(), high, low)
            if filters
            else np.ones(len(high), bool)
        )
        row_idx, line_no = (
            values[is_long_enough][mask]
            for values in ragged(lines.value_lengths().to_numpy())
        )
        id_columns = {
            name: batch[name].take(row_idx) for name in ("doc_id", "text_hash")
        }
        return {"high": high[mask], "low": low[mask], "line_no": line_no} | id_columns

    documents_with_id = documents.select(
        "doc_id", "text", F.xxhash64("text").alias("text_hash")
    ).filter("doc_id IS NOT NULL")
    return flat_map_texts(documents_with_id, extract_lines, _LINES_SCHEMA, _SLICE_BYTES)


def _shard_id() -> Column:
    """Derive the shard ID from key bits that the cuckoo filters do not use."""
    return F.shiftright("low", 16).bitwiseAND(_SHARDS - 1).cast("int")


def _group_by_shard(keys: DataFrame):
    return keys.withColumn("shard", _shard_id()).groupBy("shard")


def _get_key_arrays(keys: pa.Table) -> list[np.ndarray]:
    return [keys[name].to_numpy() for name in _KEY_COLUMNS]


def _load_filters(rows: pa.Table) -> ShardFilters:
    return {row["shard"]: CuckooFilter(row["slots"]) for row in rows.to_pylist()}


def _might_contain(
    filters: ShardFilters, high: np.ndarray, low: np.ndarray
) -> np.ndarray:
    shards = (low >> 16) & (_SHARDS - 1)
    order = np.argsort(shards)
    unique_shards, starts = np.unique(shards[order], return_index=True)
    mask = np.zeros(len(high), bool)
    for shard, indices in zip(unique_shards.tolist(), np.split(order, starts[1:])):
        if shard in filters:
            mask[indices] = filters[shard].contains(high[indices], low[indices])
    return mask


def _probe_filters(keys: pa.Table, filters: pa.Table) -> pa.Table:
    return keys.select(_KEY_COLUMNS).filter(
        _might_contain(_load_filters(filters), *_get_key_arrays(keys))
    )


def _build_filter_row(keys: pa.Table, slots: bytes | None) -> pa.Table:
    return pa.table(
        {"shard": keys["shard"][:1], "slots": pa.array([slots], pa.binary())}
    )


def _build_filter(keys: pa.Table) -> pa.Table:
    return _build_filter_row(keys, CuckooFilter.of(*_get_key_arrays(keys)).to_bytes())


def _update_filter(transitions: pa.Table, filters: pa.Table) -> pa.Table:
    """Return the shard's updated filter: no row if it is unchanged, or null ``slots`` if it overflowed."""
    if not len(transitions):
        return filters[:0]
    if not len(filters):
        return _build_filter(transitions)
    cuckoo_filter = CuckooFilter(filters["slots"][0].as_py())
    cuckoo_filter.remove(
        *_get_key_arrays(transitions.filter(transitions["was_shared"]))
    )
    all_added = cuckoo_filter.add(
        *_get_key_arrays(transitions.filter(pc.invert(transitions["was_shared"])))
    )
    return _build_filter_row(
        transitions, cuckoo_filter.to_bytes() if all_added else None
    )
