"""Exact near-duplicate clustering: a Jaccard self-join on word shingles using PartEnum signatures.

1. Documents with identical shingle sets are linked up front, and only the one with the lowest id is kept.
2. Documents that share a signature form a bucket. Each document is pruned from its largest buckets, as far as
   the minimum overlap of similar sets allows, which removes candidates that only share boilerplate.
3. Each remaining document is assigned an *anchor*, the lowest id within two bucket hops. An anchor's documents
   are compared exactly in blocks that share a few representatives, so a group of any size merges in linear time.
4. Buckets that still span several components and blocks mostly hold variants of one template. Their documents
   are delta-encoded against that template, so that a block holds many thousands, and compared again.
5. Buckets that are still unresolved after merging components are resolved by comparing pairs of blocks.

Document pairs are never materialized, no task receives more than two blocks, and no link is missed.
"""

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgate.errors import ConfigurationError
from feedgate.functions.columns import quoted
from feedgate.llm.arrays import lists, mix, segment_sums, unpack_lists
from feedgate.llm.columns import temp_column_name
from feedgate.llm.components import connected_components
from feedgate.llm.corpus import read_corpus_table
from feedgate.llm.hot_keys import COUNT_EXPR, skew_join
from feedgate.llm.shingle_sets import (
    BAND_MASK,
    PartEnum,
    cluster_block,
    build_shingle_sets,
)
from feedgate.llm.tasks import Columns, flat_map_texts
from feedgate.operators.ranking import get_top_n_rows
from feedgate.operators.skew import salted_join
from feedgate.workspace import materialize, new_folder_path, save_table, scratch_tables

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_SHINGLES = 500_000

# Fixed per-document weight added to its shingle or difference count, which also bounds the rows per block.
_SET_WEIGHT, _DIFFERENCES_WEIGHT = 4000, 8
_REPRESENTATIVES_PER_ANCHOR = 16
# Signatures are the largest shuffle. Processing them in sequential passes reduces peak disk usage.
_PASSES = 2
_DIGEST_COLUMNS = ["digest_a", "digest_b"]
_SIGNATURES_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest_a bigint, digest_b bigint, is_own_band boolean, "
    "overlap int, signatures array<bigint>"
)


def similar_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the lowest id in its component).

    Text is split on ASCII whitespace and A-Z is lowercased. A document's shingle set holds its distinct n-grams
    of ``shingle_words`` words; a shorter document is a single shingle. Two documents are linked if the Jaccard
    similarity of their sets is at least ``threshold``. Shingles are identified by 64-bit hashes.

    Texts that are null or have no words are never linked. Rows with the same id are each compared and returned,
    and belong to one component. Rows with a null id are not compared and get a null component.
    A task holds one full text or two blocks in memory at a time. Empty input returns no rows.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ConfigurationError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word."
        )
    spark = documents.sparkSession
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    output_path = new_folder_path(spark, "similar-groups")
    with scratch_tables(spark):
        signatures = materialize(
            _compute_signatures(texts, shingle_words, exact_threshold)
        )
        digests = signatures.filter("is_own_band").select(
            "doc_id", "n_shingles", *_DIGEST_COLUMNS
        )
        duplicates = _find_exact_duplicates(digests)
        members = _find_bucket_members(
            signatures,
            digests.join(duplicates, ["doc_id", *_DIGEST_COLUMNS], "left_anti").select(
                "doc_id"
            ),
        )
        members = _assign_anchors(members)
        comparer = _Comparer(
            materialize(_build_candidates(texts, members, shingle_words)),
            exact_threshold,
            block_shingles,
        )
        components = connected_components(
            comparer.within_blocks().union(duplicates.select("doc_id", "first"))
        )
        components = _finalize_components(comparer, members, components)
        component_id = F.coalesce("component_id", "doc_id").alias("component_id")
        return save_table(
            digests.join(components, "doc_id", "left").select(
                "doc_id", "n_shingles", component_id
            ),
            output_path,
        )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Deduplicate ``documents``, keeping the row with the lowest id in each group from :func:`similar_groups`.

    If several rows have that id, the one with the longest text is kept. Rows with a null id are always kept.
    """
    columns = list(map(quoted, documents.columns))
    rank_col = temp_column_name("rank")
    groups = similar_groups(documents, **options).filter("doc_id IS NOT NULL")
    grouped_by_id = groups.groupBy(
        F.col("doc_id").cast(documents.schema["doc_id"].dataType).alias("doc_id"),
        "component_id",
    )
    affected_ids = materialize(
        grouped_by_id.count().filter("doc_id != component_id OR count > 1")
    )
    unaffected_rows = salted_join(
        documents, affected_ids, ["doc_id"], ["text"], "left_anti"
    ).select(*columns)
    repeated_ids = affected_ids.filter("doc_id = component_id")
    if repeated_ids.isEmpty():
        return unaffected_rows
    repeated_rows = salted_join(
        documents, repeated_ids, ["doc_id"], ["text"], "left_semi"
    )
    longest_rows = get_top_n_rows(
        repeated_rows, ["doc_id"], [F.octet_length("text").desc(), "text"], 1, rank_col
    )
    return unaffected_rows.union(longest_rows.select(*columns))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return similar_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def _compute_signatures(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute PartEnum signatures, with one row per document and applicable size band."""
    scheme = PartEnum(threshold)

    def compute_batch_signatures(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = build_shingle_sets(batch["text"], shingle_words)
        set_indices, signatures, signature_offsets, overlaps = zip(
            *scheme.sign(shingles, offsets)
        )
        row_indices = np.concatenate(set_indices)
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "n_shingles": np.diff(offsets)[row_indices],
            "digest_a": segment_sums(shingles, offsets).view(np.int64)[row_indices],
            "digest_b": segment_sums(mix(shingles), offsets).view(np.int64)[
                row_indices
            ],
            "is_own_band": np.arange(len(row_indices)) < len(batch),
            "overlap": np.concatenate(overlaps),
            "signatures": pa.concat_arrays(
                list(map(lists, signature_offsets, signatures))
            ),
        }

    return flat_map_texts(texts, compute_batch_signatures, _SIGNATURES_SCHEMA)


def _find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Return documents with the same shingle set as a lower id, with the lowest such id as ``first``."""
    digests = digests.filter("n_shingles > 0").drop("n_shingles")
    return materialize(
        _with_first_doc_id(digests, _DIGEST_COLUMNS).filter("doc_id > first")
    )


def _with_first_doc_id(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep rows whose key is shared by several documents, adding the key's lowest ``doc_id`` as ``first``."""
    id_ranges = df.groupBy(*keys).agg(
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
        F.expr(COUNT_EXPR),
    )
    return skew_join(df, id_ranges.filter("first < last").drop("last"), keys).drop(
        "count"
    )


def _find_bucket_members(
    signatures: DataFrame, deduplicated_ids: DataFrame
) -> DataFrame:
    """Return (signature, doc_id, first) memberships such that every pair of similar documents shares a bucket.

    Similar documents share at least ``overlap`` signatures. Each can therefore be pruned from its ``overlap - 1``
    largest buckets, and both remain in the smallest one they share. Only ``deduplicated_ids`` become members;
    exact duplicates are filtered out late, when few signatures remain to be shuffled.
    """
    entries = signatures.filter("doc_id IS NOT NULL").select(
        "doc_id", "overlap", F.explode("signatures").alias("signature")
    )
    shared = [
        _find_shared_signatures(
            entries.filter(f"pmod(signature >> 8, {_PASSES}) = {part}")
        )
        for part in range(_PASSES)
    ]
    band = F.col("signature").bitwiseAND(BAND_MASK)
    size_rank = F.dense_rank().over(
        Window.partitionBy("doc_id", band).orderBy(F.desc("count"), "signature")
    )
    ranked = (
        reduce(DataFrame.union, shared)
        .join(deduplicated_ids, "doc_id", "left_semi")
        .withColumn("crowding", size_rank)
    )
    members = materialize(
        ranked.filter("crowding >= overlap").select("signature", "doc_id")
    )
    return materialize(_with_first_doc_id(members, ["signature"]))


def _find_shared_signatures(entries: DataFrame) -> DataFrame:
    """Return the small subset of entries whose signature occurs more than once, with its ``count``."""
    return materialize(
        skew_join(
            entries,
            entries.groupBy("signature").count().filter("count > 1"),
            ["signature"],
        )
    )


def _assign_anchors(members: DataFrame) -> DataFrame:
    """Add each bucket's ``anchor`` to its members.

    Two hops give near-duplicates the same anchor without chaining unrelated documents into one giant group.
    """
    min_neighbors = members.groupBy("doc_id").agg(F.min("first").alias("nearest"))
    buckets = (
        members.join(min_neighbors, "doc_id")
        .groupBy("signature")
        .agg(F.min("nearest").alias("anchor"), F.expr(COUNT_EXPR))
    )
    return materialize(
        skew_join(members, buckets, ["signature"]).select(
            "signature", "doc_id", "anchor"
        )
    )


def _build_candidates(
    texts: DataFrame, members: DataFrame, shingle_words: int
) -> DataFrame:
    """Return every document that is in a bucket, with its lowest anchor and its full shingle set."""

    def add_shingle_sets(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = build_shingle_sets(batch["text"], shingle_words)
        set_cols = {
            "size": np.diff(offsets),
            "shingles": lists(offsets, shingles.view(np.int64)),
        }
        return {
            "doc_id": batch["doc_id"],
            "anchor": batch["anchor"],
            "weight": set_cols["size"] + _SET_WEIGHT,
        } | set_cols

    output_schema = "doc_id bigint, anchor bigint, weight bigint, size bigint, shingles array<bigint>"
    anchors = members.groupBy("doc_id").agg(F.min("anchor").alias("anchor"))
    # The anchors table grows with the corpus, so use a sort-merge join regardless of input size.
    return flat_map_texts(
        texts.join(anchors.hint("merge"), "doc_id"), add_shingle_sets, output_schema
    )


def _finalize_components(
    comparer: "_Comparer", members: DataFrame, components: DataFrame
) -> DataFrame:
    """Update the components with any links missed by the within-block comparison of full shingle sets."""
    members = _filter_unresolved_buckets(
        members,
        _with_components(comparer.blocks, components).drop("anchor"),
        ["doc_id"],
    )
    if members.isEmpty():
        return components
    delta_comparer = comparer.cut_down(members.select("anchor", "doc_id").distinct())
    components = connected_components(components.union(delta_comparer.within_blocks()))
    multi_block_docs = delta_comparer.blocks.filter("n_slices > 1")
    if multi_block_docs.isEmpty():
        return components
    members = _filter_unresolved_buckets(
        members, _with_components(multi_block_docs, components), ["anchor", "doc_id"]
    )
    return connected_components(
        components.union(delta_comparer.across_blocks(members, components))
    )


def _with_components(documents: DataFrame, components: DataFrame) -> DataFrame:
    labelled = documents.join(components, "doc_id", "left")
    return labelled.withColumn("component", F.coalesce("component_id", "doc_id")).drop(
        "component_id"
    )


def _filter_unresolved_buckets(
    members: DataFrame, assignments: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Keep the members of buckets that span several blocks and components, and so may contain a missed link."""
    is_unresolved = F.expr(
        "min(block) < max(block) AND min(component) < max(component) AS is_open"
    )
    buckets = (
        members.join(materialize(assignments), join_keys)
        .groupBy("signature")
        .agg(is_unresolved, F.expr(COUNT_EXPR))
        .filter("is_open")
    )
    return materialize(
        skew_join(members, buckets, ["signature"]).select(*members.columns)
    )


def _sample_representatives(documents: DataFrame) -> DataFrame:
    """Sample a few documents per anchor, deterministically by a hash of their ids."""
    return get_top_n_rows(
        documents, ["anchor"], [F.hash("doc_id"), "doc_id"], _REPRESENTATIVES_PER_ANCHOR
    ).select("anchor", "doc_id")


class _Comparer:
    """Compares sets exactly, in tiles of one or two blocks of the same anchor, and returns spanning edges.

    ``shingle_sets`` has the columns ``anchor``, ``doc_id``, ``weight``, ``size`` (of the full set) and
    ``shingles``, which holds either the set itself or its symmetric difference from the anchor's template.
    """

    def __init__(
        self, shingle_sets: DataFrame, threshold: Fraction, block_shingles: int
    ):
        self._sets = shingle_sets
        self._threshold = threshold
        self._block_shingles = block_shingles
        self.blocks = self._dealt(
            shingle_sets.select("anchor", "doc_id", "weight"), "anchor"
        )

    def cut_down(self, documents: DataFrame) -> "_Comparer":
        """Return a comparer for ``documents`` (anchor, doc_id), delta-encoded against their anchor's template.

        The template consists of the shingles found in a majority of the anchor's representatives.
        """
        documents = materialize(documents)
        shingle_sets = self._sets.select("doc_id", "size", "shingles")
        sampled = _sample_representatives(documents).withColumn(
            "n_envoys", F.count("*").over(Window.partitionBy("anchor"))
        )
        sampled_shingles = sampled.join(shingle_sets, "doc_id").select(
            "anchor", "n_envoys", F.explode("shingles").alias("shingle")
        )
        majority_shingles = (
            sampled_shingles.groupBy(*sampled_shingles.columns)
            .count()
            .filter("2 * count > n_envoys")
        )
        templates = majority_shingles.groupBy("anchor").agg(
            F.collect_list("shingle").alias("template")
        )
        anchor_templates = (
            documents.groupBy("anchor").count().join(templates, "anchor", "left")
        )
        delta_expr = "coalesce(array_except(shingles, template) || array_except(template, shingles), shingles)"
        deltas = skew_join(
            documents.join(shingle_sets, "doc_id"), anchor_templates, ["anchor"]
        ).selectExpr("anchor", "doc_id", "size", f"{delta_expr} AS shingles")
        weighted_deltas = deltas.withColumn(
            "weight", F.size("shingles") + _DIFFERENCES_WEIGHT
        )
        return _Comparer(
            materialize(weighted_deltas), self._threshold, self._block_shingles
        )

    def within_blocks(self) -> DataFrame:
        """Find links within each block. An anchor's representatives are replicated to its blocks to connect them."""
        multi_block_docs = self.blocks.filter("n_slices > 1")
        replicas = (
            multi_block_docs.select("anchor", "block")
            .distinct()
            .join(_sample_representatives(multi_block_docs), "anchor")
        )
        assignments = self.blocks.select(*replicas.columns).union(replicas)
        return self._link(
            assignments.selectExpr(
                "block AS tile", "anchor", "doc_id", "doc_id AS component"
            )
        )

    def across_blocks(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Find links among ``members`` of unresolved buckets by comparing block pairs that may connect components."""
        unresolved = self.blocks.join(
            members, ["anchor", "doc_id"], "left_semi"
        ).select("anchor", "doc_id", "weight")
        unresolved = materialize(_with_components(unresolved, components))
        # A component larger than one block gets its own group ("party"), so its blocks are not compared to each other.
        is_large_component = (F.sum("weight") > self._block_shingles).alias("is_joined")
        component_stats = unresolved.groupBy("anchor", "component").agg(
            is_large_component, F.expr(COUNT_EXPR)
        )
        group_key = F.expr(
            "struct(anchor, is_joined, if(is_joined, component, anchor) AS id)"
        )
        grouped_docs = skew_join(
            unresolved, component_stats, ["anchor", "component"]
        ).withColumn("party", group_key)
        assignments = self._dealt(grouped_docs.drop("count"), "party")
        bucket_groups = members.join(assignments, ["anchor", "doc_id"]).select(
            "signature", "party", "n_slices"
        )
        bucket_groups = materialize(bucket_groups.distinct())
        other_groups = bucket_groups.toDF("signature", "other", "n_other_slices")
        group_pairs = bucket_groups.join(other_groups, "signature").filter(
            "party < other OR (party = other AND NOT party.is_joined)"
        )
        tiles = (
            group_pairs.drop("signature")
            .distinct()
            .withColumn("slice", F.expr("explode(sequence(0L, n_slices - 1))"))
            .withColumn(
                "other_slice",
                F.expr(
                    "explode(sequence(if(party = other, slice, 0L), n_other_slices - 1))"
                ),
            )
            .selectExpr(
                "array_distinct(array(xxhash64(party, slice), xxhash64(other, other_slice))) AS pair"
            )
            .select(F.xxhash64("pair").alias("tile"), F.explode("pair").alias("block"))
        )
        return self._link(tiles.join(assignments, "block"))

    def _dealt(self, documents: DataFrame, key: str) -> DataFrame:
        """Hash-partition the documents of each ``key`` into ``n_slices`` blocks of bounded weight."""
        n_slices = F.ceil(F.sum("weight") / self._block_shingles).alias("n_slices")
        with_slice_counts = skew_join(
            documents, documents.groupBy(key).agg(n_slices, F.expr(COUNT_EXPR)), [key]
        ).drop("count")
        return materialize(
            with_slice_counts.withColumn(
                "block", F.xxhash64(key, F.pmod(F.xxhash64("doc_id"), "n_slices"))
            )
        )

    def _link(self, assignments: DataFrame) -> DataFrame:
        """Compare each tile and return edges between known ``component`` ids, so existing links are not repeated."""
        threshold = self._threshold

        def find_edges(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("component")
            old_ids = tile["component"].to_numpy()
            sizes = tile["size"].to_numpy()
            new_ids = old_ids[
                cluster_block(
                    *unpack_lists(tile["shingles"].combine_chunks()), threshold, sizes
                )
            ]
            edges = np.unique(
                [old_ids[old_ids != new_ids], new_ids[old_ids != new_ids]], axis=1
            )
            return pa.table({"doc_id": edges[0], "linked_id": edges[1]})

        tiles = assignments.select("tile", "anchor", "doc_id", "component").join(
            self._sets, ["anchor", "doc_id"]
        )
        return (
            tiles.drop("anchor", "weight")
            .groupBy("tile")
            .applyInArrow(find_edges, "doc_id bigint, linked_id bigint")
        )
