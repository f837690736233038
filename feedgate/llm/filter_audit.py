"""Audit document filter interactions: removals under every ordering, unique failures, and losses by label.

Each text is read once and each filter is evaluated once. Whether a document passes a step depends only on the set
of filters it fails, so documents are aggregated by failure bitmask and every ordering is derived from those counts.
"""

import json
from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgate.errors import ConfigurationError
from feedgate.llm.columns import temp_column_name, with_struct_fields
from feedgate.llm.corpus import read_corpus_table
from feedgate.llm.tasks import sliced_udf
from feedgate.llm.transducer import (
    WINDOW_BYTES,
    compute_text_stats,
    build_transition_table,
)
from feedgate.operators.skew import salted_join
from feedgate.workspace import materialize

SYMBOLS = "#$%&*|"
# Seven filters already produce 35,280 steps across all permutations.
MAX_FILTERS = 7

_STATISTICS_SCHEMA = "n_words bigint, n_distinct_words bigint, n_code_points bigint, n_capitals bigint, n_symbols bigint"
_STEPS_SCHEMA = "array<struct<filter_order: string, step: int, filter_name: string, own: int, earlier: int>>"


def with_text_statistics(documents: DataFrame, symbols: str = SYMBOLS) -> DataFrame:
    """Add ``n_words``, ``n_distinct_words``, ``n_code_points``, ``n_capitals`` (A-Z) and ``n_symbols``.

    Words are split on ASCII whitespace and are case-sensitive. ``symbols`` must be ASCII. Null text is treated as
    empty, with all counts 0. Long texts are processed in windows; apart from two copies of the text, memory scales
    only with its distinct words. Rows are processed independently of their ids, and empty input returns no rows.
    """
    if not symbols.isascii() or " " in symbols:
        raise ConfigurationError(
            "Symbols must be ASCII characters other than the space."
        )
    transitions = build_transition_table(symbols.encode())
    stats = sliced_udf(
        lambda texts: compute_text_stats(texts, transitions),
        _STATISTICS_SCHEMA,
        F.col("text"),
        limit=WINDOW_BYTES // 2,
    )
    return with_struct_fields(documents, stats)


def profile_documents(documents: DataFrame, symbols: str = SYMBOLS) -> DataFrame:
    """Replace the text with the :func:`with_text_statistics` columns and flag exact duplicates.

    ``is_copy`` is true if a row with a smaller id has the same text. Texts are compared by SHA-256, with null
    treated as empty. Rows tied on the minimum id are not flagged. Rows with a null id are never flagged and never
    cause another row to be flagged.
    """
    digest_col = temp_column_name("digest")
    min_id_col = temp_column_name("first")
    hashed_df = documents.withColumn(
        digest_col, F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    )
    profiles_df = materialize(with_text_statistics(hashed_df, symbols).drop("text"))
    id_range_df = profiles_df.groupBy(digest_col).agg(
        F.min("doc_id").alias(min_id_col), F.max("doc_id").alias("last")
    )
    duplicates_df = materialize(
        id_range_df.filter(F.col(min_id_col) < F.col("last")).drop("last")
    )
    joined_df = salted_join(
        profiles_df, duplicates_df, [digest_col], ["doc_id"], "left"
    )
    return joined_df.withColumn(
        "is_copy", F.coalesce(F.col("doc_id") > F.col(min_id_col), F.lit(False))
    ).drop(digest_col, min_id_col)


def audit_filters(
    df: DataFrame,
    filters: Mapping[str, Column],
    group_key: Column,
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and ``step`` for every filter ordering, including zero counts.

    ``part`` holds the value of ``group_key``. ``filters`` maps each filter's one-letter name to the condition that
    removes a row; a null condition passes. The count columns are:

    - ``kept``, ``removed``: rows remaining after the step, and rows removed by it;
    - ``redundant``: rows that fail the step's filter but were removed by an earlier step;
    - ``unique_fails``: rows that fail only the step's filter;
    - one column per name in ``losses``: removed rows that match its condition;
    - ``shapley``: the filter's removals summed over all orderings. Divide by their number to get the Shapley value.

    ``filter_name`` is the last column. A null key forms its own group, duplicate rows are all counted, and empty
    input returns no rows.
    """
    if not 0 < len(filters) <= MAX_FILTERS or any(len(name) != 1 for name in filters):
        raise ConfigurationError(
            f"Give 1 to {MAX_FILTERS} filters, each named by one letter."
        )
    losses = losses or {}
    filter_bits = {name: 1 << i for i, name in enumerate(filters)}
    failure_mask = sum(
        F.when(condition, filter_bits[name]).otherwise(0)
        for name, condition in filters.items()
    )
    loss_flags = [
        condition.alias(f"loss_{i}") for i, condition in enumerate(losses.values())
    ]
    flagged_df = df.select(
        group_key.alias("part"), failure_mask.alias("failed"), *loss_flags
    )
    loss_cols = flagged_df.columns[2:]
    counts_df = flagged_df.groupBy("part", "failed").agg(
        F.count("*").alias("n"), *(F.count_if(c).alias(c) for c in loss_cols)
    )

    def sum_if(condition: str, column: str = "n") -> Column:
        return F.expr(f"sum(if({condition}, {column}, 0))")

    is_removed = "failed & own != 0 AND failed & earlier = 0"
    per_step_df = (
        counts_df.select("*", F.inline(_steps(filter_bits)))
        .groupBy("part", "filter_order", "step", "filter_name")
        .agg(
            sum_if("failed & (earlier | own) = 0").alias("kept"),
            sum_if(is_removed).alias("removed"),
            sum_if("failed & own != 0 AND failed & earlier != 0").alias("redundant"),
            sum_if("failed = own").alias("unique_fails"),
            *(
                sum_if(is_removed, column).alias(name)
                for name, column in zip(losses, loss_cols)
            ),
        )
    )
    shapley = (
        F.sum("removed")
        .over(Window.partitionBy("part", "filter_name"))
        .alias("shapley")
    )
    return per_step_df.select(F.expr("* EXCEPT (filter_name)"), shapley, "filter_name")


def standard_filters() -> dict[str, Column]:
    """Return the standard removal conditions for the output of :func:`profile_documents`.

    A: too short; B: repetitive; C: excessive uppercase; D: contains markup symbols; E: exact duplicate.
    """
    return {
        "A": F.expr("n_words < 100"),
        "B": F.expr("100 * n_distinct_words < 80 * n_words"),
        "C": F.expr("100 * n_capitals > 10 * n_code_points"),
        "D": F.expr("n_symbols > 0"),
        "E": F.col("is_copy"),
    }


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the standard filters per language, counting the good and toxic documents removed at each step.

    A null language is treated as an empty string. A document with multiple labels counts as good or toxic if any
    label marks it as such.
    """
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    label_flags_df = labels.groupBy("doc_id").agg(
        F.expr("any(quality = 1) AS is_good"), F.expr("any(toxic = 1) AS is_toxic")
    )
    profiles_df = materialize(
        profile_documents(documents.select("doc_id", "text", "lang"))
    )
    labelled_df = salted_join(
        profiles_df,
        materialize(label_flags_df),
        ["doc_id"],
        profiles_df.columns,
        "left",
    )
    losses = {"good_lost": F.col("is_good"), "toxic_lost": F.col("is_toxic")}
    return audit_filters(
        labelled_df, standard_filters(), F.coalesce("lang", F.lit("")), losses
    )


def _steps(filter_bits: Mapping[str, int]) -> Column:
    """Build an array of all steps of all orderings, with bitmasks for each step's ``own`` and ``earlier`` filters."""
    steps = [
        {"filter_order": order, "step": i + 1, "filter_name": name}
        | {"own": filter_bits[name], "earlier": sum(map(filter_bits.get, order[:i]))}
        for order in map("".join, permutations(filter_bits))
        for i, name in enumerate(order)
    ]
    return F.from_json(F.lit(json.dumps(steps)), _STEPS_SCHEMA)
