"""Suggest value rules from historical deliveries and backtest them on later ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.contacts import TEXT_COLUMNS, unpivot_contacts
from feedgate.plans.rules import BUILT_IN_RULES, NOT_NULL
from feedgate.validation.table_suites import count_violations
from feedgate.workspace import materialize, new_folder_path


def suggest_rules(
    values_df: DataFrame,
    history_end: date,
    min_non_null_count: int = 20,
    max_violation_pct: int = 5,
) -> DataFrame:
    """Suggest the built-in rules violated by at most ``max_violation_pct`` of a column's rows before ``history_end``.

    A column needs at least ``min_non_null_count`` non-null values in that period. ``holds`` reports
    whether the later rows meet the same threshold; it does not affect which rules are suggested.
    """
    is_history = (F.col("landed_at").cast("date") < F.lit(history_end)).alias(
        "is_history"
    )
    rule_names = [rule.name for rule in BUILT_IN_RULES]
    period_stats_df = (
        count_violations(values_df, "dataset_name", "column_name", is_history)
        .withColumn("filled", F.col("row_count") - F.col(NOT_NULL.name))
        .unpivot(
            ["dataset_name", "column_name", "is_history", "row_count", "filled"],
            rule_names,
            "check_name",
            "broken",
        )
        .groupBy("dataset_name", "column_name", "check_name")
        .agg(
            F.expr(
                "max(if(is_history, struct(row_count, filled, broken), NULL)) AS history"
            ),
            F.expr("max(if(is_history, NULL, struct(row_count, broken))) AS later"),
        )
    )
    return period_stats_df.filter(
        f"history.filled >= {int(min_non_null_count)} AND 100 * history.broken <= {max_violation_pct} * history.row_count"
    ).selectExpr(
        "dataset_name",
        "column_name",
        "check_name",
        "history.broken / history.row_count AS history_rate",
        "later.broken / later.row_count AS later_rate",
        f"100 * later.broken <= {max_violation_pct} * later.row_count AS holds",
    )


def write_rule_sets(suggestions_df: DataFrame, output_dir: str) -> None:
    """Write each dataset's rules to ``output_dir/dataset_name=<name>`` as JSON for ``Suite.from_column_rules``."""
    column_rules_df = suggestions_df.groupBy("dataset_name", "column_name").agg(
        F.expr("sort_array(collect_list(check_name)) AS rules")
    )
    rule_sets_df = column_rules_df.groupBy("dataset_name").agg(
        F.expr(
            "to_json(map_from_entries(sort_array(collect_list(struct(column_name, rules))))) AS rule_set"
        )
    )
    rule_sets_df.write.partitionBy("dataset_name").text(output_dir)


def suggested_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest rules for each dataset from deliveries through June 2023 and backtest them on the rest."""
    values_df = unpivot_contacts(spark, data_dir, TEXT_COLUMNS, "landed_at")
    suggestions_df = materialize(suggest_rules(values_df, history_end=date(2023, 7, 1)))
    write_rule_sets(suggestions_df, new_folder_path(spark, "rule-sets"))
    return suggestions_df
