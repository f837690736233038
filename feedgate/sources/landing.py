"""The landing area: many CSV files with different schemas, stored as a file listing and a table of raw lines.

Storing the files as lines lets a single job process all of them, each with its own header, and lets
Spark partition a huge file like any other rows. Blank lines (empty or only spaces) are skipped. A
file's first non-blank line is its header and every later one is a record.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.csv_fields import field_values, split_raw_fields
from feedgate.functions.paths import parent_folder
from feedgate.operators.skew import salted_join
from feedgate.sources.tables import read_table
from feedgate.workspace import materialize

LEADING_BOM_PATTERN = r"\A\x{FEFF}"

_HEADER_SEARCH_LINES = 3


@dataclass(frozen=True)
class LandingArea:
    """The landing tables: ``files`` (file_id, path, landed_at) and ``lines`` (file_id, line_no, line_text)."""

    files: DataFrame
    lines: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Self:
        return cls(
            read_table(spark, data_dir, "csv_files"),
            read_table(spark, data_dir, "csv_lines"),
        )

    def listing(self) -> DataFrame:
        """Return the files with their parent ``folder``."""
        return self.files.withColumn("folder", parent_folder("path"))

    def filled_lines(self) -> DataFrame:
        return self.lines.filter("ltrim(line_text) != ''")

    def record_counts(self) -> DataFrame:
        """Return the ``record_count`` of each listed ``file_id``, aggregated in a single scan of the lines."""
        counts_df = self.filled_lines().groupBy("file_id").count()
        return self.files.join(counts_df, "file_id", "left").selectExpr(
            "file_id", "nvl(count - 1, 0) AS record_count"
        )

    @cached_property
    def catalog(self) -> DataFrame:
        """One row per listed file, with its ``record_count`` and its header (null if it has none).

        The header columns are ``header_line_no``, ``header_text`` (without a byte order mark) and
        ``header``, an array of names with null for unnamed columns. A single scan counts the lines and
        keeps the text of each file's first few. Only files whose header comes after those lines
        need a second lookup. The result is computed once and materialized.
        """
        header_candidate = F.expr(
            f"if(line_no < {_HEADER_SEARCH_LINES}, line_text, NULL) AS text"
        )
        line_groups_df = (
            self.filled_lines()
            .groupBy("file_id", header_candidate)
            .agg(F.count("*"), F.min("line_no"))
        )
        stats_df = (
            line_groups_df.toDF("file_id", "text", "n_lines", "line_no")
            .groupBy("file_id")
            .agg(
                F.expr("sum(n_lines) - 1 AS record_count"),
                F.expr("min(line_no) AS header_line_no"),
                F.expr("min_by(text, line_no) AS header_text"),
            )
        )
        catalog_df = materialize(
            _with_header(
                self.listing()
                .join(stats_df, "file_id", "left")
                .fillna(0, "record_count")
            )
        )
        needs_lookup = F.expr("header_line_no IS NOT NULL AND header_text IS NULL")
        if catalog_df.filter(needs_lookup).isEmpty():
            return catalog_df
        lookup_df = self.lines.selectExpr(
            "file_id", "line_no AS header_line_no", "line_text AS header_text"
        )
        resolved_df = materialize(
            catalog_df.filter(needs_lookup).drop("header_text")
        ).join(lookup_df, ["file_id", "header_line_no"])
        return catalog_df.filter(~needs_lookup).unionByName(
            materialize(_with_header(resolved_df))
        )

    def join_lines(
        self, files_df: DataFrame, lines_df: DataFrame | None = None
    ) -> DataFrame:
        """Join ``lines_df`` (all lines by default) on ``file_id`` to ``files_df``, which has one row per file.

        Pass a materialized ``files_df``: if Spark can tell that it is small, it is broadcast and the
        lines are not shuffled. Otherwise they are shuffled once, with salting for large files.
        """
        lines_df = self.lines if lines_df is None else lines_df
        return salted_join(lines_df, files_df, ["file_id"], ["line_no"])

    def records(self, files_df: DataFrame) -> DataFrame:
        """Like :meth:`join_lines`, but return only the records, split into raw ``fields``.

        ``files_df`` must have a ``header_line_no`` column.
        """
        joined_df = self.join_lines(files_df, self.filled_lines())
        return joined_df.filter("line_no > header_line_no").withColumn(
            "fields", split_raw_fields("line_text")
        )


def _with_header(files_df: DataFrame) -> DataFrame:
    without_bom_df = files_df.withColumn(
        "header_text", F.regexp_replace("header_text", LEADING_BOM_PATTERN, "")
    )
    return without_bom_df.withColumn("header", field_values("header_text"))
