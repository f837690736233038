"""Parallel reads of large CSV files whose quoted values may contain line breaks.

Spark reads a multiline file in a single task because it cannot locate record boundaries. This module splits the file
into byte ranges, one per task. A first job scans for the quote state at the end of each range, which is the next
range's initial state. Tasks then read the records that start in their ranges, and Spark parses the fields.
No shuffle is needed.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedgate.errors import ConfigurationError
from feedgate.functions.columns import quoted
from feedgate.operators.skew import estimate_size_bytes
from feedgate.tasks import csv_records, run_as_tasks, stores
from feedgate.tasks.csv_records import PARSER_LINE_END

# Metadata columns: a record's percent-encoded source file URI and, if read by range, its starting line number.
FILE_COLUMN = "_feedgate_file"
LINE_COLUMN = "_feedgate_line"
# File extensions that Spark recognises as compressed.
COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|lzo|snappy|zst|zstd)$"

Options = Mapping[str, str | bool]

_RANGES_SCHEMA = "path string, start bigint, end bigint, starts_quoted boolean, lines_before bigint, header_line bigint"
_TEXT = "_feedgate_text"
_IS_MASKED = "_feedgate_is_masked"
_LEAD_FIELD = StructField("_feedgate_lead", StringType())


class CsvFiles:
    """Reader for the files at ``paths`` that returns the same rows as Spark's CSV reader with ``options``.

    The range size is ``range_bytes``, or Spark's split size by default. Files too small for two ranges go directly
    to Spark's reader, as do unsplittable ones: those that are compressed or on a filesystem that Arrow cannot open.
    Without the ``multiLine`` option, Spark splits the files itself.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        options: Options,
        range_bytes: int | None = None,
    ):
        self._spark = spark
        self._paths = list(paths)
        self._options = {"recursiveFileLookup": True, **options}
        self._large, self._range_bytes = [], range_bytes
        if not (
            paths
            and options.get("multiLine")
            and len(options.get("sep", ",").encode()) == 1
        ):
            return
        listing_df = spark.read.load(
            self._paths, "binaryFile", recursiveFileLookup=True
        )
        total_bytes = estimate_size_bytes(listing_df)
        self._range_bytes = range_bytes or compute_split_bytes(spark, total_bytes)
        if total_bytes >= 2 * self._range_bytes:
            large_files = (
                listing_df.filter(self._is_large(listing_df))
                .select("path", "length", "_metadata.file_path")
                .collect()
            )
            self._large = (
                large_files
                if large_files and stores.is_accessible(large_files[0].path)
                else []
            )

    @property
    def are_cut(self) -> bool:
        """Whether any file is split into byte ranges."""
        return bool(self._large)

    def uncut(self, schema: str | StructType, **options: str | bool) -> DataFrame:
        """Read the unsplit files with Spark's built-in reader."""
        df = (
            self._spark.read.schema(schema)
            .options(**self._options | options)
            .csv(self._paths)
        )
        return df.filter(~self._is_large(df)) if self._large else df

    def read(
        self,
        schema: StructType,
        header: Sequence[str | None] | None = None,
        with_file: bool = False,
        **options: str | bool,
    ) -> DataFrame:
        """Read all rows, adding ``FILE_COLUMN`` if ``with_file``. Split files must match ``header``, if given."""
        df = self.uncut(schema, **options)
        if with_file:
            df = df.withColumn(FILE_COLUMN, df.metadataColumn("_metadata")["file_path"])
        if not self._large:
            return df
        split_files = SplitCsvFiles(
            self._spark, self._large, self._options | options, self._range_bytes
        )
        if header is not None:
            split_files.require_header(header)
        return df.union(split_files.read(schema, with_file).drop(LINE_COLUMN))

    def _is_large(self, df: DataFrame) -> Column:
        metadata = df.metadataColumn("_metadata")
        return (metadata["file_size"] >= 2 * self._range_bytes) & ~metadata[
            "file_name"
        ].rlike(COMPRESSED_FILE_PATTERN)


class SplitCsvFiles:
    """Reader that splits uncompressed ``files`` (path, size, URI) into equal ranges of at least ``range_bytes``.

    The quote scan runs on construction. As in Spark's own scan planning, the list of ranges is held on the driver,
    with one entry per task. Line numbers are accurate only if ``numbered`` is set, which requires a full scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: Sequence[tuple[str, int, str]],
        options: Options,
        range_bytes: int,
        numbered: bool = False,
    ):
        self._spark = spark
        self._options = {name: str(value) for name, value in options.items()}
        self._layout = layout = csv_records.CsvLayout(
            options.get("sep", ","), options.get("lineSep", "").encode()
        )
        ranges = [
            (path, size, *span)
            for path, size, _ in files
            for span in _iter_byte_ranges(size, range_bytes)
        ]

        def scan_split(path: str, size: int, start: int, end: int) -> tuple:
            header = (
                csv_records.read_first_record(path, size, layout)
                if start == 0 and options.get("header")
                else None
            )
            # Skip a file's last range, since no later range needs its final state.
            return header, (
                csv_records.scan_range(path, start, end, layout, numbered)
                if end < size
                else None
            )

        self._ranges = []
        self._headers = []
        uris = {path: uri for path, _, uri in files}
        for (path, _, start, end), (header, scan_result) in zip(
            ranges, run_as_tasks(spark, scan_split, ranges)
        ):
            if start == 0:
                is_quoted = False
                n_lines = 0
                header_line = header[1] if header else -1
                self._headers += [(path, header[0])] if header else []
            self._ranges.append(
                (path, start, end, is_quoted, n_lines, header_line, uris[path])
            )
            if scan_result:
                is_quoted = scan_result.ends_quoted[is_quoted]
                n_lines = n_lines + scan_result.n_lines

    def header_schema(self) -> StructType:
        """Return an all-string schema from the first header, using Spark's column naming; empty if there is none."""
        if not self._headers:
            return StructType()
        return infer_schema_from_lines(
            self._header_texts().limit(1).select("text"),
            header=True,
            sep=self._layout.separator,
        )

    def require_header(self, names: Sequence[str | None]) -> None:
        """Raise unless every file's header matches ``names``, ignoring case. None denotes an unnamed column."""
        schema = ", ".join(f"_{index} string" for index in range(len(names) + 1))
        fields = F.from_csv("text", schema, {"sep": self._layout.separator})
        for path, actual_names in self._header_texts().select("path", fields).collect():
            if [name and name.lower() for name in actual_names] != [
                name and name.lower() for name in (*names, None)
            ]:
                raise ConfigurationError(
                    f"A header does not conform to the others: {path}"
                )

    def read(self, schema: StructType, with_file: bool = False) -> DataFrame:
        """Read the records' fields, followed by ``LINE_COLUMN`` and, if ``with_file``, ``FILE_COLUMN``."""
        layout = self._layout
        placeholder = uuid.uuid4().hex
        passthrough_columns = [FILE_COLUMN] if with_file else []

        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for split in (row for batch in batches for row in batch.to_pylist()):
                chunks = csv_records.read_records(
                    split["path"],
                    split["start"],
                    split["end"],
                    layout,
                    split["starts_quoted"],
                )
                for texts, line_numbers in chunks:
                    line_numbers = line_numbers + split["lines_before"]
                    masked, is_masked = csv_records.mask_line_ends(texts, placeholder)
                    columns = {
                        _TEXT: masked,
                        _IS_MASKED: is_masked,
                        LINE_COLUMN: line_numbers + 1,
                    }
                    columns |= {
                        name: pa.repeat(split[name], len(line_numbers))
                        for name in passthrough_columns
                    }
                    yield pa.record_batch(columns).slice(
                        np.searchsorted(
                            line_numbers, split["header_line"], side="right"
                        )
                    )

        # Spark has no size estimate for RDD-backed rows, so it never mistakes the file for a small table in a join.
        ranges_rdd = self._spark.sparkContext.parallelize(
            self._ranges, len(self._ranges)
        )
        ranges_df = self._spark.createDataFrame(
            ranges_rdd, f"{_RANGES_SCHEMA}, {FILE_COLUMN} string"
        )
        output_fields = [
            f"{_TEXT} binary",
            f"{_IS_MASKED} boolean",
            f"{LINE_COLUMN} bigint",
        ]
        raw_df = ranges_df.mapInArrow(
            read_splits,
            ", ".join(
                output_fields + [f"{name} string" for name in passthrough_columns]
            ),
        )

        # Prepend an empty field so the parser does not strip a byte order mark from the start of a value.
        prefixed_text = F.concat(F.lit(layout.separator), F.col(_TEXT).cast("string"))
        schema_ddl = StructType([_LEAD_FIELD, *schema.fields]).toNullable().toDDL()
        # Use a generator so each record is parsed once, however often downstream filters reference its fields.
        parsed = F.inline(
            F.array(
                F.from_csv(
                    prefixed_text,
                    schema_ddl,
                    self._options | {"lineSep": PARSER_LINE_END},
                )
            )
        )
        columns = {name: F.col(quoted(name)) for name in schema.names}
        if (
            corrupt_column := self._options.get("columnNameOfCorruptRecord")
        ) in columns:
            columns[corrupt_column] = F.rtrim(
                F.substr(columns[corrupt_column], F.lit(2)), F.lit(PARSER_LINE_END)
            )
        for field in (field for field in schema if field.dataType == StringType()):
            columns[field.name] = _unmask_line_ends(columns[field.name], placeholder)
        aliased_columns = [column.alias(name) for name, column in columns.items()]
        return raw_df.select("*", parsed).select(
            *aliased_columns, LINE_COLUMN, *passthrough_columns
        )

    def _header_texts(self) -> DataFrame:
        rows = [
            {"path": path, "text": text.decode(errors="replace").rstrip("\n")}
            for path, text in self._headers
        ]
        return self._spark.createDataFrame(
            pa.Table.from_pylist(rows, pa.schema({"path": "utf8", "text": "utf8"}))
        )


def infer_schema_from_lines(lines_df: DataFrame, **options: str | bool) -> StructType:
    """Infer a schema from the single string column of ``lines_df`` using Spark's CSV reader."""
    spark = lines_df.sparkSession
    # Only the JVM reader accepts lines without a round trip through Python.
    string_dataset = getattr(lines_df._jdf, "as")(
        getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(
        spark.read.options(**options)._jreader.csv(string_dataset), spark
    ).schema


def compute_split_bytes(
    spark: SparkSession, total_bytes: int, min_bytes: int | None = None
) -> int:
    """Return the bytes per core, clamped to the session's split size bounds. ``min_bytes`` overrides the minimum."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    bytes_per_core = total_bytes // spark.sparkContext.defaultParallelism
    return max(
        min(
            sql_conf.filesMaxPartitionBytes(),
            max(min_bytes or sql_conf.filesOpenCostInBytes(), bytes_per_core),
        ),
        1,
    )


def _iter_byte_ranges(size: int, range_bytes: int) -> Iterator[tuple[int, int]]:
    n_ranges = max(size // range_bytes, 1)
    return pairwise(size * index // n_ranges for index in range(n_ranges + 1))


def _unmask_line_ends(value: Column, placeholder: str) -> Column:
    with_line_feeds = F.replace(value, F.lit(PARSER_LINE_END), F.lit("\n"))
    unmasked = F.replace(with_line_feeds, F.lit(placeholder), F.lit(PARSER_LINE_END))
    return F.when(F.col(_IS_MASKED), unmasked).otherwise(value)
