"""Readers for CSV files and folders. Folders are read recursively, skipping hidden files."""

import re
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedgate.dialects import Dialect
from feedgate.errors import ConfigurationError
from feedgate.functions import values
from feedgate.functions.columns import quoted
from feedgate.functions.csv_fields import field_values
from feedgate.functions.paths import partition_value
from feedgate.sources.csv_ranges import (
    COMPRESSED_FILE_PATTERN,
    FILE_COLUMN,
    LINE_COLUMN,
    CsvFiles,
    SplitCsvFiles,
    compute_split_bytes,
    infer_schema_from_lines,
)
from feedgate.storage import Storage

_CORRUPT_RECORD_COLUMN = "_feedgate_misfit"
_MIN_NUMBERED_RANGE_BYTES = 4096

_CONVERSIONS: dict[str, Callable[[Column], Column]] = {
    "string": lambda text: text,
    "int": values.as_int,
    "bigint": values.as_bigint,
    "double": values.as_double,
    "boolean": values.as_boolean,
    "date": values.as_date,
    "timestamp_ntz": values.as_timestamp,
}


def csv_options(multiline: bool = True) -> dict[str, bool]:
    """Return reader options for comma-separated input with a header.

    A file whose header differs from the schema raises an error instead of being read by position, and
    partition discovery is off, so folders such as ``branch=007`` add no column. ``multiline`` allows line
    breaks inside quotes; disabling it skips the quote scan of large files that have none.
    """
    return {
        "header": True,
        "enforceSchema": False,
        "multiLine": multiline,
        "recursiveFileLookup": True,
    }


def read_csv(
    spark: SparkSession,
    path: str,
    infer_types: bool = False,
    multiline: bool = True,
    reject_surplus: bool = False,
    folder_columns: Sequence[str] = (),
    range_bytes: int | None = None,
) -> DataFrame:
    """Read a comma-separated file or folder with a header. Empty fields are null.

    All columns are strings unless ``infer_types`` is set, which costs a second pass over the data
    and converts codes such as 007 to numbers. All files must have the same header; if it has unnamed
    or duplicate columns, validating it also takes a pass. Values beyond the header's last column are
    dropped, or fail the job if ``reject_surplus`` is set. An empty file or folder has no rows and no columns.

    Each of ``folder_columns`` adds a partition column from the file's nearest ``<column>=<value>`` ancestor folder.
    Large files are read in parallel, in ranges of ``range_bytes`` (by default, Spark's split size).
    """
    schema = header_schema(spark, path, multiline)
    if not schema.names:
        return spark.range(0).select()
    if conflicting_columns := [
        name for name in folder_columns if name.lower() in map(str.lower, schema.names)
    ]:
        raise ConfigurationError(
            f"The files in {path} already have the column {conflicting_columns[0]}."
        )
    files = CsvFiles(spark, [path], csv_options(multiline), range_bytes)
    header, options = schema.names, {}
    if _may_be_generated_names(header):
        positional_schema = ", ".join(
            f"_{index} string" for index in range(len(header) + 1)
        )
        first_line = (
            spark.read.schema(positional_schema)
            .options(**csv_options(multiline))
            .csv(path, header=False)
            .first()
        )
        if list(first_line) != [*header, None]:
            # Spark's built-in header check would compare each file against the auto-generated column names.
            _require_header(
                files.uncut(positional_schema, header=False), first_line, path
            )
            header, options = first_line[:-1], {"enforceSchema": True}
    if infer_types and files.are_cut:
        schema = _infer_schema(files.read(schema, header, **options))
    elif infer_types:
        schema = (
            spark.read.options(**csv_options(multiline))
            .csv(path, inferSchema=True)
            .schema
        )
    if reject_surplus:
        read_schema = StructType(
            [*schema.fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
        )
        df = files.read(
            read_schema,
            header,
            bool(folder_columns),
            columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
            **options,
        )
        df = df.filter(
            F.col(_CORRUPT_RECORD_COLUMN).isNull()
            | _assert_no_extra_fields(len(schema))
        ).drop(_CORRUPT_RECORD_COLUMN)
    else:
        df = files.read(schema, header, bool(folder_columns), **options)
    return df.select(
        "*",
        *(partition_value(FILE_COLUMN, name).alias(name) for name in folder_columns),
    ).drop(FILE_COLUMN)


def read_numbered_csv(
    spark: SparkSession,
    path: str,
    line_column: str = "first_line",
    range_bytes: int | None = None,
) -> DataFrame:
    """Read one uncompressed CSV file with a header as strings, adding each record's starting line number.

    Line numbers are 1-based and count empty lines and lines inside quoted values, so they match a text editor's.
    The file is read in one byte range per core, or more if it is large, without a shuffle.
    """
    storage = Storage(spark, path)
    uri = storage.uri(path)
    size = storage.file_size(path)
    if size is None or re.search(COMPRESSED_FILE_PATTERN, path):
        raise ConfigurationError(f"{path} is not an uncompressed file.")
    range_bytes = range_bytes or compute_split_bytes(
        spark, size, _MIN_NUMBERED_RANGE_BYTES
    )
    split_file = SplitCsvFiles(
        spark, [(uri, size, uri)], csv_options(), range_bytes, numbered=True
    )
    schema = split_file.header_schema()
    if line_column.lower() in map(str.lower, schema.names):
        raise ConfigurationError(f"{path} already has the column {line_column}.")
    return split_file.read(schema).withColumnRenamed(LINE_COLUMN, line_column)


def header_schema(spark: SparkSession, path: str, multiline: bool = True) -> StructType:
    """Return an all-string schema from one file's header, or an empty schema if the input is empty."""
    try:
        return spark.read.options(**csv_options(multiline)).csv(path).schema
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise ConfigurationError(f"The input {path} does not exist.") from error
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return StructType()
        raise


def _assert_no_extra_fields(n_columns: int) -> Column:
    """Return a predicate that is true if a corrupt record's extra fields are all empty, and fails the job otherwise."""
    extra_fields = F.slice(
        field_values(_CORRUPT_RECORD_COLUMN),
        n_columns + 1,
        F.length(_CORRUPT_RECORD_COLUMN),
    )
    error = F.raise_error(
        F.concat(
            F.lit("A line has more values than its header: "), _CORRUPT_RECORD_COLUMN
        )
    )
    return F.when(F.size(F.array_compact(extra_fields)) > 0, error).otherwise(True)


def _infer_schema(raw_df: DataFrame) -> StructType:
    """Run Spark's CSV schema inference on string rows that were read in parallel."""
    line = F.to_csv(
        F.struct("*"),
        {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
    )
    fields = (
        infer_schema_from_lines(raw_df.select(line), inferSchema=True).fields
        or raw_df.schema.fields
    )
    return StructType(
        [
            StructField(name, field.dataType)
            for name, field in zip(raw_df.columns, fields, strict=True)
        ]
    )


def _may_be_generated_names(names: Sequence[str]) -> bool:
    """Return whether the names look like those Spark generates for unnamed or duplicate columns."""
    prefixes = [
        name.removesuffix(str(index)).lower()
        for index, name in enumerate(names)
        if name.endswith(str(index))
    ]
    return "_c" in prefixes or len(set(prefixes)) < len(prefixes)


def _require_header(
    lines_df: DataFrame, header: Sequence[str | None], path: str
) -> None:
    """Raise unless every file in ``lines_df``, which was read without a header, starts with ``header``."""
    if len(lines_df.inputFiles()) == 1:
        return
    is_header = F.array(*lines_df.columns).eqNullSafe(
        F.array(*(F.lit(name).cast("string") for name in header))
    )
    indexed_df = lines_df.filter("_metadata.file_block_start = 0").select(
        "_metadata.file_path",
        is_header.alias("is_header"),
        F.monotonically_increasing_id().alias("position"),
    )
    header_checks_df = indexed_df.groupBy("file_path").agg(
        F.min_by("is_header", "position").alias("conforms")
    )
    if mismatch := header_checks_df.filter("NOT conforms").first():
        raise ConfigurationError(
            f"In {path} a header does not conform to the others: {mismatch.file_path}"
        )


def read_typed_csv(
    spark: SparkSession, path: str, schema: str | StructType, multiline: bool = True
) -> DataFrame:
    """Read a CSV with a header using a declared schema, keeping malformed rows.

    A field that cannot be cast to its type becomes null without affecting the rest of the row. The extra
    column ``bad_fields`` lists the names of such fields, comma-separated, and is null if all are valid.
    """
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    unsupported = [
        field.name
        for field in fields
        if field.dataType.simpleString() not in _CONVERSIONS
    ]
    if unsupported:
        raise ConfigurationError(
            f"Declare {', '.join(unsupported)} as one of: {', '.join(_CONVERSIONS)}."
        )
    string_schema = StructType(
        [StructField(field.name, StringType()) for field in fields]
    )
    raw_df = CsvFiles(spark, [path], csv_options(multiline)).read(
        string_schema, string_schema.names
    )
    columns, bad_fields = [], []
    for field in fields:
        raw_value = raw_df[quoted(field.name)]
        value = _CONVERSIONS[field.dataType.simpleString()](raw_value)
        columns.append(value.alias(field.name))
        bad_fields.append(F.when(raw_value.isNotNull() & value.isNull(), field.name))
    return raw_df.select(
        *columns,
        values.empty_as_null(F.concat_ws(",", *bad_fields)).alias("bad_fields"),
    )


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    dialect: Dialect,
    schema: str | StructType,
    with_file: bool = False,
) -> DataFrame:
    """Read files that were written in ``dialect``. A line that does not match the schema raises an error.

    ``with_file`` adds each row's source file URI as ``FILE_COLUMN``.
    """
    files = CsvFiles(
        spark, [paths] if isinstance(paths, str) else paths, dialect.read_options()
    )
    return files.read(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema,
        with_file=with_file,
    )
