"""Schemas and readers for the Parquet tables that the built-in jobs load from a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from feedgate.storage import join_path

SCHEMAS = {
    # Ingested records, with every source field still a raw string.
    "contacts": (
        "row_id bigint, dataset_name string, batch_id bigint, landed_at timestamp_ntz, updated_at timestamp_ntz, "
        "account_no string, name string, age string, address string, balance string, joined_on string"
    ),
    # The typed table that feeds are exported from.
    "accounts": (
        "account_id bigint, account_no string, name string, age int, address string, branch string, "
        "balance decimal(14,2), interest_rate double, active boolean, opened_on date, updated_at timestamp_ntz, "
        "notes string"
    ),
    # Landed CSV files, their raw lines, and operator review decisions for some of them.
    "csv_files": "file_id bigint, path string, landed_at timestamp_ntz",
    "csv_lines": "file_id bigint, line_no bigint, line_text string",
    "file_reviews": "file_id bigint, rejected boolean",
    # The entries of the rule file, in order.
    "dataset_configs": (
        "entry_no bigint, dataset_name string, s3_path string, min_rows bigint, expected_columns array<string>, "
        "mandatory_values array<string>, numeric_values array<string>"
    ),
    # Queued runs of the per-column validator, with their arguments as strings.
    "validation_requests": (
        "request_id bigint, requested_at timestamp_ntz, s3_path string, validations string, output_path string, "
        "expected_count string"
    ),
    # The object store's event log.
    "object_events": (
        "event_id bigint, happened_at timestamp_ntz, logged_at timestamp_ntz, operation string, path string, "
        "source_path string, size_bytes bigint"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        join_path(data_dir, f"{name}.parquet")
    )


def create_file_stream_reader(
    spark: SparkSession, schema: str, max_files_per_trigger: int | None = None
) -> DataStreamReader:
    """Create a streaming reader that picks up files in a folder regardless of their age.

    By default, Spark silently skips files that are more than a week older than the newest one.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    )


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under ``folder``, using the schema of table ``name``."""
    return create_file_stream_reader(
        spark, SCHEMAS[name], max_files_per_trigger
    ).parquet(folder, recursiveFileLookup=True)


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema, using a plan that Spark can optimize away."""
    return (
        spark.range(0)
        .select(F.inline(F.array().cast(f"array<struct<{schema}>>")))
        .limit(0)
    )
