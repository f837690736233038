"""Failure samples: a few violating rows per failed check, for manual inspection."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgate.dialects import SAMPLE_CSV
from feedgate.functions.columns import quoted
from feedgate.functions.paths import partition_value
from feedgate.sources.csv import read_delimited
from feedgate.sources.csv_ranges import FILE_COLUMN
from feedgate.storage import Storage, join_path, literal_path


def write_samples(
    samples: DataFrame, output_dir: str, errors: Mapping[str, str] | None = None
) -> str:
    """Write ``failure_samples`` under ``output_dir/samples``, one headerless CSV folder per column and rule.

    ``errors``, keyed by check label, adds a one-line sample for each failed check that has no violating
    rows. The whole ``samples`` folder is overwritten, which removes stale samples of checks that now
    pass or no longer run; the rest of ``output_dir`` is unchanged.
    """
    folder = join_path(output_dir, "samples")
    # The files have no header, so alias the fields by position to avoid column name collisions.
    field_names = samples.schema["record"].dataType.names
    field_exprs = [
        f"record.{quoted(name)} AS field_{index}"
        for index, name in enumerate(field_names)
    ] or ["'' AS field"]
    named_df = samples.withColumn(
        "sample_name", F.concat_ws("_", "column_name", "check_name")
    )
    records_df = named_df.sortWithinPartitions("sample_name", "place").selectExpr(
        "sample_name", *field_exprs
    )
    with Storage(samples.sparkSession, folder).writing(folder, replace=True) as target:
        _append_samples(records_df, target)
        if errors:
            error_lines = F.explode(
                F.create_map(*[F.lit(text) for pair in errors.items() for text in pair])
            )
            _append_samples(
                samples.sparkSession.range(1).select(
                    error_lines.alias("sample_name", "error")
                ),
                target,
            )
    return folder


def read_samples(spark: SparkSession, output_dir: str, schema: StructType) -> DataFrame:
    """Read saved samples with the table's ``schema``, adding ``sample_name``. Error lines do not match the schema."""
    df = read_delimited(
        spark,
        literal_path(join_path(output_dir, "samples")),
        SAMPLE_CSV,
        schema,
        with_file=True,
    )
    return df.withColumn(
        "sample_name", partition_value(FILE_COLUMN, "sample_name")
    ).drop(FILE_COLUMN)


def _append_samples(df: DataFrame, folder: str) -> None:
    df.write.options(**SAMPLE_CSV.write_options()).partitionBy("sample_name").csv(
        folder, mode="append"
    )
