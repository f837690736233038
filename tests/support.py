"""Shared test helpers: a local SparkSession, DuckDB views over a data directory, and result assertions."""

import math
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedgate.definitions import get_sql_definition
from feedgate.sources.landing import LandingArea
from feedgate.sources.tables import SCHEMAS


def data_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def create_local_session(shared_dir: Path) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(shared_dir / "warehouse"))
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(shared_dir))
    session.sparkContext.setLogLevel("ERROR")
    return session


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame as plain tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(map(tuple, df.collect()), expected.fetchall())


def assert_matches_definition(
    spark: SparkSession, job: Callable[[SparkSession, str], DataFrame], data_dir: str
) -> None:
    assert_matches_sql(job(spark, data_dir), get_sql_definition(job), data_dir)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def write_text(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def read_visible_files(directory: Path | str) -> dict[str, bytes]:
    """Return file contents by relative path, skipping marker files, checksums and metadata directories."""
    paths = [
        path.relative_to(directory)
        for path in Path(directory).rglob("*")
        if path.is_file()
    ]
    visible_paths = [
        path
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    ]
    return {
        str(path): (Path(directory) / path).read_bytes()
        for path in sorted(visible_paths)
    }


def read_feed_lines(directory: Path | str) -> list[str]:
    return sorted(
        line
        for content in read_visible_files(directory).values()
        for line in content.decode().splitlines()
    )


def create_landing_area(
    spark: SparkSession, files: dict[str, list[str]]
) -> LandingArea:
    """Build a landing area from a path-to-lines mapping. Files get IDs from 1 and land in order on 2023-08-31."""
    file_rows = [
        (file_id, path, datetime(2023, 8, 31, 0, 0, 0, file_id))
        for file_id, path in enumerate(files, 1)
    ]
    line_rows = [
        (file_id, *line)
        for file_id, content in enumerate(files.values(), 1)
        for line in enumerate(content)
    ]
    return LandingArea(
        create_df(spark, file_rows, SCHEMAS["csv_files"]),
        create_df(spark, line_rows, SCHEMAS["csv_lines"]),
    )


def contacts(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a contacts DataFrame, using valid defaults for any fields a row does not specify."""
    defaults = dict.fromkeys(StructType.fromDDL(SCHEMAS["contacts"]).names) | {
        "dataset_name": "north",
        "batch_id": 1,
        "landed_at": datetime(2023, 8, 31),
        "name": "Ann",
        "age": "30",
    }
    records = [
        tuple((defaults | {"row_id": row_id} | row).values())
        for row_id, row in enumerate(rows)
    ]
    return create_df(spark, records, SCHEMAS["contacts"])


def _values_equal(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(wanted)
        )
    return type(actual) is type(wanted) and actual == wanted


def _sort_key(row: tuple) -> tuple:
    return [repr(value) for value in row if not isinstance(value, float)], [
        repr(value) for value in row
    ]
