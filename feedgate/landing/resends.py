"""Detect files that duplicate an earlier delivery to the same folder under a new name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.digests import unordered_digest
from feedgate.operators.sequence import running_sum
from feedgate.operators.skew import with_group_totals
from feedgate.sources.landing import LandingArea
from feedgate.workspace import materialize

_LINES_PER_BLOCK = 50_000


def find_duplicate_files(area: LandingArea) -> DataFrame:
    """Return each file whose non-blank lines match an earlier file's in order, along with the original's id.

    A file's lines are never collected in one place. An order-independent fingerprint rules out nearly
    all files without shuffling lines. Only the remaining candidates have their lines numbered to
    compute an order-dependent 180-bit digest.
    """
    fingerprints = (
        area.filled_lines()
        .groupBy("file_id")
        .agg(
            F.expr("count(*) - 1 AS record_count"),
            F.expr("bit_xor(xxhash64(line_text)) AS fingerprint"),
        )
    )
    files = materialize(
        area.listing()
        .drop("path")
        .join(fingerprints.filter("record_count > 0"), "file_id")
    )
    match_keys = ["folder", "record_count", "fingerprint"]
    candidates = with_group_totals(
        files, match_keys, ["file_id"], F.expr("count(*) AS files")
    ).filter("files > 1")
    candidates = materialize(candidates.drop("files"))
    digests = materialize(
        candidates.join(
            _compute_ordered_digests(area, candidates.select("file_id")), "file_id"
        )
    )
    earliest_file = F.expr("min(struct(landed_at, file_id)) AS original")
    return (
        with_group_totals(digests, [*match_keys, "digest"], ["file_id"], earliest_file)
        .filter("file_id != original.file_id")
        .selectExpr(
            "file_id",
            "original.file_id AS original_file_id",
            "record_count",
            "bigint(landed_at - original.landed_at) AS seconds_later",
        )
    )


def _compute_ordered_digests(area: LandingArea, files: DataFrame) -> DataFrame:
    lines = materialize(area.join_lines(files, area.filled_lines()))
    block_id = F.expr(f"line_no div {_LINES_PER_BLOCK}")
    line_hashes = running_sum(
        lines, ["file_id"], ["line_no"], F.lit(1), "position", block_id
    ).selectExpr("file_id", "sha2(position || ':' || line_text, 256) AS hash")
    return line_hashes.groupBy("file_id").agg(unordered_digest("hash").alias("digest"))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate deliveries before they are validated and forwarded twice."""
    return find_duplicate_files(LandingArea.open(spark, data_dir))
