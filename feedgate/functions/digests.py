"""Order-independent checksums for comparing large groups of rows without collecting them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgate.functions.columns import ColumnOrName


def unordered_digest(sha256: ColumnOrName) -> Column:
    """XOR-aggregate distinct hex hashes into a 180-bit digest that is independent of row order and partitioning."""
    chunks = [
        F.conv(F.substring(sha256, start, 15), 16, 10).cast("bigint")
        for start in (1, 16, 31)
    ]
    return F.array(*map(F.bit_xor, chunks))
