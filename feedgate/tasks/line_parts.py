"""``mapInArrow`` functions that read and write line-based part files at scale. Spark groups and sorts the lines."""

import uuid
from collections.abc import Iterable, Iterator
from fnmatch import fnmatchcase
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext

from feedgate.tasks import stores

Batches = Iterable[pa.RecordBatch]

_PARTS_SCHEMA = pa.schema({"file_id": pa.int64(), "part": pa.string()})
_PARTS_PER_BATCH = 10_000


def write_parts(
    batches: Batches, root: str, in_folders: bool
) -> Iterator[pa.RecordBatch]:
    """Write the ``text`` of consecutive rows with the same ``file_id`` to one ``part`` file under ``root``.

    With ``in_folders``, each ``file_id`` gets its own subfolder. Each task attempt writes to a separate folder,
    so output from a failed attempt is never mistaken for a valid part.
    """
    written_parts = _write_part_files(batches, root, in_folders)
    while parts := list(islice(written_parts, _PARTS_PER_BATCH)):
        yield pa.record_batch(list(zip(*parts)), schema=_PARTS_SCHEMA)


def list_parts(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Explode each row into one row per CSV ``part`` file directly under its ``path``."""
    for batch in batches:
        indexed_parts = [
            (row_index, part_path)
            for row_index, path in enumerate(batch["path"].to_pylist())
            for part_path in _list_part_files(path)
        ]
        if indexed_parts:
            yield _explode_batch(batch, indexed_parts, "part", pa.string())


def read_parts(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Explode each row into one row per block of complete lines in its ``part``, as ``text`` with no final newline."""
    for batch in batches:
        indexed_blocks, buffered_bytes = [], 0
        for row_index, part_path in enumerate(batch["part"].to_pylist()):
            for block in _iter_line_blocks(part_path):
                indexed_blocks.append((row_index, block))
                buffered_bytes += len(block)
                if buffered_bytes >= stores.CHUNK_BYTES:
                    yield _explode_batch(batch, indexed_blocks, "text", pa.binary())
                    indexed_blocks, buffered_bytes = [], 0
        if indexed_blocks:
            yield _explode_batch(batch, indexed_blocks, "text", pa.binary())


def _write_part_files(
    batches: Batches, root: str, in_folders: bool
) -> Iterator[tuple[int, str]]:
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex
    for file_index, (file_id, chunks) in enumerate(
        groupby(_iter_file_chunks(batches), itemgetter(0))
    ):
        folder = (
            f"{root}/{attempt_id}/{file_id}" if in_folders else f"{root}/{attempt_id}"
        )
        if in_folders or not file_index:
            stores.make_folder(folder)
        # As with Spark's writer, file names sort in part order, and a rewritten part gets a new name.
        part_path = f"{folder}/part-{partition_id:05d}-{attempt_id}-{file_id}-c000.csv"
        stores.write_chunks(part_path, (text for _, text in chunks))
        yield file_id, part_path


def _iter_file_chunks(batches: Batches) -> Iterator[tuple[int, bytes]]:
    """Yield the concatenated text of consecutive rows with the same ``file_id`` within each batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file_id"])
        texts = pa.ListArray.from_arrays(
            [0, *runs.run_ends.to_pylist()], batch["text"].cast(pa.binary())
        )
        yield from zip(runs.values.to_pylist(), pc.binary_join(texts, b"").to_pylist())


def _list_part_files(folder: str) -> list[str]:
    file_system, path = stores.resolve_uri(folder)
    entries = file_system.get_file_info(fs.FileSelector(path, allow_not_found=True))
    names = (entry.base_name for entry in entries if entry.is_file)
    return [f"{folder}/{name}" for name in names if fnmatchcase(name, "part-*.csv")]


def _iter_line_blocks(part_path: str) -> Iterator[bytes]:
    line_buffer = []
    for chunk in stores.read_chunks(part_path):
        lines, newline, remainder = chunk.rpartition(b"\n")
        if newline:
            yield b"".join([*line_buffer, lines])
            line_buffer = []
        line_buffer.append(remainder)
    if last_line := b"".join(line_buffer):
        yield last_line


def _explode_batch(
    batch: pa.RecordBatch,
    indexed_values: list[tuple],
    column_name: str,
    arrow_type: pa.DataType,
) -> pa.RecordBatch:
    row_indices, values = zip(*indexed_values)
    return batch.take(pa.array(row_indices)).append_column(
        column_name, pa.array(values, arrow_type)
    )
