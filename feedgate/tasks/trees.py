"""``mapInArrow`` functions that list, copy and checksum the files under a root path.

``relative_path`` is empty for the root itself, and ``size_bytes`` is null for folders.
"""

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyarrow import fs

from feedgate.tasks import stores

Batches = Iterable[pa.RecordBatch]

_ENTRIES_SCHEMA = pa.schema(
    {"relative_path": pa.string(), "size_bytes": pa.int64(), "is_unlisted": pa.bool_()}
)


def join_relative_path(root: str, relative_path: str) -> str:
    return "/".join(filter(None, (root, relative_path)))


def list_entries(
    batches: Batches, root: str, max_entries: int
) -> Iterator[pa.RecordBatch]:
    """List each row's ``relative_path`` breadth-first. Folders pending at ``max_entries`` are flagged ``is_unlisted``."""
    for row in _rows(batches):
        file_info = stores.get_file_info(join_relative_path(root, row["relative_path"]))
        entries, pending_folders = [], deque()
        _record_entry(file_info, row["relative_path"], entries, pending_folders)
        while pending_folders and (
            not entries or len(entries) + len(pending_folders) < max_entries
        ):
            folder = pending_folders.popleft()
            entries.append((folder, None, False))
            file_system, path = stores.resolve_uri(join_relative_path(root, folder))
            for file_info in file_system.get_file_info(fs.FileSelector(path)):
                _record_entry(
                    file_info,
                    join_relative_path(folder, file_info.base_name),
                    entries,
                    pending_folders,
                )
        entries += [(folder, None, True) for folder in pending_folders]
        yield pa.record_batch(list(zip(*entries)), schema=_ENTRIES_SCHEMA)


def copy_ranges(
    batches: Batches, source_root: str, target_root: str, drafts: str
) -> Iterator[pa.RecordBatch]:
    """Copy each row's byte range from ``start`` to ``end``.

    If the target does not support range writes, the row for a file's first range copies the whole file.
    """
    for batch in batches:
        make_folder = cache(stores.make_folder)
        for row in batch.to_pylist():
            source = join_relative_path(source_root, row["relative_path"])
            target = join_relative_path(target_root, row["relative_path"])
            if row["size_bytes"] is None:
                make_folder(target)
                continue
            if stores.renames_atomically(target):
                make_folder(target.rpartition("/")[0])
            if stores.is_mounted(target):
                stores.copy_range(
                    source, row["start"], row["end"], target, row["start"]
                )
            elif row["start"] == 0:
                stores.copy_whole_file(source, target, drafts)
        yield batch


def digest_ranges(batches: Batches, roots: dict[str, str]) -> Iterator[pa.RecordBatch]:
    """For each named root, add the file size as ``<name>_size`` and the byte range's checksum as ``<name>_sha256``.

    Both are null if the row's file does not exist under that root.
    """
    for batch in batches:
        rows = batch.to_pylist()
        for name, root in roots.items():
            results = [
                _compute_digest(
                    join_relative_path(root, row["relative_path"]),
                    row["start"],
                    row["end"],
                )
                for row in rows
            ]
            batch = batch.append_column(
                f"{name}_size", pa.array([size for size, _ in results], pa.int64())
            )
            batch = batch.append_column(
                f"{name}_sha256",
                pa.array([digest for _, digest in results], pa.string()),
            )
        yield batch


def digest_files(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Add the newline count and SHA-256 checksum of the file at each row's ``path``."""
    for batch in batches:
        line_counts, digests = [], []
        for path in batch["path"].to_pylist():
            digest, line_count = hashlib.sha256(), 0
            for chunk in stores.read_chunks(path):
                digest.update(chunk)
                line_count += chunk.count(b"\n")
            line_counts.append(line_count)
            digests.append(digest.hexdigest())
        batch_with_counts = batch.append_column(
            "line_count", pa.array(line_counts, pa.int64())
        )
        yield batch_with_counts.append_column(
            "content_sha256", pa.array(digests, pa.string())
        )


def look_up_paths(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Add an ``exists`` flag for each row's ``path``."""
    for batch in batches:
        yield batch.append_column(
            "exists",
            pa.array(map(stores.exists, batch["path"].to_pylist()), pa.bool_()),
        )


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _record_entry(
    file_info: fs.FileInfo, relative_path: str, entries: list, pending_folders: deque
) -> None:
    if file_info.is_file:
        entries.append((relative_path, file_info.size, False))
    elif file_info.type == fs.FileType.Directory:
        pending_folders.append(relative_path)
    else:
        raise OSError(f"{file_info.path} is neither a file nor a folder.")


def _compute_digest(uri: str, start: int, end: int) -> tuple[int | None, str | None]:
    file_info = stores.get_file_info(uri)
    if not file_info.is_file:
        return None, None
    digest = hashlib.sha256()
    for chunk in stores.read_chunks(uri, start, end):
        digest.update(chunk)
    return file_info.size, digest.hexdigest()
