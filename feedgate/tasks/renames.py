"""``mapInArrow`` functions that rename staged outputs to their final paths at scale.

Each row holds an output's target ``path`` and its ``staged`` location, which is null for an empty output.
"""

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs

from feedgate.tasks import stores

SUCCESS_MARKER = "_SUCCESS"


def rename_files(
    batches: Iterable[pa.RecordBatch], drafts: str
) -> Iterator[pa.RecordBatch]:
    """Move each staged file to its target path, overwriting any existing file."""
    for batch in batches:
        for folder in {path.rpartition("/")[0] for path in batch["path"].to_pylist()}:
            stores.make_folder(folder)
        for staged_path, target_path in _iter_rename_pairs(batch):
            if staged_path is None:
                stores.stream_files([], target_path, drafts)
            else:
                _move(staged_path, target_path)
        yield batch


def rename_folders(
    batches: Iterable[pa.RecordBatch], drafts: str
) -> Iterator[pa.RecordBatch]:
    """Move each staged folder of part files to its target path, writing the success marker after the parts."""
    for batch in batches:
        for staged_path, target_path in _iter_rename_pairs(batch):
            if not stores.exists(f"{target_path}/{SUCCESS_MARKER}"):
                _rename_folder(staged_path, target_path, drafts)
        yield batch


def _rename_folder(staged_path: str | None, target_path: str, drafts: str) -> None:
    # Without atomic renames, build the folder directly at the target path.
    build_path = (
        (staged_path or f"{drafts}/{uuid.uuid4().hex}")
        if stores.renames_atomically(target_path)
        else target_path
    )
    if staged_path is None:
        stores.make_folder(build_path)
        stores.write_chunks(f"{build_path}/part-00000.csv", [])
    elif staged_path != build_path:
        stores.make_folder(build_path)
        file_system, folder = stores.resolve_uri(staged_path)
        for part in file_system.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        ):
            _move(f"{staged_path}/{part.base_name}", f"{build_path}/{part.base_name}")
    stores.write_chunks(f"{build_path}/{SUCCESS_MARKER}", [])
    if build_path != target_path:
        _move(build_path, target_path)


def _iter_rename_pairs(batch: pa.RecordBatch) -> Iterator[tuple[str | None, str]]:
    return zip(batch["staged"].to_pylist(), batch["path"].to_pylist())


def _move(source: str, target: str) -> None:
    # Keep retries idempotent: an earlier task attempt may have failed after completing the move.
    if stores.exists(source) or not stores.exists(target):
        file_system, path = stores.resolve_uri(source)
        file_system.move(path, stores.resolve_uri(target)[1])
