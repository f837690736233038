"""Reaching files from a task through Arrow's file systems: mounted folders, HDFS, S3 and GCS.

Paths are URIs as Hadoop prints them, that is, not percent-encoded.
"""

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress

from pyarrow import fs

CHUNK_BYTES = 8 << 20

_file_system_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``uri``, and the path within it."""
    scheme, authority, path = re.fullmatch(
        r"(?s)(\w+):(?://([^/]*))?(/.*)", uri
    ).groups()
    root = f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{authority or ''}/"
    if root not in _file_system_cache:
        _file_system_cache[root] = fs.FileSystem.from_uri(root)
    file_system, prefix = _file_system_cache[root]
    return file_system, prefix.rstrip("/") + path


def get_file_info(uri: str) -> fs.FileInfo:
    file_system, path = resolve_uri(uri)
    return file_system.get_file_info(path)


def exists(uri: str) -> bool:
    return get_file_info(uri).type != fs.FileType.NotFound


def is_accessible(uri: str) -> bool:
    """Whether Arrow knows the store of ``uri`` and is let in."""
    try:
        get_file_info(uri)
    except (OSError, ValueError, NotImplementedError):
        return False
    return True


def is_mounted(uri: str) -> bool:
    """Only in a mounted folder can several tasks write into one file."""
    return uri.startswith("file:")


def renames_atomically(uri: str) -> bool:
    """An object store does not: it copies and deletes, file by file."""
    return uri.startswith(("file:", "hdfs:"))


def make_folder(uri: str) -> None:
    file_system, path = resolve_uri(uri)
    file_system.create_dir(path)


def read_chunks(uri: str, start: int = 0, end: int | None = None) -> Iterator[bytes]:
    """The bytes from ``start`` up to ``end``, or to the end of the file if that comes first."""
    file_system, path = resolve_uri(uri)
    with file_system.open_input_file(path) as source:
        end = source.size() if end is None else min(end, source.size())
        for offset in range(start, end, CHUNK_BYTES):
            yield source.read_at(min(CHUNK_BYTES, end - offset), offset)


def write_chunks(uri: str, chunks: Iterable[bytes]) -> None:
    """Write the file in place, so unless it is empty or staged, a reader may meet it half written."""
    file_system, path = resolve_uri(uri)
    with file_system.open_output_stream(path, compression=None) as out:
        for chunk in chunks:
            out.write(chunk)


def copy_range(source: str, start: int, end: int, target: str, offset: int) -> None:
    """Put a byte range of ``source`` at ``offset`` in the mounted file ``target``, which other tasks fill too.

    Between mounted files the kernel is asked first. It shares the blocks or has the file server copy them where
    it can, and never hands them to the task.
    """
    with open(
        os.open(resolve_uri(target)[1], os.O_WRONLY | os.O_CREAT, 0o666), "wb"
    ) as out:
        done = (
            _copy_in_kernel(resolve_uri(source)[1], start, end, out.fileno(), offset)
            if is_mounted(source)
            else 0
        )
        if start + done < end:
            out.seek(offset + done)
            out.writelines(read_chunks(source, start + done, end))


def copy_whole_file(source: str, target: str, drafts: str) -> None:
    """Have the store copy the file itself. It is streamed to another store, or if the store declines."""
    (origin, source_path), (file_system, target_path) = resolve_uri(
        source
    ), resolve_uri(target)
    if origin.type_name == file_system.type_name and not renames_atomically(target):
        with suppress(OSError):
            file_system.copy_file(source_path, target_path)
            return
    stream_files([source], target, drafts)


def stream_files(sources: Iterable[str], target: str, drafts: str) -> None:
    """Write ``sources``, one after the other, to ``target``, which appears only once it is complete.

    An object store sees to that itself, with a multipart upload. Elsewhere the file is made in the folder ``drafts``.
    """
    file_system, path = resolve_uri(target)
    draft = path
    if renames_atomically(target):
        make_folder(drafts)
        _, draft = resolve_uri(f"{drafts}/{uuid.uuid4().hex}")
    with file_system.open_output_stream(draft, compression=None) as out:
        for source in sources:
            for chunk in read_chunks(source):
                out.write(chunk)
    if draft != path:
        file_system.move(draft, path)


def _copy_in_kernel(
    source_path: str, start: int, end: int, target: int, offset: int
) -> int:
    """The bytes copied, which are fewer than asked for if this system or these two mounts do not offer it."""
    done = 0
    with open(source_path, "rb") as source, suppress(OSError, AttributeError):
        while copied := os.copy_file_range(
            source.fileno(), target, end - start - done, start + done, offset + done
        ):
            done += copied
    return done
