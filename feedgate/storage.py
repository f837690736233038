"""File listing, renames and small control files on any Hadoop-compatible file system."""

import logging
import os
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from feedgate.errors import DestinationExists
from feedgate.tasks.renames import SUCCESS_MARKER
from feedgate.tasks.stores import is_mounted, resolve_uri, renames_atomically

# Prefix of the internal folders that feedgate creates next to its outputs. Spark's readers skip them.
CONTROL_PREFIX = "_feedgate-"

_MAX_CONCURRENT_RENAMES = 16
_CONCAT_CAPABILITY = "fs.capability.paths.concat"
_SPARK_FILE_PATTERN = re.compile(
    r"\.?(part-[0-9]{5,}.*|_SUCCESS(\.crc)?)|_temporary|\.spark-staging-.*"
)

_log = logging.getLogger(__name__)


def join_path(folder: str, *names: str) -> str:
    """Join path segments, whether or not ``folder`` ends in a slash."""
    return "/".join([folder.rstrip("/"), *names])


def literal_path(path: str) -> str:
    """Escape ``path`` so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class Storage:
    """Wrapper around the Hadoop file system for ``location``. It never reads or writes table data."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self, path: str) -> str:
        """Qualify ``path`` with its scheme and authority so that it resolves the same way on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def file_size(self, path: str) -> int | None:
        """Return the file size in bytes, or None if ``path`` is a folder or does not exist."""
        if not self.exists(path):
            return None
        status = self._fs.getFileStatus(self._path(path))
        return status.getLen() if status.isFile() else None

    def children(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def file_sizes(self, folder: str) -> dict[str, int]:
        """Return the size in bytes of each file in ``folder``, keyed by file name."""
        files = (
            status
            for status in self._fs.listStatus(self._path(folder))
            if status.isFile()
        )
        return {status.getPath().getName(): status.getLen() for status in files}

    @contextmanager
    def writing(self, folder: str, replace: bool) -> Iterator[str]:
        """Yield a staging path to write to, and commit it to ``folder`` on success.

        ``folder`` must not exist unless ``replace`` is set. The output is renamed into place only once
        it is complete, so a failed run leaves the destination unchanged and is safe to retry. Only a
        folder that contains nothing but Spark output is replaced, so a mistyped path raises an error
        instead of moving unrelated files.
        """
        self._require_writable(folder, replace)
        parent, _, name = self.uri(folder).rpartition("/")
        with self.staging_folder(parent) as staging:
            staged = {name: join_path(staging, "content")}
            yield staged[name]
            # Check again, since another job may have created the destination in the meantime.
            self._require_writable(folder, replace)
            if not renames_atomically(staging) and self.exists(
                marker := join_path(staged[name], SUCCESS_MARKER)
            ):
                # Part files move one by one here, so commit the marker last or consumers could read partial output.
                staged[join_path(name, SUCCESS_MARKER)] = join_path(
                    staging, SUCCESS_MARKER
                )
                self.rename(marker, join_path(staging, SUCCESS_MARKER))
            self.swap_in(parent, staged)

    def swap_in(self, folder: str, staged: Mapping[str, str]) -> None:
        """Rename the staged paths into ``folder`` in order, after backing up existing entries with those names.

        If a rename fails, the earlier renames are rolled back.
        """
        existing = [
            name
            for name in reversed(staged)
            if "/" not in name and self.exists(join_path(folder, name))
        ]
        moves = self._ways_aside(folder, existing) | {
            path: join_path(folder, name) for name, path in staged.items()
        }
        with ExitStack() as rollback:
            for source, target in moves.items():
                self.rename(source, target)
                rollback.callback(self.rename, target, source)
            rollback.pop_all()

    def replace_file(self, staged: str, path: str) -> None:
        """Move a staged file to ``path``, backing up the existing file if the store's rename cannot overwrite it."""
        folder, _, name = path.rpartition("/")
        if self._fs.isDirectory(self._path(path)):
            raise DestinationExists(
                f"{path} is a folder, so it is not replaced by a file."
            )
        # If the existing file has a Hadoop checksum file, the two must be moved together.
        if is_mounted(staged) and not self.exists(join_path(folder, f".{name}.crc")):
            os.replace(resolve_uri(staged)[1], resolve_uri(self.uri(path))[1])
        else:
            self.swap_in(folder, {name: staged})

    def set_aside(self, folder: str, names: Iterable[str]) -> None:
        """Move the named entries of ``folder`` into a new hidden backup subfolder that readers skip."""
        self.rename_all(self._ways_aside(folder, names))

    def can_concatenate(self, path: str) -> bool:
        """Return whether the file system supports native concatenation, as HDFS does by relinking blocks."""
        return self._fs.hasPathCapability(self._path(path), _CONCAT_CAPABILITY)

    def concatenate(self, parts: Sequence[str], target: str) -> bool:
        """Natively concatenate non-empty ``parts`` into a new file in the same folder. The parts may be deleted.

        Return False if the file system rejects the operation, as HDFS does in an encryption zone, and all
        parts are still in place.
        """
        sources = self._gateway.new_array(self._path, len(parts))
        for index, part in enumerate(parts):
            sources[index] = self._path(part)
        self._fs.create(self._path(target), False).close()
        try:
            self._fs.concat(self._path(target), sources)
        except (Py4JJavaError, PySparkException) as error:
            if not all(map(self.exists, parts)):
                raise
            _log.warning("The file system did not concatenate %s: %s", target, error)
            self._fs.delete(self._path(target), False)
            return False
        return True

    def make_folder(self, folder: str) -> None:
        if not self._fs.mkdirs(self._path(folder)):
            raise OSError(f"Could not create {folder}")

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def rename_all(self, targets: Mapping[str, str]) -> None:
        """Rename each key to its value concurrently, since a rename on an object store is a slow copy."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(pool.map(self.rename, targets.keys(), targets.values()))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file."""
        folder, _, _ = path.rpartition("/")
        temp_path = join_path(folder, f"{CONTROL_PREFIX}draft-{uuid.uuid4().hex}")
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_path, path)

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique hidden staging path under ``parent`` and delete it on exit."""
        folder = self.uri(
            join_path(parent, f"{CONTROL_PREFIX}staging-{uuid.uuid4().hex}")
        )
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)

    def _require_writable(self, folder: str, replace: bool) -> None:
        if not self.exists(folder):
            return
        if not replace:
            raise DestinationExists(f"{folder} already exists.")
        if not self._is_spark_output(folder):
            raise DestinationExists(
                f"{folder} holds files that are not an earlier output, so it is not replaced."
            )

    def _ways_aside(self, folder: str, names: Iterable[str]) -> dict[str, str]:
        backup_folder = join_path(
            folder, f"{CONTROL_PREFIX}superseded", uuid.uuid4().hex
        )
        if targets := {
            join_path(folder, name): join_path(backup_folder, name) for name in names
        }:
            self.make_folder(backup_folder)
        return targets

    def _is_spark_output(self, folder: str) -> bool:
        if self.file_size(folder) is not None:
            return False
        other_names = (
            name
            for name in self.children(folder)
            if not _SPARK_FILE_PATTERN.fullmatch(name)
        )
        return all(
            "=" in name and self._is_spark_output(join_path(folder, name))
            for name in other_names
        )
