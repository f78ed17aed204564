"""Direct file system access to the locations that Spark reads and writes."""

from __future__ import annotations

import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

Location = str | os.PathLike

# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3"}
# File systems where a file only becomes visible once complete, and a rename requires a copy.
_OBJECT_STORES = ("s3", "gcs", "abfs")


def qualify_uri(spark: SparkSession, location: Location) -> str:
    """Return the fully qualified URI as Spark resolves it, so that Python and Spark refer to the same location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(os.fspath(location))
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI from `qualify_uri`."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def exists(uri: str) -> bool:
    """Return whether a file or folder exists at the URI."""
    filesystem, path = open_filesystem(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def safe_join(base_path: str, relative_path: str) -> str:
    """Join a path from the data, such as `/pages/a.jpg`, to a folder that it must not lead out of."""
    if not relative_path.startswith("/") or ".." in relative_path.split("/"):
        raise ValueError(f"not a path below the root folder: {relative_path!r}")
    return base_path + relative_path


class AtomicFileWriter:
    """Writes files atomically under a root folder, so readers never see a partial file. Use one instance per task."""

    def __init__(self, root_uri: str, staging_name: str):
        self._filesystem, self._base = open_filesystem(root_uri)
        self._is_mounted = isinstance(self._filesystem, fs.LocalFileSystem)
        # Use a separate folder per task to avoid directory lock contention.
        self._staged = f"{self._base}/{staging_name}/{uuid.uuid4().hex}/file"
        self._folders: set[str] = set()

    def _in_existing_folder(self, path: str) -> str:
        if (folder := posixpath.dirname(path)) not in self._folders:
            self._filesystem.create_dir(folder)
            self._folders.add(folder)
        return path

    def size(self, relative_path: str) -> int | None:
        """Return the file's current size, or None if it does not exist."""
        return self._filesystem.get_file_info(safe_join(self._base, relative_path)).size

    @contextmanager
    def create(self, relative_path: str) -> Iterator[NativeFile]:
        """Yield an output stream whose content replaces the target file if the block exits without an error."""
        target_path = safe_join(self._base, relative_path)
        staged_path = self._in_existing_folder(self._staged)
        with self._filesystem.open_output_stream(
            staged_path, compression=None, buffer_size=2**16
        ) as file:
            yield file
        self._filesystem.move(staged_path, self._in_existing_folder(target_path))

    def put(self, relative_path: str, content: bytes, replace: bool = True) -> None:
        """Create or overwrite a file with `content`. If `replace` is false, keep an existing file of the same size."""
        if self._is_mounted:
            self._put_mounted(relative_path, content, replace)
        elif replace or self.size(relative_path) != len(content):
            if self._filesystem.type_name in _OBJECT_STORES:
                stream = self._filesystem.open_output_stream(
                    safe_join(self._base, relative_path), compression=None
                )
            else:
                stream = self.create(relative_path)
            with stream as file:
                file.write(content)

    def _put_mounted(self, relative_path: str, content: bytes, replace: bool) -> None:
        """Hard-link a new file into place, since cross-directory renames contend for a file-system-wide lock."""
        target_path = self._in_existing_folder(safe_join(self._base, relative_path))
        with open(
            self._in_existing_folder(self._staged), "xb", buffering=2**13
        ) as file:
            file.write(content)
        try:
            os.link(self._staged, target_path)
        except OSError:
            # The target already exists, or the file system does not support hard links.
            if replace or self.size(relative_path) != len(content):
                os.replace(self._staged, target_path)
                return
        os.unlink(self._staged)


class StagingArea(NamedTuple):
    """A temporary folder where a job's tasks write files before moving them into place."""

    root_uri: str
    name: str

    def writer(self) -> AtomicFileWriter:
        """Create a writer for a single task."""
        return AtomicFileWriter(self.root_uri, self.name)


@contextmanager
def staging_area(root_uri: str) -> Iterator[StagingArea]:
    """Create a staging folder under the root and delete it on exit, including any files left by failed tasks."""
    staging = StagingArea(root_uri, f"_staging-{uuid.uuid4().hex}")
    filesystem, path = open_filesystem(f"{root_uri}/{staging.name}")
    filesystem.create_dir(path)
    try:
        yield staging
    finally:
        filesystem.delete_dir(path)
