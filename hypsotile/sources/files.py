"""Executor-side reads and writes of plain files on shared storage."""

import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame

from hypsotile.folders import Folder
from hypsotile.operators.tasks import Output, Record, map_partitions

# Name prefix of the temporary directory for in-progress files.
TEMP_DIR_NAME = "_drafts"

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# File systems on which partially written files are visible to readers.
_UNBUFFERED_STORES = {"local", "hdfs"}


class FileTree:
    """Executor-side access to a directory, given as a fully qualified URI."""

    def __init__(self, uri: str) -> None:
        scheme, _, rest = uri.partition(":")
        if scheme == "file":
            self._files = fs.LocalFileSystem()
            self._root = "/" + rest.strip("/")
        else:
            uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"
            self._files, self._root = fs.FileSystem.from_uri(uri)

    def entries(self, directory: str) -> Iterator[tuple[str, fs.FileInfo]]:
        """Yield the root-relative path and file info of each direct child of a subdirectory.

        Listings of mounted file systems are streamed. Elsewhere, Arrow fetches the full listing.
        """
        full_path = posixpath.join(self._root, directory)
        if self._files.type_name == "local":
            entries = (
                self._files.get_file_info(entry.path) for entry in os.scandir(full_path)
            )
        else:
            entries = self._files.get_file_info(fs.FileSelector(full_path))
        for entry in entries:
            yield entry.path[len(self._root) :].lstrip("/"), entry

    def open(self, path: str) -> NativeFile:
        """Open a file for random access, without inferring compression from its extension."""
        return self._files.open_input_file(self._inside(path))

    def read(self, path: str) -> bytes:
        """Return the full contents of a file."""
        with self.open(path) as stream:
            return stream.readall()

    @contextmanager
    def writing(self, path: str, drafts: "FileTree") -> Iterator[NativeFile]:
        """Open a stream that writes a file atomically, even if two task attempts race.

        Where atomicity requires a rename, the file is first written to ``drafts``.
        """
        target_path = write_path = self._inside(path)
        if self._files.type_name in _UNBUFFERED_STORES:
            self._files.create_dir(posixpath.dirname(target_path))
            write_path = drafts._inside(uuid.uuid4().hex)
        with self._files.open_output_stream(write_path, compression=None) as stream:
            yield stream
        if write_path != target_path:
            self._files.move(write_path, target_path)

    def write(self, path: str, content: bytes, drafts: "FileTree") -> None:
        """Write in-memory content to a file atomically. See `writing`."""
        with self.writing(path, drafts) as stream:
            stream.write(content)

    def _inside(self, path: str) -> str:
        if {"", ".", ".."} & set(path.split("/")):
            raise ValueError(f"{path!r} does not name a file inside the folder")
        return f"{self._root}/{path}"


def write_files(
    files_df: DataFrame, output_dir: str, beside_others: bool = False
) -> None:
    """Write each row's ``content`` to its ``path`` under ``output_dir``.

    The directory must be empty unless ``beside_others`` is set.
    """
    root = Folder(files_df.sparkSession.sparkContext, output_dir)
    if not beside_others and root.names():
        raise FileExistsError(f"{output_dir} is not empty")

    # A lost executor leaves its partial file in the temporary directory, not in the output.
    with root.temporary_child(TEMP_DIR_NAME) as temp_dir:
        uris = root.uri, temp_dir.uri

        def write_partition(rows: Iterator[Record]) -> Output:
            output_tree, temp_tree = map(FileTree, uris)
            for row in rows:
                output_tree.write(row.path, row.content, temp_tree)
            return []

        result_df = map_partitions(
            files_df.select("path", "content"), write_partition, "path string"
        )
        result_df.write.format("noop").mode("append").save()
