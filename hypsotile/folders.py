"""Folder operations built on the Hadoop FileSystem API, to support any storage Spark can access."""

import copy
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaClass
from pyspark import SparkContext


class Folder:
    """A folder on any file system supported by Spark. It need not exist yet."""

    def __init__(self, sc: SparkContext, path: str) -> None:
        self._context = sc
        hadoop_path = self._java("org.apache.hadoop.fs.Path")(path)
        self._files = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def holds(self, name: str) -> bool:
        """Return whether the folder contains the named entry, without listing its contents."""
        return self._files.exists(self._path.suffix(f"/{name}"))

    def names(self) -> list[str]:
        """Return the names of the direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        # Join the paths in the JVM, since each Py4J call costs more than the listing itself.
        statuses = self._files.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)[1:-1]
        scheme = self.uri.partition(":")[0]
        return [
            path.rpartition("/")[2] for path in joined.split(f",{scheme}:/") if path
        ]

    def child(self, name: str) -> "Folder":
        """Return a subfolder, which need not exist yet."""
        child = copy.copy(self)
        child._path, child.uri = self._path.suffix(f"/{name}"), f"{self.uri}/{name}"
        return child

    def numbered(self, key: str) -> Iterator["Folder"]:
        """Iterate over the subfolders named ``key=N`` in descending order of `number`."""
        values = (name.removeprefix(f"{key}=") for name in self.names() if "=" in name)
        numbers = sorted(
            (int(value) for value in values if value.isdecimal()), reverse=True
        )
        return (self.child(f"{key}={number}") for number in numbers)

    @property
    def number(self) -> int:
        """The partition value N of a folder named ``key=N``."""
        return int(self.uri.rpartition("=")[2])

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def read_file(self, name: str) -> bytes:
        """Read a small file fully into memory."""
        stream = self._files.open(self._path.suffix(f"/{name}"))
        try:
            return stream.readAllBytes()
        finally:
            stream.close()

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._files.mkdirs(self._path)

    def create_file(self, name: str, content: bytes = b"") -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._path.suffix(f"/{name}"), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def child_until_exit(self, prefix: str) -> "Folder":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self._new_child(prefix)
        self._files.deleteOnExit(child._path)
        return child

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator["Folder"]:
        """Create a uniquely named subfolder that is deleted when the ``with`` block exits."""
        child = self._new_child(prefix)
        try:
            yield child
        finally:
            self._files.delete(child._path, True)

    def _new_child(self, prefix: str) -> "Folder":
        child = self.child(f"{prefix}-{uuid.uuid4().hex}")
        child.create()
        return child

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._context._jvm, class_name)
