"""Directory operations using the Hadoop FileSystem API, supporting any URI that Spark can read."""

from collections.abc import Iterator
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

from demandflow.session import new_workspace_path


class Folder:
    """A directory that may not exist yet. ``path`` is its fully qualified URI; methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_class(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path: str = (
            self._fs.makeQualified(self._path_class(path)).toString().rstrip("/")
        )

    def _child(self, name: str) -> Any:
        return self._path_class(f"{self.path}/{name}")

    def absolute_path(self) -> str:
        """Return the directory's absolute path, without scheme or host."""
        return self._child("").toUri().getPath().rstrip("/")

    def find(self, pattern: str) -> Iterator[str]:
        """Yield the relative paths matching a glob pattern, in descending lexicographic order."""
        statuses = self._fs.globStatus(self._child(pattern)) or []
        depth = pattern.count("/") + 1
        for index in reversed(range(len(statuses))):
            yield "/".join(statuses[index].getPath().toString().split("/")[-depth:])

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists."""
        return self._fs.exists(self._child(name))

    def read_start(self, name: str, n_bytes: int) -> bytes:
        """Read up to ``n_bytes`` from the start of a file."""
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readNBytes(n_bytes))

    def write_file(self, name: str, content: bytes) -> None:
        """Create a small file; fail if it exists."""
        with closing(self._fs.create(self._child(name), False)) as stream:
            stream.write(content)

    def make_folder(self, name: str) -> None:
        """Create a directory if it does not exist."""
        self._fs.mkdirs(self._child(name))

    def make_marker(self, name: str) -> None:
        """Create an empty marker file; fail if it exists."""
        self.write_file(name, b"")

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory."""
        if not self._fs.rename(self._child(name), self._child(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")


class ScratchFolder(Folder):
    """A new temporary directory in the workspace. These are the only paths that the library ever deletes."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        super().__init__(spark, new_workspace_path(spark, purpose))

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._fs.delete(self._child(""), True)
