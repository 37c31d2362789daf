"""Basic file operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A path on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def address(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._path).getLen()

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically with UTF-8 text. See `create`."""
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create this file atomically by renaming a temporary file. It must not exist yet."""
        temp_path = self._hadoop.Path(self._path.getParent(), f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def move_to(self, target: "SharedPath") -> None:
        """Move this path to `target` on the same file system. The target must not exist yet."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(target._path.toString())

    def remove(self) -> None:
        """Delete this path recursively. Use only for scratch data created by this application."""
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Like `remove`, but deferred until the application exits."""
        self._files.deleteOnExit(self._path)
