"""Small-file operations on any file system that Spark can access."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system that contains ``root``, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._files.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of the files and subfolders in a folder."""
        entries = self._files.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def remove(self, folder: str) -> None:
        """Recursively delete a folder. Intended only for temporary folders created by this run."""
        self._files.delete(self._path(folder), True)

    def read_text(self, path: str) -> str:
        """Read the entire contents of a small UTF-8 file."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file, failing rather than overwriting an existing one."""
        folder, _, name = path.rpartition("/")
        temp_path = self._path(f"{folder}/_{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        if self.exists(path) or not self._files.rename(temp_path, self._path(path)):
            raise FileExistsError(path)
