"""File operations that Spark's readers and writers do not provide, for any file system that Spark can access."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. ``path`` is its fully qualified URI; names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(str(path))
        self._files = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(location).toString()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def create(self) -> None:
        self._files.mkdirs(self._at(""))

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def size(self) -> int:
        return self._files.getContentSummary(self._at("")).getLength()

    def find(self, *patterns: str) -> list[str]:
        """Return the sorted relative paths that match ``patterns``, one glob pattern per directory level."""
        entries = self._files.globStatus(self._at("/".join(patterns))) or []
        return sorted(
            "/".join(entry.getPath().toString().split("/")[-len(patterns) :])
            for entry in entries
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str, temp_name: str) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        target_path = self._at(name)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            self._at(temp_name), target_path
        ):
            raise FileExistsError(f"Could not publish {self.path}/{name}")
