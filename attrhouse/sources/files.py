"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob metacharacters so Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on a Hadoop-compatible file system. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._new_path(self.path).getFileSystem(hadoop_conf)

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._files.exists(self._child(name))

    def find(self, pattern: str) -> list[str]:
        """Return sorted relative paths matching a glob pattern, which may span several levels."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(
            self._new_path(f"{literal_path(self.path)}/{pattern}")
        )
        if not statuses:
            return []
        # Fetch all paths as a single string to avoid four JVM calls per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        array_seq = getattr(self._jvm, "scala.collection.immutable.ArraySeq")
        joined_paths = array_seq.unsafeWrapArray(paths).mkString("\0")
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file as a string."""
        stream = self._files.open(self._child(name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def write_text(self, name: str, text: str, *, overwrite: bool = False) -> None:
        """Encode text as UTF-8 and write it with ``write_bytes``."""
        self.write_bytes(name, text.encode(), overwrite=overwrite)

    def write_bytes(
        self, name: str, content: bytes, *, overwrite: bool = False
    ) -> None:
        """Write a small file. Fails if it already exists, unless ``overwrite`` is set."""
        stream = self._files.create(self._child(name), overwrite)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Fails if the destination already exists."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"Cannot rename {name} to {new_name} in {self.path}")

    def remove_file(self, name: str) -> None:
        """Delete one file."""
        self._files.delete(self._child(name), False)

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")
