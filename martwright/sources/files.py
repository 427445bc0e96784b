"""Hadoop file system operations that Spark's readers and writers do not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession

# Writer options that skip the _SUCCESS file, for output whose completion is tracked elsewhere.
NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
# Writer options for zstd, which halves the size of hex digests. The default codec cannot compress them.
ZSTD_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
# Writer options for IDs and amounts, whose cardinality is too high for a dictionary; its indices do not compress.
NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}


class Folder:
    """A directory on shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._to_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._made: set[str] = set()
        self.path: str = self._system.makeQualified(self._to_path(path)).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}" if name else self.path

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._system.exists(self._to_path(self / name))

    def names(self, subdir: str = "") -> list[str]:
        """List the entry names in this directory or `subdir`. Return an empty list if it does not exist."""
        if not self.has(subdir):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._to_path(self / subdir))
        ]

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._to_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file with the same guarantees as `write_bytes`."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, contents: bytes) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        temp_path = self._to_path(self / f"{name}.{uuid4().hex}.draft")
        target_path = self._to_path(self / name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(contents)
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(self / name)

    def make(self, name: str = "") -> str:
        """Create this directory or a subdirectory if it does not exist, and return its path."""
        self._system.mkdirs(self._to_path(self / name))
        return self / name

    def move(self, source: str, target: str) -> None:
        """Rename a path on this directory's file system. An existing target is never overwritten."""
        target_path = self._to_path(target)
        if self._system.exists(target_path) or not self._system.rename(
            self._to_path(source), target_path
        ):
            raise OSError(f"{source} could not be moved to {target}")

    def move_into(self, source: str, target: str, prefix: str = "") -> None:
        """Move the files in `source` to `target`, adding `prefix` to their names if `target` already exists."""
        if not self._system.exists(self._to_path(target)):
            self.move(source, target)
            return
        for status in self._system.listStatus(self._to_path(source)):
            name = status.getPath().getName()
            self.move(f"{source}/{name}", f"{target}/{prefix}{name}")

    def has_claimed(self, name: str) -> bool:
        """Return whether a relative path belongs to a subdirectory claimed by this instance."""
        return name.partition("/")[0] in self._made

    def claim(self, prefix: str) -> str:
        """Reserve and return a unique subdirectory name. Only claimed subdirectories can be removed."""
        name = f"{prefix}{uuid4().hex[:16]}"
        self._made.add(name)
        return name

    def remove(self, name: str, *, at_exit: bool = False) -> None:
        """Delete a subdirectory claimed by this instance, or a path inside one, immediately or on Spark shutdown."""
        if not self.has_claimed(name):
            raise PermissionError(f"{self / name} was not made by this run")
        if at_exit:
            self._system.deleteOnExit(self._to_path(self / name))
        else:
            self._system.delete(self._to_path(self / name), True)
