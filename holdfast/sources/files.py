"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def fingerprint_files(spark: SparkSession, locations: list[str]) -> str:
    """Hash the path, size and modification time of every data file without opening any."""
    files = spark.read.format("binaryFile").load(locations, recursiveFileLookup=True)
    digest_expr = F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    file_count, digest = files.agg(F.count("*"), digest_expr).first()
    return f"{file_count} files {digest}"


class SharedPath:
    """A file or folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the folder's entries that match a glob pattern."""
        return [match.getPath().getName() for match in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names`, if any, without fetching the others."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def remove(self) -> None:
        """Delete the folder recursively. Use only for scratch space created in this run."""
        self._files.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create the file with the given text. It must not already exist."""
        temp_path = self._path_class(
            self._path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"another job has created {self.qualified()}")

    def _matches(self, pattern: str) -> Sequence:
        return self._files.globStatus(self._path_class(self._path, pattern)) or []
