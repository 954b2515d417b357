"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they support every location that Spark can read.
"""

import re
from contextlib import closing
from itertools import count

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Hint file pointing to a recent numbered child. It only avoids a listing, so it may be stale.
LATEST_HINT = "_latest"


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


class Folder:
    """A path on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._files, self._location = hadoop_path(spark, self.path)

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def has_data(self) -> bool:
        """Return True for a file, or a directory with a child that is not hidden from Spark."""
        return self.is_file() or bool(self._files.globStatus(self._child("[^._]*")))

    def has(self, child: str) -> bool:
        return self._files.exists(self._child(child))

    def numbered(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of children named ``<prefix><number>``, sorted ascending."""
        statuses = self._files.globStatus(self._child(f"{prefix}*"))
        if not statuses:
            return []
        # Fetch all paths as one string: streams create thousands, and each Py4J call is a round trip.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(map(int, re.findall(rf"/{prefix}(-?\d+)[,}}]", listing)))

    def last_numbered(self, prefix: str) -> int | None:
        """Return the highest suffix of consecutively numbered children; a hint avoids a listing."""
        try:
            hint = self.read_text(LATEST_HINT) or ""
        except Py4JJavaError:
            hint = ""  # A concurrent writer is replacing the hint file.
        if not (hint.isdigit() and self.has(prefix + hint)):
            return max(self.numbered(prefix), default=None)
        return next(
            number
            for number in count(int(hint))
            if not self.has(f"{prefix}{number + 1}")
        )

    def changed_at(self) -> int:
        """Return the modification time in ms; for a directory, when a child was last added."""
        return self._files.getFileStatus(self._location).getModificationTime()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._location).getLength()

    def read_text(self, child: str) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        if not self.has(child):
            return None
        with closing(self._files.open(self._child(child))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, child: str, text: str) -> None:
        with closing(self._files.create(self._child(child))) as stream:
            stream.write(text.encode())

    def rename(self, child: str, new_name: str) -> None:
        """Rename a child, atomically where supported. Fails if ``new_name`` already exists."""
        if self.has(new_name) or not self._files.rename(
            self._child(child), self._child(new_name)
        ):
            raise OSError(
                f"Could not commit {self.path}/{new_name}; is another job writing it?"
            )

    def _child(self, name: str) -> JavaObject:
        return self._jvm.org.apache.hadoop.fs.Path(self._location, name)
