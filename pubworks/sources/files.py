"""File utilities that use the Hadoop FileSystem API to support any storage Spark can read."""

import hashlib
import re
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A path or glob on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        return self._system.isFile(self._path)

    def is_empty_file(self) -> bool:
        """Return whether this path is a zero-byte file."""
        return self.is_file() and self._system.getFileStatus(self._path).getLen() == 0

    def matches(self) -> list[str]:
        """List the paths that match the glob."""
        return [status.getPath().toString() for status in self._statuses()]

    def count(self) -> int:
        """Count the paths that match the glob."""
        return len(self._statuses())

    def overlaps(self, other: "Location") -> bool:
        """Return whether this path equals, contains or is inside any path matched by `other`."""
        this_path = f"{self}/"
        other_paths = [f"{path}/" for path in other.matches()]
        return any(
            this_path.startswith(path) or path.startswith(this_path)
            for path in other_paths
        )

    def fingerprint(self) -> str:
        """Hash the path, size and modification time of every file at or under the matched paths."""
        metadata = []
        for status in self._statuses():
            files = self._system.listFiles(status.getPath(), True)
            while files.hasNext():
                file = files.next()
                metadata.append(
                    (
                        file.getPath().toString(),
                        file.getLen(),
                        file.getModificationTime(),
                    )
                )
        return hashlib.sha256(repr((str(self), sorted(metadata))).encode()).hexdigest()

    def write_text(self, text: str) -> None:
        """Create a small file, such as a marker or manifest. Fails if the file already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._system.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def _statuses(self) -> list:
        return self._system.globStatus(self._path) or []


def natural_order(path: str) -> list[str | int]:
    """Return a natural sort key, so that `part-9` sorts before `part-10`."""
    parts = re.split(r"([0-9]+)", path)
    return [int(part) if index % 2 else part for index, part in enumerate(parts)]
