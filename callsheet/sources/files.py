"""Directory listing and small-file I/O on any Spark-supported file system. Paths are not globs."""

import json
import re
from contextlib import suppress
from pathlib import Path
from typing import Any
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def plain_path(uri: str) -> str:
    """Decode a file URI, normalizing an empty host (`:///`) to `:/`."""
    return unquote(uri.replace(":///", ":/", 1))


class Location:
    """A file or directory on a Hadoop file system. The path need not exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def absolute(self) -> str:
        """Return the fully qualified path, which resolves identically on every node."""
        return self._system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def arrow_uri(self) -> str:
        """Return the PyArrow-compatible URI that tasks use to open the path."""
        return re.sub("^s3[an]:", "s3:", self.uri())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def modified_at(self) -> float:
        """Return the file's modification time in seconds since the epoch."""
        return self._system.getFileStatus(self._path).getModificationTime() / 1000

    def names(self, pattern: str) -> list[str]:
        """Return the entry names matching a regex, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        statuses = self._system.listStatus(self._path)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch the listing as a single string: one JVM call instead of two per entry.
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return [match[1] for match in re.finditer(rf"/({pattern})[,}}]", listing)]

    def read(self) -> str:
        """Read the file as text."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, text: str = "", *, overwrite: bool = False) -> None:
        """Write the file, raising `FileExistsError` if it exists and `overwrite` is not set."""
        try:
            stream = self._system.create(
                self._path, overwrite or self._reserve_on_disk()
            )
            stream.write(text.encode())
            stream.close()
        except Py4JJavaError as error:
            if re.search(
                "AlreadyExists|AlreadyBeingCreated", error.java_exception.toString()
            ):
                raise FileExistsError(self.uri()) from error
            raise

    def remove(self) -> None:
        """Delete the file or directory recursively."""
        self._system.delete(self._path, True)

    def _reserve_on_disk(self) -> bool:
        """Atomically create the file if its path is local or mounted, and return whether it is.

        Hadoop's check-then-create is not atomic on these paths, so concurrent writers can race.
        """
        uri = self._system.makeQualified(self._path).toUri()
        if uri.getScheme() != "file":
            return False
        local_path = Path(uri.getPath())
        local_path.parent.mkdir(parents=True, exist_ok=True)
        local_path.touch(exist_ok=False)
        return True


class Notes:
    """A commit log of small, numbered JSON entries. A job commits by adding an entry."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def numbers(self) -> list[int]:
        """Return the sequence numbers in use, in ascending order."""
        names = Location(self.spark, self.folder).names(r"\d+\.json")
        return sorted(int(name.removesuffix(".json")) for name in names)

    def latest(self) -> dict[str, Any] | None:
        """Return the latest fully written entry, including its `number`."""
        return next(filter(None, map(self.get, reversed(self.numbers()))), None)

    def get(self, number: int) -> dict[str, Any] | None:
        """Return an existing entry by sequence number, or None if it was only partially written."""
        with suppress(json.JSONDecodeError):
            return {**json.loads(self.file(number).read()), "number": number}
        return None

    def add(self, entry: dict[str, Any], number: int | None = None) -> None:
        """Append an entry. If two writers use the same sequence number, the second one fails."""
        number = max(self.numbers(), default=-1) + 1 if number is None else number
        self.file(number).write(json.dumps(entry, default=str))

    def file(self, number: int, extension: str = "json") -> Location:
        """Return the location of an entry, or of its sidecar file with the given extension."""
        return Location(self.spark, f"{self.folder}/{self.name(number, extension)}")

    @staticmethod
    def name(number: int, extension: str = "json") -> str:
        """Return the file name for a sequence number and extension."""
        return f"{number:08d}.{extension}"
