"""Read and write small metadata files on any file system supported by Spark."""

import copy
import json
import uuid

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has already written the same metadata file."""


class Location:
    """A file or directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return self.with_ending(f"/{name}")

    def with_ending(self, suffix: str) -> "Location":
        """Return a location on the same file system with ``suffix`` appended to the path."""
        location = copy.copy(self)
        location.path, location._handle = self.path + suffix, self._handle.suffix(
            suffix
        )
        return location

    def uri(self) -> str:
        """Return the fully qualified URI. Paths without a scheme use the default file system."""
        return self._files.makeQualified(self._handle).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def is_file(self) -> bool:
        return self._files.isFile(self._handle)

    def size(self) -> int:
        return self._files.getFileStatus(self._handle).getLen()

    def make_folder(self) -> None:
        self._files.mkdirs(self._handle)

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._handle)
        ]

    def rename_to(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._handle, target._handle):
            raise ConcurrentWriteError(f"{target.path} could not be created")

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths created by the running job."""
        self._files.delete(self._handle, True)

    def read_json(self):
        stream = self._files.open(self._handle)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, content) -> None:
        """Create a new JSON file atomically via a temporary file."""
        temp_file = self.with_ending(f".{uuid.uuid4().hex}.tmp")
        stream = self._files.create(temp_file._handle, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_file.rename_to(self)

    def read_or_create_json(self, default_factory):
        """Return the file's JSON content, creating it from ``default_factory()`` if missing."""
        if self.exists():
            return self.read_json()
        content = default_factory()
        self.create_json(content)
        return content


class SequentialLog:
    """An append-only log of JSON files in a directory, numbered consecutively from 0."""

    def __init__(self, log_dir: Location):
        self._folder = log_dir
        self._known = 0

    def __len__(self) -> int:
        """Count the entries by exponential search to avoid listing a large directory."""
        step = 1
        while step:
            if self._entry(self._known + step - 1).exists():
                self._known += step
                step *= 2
            else:
                step //= 2
        return self._known

    def read(self, number: int):
        return self._entry(number).read_json()

    def write(self, number: int, content) -> None:
        self._entry(number).create_json(content)

    def _entry(self, number: int) -> Location:
        return self._folder / f"{number}.json"


def writer_id(spark: SparkSession, state_dir: str) -> str:
    """Return the writer ID persisted in a job's state directory. A new directory gets a new ID."""
    id_file = Location(spark, f"{state_dir}/writer.json")
    return id_file.read_or_create_json(lambda: uuid.uuid4().hex)
