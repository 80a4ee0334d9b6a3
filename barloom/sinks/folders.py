"""Directory operations on Hadoop-compatible file systems, with atomic publishing."""

import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import SparkSession

from barloom.session import get_shared_dir


class Folder:
    """A path on any file system that Spark can write to. Its contents are never deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Folder":
        """Return a unique scratch path under the cluster's shared directory."""
        return cls(spark, get_shared_dir(spark)) / f"barloom-{uuid.uuid4().hex}"

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_directory(self) -> bool:
        return self._files.isDirectory(self._location)

    def highest_number(self, prefix: str) -> int | None:
        """Return the largest n among entries named ``<prefix><n>``, or None if there are none."""
        entries = self._files.listStatus(self._location) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        suffixes = (
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )
        return max(
            (int(suffix) for suffix in suffixes if suffix.isdecimal()), default=None
        )

    def stamps(self) -> frozenset[tuple[str, int, int]]:
        """Recursively list each file's path, size and modification time, to detect changes to a small table."""
        file_iterator = self._files.listFiles(self._location, True)
        file_metadata = set()
        while file_iterator.hasNext():
            status = file_iterator.next()
            file_metadata.add(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
        return frozenset(file_metadata)

    def publish(self, name: str, write_fn: Callable[["Folder"], None]) -> "Folder":
        """Call ``write_fn`` on a hidden staging directory, then atomically rename it to ``name``."""
        staging_dir = self / f"_pending-{uuid.uuid4().hex}"
        target_dir = self / name
        write_fn(staging_dir)
        if target_dir.exists() or not self._files.rename(
            staging_dir._location, target_dir._location
        ):
            raise FileExistsError(
                f"Could not publish {target_dir.path}: is another run writing there?"
            )
        return target_dir

    def write_text(self, name: str, text: str) -> None:
        stream = self._files.create((self / name)._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())
