"""Folders on any Hadoop-compatible file system. A run can only delete folders it created."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import SparkSession

# Spark's readers skip names that start with an underscore, so uncommitted output stays hidden.
_PENDING_DIR = "_pending"


@dataclass(frozen=True)
class Folder:
    """A path, resolved through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._location)

    def create(self) -> Self:
        """Create the folder and any missing parents, preserving existing content."""
        if not self._file_system.mkdirs(self._location):
            raise OSError(f"cannot create {self.path}")
        return self

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list for a missing folder."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._location)
        entry_names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of the files at or below this path."""
        return self._summary().getLength()

    def file_count(self) -> int:
        """Return the number of files at or below this path."""
        return self._summary().getFileCount()

    def _summary(self):
        if not self.exists():
            raise FileNotFoundError(self.path)
        return self._file_system.getContentSummary(self._location)

    def is_posix(self) -> bool:
        """Return whether this is a `file:` path, on a local or mounted disk."""
        return self._file_system.getUri().getScheme() == "file"

    def move_to(self, target: "Folder") -> Self:
        """Rename this folder to `target`, which must not exist yet, and return the moved folder."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")
        return replace(self, path=target.path)

    def fresh(self, prefix: str) -> "OwnFolder":
        """Return a new unique path in this folder, with a name starting with `prefix`."""
        return OwnFolder(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)

    def draft(self) -> "OwnFolder":
        """Return a new hidden staging path in this folder, to be written and then renamed."""
        return (self / _PENDING_DIR).fresh("draft")

    def publish(self, name: str, write_fn: Callable[[str], None]) -> "OwnFolder":
        """Call `write_fn` on a staging path, then publish it as `name` with a single rename."""
        staging_folder = self.draft()
        write_fn(staging_folder.path)
        return staging_folder.move_to(self / name)


class OwnFolder(Folder):
    """A uniquely named folder that this run owns and may delete. Returned by `Folder.fresh`."""

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._location, True)
