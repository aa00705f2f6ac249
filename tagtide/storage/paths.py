"""Path operations for any file system that Spark can access."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

# Spark's readers skip directories whose names start with an underscore.
SUPERSEDED = "_superseded"


@dataclass(frozen=True)
class SharedPath:
    """A file or directory accessed using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def matches_anything(self) -> bool:
        """Return whether this path, treated as a glob pattern, matches any file or directory."""
        return bool(self._file_system.globStatus(self._hadoop_path))

    def glob(self, pattern: str) -> list[SharedPath]:
        """Return sorted glob matches in this directory, or an empty list if it does not exist."""
        escaped_dir = SharedPath(
            self.spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        )
        statuses = self._file_system.globStatus((escaped_dir / pattern)._hadoop_path)
        paths = sorted(status.getPath().toString() for status in statuses or [])
        return [SharedPath(self.spark, path) for path in paths]

    def move_to(self, target: SharedPath) -> None:
        """Rename to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self} to {target}")

    def set_aside(self, root: SharedPath) -> None:
        """Archive any existing content under ``root/_superseded`` so this path can be replaced."""
        if self.exists():
            self.move_to(root / SUPERSEDED / uuid.uuid4().hex / self.name)

    @contextmanager
    def draft(self) -> Iterator[SharedPath]:
        """Yield a unique hidden staging path in this directory and delete it on exit."""
        staging_path = self / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_path
        finally:
            staging_path.discard()

    def discard(self) -> None:
        """Delete recursively. Use only on directories that the caller created in this run."""
        self._file_system.delete(self._hadoop_path, True)

    def read_text(self) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a small UTF-8 file atomically, so readers never see a partial write."""
        parent_dir = self.path.rpartition("/")[0]
        staging_path = SharedPath(self.spark, f"{parent_dir}/_draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(staging_path._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging_path.move_to(self)
