"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class HadoopPath:
    """A file or directory, accessed with the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def make_folder(self) -> None:
        """Create the directory and its parents if they don't exist."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def child_names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it is missing."""
        file_system, path = self._resolve()
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        return [entry.getPath().getName() for entry in entries]

    def visible_names(self) -> list[str]:
        """List the entry names in this directory, excluding those that Spark's readers ignore."""
        return [name for name in self.child_names() if not name.startswith(("_", "."))]

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_text_if_present(self) -> str | None:
        """Read a small file, or return None if it is missing or is removed concurrently."""
        try:
            return self.read_text() if self.exists() else None
        except Py4JJavaError:
            if self.exists():
                raise
            return None

    def create(self, text: str) -> None:
        """Write a new file atomically."""
        temp_file = self._draft()
        file_system, path = temp_file._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def copy_from_local(self, local_path: str) -> None:
        """Upload a local file atomically."""
        temp_file = self._draft()
        file_system, path = temp_file._resolve()
        file_system.copyFromLocalFile(False, False, self._hadoop_path(local_path), path)
        temp_file.move_to(self)

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path to ``target``. An existing target is never overwritten."""
        file_system, path = self._resolve()
        if target.exists():
            raise FileExistsError(target.path)
        error = OSError(f"could not move {self.path} to {target.path}")
        try:
            if not file_system.rename(path, self._hadoop_path(target.path)):
                raise error
        except Py4JJavaError as cause:
            raise error from cause

    def remove(self) -> None:
        """Delete recursively. Use only on directories that the current job created."""
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def _draft(self) -> HadoopPath:
        """Return a temporary sibling path whose leading dot hides it from Spark's readers."""
        return HadoopPath(
            self.spark, f"{self.path.removesuffix(self.name)}.{uuid.uuid4().hex}"
        )

    def _hadoop_path(self, path: str):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path)

    def _resolve(self):
        path = self._hadoop_path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
