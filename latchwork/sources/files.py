"""File and directory operations on any file system Spark is configured for."""

from __future__ import annotations

import uuid
from contextlib import ExitStack, closing

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class HadoopPath:
    """A path accessed through the Hadoop FileSystem API, so that any URI scheme works."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._system.isFile(self._path)

    def make(self) -> None:
        """Create the directory and any missing parents."""
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM, since one Py4J call per entry is slow for a long log.
        statuses = self._system.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def partition_values(self, column: str) -> list[str]:
        """Return the values of the ``column=value`` partition directories."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to the directory, unless it already exists."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file to the directory, unless it already exists."""
        target = self / name
        if target.exists():
            return
        staging_file = self.staging()
        with closing(self._system.create(staging_file._path)) as stream:
            stream.write(content)
        staging_file.publish_as(target)

    def read_text(self, name: str) -> str:
        """Read a small text file from the directory."""
        with closing(self._system.open((self / name)._path)) as stream:
            return stream.readAllBytes().decode()

    def make_temporary_child(
        self, name: str, cleanup_stack: ExitStack | None = None
    ) -> HadoopPath:
        """Create a temporary subdirectory, which must not already exist.

        It is deleted when ``cleanup_stack`` closes, or on application exit if none is given.
        """
        child = self / name
        if child.exists():
            raise FileExistsError(child.path)
        child.make()
        if cleanup_stack is None:
            self._system.deleteOnExit(child._path)
        else:
            cleanup_stack.callback(self._system.delete, child._path, True)
        return child

    def staging(self) -> HadoopPath:
        """Return a unique staging path inside the directory that Spark's readers ignore."""
        return self / f"_staging/{uuid.uuid4().hex}"

    def publish_as(self, target: HadoopPath) -> None:
        """Commit staged output to ``target`` with one rename, so readers never see partial output."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"could not publish {self.path} as {target.path}")

    def _java(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, name)
