"""Small-file I/O and directory listings through the Hadoop FileSystem API."""

from pyspark.sql import SparkSession


class FilePath:
    """A path on a Hadoop-compatible file system, intended for marker files and other metadata of a few kilobytes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "FilePath":
        return FilePath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def matches(self) -> bool:
        """Return whether any file or directory matches this path as a glob pattern."""
        return bool(self._system.globStatus(self._path))

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location for any library on any machine."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def make_folder(self) -> str:
        """Create this directory if it does not exist, and return its :meth:`uri`."""
        self._system.mkdirs(self._path)
        return self.uri()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size of this file or directory in bytes."""
        return self._system.getContentSummary(self._path).getLength()

    def check_replaceable(self) -> None:
        """Raise unless the path is new, empty or previous Spark output, to prevent data loss from a mistyped path."""
        if (
            not any((self / marker).exists() for marker in ("_SUCCESS", "_temporary"))
            and self.names()
        ):
            raise FileExistsError(
                f"{self.path} holds files that aren't an earlier export"
            )

    def signature(self) -> str:
        """Return a fingerprint that changes when this file or directory is overwritten or appended to."""
        status = self._system.getFileStatus(self._path)
        return f"{status.getPath().toString()} {self.size()} {status.getModificationTime()}"

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: "FilePath") -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")


class ManagedDirectory(FilePath):
    """A directory created by this application and therefore safe to delete. It is deleted on exit at the latest."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
