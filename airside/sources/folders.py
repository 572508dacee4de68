"""Folder operations on any Hadoop-compatible file system configured in Spark."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

# The leading underscore makes Spark ignore staging folders when reading the parent table.
STAGING_PREFIX = "_staging-"


@dataclass(frozen=True)
class Folder:
    """A file system path that may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system().exists(self._hadoop_path())

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._file_system().mkdirs(self._hadoop_path())

    def create_for_this_run(self) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._file_system().deleteOnExit(self._hadoop_path())

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a unique hidden staging path in this folder, deleting it if the block raises."""
        staging = self / f"{STAGING_PREFIX}{uuid4().hex}"
        try:
            yield staging
        except Exception:
            staging.remove()
            raise

    def remove(self) -> None:
        """Recursively delete a folder that the caller created during this run."""
        self._file_system().delete(self._hadoop_path(), True)

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._file_system().makeQualified(self._hadoop_path()).toUri().toString()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file at this path, which must not already exist."""
        with closing(self._file_system().create(self._hadoop_path(), False)) as stream:
            stream.write(content)

    def glob(self, pattern: str) -> list["Folder"]:
        """Return the paths under this folder that match a glob pattern."""
        statuses = self._file_system().globStatus((self / pattern)._hadoop_path())
        return [
            Folder(self.spark, status.getPath().toString()) for status in statuses or ()
        ]

    def names_after(self, prefix: str) -> list[str]:
        """Return the names of direct children starting with ``prefix``, with the prefix removed."""
        matches = self.glob(f"{prefix}*")
        return [match.path.rpartition("/")[2].removeprefix(prefix) for match in matches]

    def partition_values(self, column: str) -> list[str]:
        """Return the values of the ``column=value`` partitions directly under this folder."""
        return self.names_after(f"{column}=")

    def stream_path(self) -> str:
        """Return the path for a file stream source, which accepts a single file only as a glob."""
        if not self._file_system().isFile(self._hadoop_path()):
            return self.path
        parent, separator, name = self.path.rpartition("/")
        return f"{parent}{separator}{{{name}}}"

    def rename(self, target: "Folder") -> None:
        """Move the folder to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system().rename(self._hadoop_path(), target._hadoop_path()):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    def _file_system(self):
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())
