"""Directory operations on any Hadoop-compatible file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through a Spark session's Hadoop FileSystem.

    PySpark has no file system API, so all direct JVM calls are isolated in this class.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def path_of(self, name: str) -> str:
        """Return the path of an entry in this directory."""
        return f"{self.path}/{name}"

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(status.getPath().getName() for status in self._matches(pattern))

    def parent_names(self, pattern: str) -> list[str]:
        """Return the sorted parent directory names of the entries that match a glob pattern."""
        return sorted(
            status.getPath().getParent().getName() for status in self._matches(pattern)
        )

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._files.exists(self._locate(name))

    def has_file(self, name: str) -> bool:
        """Return whether the entry exists and is a regular file."""
        return self._files.isFile(self._locate(name))

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._locate(name), False).close()

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._files.mkdirs(self._locate(name))

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Callers must only pass entries they created."""
        self._files.delete(self._locate(name), True)

    def _matches(self, pattern: str) -> list[JavaObject]:
        return self._files.globStatus(self._locate(pattern)) or []

    def _locate(self, name: str) -> JavaObject:
        return self._hadoop_path(self.path_of(name))
