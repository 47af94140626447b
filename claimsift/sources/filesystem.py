"""File operations missing from Spark's readers and writers, for any Hadoop-compatible storage."""

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop file system, resolved with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def child_names(self) -> list[str]:
        statuses = self._files.listStatus(self._path) if self.exists() else []
        return [status.getPath().getName() for status in statuses]

    def touch(self) -> None:
        self._files.createNewFile(self._path)

    def qualified(self) -> str:
        """Return the absolute path with its scheme, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()
