"""Small-file I/O on any file system Spark is configured for: local, HDFS or an object store."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API, with the session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._root = root
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path_class(root).getFileSystem(hadoop_conf)

    def names(self, subdir: str) -> list[str]:
        """Return the sorted non-hidden names in `subdir`, or an empty list if it does not exist."""
        statuses = self._system.globStatus(self._path(f"{subdir}/[^._]*")) or []
        return sorted(status.getPath().getName() for status in statuses)

    def last_name(self, subdir: str) -> str | None:
        """Return the last entry of `names`, if any, without fetching the others from the JVM."""
        statuses = self._system.globStatus(self._path(f"{subdir}/[^._]*"))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def has(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a file atomically. Raise `FileExistsError` if it already exists."""
        target_path = self._path(path)
        temp_path = self._path_class(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self._root}/{path} was written by another job")

    def _path(self, relative_path: str):
        return self._path_class(f"{self._root}/{relative_path}")
