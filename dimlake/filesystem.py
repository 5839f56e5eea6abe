"""Directory listings and small marker files on any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``uri``. Not used to read or write table data."""

    def __init__(self, spark: SparkSession, uri: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(uri).getFileSystem(hadoop_conf)

    def allows_unicode_names(self) -> bool:
        """Return True unless the file system is local and the JVM's locale is not UTF-8."""
        encoding = self._jvm.java.lang.System.getProperty("sun.jnu.encoding")
        return self._fs.getUri().getScheme() != "file" or encoding == "UTF-8"

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, path: str, *, hidden: bool = False) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist.

        By default, only entries visible to Spark are listed. With ``hidden``, only those that Spark
        ignores (names starting with "_" or ".") are listed.
        """
        if not self.exists(path):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(path))
        )
        return sorted(name for name in entries if name.startswith(("_", ".")) == hidden)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str = "") -> None:
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file, creating the target's parent directory if needed."""
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")


class ManagedDirectory(FileSystem):
    """A uniquely named directory under ``parent``. This library deletes no other directories."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, parent)
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        self._fs.delete(self._path(self.path), True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion on application exit. It must already exist."""
        self._fs.deleteOnExit(self._path(self.path))
