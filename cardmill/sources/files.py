"""Basic file operations for any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        root = self._new_path(str(path))
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._system.makeQualified(root).toString()

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._system.exists(self._at(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in this directory or ``subdir``, or an empty list if it does not exist."""
        if not self.has(subdir):
            return []
        entries = self._system.listStatus(self._at(subdir))
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def make(self, subdir: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._system.mkdirs(self._at(subdir))

    def scratch(self) -> str:
        """Create a unique temporary subdirectory and return its path. It is deleted when the application exits."""
        name = f"scratch-{uuid.uuid4().hex}"
        self.make(name)
        self._system.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    def move(self, source: str, target: str) -> None:
        """Rename a file or subdirectory. The target must not already exist."""
        if self.has(target):
            raise FileExistsError(
                f"Another run has already written {self.path}/{target}"
            )
        if not self._system.rename(self._at(source), self._at(target)):
            raise OSError(f"Cannot move {source} to {target} in {self.path}")

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)
