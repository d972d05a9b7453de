"""List folders and read and write small text files on any file system that Spark can write to."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._location = self._hadoop.Path(self.path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._created: list[str] = []

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a folder or file exists at this path."""
        return self._file_system.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the files and folders directly inside this folder."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._location)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order matching the glob ``pattern``, fetching only that name from the JVM."""
        matches = self._file_system.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Return the contents of the file ``name``."""
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create ``name`` by renaming a temp file, to avoid partial writes. Return False if it already exists."""
        temp_path = self._child(f"{uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            return False
        self._created.append(name)
        return True

    def remove_created(self, keep: int) -> None:
        """Delete the files created by this instance, except for the ``keep`` most recent."""
        while len(self._created) > keep:
            self._file_system.delete(self._child(self._created.pop(0)), False)

    def _child(self, name: str):
        return self._hadoop.Path(self._location, name)


class ManagedFolder(Folder):
    """A folder created in ``parent``, named ``prefix`` plus a random suffix. Only managed folders can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


class TemporaryFolder(ManagedFolder):
    """A managed folder that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, f"{prefix}-")
        self._file_system.deleteOnExit(self._location)
