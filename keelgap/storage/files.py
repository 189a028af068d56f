"""Read and write small control files through the Hadoop FileSystem API."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._new_path(self.path)
        self._storage = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._storage.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._storage.exists(self._location):
            return []
        entries = self._storage.listStatus(self._location)
        return sorted(entry.getPath().getName() for entry in entries)

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._storage.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        """Read the contents of a UTF-8 file."""
        stream = self._storage.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a UTF-8 file, overwriting it if it exists."""
        stream = self._storage.create(self._entry(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file; fail if it already exists."""
        temp_name = f"_draft-{uuid4().hex}"
        self.write_text(temp_name, text)
        if self.has(name) or not self._storage.rename(
            self._entry(temp_name), self._entry(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def hand_over(self, name: str, target: "Folder") -> None:
        """Atomically move an entry to another directory on the same file system."""
        if not self._storage.rename(self._entry(name), target._entry(name)):
            raise OSError(f"could not move {self.path}/{name} to {target.path}")

    def _entry(self, name: str):
        return self._new_path(self._location, name)


class ManagedFolder(Folder):
    """A new, uniquely named directory, and therefore the only kind that is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, f"{parent}/{label}-{uuid4().hex}")

    @property
    def name(self) -> str:
        """The final component of the directory path."""
        return self.path.rpartition("/")[2]

    def remove(self, entry: str | None = None) -> None:
        """Recursively delete an entry this run wrote, or the whole directory if none is given."""
        self._storage.delete(self._entry(entry) if entry else self._location, True)
