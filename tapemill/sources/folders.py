"""Directory operations that DataFrame readers and writers lack, for any file system that Spark supports."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on a Hadoop-compatible file system. ``folder / name`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def partitions(self, column: str) -> list[str]:
        """Return the values of the ``column=value`` partitions, or an empty list if the directory does not exist."""
        entries = self._files.listStatus(self._location) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return [
            name.removeprefix(f"{column}=")
            for name in names
            if name.startswith(f"{column}=")
        ]

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def create_temporary(self) -> None:
        """Create a directory that is deleted when the application exits. Fails if the path already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._files.deleteOnExit(self._location)

    def rename(self, target: "Folder") -> None:
        """Move the directory to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._location, target._location):
            raise OSError(f"Could not rename {self.path} to {target.path}.")

    def write_note(self, name: str, text: str) -> None:
        """Write one line of ASCII text to a new file in the directory."""
        stream = self._files.create((self / name)._location, False)
        try:
            stream.writeBytes(text)
        finally:
            stream.close()

    def read_note(self, name: str) -> str:
        stream = self._files.open((self / name)._location)
        try:
            return stream.readLine()
        finally:
            stream.close()
