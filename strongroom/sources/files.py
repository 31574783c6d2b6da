"""Utilities for small files and folders on the cluster's shared file system (HDFS, an object store, NFS)."""

from __future__ import annotations

from hashlib import sha256
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_path_name(name: str) -> str:
    """Escape a name from a specification or a caller so that it forms exactly one path segment."""
    return quote(name, safe="").replace(".", "%2E") or "%00"


def hashed_name(name: str) -> str:
    """Hash a name of any length into a short path segment or identifier."""
    return sha256(name.encode()).hexdigest()[:32]


class Folder:
    """A folder accessed through the Hadoop FileSystem API. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which is independent of the working directory."""
        fs, folder = self._locate(self.path)
        return fs.makeQualified(folder).toString()

    def exists(self) -> bool:
        fs, folder = self._locate(self.path)
        return fs.exists(folder)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        fs, folder = self._locate(self.path)
        if not fs.exists(folder):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(folder))

    def read_text(self, name: str) -> str:
        fs, file_path = self._locate(f"{self.path}/{name}")
        stream = fs.open(file_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        fs, file_path = self._locate(f"{self.path}/{name}")
        temp_path = file_path.getParent().suffix(f"/.draft-{uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(file_path) or not fs.rename(temp_path, file_path):
            fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def move_data_files(self, destination: Folder) -> None:
        """Move Spark part files to ``destination``. If interrupted, a retry moves the remaining files."""
        for name in self.names():
            if name.startswith("part-"):
                self._move(name, destination / name)

    def _move(self, name: str, destination: Folder) -> None:
        fs, source = self._locate(f"{self.path}/{name}")
        _, target = self._locate(destination.path)
        fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(source, target):
            raise OSError(f"could not move {self.path}/{name} to {destination.path}")

    def _locate(self, path: str):
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )


class ManagedFolder(Folder):
    """A folder with a generated unique name. These are the only folders that the library deletes."""

    def __init__(self, parent: Folder, label: str):
        self.name = f"{label}-{uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def hand_over(self, name: str, destination: Folder) -> None:
        """Rename the entry ``name`` to the path ``destination``."""
        self._move(name, destination)

    def remove(self, entry: str = "") -> None:
        """Recursively delete the folder, or only ``entry`` if given."""
        fs, folder = self._locate((self / entry).path)
        fs.delete(folder, True)
        fs.cancelDeleteOnExit(folder)

    def remove_at_exit(self) -> None:
        fs, folder = self._locate(self.path)
        fs.deleteOnExit(folder)
