"""Small-file operations on any Hadoop-compatible file system: local, HDFS or an object store."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", path)


class Folder:
    """A folder accessed with the session's Hadoop configuration. Names are relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def is_file(self, name: str = "") -> bool:
        return self._fs.isFile(self._at(name))

    def glob(self, pattern: str, last: int | None = None) -> list[str]:
        """Return the sorted names that match a pattern such as ``day=*/write=*``.

        If ``last`` is set, return only that many names from the end of the list.
        """
        matches = self._fs.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        indices = range(len(matches))[-last if last else 0 :]
        paths = (matches[index].getPath().toString() for index in indices)
        depth = pattern.count("/") + 1
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._at(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder. The destination must not exist."""
        if self.exists(new_name):
            raise FileExistsError(self / new_name)
        if not self._fs.rename(self._at(name), self._at(new_name)):
            raise OSError(f"could not rename {self / name} to {new_name}")

    def remove(self, name: str) -> None:
        """Delete a path recursively. Callers must pass only names they generated and wrote."""
        self._fs.delete(self._at(name), True)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. The file must not already exist."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def _at(self, name: str):
        return self._hadoop_path(self / name)
