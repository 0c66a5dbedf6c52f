"""Folder operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a mounted disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._store = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, with its scheme, so it resolves the same on any node."""
        return self._store.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the entry `name` inside it, exists."""
        return self._store.exists(self._entry(name))

    def _statuses(self, subfolder: str) -> Iterator:
        if self.exists(subfolder):
            entries = self._store.listStatusIterator(self._entry(subfolder))
            while entries.hasNext():
                yield entries.next()

    def names(self, subfolder: str = "") -> Iterator[str]:
        """Lazily list entry names in the folder or a subfolder. Yield nothing if it is missing."""
        return (status.getPath().getName() for status in self._statuses(subfolder))

    def sizes(self, subfolder: str = "") -> Iterator[int]:
        """Lazily list the size in bytes of each entry in the folder or a subfolder."""
        return (status.getLen() for status in self._statuses(subfolder))

    def create(self, subfolder: str = "") -> None:
        """Create the folder or a subfolder."""
        self._store.mkdirs(self._entry(subfolder))

    def touch(self, name: str) -> None:
        """Create an empty file."""
        self._store.createNewFile(self._entry(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. The destination must not already exist."""
        if not self._store.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"Cannot rename {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Use only on paths created by this process."""
        self._store.delete(self._entry(name), True)
