"""Path operations for any Hadoop-compatible file system accessible to Spark."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import SparkSession

_PARALLEL_RENAMES = 16


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed with the session's Hadoop configuration and credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified path, including scheme and authority."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching the glob ``pattern``, or an empty list if the directory is missing."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        entries = fs.listStatus(
            path, getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def write_text(self, text: str = "") -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        fs, path = self._resolve()
        stream = fs.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, target: "Location") -> None:
        fs, path = self._resolve()
        if not fs.rename(path, target._hadoop_path()):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def move_data_into(self, target: "Location") -> None:
        """Move Spark output into ``target``, preserving relative paths. New directories are moved in one rename."""
        moves = self._moves_into(target) if self.exists() else []
        with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
            list(pool.map(lambda move: move[0].rename(move[1]), moves))

    def _moves_into(self, target: "Location") -> list[tuple["Location", "Location"]]:
        if not target.exists():
            return [(self, target)]
        moves = []
        for name in self.names("[!_.]*"):
            is_partition = "=" in name
            moves += (
                (self / name)._moves_into(target / name)
                if is_partition
                else [(self / name, target / name)]
            )
        return moves

    def _hadoop_path(self):
        # Use the fully qualified name: chained attribute access triggers a classpath search for each package segment.
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    def _resolve(self):
        path = self._hadoop_path()
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
