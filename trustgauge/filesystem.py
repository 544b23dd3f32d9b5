"""Folder operations used by the jobs, for any file system that Spark supports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from itertools import repeat
from pathlib import Path

from pyspark.sql import SparkSession

_MAX_PARALLEL_MOVES = 8


class _LocalPath(Path):
    """A path on a local or mounted disk. Renaming it also moves Hadoop's hidden `.crc` checksum file."""

    def rename(self, target: Path) -> Path:
        with suppress(FileNotFoundError):
            self.with_name(f".{self.name}.crc").replace(
                target.with_name(f".{target.name}.crc")
            )
        return super().rename(target)


class _HadoopPath:
    """A Hadoop path adapter that implements the subset of `Path` needed to move files."""

    def __init__(self, folder: Folder, path):
        self._folder = folder
        self._path = path

    @property
    def name(self) -> str:
        return self._path.getName()

    def __truediv__(self, name: str) -> _HadoopPath:
        return _HadoopPath(self._folder, self._folder._new_path(self._path, name))

    def exists(self) -> bool:
        return self._folder._files.exists(self._path)

    def is_dir(self) -> bool:
        return self._folder._files.isDirectory(self._path)

    def iterdir(self) -> list[_HadoopPath]:
        return [
            _HadoopPath(self._folder, entry.getPath())
            for entry in self._folder._files.listStatus(self._path)
        ]

    def rename(self, target: _HadoopPath) -> None:
        if not self._folder._files.rename(self._path, target._path):
            raise OSError(f"could not move {self._path} to {target._path}")


class Folder:
    """A folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(self.location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.location}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified URI, as required by a catalog."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.isDirectory(self._path)

    def size_as_file(self) -> int | None:
        """Return the size in bytes if the location is a single file, otherwise None."""
        return (
            self._files.getFileStatus(self._path).getLen()
            if self._files.isFile(self._path)
            else None
        )

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def last_name(self, pattern: str = "*") -> str | None:
        """Return the last glob match in sort order, or None. Unlike `names`, this fetches only one name from the JVM."""
        matches = self._files.globStatus(self._new_path(self._path, pattern))
        return matches[-1].getPath().getName() if matches else None

    def mark(self, name: str) -> None:
        """Atomically create an empty marker file."""
        self._files.create(self._new_path(self._path, name), True).close()

    def has_mark(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def _on_disk(self) -> _LocalPath | None:
        uri = self._files.makeQualified(self._path).toUri()
        path = _LocalPath(uri.getPath())
        return path if uri.getScheme() == "file" and path.is_dir() else None

    def move_data_into(self, target: Folder) -> None:
        """Move the data files into `target`, preserving relative paths. Safe to retry after an interruption.

        The Hadoop API takes about ten JVM calls per entry, so locally accessible files are moved directly in Python.
        """
        if not self.exists():
            return
        source = self._on_disk()
        destination = target._on_disk()
        if not (source and destination):
            source = _HadoopPath(self, self._path)
            destination = _HadoopPath(self, target._path)
        with ThreadPoolExecutor(_MAX_PARALLEL_MOVES) as pool:
            list(pool.map(self._move, source.iterdir(), repeat(destination)))

    def _move(
        self, entry: _LocalPath | _HadoopPath, target: _LocalPath | _HadoopPath
    ) -> None:
        name = entry.name
        if name.startswith(("_", ".")):
            return
        destination = target / name
        if not destination.exists():
            entry.rename(destination)
        elif entry.is_dir():
            for child in entry.iterdir():
                self._move(child, destination)


class WorkFolder(Folder):
    """A working folder created by the current run, and therefore the only kind the run may delete."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        if self._files.exists(self._path):
            raise FileExistsError(location)
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)
