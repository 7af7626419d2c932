"""Utilities for small files and folders on any file system configured for Spark."""

from __future__ import annotations

import re
import shutil
import uuid
from pathlib import Path

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(str(path))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(root).toString()

    @property
    def is_mounted(self) -> bool:
        """Whether this folder is on a local disk or a mounted network drive."""
        return re.match("file:/(?!/)", self.uri) is not None

    def path(self, rel_path: str) -> str:
        return f"{self.uri}/{rel_path}"

    def _at(self, rel_path: str):
        return self._path_class(self.path(rel_path))

    def exists(self, rel_path: str = "") -> bool:
        return self._files.exists(self._at(rel_path))

    def file_size(self, rel_path: str) -> int | None:
        """Return the file size in bytes, or None if the path is a folder."""
        status = self._files.getFileStatus(self._at(rel_path))
        return status.getLen() if status.isFile() else None

    def modified_at(self, rel_path: str) -> float:
        """Return the file's modification time in seconds since the epoch."""
        return (
            self._files.getFileStatus(self._at(rel_path)).getModificationTime() / 1000
        )

    def all_files(self) -> list[str]:
        """Recursively list the file URIs at or under this path, including hidden files. The path may be a glob."""
        uris = []
        stack = list(self._files.globStatus(self._path_class(self.uri)) or [])
        while stack:
            status = stack.pop()
            if status.isDirectory():
                stack += self._files.listStatus(status.getPath())
            else:
                uris.append(status.getPath().toString())
        return sorted(uris)

    def make(self, rel_path: str) -> None:
        """Create a folder if it does not exist."""
        self._files.mkdirs(self._at(rel_path))

    def names(self, rel_path: str = "") -> list[str]:
        """List a folder's entries, skipping marker files prefixed with ``_`` or ``.``. Empty if the folder is missing."""
        if not self.exists(rel_path):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(rel_path))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def rename(self, rel_path: str, target_path: str) -> bool:
        """Rename a file unless the target already exists. Return whether it was renamed."""
        return not self.exists(target_path) and self._files.rename(
            self._at(rel_path), self._at(target_path)
        )

    def remove(self) -> None:
        """Recursively delete this folder. Use only on folders the caller created during this run."""
        self._files.delete(self._at(""), True)

    def remove_at_exit(self) -> None:
        """Mark this folder for deletion on application exit. Use only on folders the caller just created."""
        self._files.deleteOnExit(self._at(""))

    def read_text(self, rel_path: str) -> str:
        stream = self._files.open(self._at(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, rel_path: str, text: str) -> bool:
        """Atomically create a text file. If the path already exists, leave it unchanged and return False."""
        parent, separator, _ = rel_path.rpartition("/")
        temp_path = f"{parent}{separator}.draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.rename(temp_path, rel_path):
            return True
        self._files.delete(self._at(temp_path), False)
        return False


def copy_files(spark: SparkSession, source: HadoopFolder, target: HadoopFolder) -> None:
    """Copy all files from one mounted folder to another, using one Spark task per file."""
    source_dir, target_dir = (
        Path(folder.uri.removeprefix("file:")) for folder in (source, target)
    )

    def copy_file(rel_path: str) -> None:
        # Readers ignore the hidden temp file, so failed or duplicate task attempts never expose a partial file.
        temp_path = (target_dir / rel_path).with_name(f".draft-{uuid.uuid4().hex}")
        temp_path.parent.mkdir(parents=True, exist_ok=True)
        shutil.copyfile(source_dir / rel_path, temp_path)
        temp_path.replace(target_dir / rel_path)

    rel_paths = [uri.removeprefix(source.path("")) for uri in source.all_files()]
    spark.sparkContext.parallelize(rel_paths, max(len(rel_paths), 1)).foreach(copy_file)
