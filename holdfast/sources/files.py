"""Access to small metadata files through the cluster's Hadoop FileSystem API."""

from __future__ import annotations

import json
import posixpath
import uuid

from pyspark.sql import SparkSession


class Folder:
    """Lists, renames, reads and writes entries by relative path. It never deletes anything."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._make_path(path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified_path(self) -> str:
        """The fully qualified URI, which is independent of the working directory."""
        return self._system.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def names(self, subdir: str = ".") -> list[str]:
        """List sorted entry names in the folder or ``subdir``; empty if it does not exist."""
        if not self.has(subdir):
            return []
        return sorted(
            e.getPath().getName() for e in self._system.listStatus(self._child(subdir))
        )

    def read_json(self, name: str) -> dict:
        stream = self._system.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, document: dict) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        temp_path = posixpath.join(
            posixpath.dirname(name), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(self._child(temp_path), False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
        self.rename(temp_path, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, raising ``FileExistsError`` if the target exists."""
        target = self._child(new_name)
        if self._system.exists(target):
            raise FileExistsError(f"{self.path}/{new_name} was written by another run")
        if not self._system.exists(target.getParent()):
            self._system.mkdirs(target.getParent())
        if not self._system.rename(self._child(name), target):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    def _child(self, name: str):
        return self._make_path(self._root, name)
