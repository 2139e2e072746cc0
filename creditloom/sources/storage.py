"""Access to small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class HadoopStorage:
    """Wrapper for the Hadoop FileSystem calls that Spark's readers and writers do not expose."""

    def __init__(self, spark: SparkSession) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._hadoop_path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        file_system, hadoop_path = self._resolve(path)
        return file_system.exists(hadoop_path)

    def children(self, directory: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        file_system, hadoop_path = self._resolve(directory)
        if not file_system.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(hadoop_path)
        )

    def count_children(self, directory: str) -> int:
        """Count the entries in a directory without fetching each name from the JVM."""
        file_system, hadoop_path = self._resolve(directory)
        return len(file_system.listStatus(hadoop_path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        file_system, hadoop_path = self._resolve(path)
        return file_system.getContentSummary(hadoop_path).getLength()

    def stamp(self, path: str) -> str:
        """Return a fingerprint that changes when a file or directory is replaced or appended to."""
        file_system, hadoop_path = self._resolve(path)
        modified_time = file_system.getFileStatus(hadoop_path).getModificationTime()
        return f"{path}:{self.size(path)}:{modified_time}"

    def remove(self, directory: str) -> None:
        """Recursively delete a scratch directory created by this run."""
        file_system, hadoop_path = self._resolve(directory)
        file_system.delete(hadoop_path, True)

    def read_json(self, path: str) -> Any:
        """Read a small JSON file."""
        file_system, hadoop_path = self._resolve(path)
        stream = file_system.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, content: Any) -> None:
        """Write a JSON file, overwriting any existing one."""
        file_system, hadoop_path = self._resolve(path)
        stream = file_system.create(hadoop_path, True)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def publish_json(self, path: str, content: Any) -> None:
        """Atomically create a new JSON file, for use as a commit marker."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        self.write_json(temp_path, content)
        file_system, target = self._resolve(path)
        if file_system.exists(target) or not file_system.rename(
            self._hadoop_path(temp_path), target
        ):
            raise FileExistsError(f"another writer has published {path}")
