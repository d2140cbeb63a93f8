"""Helpers for directories and small JSON files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """An append-only directory at a location such as ``hdfs://...``, ``s3a://...`` or a mounted path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, so that non-Spark readers resolve the same location."""
        return self._file_system.makeQualified(self._hadoop_path(self.path)).toString()

    def new_temporary(self, prefix: str) -> str:
        """Create a unique temporary subdirectory. Only that subdirectory is deleted on application exit."""
        path = self.child(f"{prefix}-{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._hadoop_path(path))
        self._file_system.deleteOnExit(self._hadoop_path(path))
        return path

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._hadoop_path(self.child(name)))

    def read_json(self, name: str) -> Any:
        stream = self._file_system.open(self._hadoop_path(self.child(name)))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, document: Any) -> None:
        """Create a JSON file by writing and renaming a temporary file, so readers never see a partial write."""
        temp_path = self._hadoop_path(self.child(f".{name}.{uuid.uuid4().hex}"))
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(document, indent=2).encode())
        finally:
            stream.close()
        if self.has(name) or not self._file_system.rename(
            temp_path, self._hadoop_path(self.child(name))
        ):
            raise FileExistsError(self.child(name))


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of the files under ``path`` without reading their contents."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    file_count, digest = files_df.selectExpr(
        "count(*)", "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()
    return f"{file_count}-{digest}"
