"""Small-file I/O on any file system Spark is configured for (HDFS, object stores, local)."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._new_path(path).getFileSystem(hadoop_conf)
        # Spark's catalog resolves relative paths against its own directory, not the working one.
        if not self._new_path(path).isAbsolute():
            path = self._fs.makeQualified(self._new_path(path)).toString()
        self.path = path.rstrip("/")

    def locate(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._fs.exists(self._entry(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths of the entries that match a glob pattern."""
        matches = self._fs.globStatus(
            self._new_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return [matches[i].getPath().toString() for i in range(len(matches or ()))]

    def read_text(self, name: str) -> str:
        """Read the contents of a UTF-8 file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write UTF-8 text to a temporary file, then rename it so no partial write is visible."""
        parent = name.rpartition("/")[0]
        temp_path = self._entry(f"{parent}/_draft-{uuid.uuid4().hex}")
        target_path = self._entry(name)
        stream = self._fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name):
            self._rename_over(temp_path, target_path)
        elif not self._fs.rename(temp_path, target_path):
            raise OSError(f"could not write {self.locate(name)}")

    def read_json(self, name: str) -> Any:
        """Parse a JSON file, or return None if it does not exist."""
        return json.loads(self.read_text(name)) if self.exists(name) else None

    def write_json(self, name: str, document: Any) -> None:
        """Write one JSON document."""
        self.write_text(name, json.dumps(document, indent=2, ensure_ascii=False))

    def _entry(self, name: str):
        return self._new_path(self.locate(name))

    def _rename_over(self, source_path, target_path) -> None:
        """Rename a file and overwrite the target, which `FileSystem.rename` does not do."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        file_context.rename(source_path, target_path, options)
