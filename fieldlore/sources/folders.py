"""Read and write small metadata files, such as load records, on any file system Spark supports."""

import json
import uuid
from codecs import BOM_UTF8
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed with the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str) -> Any:
        return self._new_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for executor code that lacks the session's defaults."""
        return self._files.makeQualified(self._at("")).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the named entry under it, exists."""
        return self._files.exists(self._at(name))

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, or ``None``."""
        matches = self._files.globStatus(self._at(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def first_character(self) -> str:
        """Return the first non-whitespace character of an arbitrary data file, or ``''``."""
        files = self._files.listFiles(self._at(""), True)
        while files.hasNext():
            if (path := files.next().getPath()).getName().startswith(("_", ".")):
                continue
            stream = self._files.open(path)
            try:
                if head := stream.readNBytes(4_096).removeprefix(BOM_UTF8).lstrip():
                    return chr(head[0])
            finally:
                stream.close()
        return ""

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._files.getContentSummary(self._at("")).getLength()

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._files.open(self._at(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    @contextmanager
    def drafting(self, name: str) -> Iterator[str]:
        """Yield a staging path and rename it to ``name`` on success. Never overwrites."""
        target = self._at(name)
        staging_name = f"_draft-{uuid.uuid4().hex}"
        yield f"{self.path}/{staging_name}"
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._at(staging_name), target
        ):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    def create_json(self, name: str, content: Any) -> None:
        """Write a new JSON file atomically."""
        with self.drafting(name) as staging_path:
            stream = self._files.create(self._new_path(staging_path), False)
            try:
                stream.write(json.dumps(content).encode() + b"\n")
            finally:
                stream.close()

    def delete(self) -> None:
        """Delete the folder recursively. Use only for scratch folders created by this process."""
        self._files.delete(self._at(""), True)
