"""Small-file I/O on any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

_FILE_STATUS_PATTERN = re.compile(r"([^/]*); isDirectory=(true|false);")


class HadoopPath:
    """A path resolved with the same Hadoop configuration as Spark's readers and writers."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._hadoop = getattr(spark._jvm, "org.apache.hadoop.fs")
        self._path_class = self._hadoop.Path
        path = self._path_class(location)
        self.filesystem = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self.filesystem.makeQualified(path)
        self.uri: str = self.path.toString()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self.filesystem.listStatus(self.path)
        )

    def exists(self) -> bool:
        return self.filesystem.exists(self.path)

    def is_folder(self) -> bool:
        return self.filesystem.getFileStatus(self.path).isDirectory()

    @property
    def parent(self) -> str:
        return self.path.getParent().toString()

    def children(self, regex: str) -> list[tuple[str, bool]]:
        """Return `(name, is_dir)` for each directory entry whose name fully matches `regex`.

        The listing is fetched from the JVM as a single string, because a Py4J call costs more than
        listing a file. Falls back to per-entry calls if the file system uses another string format.
        """
        entries = self.filesystem.listStatus(self.path)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            entries
        )
        parts = listing.split("{path=" + self.uri.rstrip("/") + "/")[1:]
        children = [
            (m[1], m[2] == "true") for m in map(_FILE_STATUS_PATTERN.match, parts) if m
        ]
        if len(children) != len(entries):
            children = [
                (entry.getPath().getName(), entry.isDirectory()) for entry in entries
            ]
        return [
            (name, is_dir) for name, is_dir in children if re.fullmatch(regex, name)
        ]

    def files_named(self, globs: Sequence[str]) -> list[tuple[str, int]]:
        """Return the URI and size of each file in this directory that matches any of `globs`."""
        glob_filter = self._hadoop.GlobFilter("{" + ",".join(globs) + "}")
        entries = self.filesystem.listStatus(self.path, glob_filter)
        return [
            (entry.getPath().toString(), entry.getLen())
            for entry in entries
            if entry.isFile()
        ]

    def holds(self, name: str) -> bool:
        return self.filesystem.exists(self._path_class(self.path, name))

    def read_text(self, name: str) -> str:
        stream = self.filesystem.open(self._path_class(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a file in this directory by writing and renaming a temporary file."""
        temp_path = self._path_class(self.path, f"_draft-{uuid.uuid4().hex}")
        stream = self.filesystem.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self.filesystem.rename(
            temp_path, self._path_class(self.path, name)
        ):
            raise FileExistsError(f"another writer has created {self.uri}/{name}")
