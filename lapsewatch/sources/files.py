"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """An append-only directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def names(self, pattern: str = "*") -> list[str]:
        """List the files and directories that match a glob, as sorted paths relative to this directory."""
        fs, path = self._locate(pattern)
        depth = pattern.count("/") + 1
        matches = (status.getPath().toString() for status in fs.globStatus(path) or ())
        return sorted("/".join(full_path.split("/")[-depth:]) for full_path in matches)

    def has(self, name: str) -> bool:
        fs, path = self._locate(name)
        return fs.exists(path)

    def has_file(self, name: str) -> bool:
        fs, path = self._locate(name)
        return fs.exists(path) and fs.getFileStatus(path).isFile()

    def new_temporary(self) -> Folder:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"work-{uuid.uuid4().hex}"
        fs, path = temp_dir._locate()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return temp_dir

    def touch(self, name: str) -> None:
        """Create an empty file. Fails if it already exists."""
        fs, path = self._locate(name)
        fs.create(path, False).close()

    def write_json(self, name: str, content: dict) -> None:
        self.write_bytes(name, json.dumps(content).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a file atomically. Fails if it already exists."""
        fs, path = self._locate(name)
        if fs.exists(path):
            raise FileExistsError(f"{self.path}/{name}")
        _, temp_path = self._locate(f"_draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not fs.rename(temp_path, path):
            raise OSError(f"could not write {self.path}/{name}")

    def read_json(self, name: str) -> dict | None:
        """Read a JSON file, or return None if it does not exist."""
        fs, path = self._locate(name)
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def json_once(self, name: str, compute: Callable[[], dict]) -> dict:
        """Read a JSON file. If it does not exist, write the result of ``compute`` and read it back."""
        content = self.read_json(name)
        if content is None:
            self.write_json(name, compute())
            content = self.read_json(name)
        return content

    def _locate(self, name: str = ""):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{name}"
        )
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def to_safe_filename(text: str) -> str:
    """Return ``text`` unchanged if it is short and safe to use in a filename, otherwise its SHA-256 digest."""
    return (
        text
        if re.fullmatch(r"[a-z0-9.-]{1,63}", text)
        else hashlib.sha256(text.encode()).hexdigest()
    )
