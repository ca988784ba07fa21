"""Path utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

import json
import re
import uuid
from collections.abc import Collection
from typing import Any, Self
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


def without_wildcards(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)


def as_reader_path(url: str) -> str:
    """Convert a ``_metadata.file_path`` URL to a decoded, glob-escaped path for Spark readers."""
    return without_wildcards(unquote(url))


class FileSystem:
    """Hadoop file system wrapper for operations that DataFrame readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._spark = spark
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_hidden_file(self, path: str) -> bool:
        """Return whether the path is a hidden file, which Spark readers skip even when it is passed explicitly."""
        hadoop_path = self._path(path)
        return hadoop_path.getName().startswith(_HIDDEN_PREFIXES) and self._fs.isFile(
            hadoop_path
        )

    def depth(self, path: str) -> int:
        """Return the number of components in the fully qualified path."""
        return self._fs.makeQualified(self._path(path)).depth()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's non-hidden entries, or an empty list if the path is not a folder."""
        hadoop_path = self._path(folder)
        if not self._fs.isDirectory(hadoop_path):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def only_file(self, folder: str) -> str:
        """Return the path of the single part file in a folder."""
        [name] = self.names(folder)
        return f"{folder}/{name}"

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Cannot rename {source} to {target}")

    def copy(self, source: str, target: str) -> None:
        """Copy a small file, overwriting the target if it exists."""
        copy = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(
            self._fs,
            self._path(source),
            self._fs,
            self._path(target),
            False,
            True,
            self._fs.getConf(),
        )

    def put(self, source: str, target: str) -> None:
        """Move a staged file to its target path, overwriting any existing file.

        Falls back to a copy if Hadoop does not support rename with overwrite on this file system.
        """
        if not self.exists(target):
            self._fs.mkdirs(self._path(target).getParent())
            return self.rename(source, target)
        file_context_cls = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileContext")
        try:
            file_context = file_context_cls.getFileContext(
                self._fs.getUri(), self._fs.getConf()
            )
        except Py4JJavaError:
            return self.copy(source, target)
        rename_enum = getattr(self._spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        rename_options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        file_context.rename(
            *(self._fs.makeQualified(self._path(path)) for path in (source, target)),
            rename_options,
        )

    def read_json(self, path: str) -> Any:
        stream = self._fs.open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, path: str, content: Any, replace: bool = False) -> None:
        """Write a small JSON file atomically. The path must not exist unless ``replace`` is set."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        (self.put if replace else self.rename)(temp_path, path)


class ManagedFolder(FileSystem):
    """A new folder under ``parent``. The library only ever deletes managed folders and their contents.

    The folder is deleted by ``remove`` or on leaving its ``with`` block. If no ``name`` is given, it is also deleted
    when the application exits. If ``hidden`` is set, readers of ``parent`` skip it.
    """

    def __init__(
        self,
        spark: SparkSession,
        parent: str,
        name: str | None = None,
        hidden: bool = False,
    ) -> None:
        super().__init__(spark, parent)
        self.path = f"{parent.rstrip('/')}/{'_' * hidden}{name or f'fairweather-{uuid.uuid4().hex}'}"
        self._location = self._path(self.path)
        if self._fs.exists(self._location):
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._location)
        if not name:
            self._fs.deleteOnExit(self._location)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def remove(self) -> None:
        self._fs.delete(self._location, True)
        self._fs.cancelDeleteOnExit(self._location)

    def remove_entries(self, names: Collection[str]) -> None:
        """Delete the named files or subfolders from this folder."""
        for name in set(names).intersection(self.names(self.path)):
            self._fs.delete(self._path(self._location, name), True)
