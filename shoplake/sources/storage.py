"""File operations that DataFrame writers lack, on any file system that Spark supports."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = uri.rstrip("/")
        self._disposable = False
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._to_path = self._java("org.apache.hadoop.fs.Path")
        self._fs = self._path.getFileSystem(self._conf)
        # A file and its checksum sidecar cannot be replaced atomically, so skip writing checksums.
        if is_instance_of(
            self._gateway, self._fs, "org.apache.hadoop.fs.ChecksumFileSystem"
        ):
            self._fs = self._fs.getRawFileSystem()

    def __truediv__(self, name: str) -> StoragePath:
        child = copy.copy(self)
        child.uri, child._disposable = f"{self.uri}/{name}", False
        return child

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rpartition("/")[2]

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def url(self) -> str:
        """Return the fully qualified, percent-encoded URI, as non-Hadoop libraries expect it."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def mounted_path(self) -> str | None:
        """Return the local OS path, or None if the file system is only accessible through Hadoop."""
        uri = self._fs.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path exists and is a file."""
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def has_files(self) -> bool:
        """Return whether this directory contains a file at any depth."""
        return self.exists() and self._fs.listFiles(self._path, True).hasNext()

    def file_count(self) -> int:
        """Count the files under this directory, including hidden ones. Return 0 if it is missing."""
        return (
            self._fs.getContentSummary(self._path).getFileCount()
            if self.exists()
            else 0
        )

    def make_folder(self) -> None:
        """Create this directory and its parents if they are missing."""
        self._fs.mkdirs(self._path)

    def children(self) -> list[StoragePath]:
        """List this directory, skipping entries that Spark treats as hidden. Return an empty list if it is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return [
            self / name for name in sorted(names) if not name.startswith(("_", "."))
        ]

    def first_line(self) -> str | None:
        """Return the file's first line, or None if the file is empty."""
        with closing(self._fs.open(self._path)) as stream:
            reader = self._java("java.io.InputStreamReader")(stream, "UTF-8")
            return self._java("java.io.BufferedReader")(reader).readLine()

    def put_line(self, name: str, line: str) -> None:
        """Atomically create or replace a one-line file in this directory."""
        self.put_bytes(name, f"{line}\n".encode())

    def put_bytes(
        self, name: str, content: bytes, then: Iterable[StoragePath] = ()
    ) -> None:
        """Atomically create or replace a file in this directory with ``content`` followed by the files in ``then``."""
        with self.scratch() as temp_file:
            with closing(self._fs.create(temp_file._path)) as stream:
                stream.write(content)
                for file in then:
                    with closing(file._fs.open(file._path)) as source:
                        source.transferTo(stream)
            temp_file.move_to(self / name)

    def can_concat(self) -> bool:
        """Return whether the file system supports native concatenation."""
        return self._fs.hasPathCapability(self._path, "fs.capability.paths.concat")

    def concat(self, files: Sequence[StoragePath]) -> None:
        """Natively append ``files`` to this file, removing them. They must be non-empty and in the same directory."""
        sources = self._gateway.new_array(self._to_path, len(files))
        for i, file in enumerate(files):
            sources[i] = file._path
        self._fs.concat(self._path, sources)

    def move_to(self, target: StoragePath) -> None:
        """Rename this file, overwriting any file at ``target``. The target's parent directory must exist."""
        if not self._fs.rename(self._path, target._path):
            rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
            options = self._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = self._java("org.apache.hadoop.fs.FileContext").getFileContext(
                self._fs.getUri(), self._conf
            )
            context.rename(self._path, target._path, options)

    def new_child(self, prefix: str) -> StoragePath:
        """Return a unique child path. Only paths created this way can be deleted with ``discard``."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        child._disposable = True
        return child

    def discard(self) -> None:
        """Recursively delete a path returned by ``new_child``."""
        if not self._disposable:
            raise PermissionError(f"{self.uri} was not made by this run.")
        self._fs.delete(self._path, True)

    @contextmanager
    def scratch(self) -> Iterator[StoragePath]:
        """Yield a hidden temporary path in this directory and delete it on exit."""
        child = self.new_child("_draft")
        try:
            yield child
        finally:
            child.discard()

    @property
    def _path(self):
        return self._to_path(self.uri)

    def _java(self, class_name: str):
        return getattr(self._gateway.jvm, class_name)
