"""File utilities built on the session's Hadoop file systems, so they work on any path Spark can write to."""

import json
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

FILE_STATUS = re.compile(
    r"\{path=(.*?); isDirectory=false; length=(\d+);.*?modification_time=(\d+);"
)
CONCURRENT_RENAMES = 8


class FileEntry(NamedTuple):
    name: str
    size: int
    modified_ms: int


class Folder:
    """A directory on any Hadoop-compatible file system. All names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(str(path))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(root).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._new_path(self / name))

    def glob(self, pattern: str) -> list[str]:
        """List the names matching ``pattern`` in ascending order."""
        statuses = self._fs.globStatus(self._new_path(self / pattern))
        paths = (
            getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
            if statuses
            else None
        )
        return sorted(
            path.removeprefix(self / "")
            for path in self._as_lines(paths).split("\n")
            if path
        )

    def files(self, pattern: str) -> list[FileEntry]:
        """List matching files sorted by name, including the empty files that Spark's readers skip."""
        statuses = FILE_STATUS.findall(
            self._as_lines(self._fs.globStatus(self._new_path(self / pattern)))
        )
        return sorted(
            FileEntry(path.removeprefix(self / ""), int(size), int(mtime))
            for path, size, mtime in statuses
        )

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        self.move(self._draft(content), name)

    def read_marker(self, name: str) -> dict[str, Any]:
        """Read a JSON marker file, returning an empty dict if it is missing."""
        if not self.exists(name):
            return {}
        stream = self._fs.open(self._new_path(self / name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_marker(self, name: str, values: Mapping[str, Any]) -> None:
        """Atomically create or overwrite a JSON marker file."""
        self.overwrite(name, self._draft(json.dumps(values).encode()))

    def overwrite(self, name: str, temp_name: str) -> None:
        """Atomically replace a file with a fully written temporary file."""
        self.overwrite_all({name: temp_name})

    def overwrite_all(self, temp_files: Mapping[str, str]) -> None:
        """Replace each named file with its temporary file. Renames are I/O-bound, so they run concurrently."""
        for parent in {posixpath.dirname(self / name) for name in temp_files}:
            self._fs.mkdirs(self._new_path(parent))
        rename = self._replacing_rename()

        def commit_file(name: str) -> None:
            if not rename(
                self._new_path(self / temp_files[name]), self._new_path(self / name)
            ):
                raise OSError(f"cannot move {self / temp_files[name]} to {self / name}")

        with ThreadPoolExecutor(CONCURRENT_RENAMES) as pool:
            list(pool.map(commit_file, temp_files))

    @contextmanager
    def holding(self, name: str, values: Mapping[str, Any]) -> Iterator[None]:
        """Create a marker file that must not already exist, and delete it on exit if its content is unchanged."""
        self.create(name, json.dumps(values).encode())
        try:
            yield
        finally:
            if self.read_marker(name) == values:
                self._fs.delete(self._new_path(self / name), False)

    @contextmanager
    def scratch(self, parent: str) -> Iterator[str]:
        """Create a randomly named scratch directory under ``parent``, and delete it if the block succeeds."""
        name = f"{parent}/{uuid.uuid4().hex}"
        scratch_path = self._new_path(self / name)
        self._fs.mkdirs(scratch_path)
        yield name
        self._fs.delete(scratch_path, True)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Raises ``FileExistsError`` if the target already exists."""
        target = self._new_path(self / new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(
            self._new_path(self / name), target
        ):
            if self._fs.exists(target):
                raise FileExistsError(self / new_name)
            raise OSError(f"cannot move {self / name} to {self / new_name}")

    def _replacing_rename(self) -> Callable[[Any, Any], bool]:
        """Return a rename function that overwrites its target and returns whether it succeeded.

        Local files use the operating system's rename, which replaces atomically. ``FileContext`` would
        spawn several processes per local file to check for symlinks.
        """
        uri, conf = self._fs.getUri(), self._fs.getConf()
        if uri.getScheme() == "file":
            # The session's local file system may be Hive's implementation, which does not overwrite on rename.
            local_fs = getattr(self._jvm, "org.apache.hadoop.fs.LocalFileSystem")()
            local_fs.initialize(uri, conf)
            return local_fs.rename
        options = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
        overwrite = self._jvm.java.lang.reflect.Array.newInstance(
            options.OVERWRITE.getClass(), 1
        )
        overwrite[0] = options.OVERWRITE
        file_context = getattr(
            self._jvm, "org.apache.hadoop.fs.FileContext"
        ).getFileContext(uri, conf)

        def rename(source: Any, target: Any) -> bool:
            file_context.rename(source, target, overwrite)
            return True

        return rename

    def _draft(self, content: bytes) -> str:
        name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._new_path(self / name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return name

    def _as_lines(self, java_array: Any) -> str:
        """Fetch a Java array as newline-delimited text, avoiding a JVM round trip per element."""
        return (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(java_array)
            .mkString("\n")
            if java_array
            else ""
        )
