"""Directory and metadata operations for any Hadoop file system. Row data is handled elsewhere."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Folder:
    """A directory accessed with the session's Hadoop configuration. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}" if name else self.path

    def _resolve(self, name: str):
        return self._to_path(self / name)

    def _paths_in(self, statuses) -> list[str]:
        """Return the paths of file statuses, fetched as one string because JVM calls are slow."""
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme, so it resolves the same on every node."""
        return self._files.makeQualified(self._resolve("")).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether a file or directory exists."""
        return self._files.exists(self._resolve(name))

    def create(self, name: str = "") -> None:
        """Create a directory and its parents if they do not exist."""
        self._files.mkdirs(self._resolve(name))

    def names(self, name: str = "") -> list[str]:
        """Return a directory's sorted entry names, excluding those Spark treats as hidden."""
        if not self.exists(name):
            return []
        paths = self._paths_in(self._files.listStatus(self._resolve(name)))
        entries = (path.rpartition("/")[2] for path in paths)
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def file_sizes(self) -> dict[str, int]:
        """Map qualified path to size for each file here, or for this path itself if it is a file."""
        statuses = self._files.listStatus(self._resolve(""))
        return {
            entry.getPath().toString(): entry.getLen()
            for entry in statuses
            if entry.isFile()
        }

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob, which may span several levels."""
        statuses = self._files.globStatus(
            self._to_path(f"{escape_glob(self.path)}/{pattern}")
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in self._paths_in(statuses)
        )

    def rename(self, src: str, dst: str) -> None:
        """Rename a file or directory, tolerating the same rename by a concurrent job."""
        if self.exists(src) and not self._files.rename(
            self._resolve(src), self._resolve(dst)
        ):
            if self.exists(src):
                raise OSError(f"could not rename {self / src} to {self / dst}")

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a unique, hidden staging name. Its contents are deleted on exit unless published."""
        name = f"_draft-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._files.delete(self._resolve(name), True)

    def publish(self, staging_dir: str, name: str) -> bool:
        """Atomically commit a staging directory as `name`. Only one concurrent writer succeeds."""
        if self.exists(name):
            return False
        self.rename(staging_dir, name)
        # If another job won the race, Hadoop moved the staging directory inside the target,
        # where it stays hidden.
        return not self.exists(f"{name}/{staging_dir}")

    def set_modified(self, name: str, mtime_ms: int) -> None:
        """Set a file's modification time."""
        self._files.setTimes(self._resolve(name), mtime_ms, -1)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file."""
        stream = self._files.create(self._resolve(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_temporary(self, prefix: str) -> str:
        """Create a temporary subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.create(name)
        self._files.deleteOnExit(self._resolve(name))
        return self / name


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters so that the path matches literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """A new, empty working folder on the shared storage named by spark.checkpoint.dir.

    Only a local session may leave the setting out, since only there do all tasks see one disk.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="uptake-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return Folder(spark, Folder(spark, checkpoint_dir).create_temporary(prefix))


def open_in_task(qualified_path: str) -> tuple[FileSystem, str]:
    """Return an Arrow file system and the path within it, for Python code on executors."""
    scheme, _, rest = qualified_path.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
