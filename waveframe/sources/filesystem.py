"""File operations that Spark's readers and writers do not offer: folder listings, marker files and fixed file names.

The driver uses Hadoop with the session's configuration and credentials, like Spark itself. Python tasks have no JVM
handle and use Arrow's file systems, which see neither. :class:`Folder` and :class:`TaskFolder` share an interface for
listing, reading and moving, so a step can run on the driver or in a task; see :mod:`waveframe.sources.file_steps`.
"""

import os
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager, suppress
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Comma-separated URI schemes that executors can access directly, without the session's Hadoop configuration.
TASK_SCHEMES_KEY = "spark.waveframe.task_schemes"

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_READ_BUFFER_BYTES = 1 << 22


class DirectoryEntry(NamedTuple):
    name: str
    size: int
    is_folder: bool


class Folder:
    """Driver-side access to a folder on any Hadoop file system. Fails if the session cannot resolve ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(str(path))
        try:
            self._fs = location.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            )
        except Py4JJavaError as error:
            raise OSError(
                f"The session cannot resolve {path}: {error.java_exception.getMessage()}"
            ) from error
        self._location = self._fs.makeQualified(location)
        self.uri: str = self._location.toString()

    @property
    def name(self) -> str:
        return posixpath.basename(self.uri)

    @property
    def is_mounted(self) -> bool:
        """Whether the folder is on a locally mounted file system."""
        return self.uri.startswith("file:")

    @property
    def links_to_mount(self) -> bool:
        """Whether the session's ViewFs mount table resolves the folder to a locally mounted file system."""
        if not self.uri.startswith("viewfs:"):
            return False
        location = self._location
        while not self._fs.exists(location):
            location = location.getParent()
        return self._fs.resolvePath(location).toString().startswith("file:")

    @property
    def is_open_to_tasks(self) -> bool:
        return self.uri.partition(":")[0] in self.spark.conf.get(
            TASK_SCHEMES_KEY, "file"
        ).replace(" ", "").split(",")

    @property
    def can_concatenate(self) -> bool:
        return self._fs.hasPathCapability(self._location, "fs.capability.paths.concat")

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names of a small folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._location)
        )

    def entries(self, subfolder: str = "") -> Iterator[DirectoryEntry]:
        """Yield the direct children of a subfolder, if it exists, using a paginated listing."""
        location = self._path(subfolder)
        if self._fs.exists(location):
            listing = self._fs.listStatusIterator(location)
            while listing.hasNext():
                status = listing.next()
                yield DirectoryEntry(
                    status.getPath().getName(), status.getLen(), status.isDirectory()
                )

    def count_files(self, subfolder: str) -> int:
        """Count the files under a subfolder recursively, including hidden files."""
        return self._fs.getContentSummary(self._path(subfolder)).getFileCount()

    def read(self, name: str) -> Iterator[bytes]:
        with closing(self._fs.open(self._path(name))) as stream:
            while chunk := stream.readNBytes(_READ_BUFFER_BYTES):
                yield chunk

    def create(self) -> None:
        self._fs.mkdirs(self._location)

    def touch(self, name: str) -> None:
        """Create an empty file, which is atomic on every file system. Fails if it exists."""
        self._fs.create(self._path(name), False).close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file under a temporary name and rename it once complete."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        with closing(self._fs.create(self._path(temp_name), False)) as stream:
            stream.write(content)
        self.rename(temp_name, name)

    def concatenate(self, names: Sequence[str], new_name: str) -> None:
        """Merge files into a new one with the file system's native concat. HDFS relinks blocks without copying data."""
        sources = self.spark.sparkContext._gateway.new_array(
            self._hadoop_path, len(names)
        )
        for index, name in enumerate(names):
            sources[index] = self._path(name)
        self.touch(new_name)
        self._fs.concat(self._path(new_name), sources)

    def rename(self, name: str, new_name: str) -> None:
        if not self.move(name, self, new_name):
            raise FileNotFoundError(f"{self.uri}/{name}")

    def move(self, name: str, folder: "Folder", new_name: str) -> bool:
        """Move a file within its file system. Return False if it is missing, e.g. moved by an earlier attempt."""
        source = self._path(name)
        target = folder._path(new_name)
        if not self._fs.exists(source):
            return False
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(source, target):
            raise OSError(f"Could not move {source} to {target}")
        return True

    def move_all(
        self, names: Sequence[str], folder: "Folder", new_names: Sequence[str]
    ) -> None:
        """:meth:`move` files to the same target subfolder. Once it exists, each move takes a single request."""
        target_folder_exists = False
        for name, new_name in zip(names, new_names):
            # Retry a failed rename through move(), which distinguishes a missing file from a real error.
            with suppress(Py4JJavaError):
                if target_folder_exists and self._fs.rename(
                    self._path(name), folder._path(new_name)
                ):
                    continue
            target_folder_exists |= self.move(name, folder, new_name)

    def move_into(self, parent: "Folder") -> None:
        if not self.move("", parent, self.name):
            raise FileNotFoundError(self.uri)

    def _path(self, name: str) -> object:
        return self._hadoop_path(posixpath.join(self.uri, name))


class NewFolder(Folder):
    """A folder created on construction, which fails if it already exists. Only these folders can be removed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.uri)
        self.create()

    def remove(self) -> None:
        self._fs.delete(self._location, True)
        self._fs.cancelDeleteOnExit(self._location)


class TemporaryFolder(NewFolder):
    """A new, uniquely named folder inside ``parent``, removed at the latest when the application ends."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._fs.deleteOnExit(self._location)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()


def ensure_empty_folder(spark: SparkSession, path: str) -> Folder:
    """Return the folder at ``path``, creating it if needed. Fails if it is not empty."""
    folder = Folder(spark, path)
    if next(folder.entries(), None):
        raise FileExistsError(f"{folder.uri} is not empty")
    folder.create()
    return folder


class TaskFolder:
    """Executor-side access to a folder, identified by its fully qualified :attr:`Folder.uri`."""

    def __init__(self, uri: str) -> None:
        scheme, _, path = uri.partition(":")
        authority = ""
        if path.startswith("//"):
            authority, _, path = path[2:].partition("/")
        self._fs, base = arrow_fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        )
        self._root = posixpath.join(base, path.lstrip("/"))

    def names(self) -> Iterator[str]:
        """Like :meth:`entries`, but names only, which avoids a stat call per entry on a mounted file system."""
        if isinstance(self._fs, arrow_fs.LocalFileSystem):
            return (entry.name for entry in self._scan(""))
        return (entry.name for entry in self.entries())

    def size(self, name: str) -> int | None:
        """Return the size of a file in bytes, or None if there is no such file."""
        return self._fs.get_file_info(self._path(name)).size

    def entries(self, subfolder: str = "") -> Iterator[DirectoryEntry]:
        """Iterate over the direct children of a subfolder, if it exists."""
        if isinstance(self._fs, arrow_fs.LocalFileSystem):
            existing = (
                entry
                for entry in self._scan(subfolder)
                if entry.is_dir() or entry.is_file()
            )
            return (
                DirectoryEntry(entry.name, entry.stat().st_size, entry.is_dir())
                for entry in existing
            )
        listing = self._fs.get_file_info(
            arrow_fs.FileSelector(self._path(subfolder), allow_not_found=True)
        )
        return (
            DirectoryEntry(entry.base_name, entry.size or 0, not entry.is_file)
            for entry in listing
        )

    def read(
        self, name: str, begin: int = 0, end: int | None = None
    ) -> Iterator[bytes]:
        with self._fs.open_input_file(self._path(name)) as file:
            end = file.size() if end is None else end
            for offset in range(begin, end, _READ_BUFFER_BYTES):
                yield file.read_at(min(_READ_BUFFER_BYTES, end - offset), offset)

    def move(self, name: str, folder: "TaskFolder", new_name: str) -> bool:
        """Move a file within its file system. Return False if it is missing, e.g. moved by an earlier attempt."""
        if self.size(name) is None:
            return False
        self._fs.move(self._path(name), folder._prepared(new_name))
        return True

    def move_all(
        self, names: Sequence[str], folder: "TaskFolder", new_names: Sequence[str]
    ) -> None:
        for name, new_name in zip(names, new_names):
            self.move(name, folder, new_name)

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write a file under a temporary name and rename it once complete.

        Each attempt uses its own hidden temporary file, so lost, retried and speculative tasks cannot corrupt the output.
        """
        target = self._prepared(name)
        temp_path = posixpath.join(
            posixpath.dirname(target), f".draft-{uuid.uuid4().hex}"
        )
        with self._fs.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        self._fs.move(temp_path, target)

    @contextmanager
    def write_at(self, name: str, offset: int) -> Iterator[BinaryIO]:
        """Open a file on a mounted file system for writing at ``offset``. Other tasks write the other byte ranges."""
        with open(
            os.open(self._prepared(name), os.O_WRONLY | os.O_CREAT, 0o666), "wb"
        ) as file:
            file.seek(offset)
            yield file

    def _path(self, name: str) -> str:
        return posixpath.join(self._root, name)

    def _prepared(self, name: str) -> str:
        self._fs.create_dir(posixpath.dirname(self._path(name)))
        return self._path(name)

    def _scan(self, subfolder: str) -> Iterator[os.DirEntry]:
        """List a local subfolder lazily, since Arrow would load the whole listing into memory."""
        if os.path.isdir(self._path(subfolder)):
            with os.scandir(self._path(subfolder)) as listing:
                yield from listing
