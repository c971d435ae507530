"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so a path can be anything Spark can read: local, HDFS or an object store.
"""

from collections.abc import Sequence
from contextlib import closing
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaClass
from pyspark.sql import DataFrame, SparkSession


def _get_hadoop_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")


class Location:
    """A file or directory accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = _get_hadoop_class(spark, "Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self, child: str | None = None) -> bool:
        return self._fs.exists(self._path.suffix(f"/{child}") if child else self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def total_size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def child(self, name: str) -> "Location":
        """Return a fully qualified child path. Unlike ``/``, this is safe for any name under a relative path."""
        return Location(
            self.spark, f"{self._fs.makeQualified(self._path).toString()}/{name}"
        )

    @property
    def can_concatenate(self) -> bool:
        return self._fs.hasPathCapability(self._path, "fs.capability.paths.concat")

    def joined_parts(self) -> "Location":
        """Concatenate all Spark part files under this directory in path order and return the resulting file."""
        file_iter = self._fs.listFiles(self._path, True)
        paths = []
        while file_iter.hasNext():
            paths.append(file_iter.next().getPath().toString())
        parts = [
            Location(self.spark, path)
            for path in sorted(paths)
            if path.rpartition("/")[2].startswith("part-")
        ]
        if len(parts) == 1:
            return parts[0]
        merged_file = self / "joined"
        if not self.can_concatenate:
            # The data is streamed through a small JVM buffer and never copied into Python.
            with closing(self._fs.create(merged_file._path, False)) as output_stream:
                for part in parts:
                    with closing(self._fs.open(part._path)) as input_stream:
                        input_stream.transferTo(output_stream)
            return merged_file
        # HDFS concat requires an existing target file and all sources in the same directory.
        sources = self.spark.sparkContext._gateway.new_array(
            _get_hadoop_class(self.spark, "Path"), len(parts)
        )
        for index, part in enumerate(parts):
            part.move_to(moved_part := self / f"piece-{index}")
            sources[index] = moved_part._path
        merged_file.touch()
        self._fs.concat(merged_file._path, sources)
        return merged_file

    def move_to(self, target: "Location") -> None:
        """Rename in a single operation. A file overwrites an existing target; a directory needs an unused path."""
        # Use the raw local file system, or the hidden checksum file would be moved along with the data.
        is_local = "getRawFileSystem" in dir(self._fs)
        fs = self._fs.getRawFileSystem() if is_local else self._fs
        if (target.exists() and not is_local) or not fs.rename(
            self._path, target._path
        ):
            rename_enum = _get_hadoop_class(self.spark, "Options$Rename")
            options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = _get_hadoop_class(self.spark, "FileContext").getFileContext(
                self._fs.getUri(), self._fs.getConf()
            )
            context.rename(self._path, target._path, options)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file. Fails if the file already exists."""
        self._fs.create(self._path, False).close()

    def write_text(self, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        with closing(self._fs.create(self._path, False)) as file:
            file.write(text.encode())

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as file:
            return bytes(file.readAllBytes()).decode()


class TemporaryFolder(Location):
    """A new, uniquely named directory under ``parent``. These are the only directories the library deletes.

    When used as a context manager, the directory is deleted on exit.
    """

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")
        self.make_folder()

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._fs.delete(self._path, True)


def input_files(df: DataFrame) -> Sequence[str]:
    """Return ``df.inputFiles()`` without copying a potentially huge list of paths into Python."""
    return df._jdf.inputFiles()


def files_within_size_limit(df: DataFrame, max_bytes: int) -> bool:
    """Return True if ``df`` is backed by files whose total size is at most ``max_bytes``."""
    files, total_bytes = input_files(df), 0
    for uri in files:
        total_bytes += Location(df.sparkSession, unquote(uri)).size()
        if total_bytes > max_bytes:
            return False
    return len(files) > 0
