"""File listing and basic file operations for any Hadoop-compatible file system."""

import re
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession

from roadledger.session import session_settings

_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


class FileEntry(NamedTuple):
    """Metadata for a file or directory."""

    path: str
    is_folder: bool
    size: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers skip this entry, as they do markers, checksums and uncommitted output."""
        return self.name.startswith(("_", "."))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_first_lines_distributed(
    spark: SparkSession, paths: Sequence[str]
) -> dict[str, str]:
    """Read the first line of many files in a Spark job, keyed by path as listed. Empty files are omitted.

    Each file is read by its own task, which stops after the first batch of lines.
    """

    # Nested so it is pickled by value and executors do not need this package installed.
    def take_first_row(batches):
        return (batch.slice(0, 1) for batch in islice(batches, 1))

    text_df = spark.read.text([escape_glob(path) for path in paths])
    lines_df = text_df.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    )
    with session_settings(spark, _ONE_TASK_PER_FILE):
        first_rows = lines_df.mapInArrow(take_first_row, lines_df.schema).collect()
    return {unquote(uri): line for uri, offset, line in first_rows if offset == 0}


class Files:
    """A wrapper around a session's Hadoop FileSystem API that accepts paths or URIs."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    @staticmethod
    def _entries(statuses) -> list[FileEntry]:
        return sorted(
            FileEntry(s.getPath().toString(), s.isDirectory(), s.getLen())
            for s in statuses or ()
        )

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def entries(self, path: str) -> list[FileEntry]:
        """List a directory, sorted by name. A file returns its own entry and a missing path returns an empty list."""
        fs, hadoop_path = self._locate(path)
        return (
            self._entries(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []
        )

    def walk(self, path: str) -> Iterator[FileEntry]:
        """Recursively yield the non-hidden files at or under ``path``, sorted by name."""
        for entry in self.entries(path):
            if not entry.is_hidden:
                yield from self.walk(entry.path) if entry.is_folder else [entry]

    def matching(self, directory: str, pattern: str) -> list[FileEntry]:
        """List the entries under ``directory`` that match a glob pattern."""
        fs, hadoop_path = self._locate(f"{escape_glob(directory)}/{pattern}")
        return self._entries(fs.globStatus(hadoop_path))

    def first_line(self, path: str) -> str | None:
        """Read the first line of an optionally compressed UTF-8 file. Return None if the file is empty."""
        fs, hadoop_path = self._locate(path)
        codec_factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = (
            None
            if path.endswith((".csv", ".txt"))
            else codec_factory(self._conf).getCodec(hadoop_path)
        )
        stream = fs.open(hadoop_path)
        try:
            if codec is not None:
                stream = codec.createInputStream(stream)
            reader = getattr(self._jvm, "java.io.InputStreamReader")(stream, "UTF-8")
            line = getattr(self._jvm, "java.io.BufferedReader")(reader).readLine()
        finally:
            stream.close()
        return line and line.removeprefix("\N{BYTE ORDER MARK}")

    def create(
        self, path: str, content: str | bytes = "", overwrite: bool = False
    ) -> None:
        """Write a small file, creating parent directories as needed."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, overwrite)
        try:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def make_temporary_folder(self, path: str) -> None:
        """Create a directory that is deleted when the application exits. Fails if the path exists."""
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def move(self, source: str, target: str) -> None:
        fs, hadoop_path = self._locate(source)
        if not fs.rename(hadoop_path, self._path(target)):
            raise OSError(f"could not move {source} to {target}")
