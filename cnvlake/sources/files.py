"""Path utilities for any file system that Spark can read."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import closing
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

# Maximum number of files to inspect on the driver. Above this, a Spark job is faster.
FILE_COUNT_THRESHOLD = 64
# All part files from the same Spark write share a UUID in their names.
_PART_FILE_PATTERN = r".*/part-\d+-([0-9a-f-]{36})[^/]*$"


class Location:
    """A file or directory path. Intended for file metadata and small amounts of text, not table data."""

    def __init__(self, spark: SparkSession, path: object):
        self._spark = spark
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = self._java("org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(self._conf)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, child: str) -> Location:
        return Location(self._spark, f"{self}/{child}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> Location:
        return Location(self._spark, self._fs.makeQualified(self._path).getParent())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def matches_anything(self) -> bool:
        return self.count_matches() > 0

    def count_matches(self) -> int:
        """Count the files and directories that match this path as a glob pattern."""
        return len(self._fs.globStatus(self._path) or [])

    def matching_folders(self) -> Iterator[str]:
        """Return the names of the directories that match this path as a glob pattern."""
        return (
            status.getPath().getName()
            for status in self._fs.globStatus(self._path) or []
            if status.isDirectory()
        )

    def names_below(self, uris: Iterable[str]) -> list[str]:
        """Convert fully qualified URIs of files under this directory to relative paths."""
        depth = self._fs.makeQualified(self._path).depth()
        return [
            re.sub("^[^/]*:(//[^/]*)?", "", uri).split("/", depth + 1)[-1]
            for uri in uris
        ]

    def any_data_file(self) -> str | None:
        return next(
            (file for file, _, _ in self._walk(self._fs.globStatus(self._path) or [])),
            None,
        )

    def data_files(self) -> list[tuple[str, int, int]]:
        """List the path, size and modification time of every file Spark would read here, sorted by path."""
        return sorted(self._walk(self._fs.globStatus(self._path) or []))

    def few_data_files(self) -> list[tuple[str, int, int]] | None:
        """Return the `data_files` listing, or None if the file count exceeds `FILE_COUNT_THRESHOLD`."""
        files = list(
            islice(
                self._walk(self._fs.globStatus(self._path) or []),
                FILE_COUNT_THRESHOLD + 1,
            )
        )
        return sorted(files) if len(files) <= FILE_COUNT_THRESHOLD else None

    def version(self) -> list:
        """Return a compact fingerprint that changes whenever a file here is added, removed or rewritten."""
        if (files := self.few_data_files()) is not None:
            return files
        return list(
            self._listing()
            .selectExpr("count(*)", "bit_xor(xxhash64(path, length, modificationTime))")
            .first()
        )

    def is_one_write(self) -> bool:
        """Return whether this is a single file or the output of one Spark write, and therefore has one schema."""
        if (files := self.few_data_files()) is not None:
            return (
                len({re.sub(_PART_FILE_PATTERN, r"\1", file) for file, _, _ in files})
                == 1
            )
        write_id_expr = f"regexp_replace(path, r'{_PART_FILE_PATTERN}', '$1')"
        return (
            self._listing()
            .selectExpr(f"min({write_id_expr}) = max({write_id_expr})")
            .first()[0]
        )

    def first_line(self, skip: str | None = None) -> str | None:
        """Return the first non-empty line that does not start with `skip`, decompressing if needed."""
        with closing(self._lines()) as lines:
            return next(
                (
                    line
                    for line in lines
                    if line and not (skip and line.startswith(skip))
                ),
                None,
            )

    def read_text(self) -> str:
        return "\n".join(self._lines())

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to a new file. An existing file is never overwritten."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(bytearray(content))

    def copy_to(self, target: Location) -> None:
        """Copy a file to a path that does not exist yet."""
        copy = self._java("org.apache.hadoop.fs.FileUtil").copy
        copy(self._fs, self._path, target._fs, target._path, False, False, self._conf)

    def move_to(self, target: Location) -> None:
        """Rename to a path that does not exist yet, creating its parent directories."""
        self._fs.mkdirs(target.parent._path)
        if (
            target.exists()
            or not self.exists()
            or not self._fs.rename(self._path, target._path)
        ):
            raise OSError(f"Could not move {self} to {target}")

    def _listing(self) -> DataFrame:
        return self._spark.read.load(str(self), "binaryFile", recursiveFileLookup=True)

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)

    def _walk(self, statuses) -> Iterator[tuple[str, int, int]]:
        for status in statuses:
            path = status.getPath()
            if path.getName().startswith(("_", ".")):
                continue
            if status.isDirectory():
                yield from self._walk(self._fs.listStatus(path))
            else:
                yield path.toString(), status.getLen(), status.getModificationTime()

    def _lines(self) -> Iterator[str]:
        codec_factory = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._conf)
        codec = codec_factory.getCodec(self._path)
        stream = self._fs.open(self._path)
        if codec:
            stream = codec.createInputStream(stream)
        stream_reader = self._java("java.io.InputStreamReader")(stream, "UTF-8")
        with closing(self._java("java.io.BufferedReader")(stream_reader)) as reader:
            while (line := reader.readLine()) is not None:
                yield line.removeprefix("\N{BYTE ORDER MARK}")
