"""A data source of whole files, for tables and for streams, that leaves out no file for its name.

Spark's own file readers skip names that start with ``_`` or ``.``, and empty files.  This source lists files
itself and reads their contents in tasks, on any file system that pyarrow opens.  Files must appear
whole, by a rename or a copy that ends before the next listing.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from fnmatch import fnmatchcase

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

SCHEMA = "path string, size_bytes long, modified_time timestamp, content string"
#: Most files and bytes that one task reads.
FILES_IN_TASK, BYTES_IN_TASK = 1000, 1 << 25
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _open(where: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", where))


@dataclass
class Files(InputPartition):
    """Files of one task: path, size, and modification time in microseconds."""

    files: list[tuple[str, int, int]]


def find_files(where: str) -> list[tuple[str, int, int]]:
    """Files that match a glob, or all files below a folder, oldest first and then by path."""
    parts = where.rstrip("/").split("/")
    fixed = next((k for k, part in enumerate(parts) if re.search(r"[*?\[]", part)), len(parts))
    system, base = _open("/".join(parts[:fixed]))
    wanted = parts[fixed:]

    def fits(path: str) -> bool:
        names = path[len(base):].strip("/").split("/")
        return not wanted or (len(names) == len(wanted) and all(map(fnmatchcase, names, wanted)))

    found = system.get_file_info(fs.FileSelector(base, recursive=True))
    files = [(f.path, f.size, f.mtime_ns // 1000) for f in found if f.type == fs.FileType.File and fits(f.path)]
    return sorted(files, key=lambda f: (f[2], f[0]))


def tasks(files: list[tuple[str, int, int]]) -> list[Files]:
    """Cut a list of files into the shares of tasks."""
    shares, room = [], 0
    for file in files:
        if not shares or room < file[1] or len(shares[-1].files) == FILES_IN_TASK:
            shares.append(Files([]))
            room = BYTES_IN_TASK
        shares[-1].files.append(file)
        room -= file[1]
    return shares


def read_files(where: str, share: Files) -> Iterator[tuple]:
    """Rows of a task's files, decoded as UTF-8 and decompressed by extension."""
    system = _open(re.split(r"/[^/]*[*?\[]", where)[0])[0]
    for path, size, modified in share.files:
        with system.open_input_stream(path, compression="detect") as stream:
            yield path, size, _EPOCH + timedelta(microseconds=modified), stream.read().decode("utf-8", "replace")


class FilesReader(DataSourceReader):
    """All files that are there now."""

    def __init__(self, where: str):
        self.where = where

    def partitions(self) -> list[Files]:
        files = find_files(self.where)
        if not files:
            raise FileNotFoundError(f"no file matches {self.where!r}")
        return tasks(files)

    def read(self, partition: Files) -> Iterator[tuple]:
        return read_files(self.where, partition)


class FilesStreamReader(DataSourceStreamReader):
    """Each file once, in order of arrival.

    Every listing that finds new files is stored in the folder ``arrivals``, and an offset is the number of listings
    that were read.  So a restarted stream reads the same files again for the same offsets, and no file twice.
    """

    def __init__(self, where: str, arrivals: str, most: int | None):
        self.where, self.most = where, most
        self.system, self.arrivals = _open(arrivals)
        self.system.create_dir(self.arrivals)
        self.listed, self.seen = 0, set()

    def _listing(self, number: int) -> list[tuple[str, int, int]]:
        with self.system.open_input_stream(f"{self.arrivals}/{number}.json") as stream:
            return [tuple(file) for file in json.loads(stream.read())]

    def initialOffset(self) -> dict:
        return {"listings": 0}

    def latestOffset(self) -> dict:
        while self.system.get_file_info(f"{self.arrivals}/{self.listed + 1}.json").type == fs.FileType.File:
            self.listed += 1
            self.seen.update(path for path, _, _ in self._listing(self.listed))
        new = [file for file in find_files(self.where) if file[0] not in self.seen][:self.most]
        if new:
            number = self.listed + 1
            with self.system.open_output_stream(f"{self.arrivals}/{number}.tmp") as stream:
                stream.write(json.dumps(new).encode())
            self.system.move(f"{self.arrivals}/{number}.tmp", f"{self.arrivals}/{number}.json")
            self.listed = number
            self.seen.update(path for path, _, _ in new)
        return {"listings": self.listed}

    def partitions(self, start: dict, end: dict) -> list[Files]:
        return tasks([file for number in range(start["listings"], end["listings"]) for file in self._listing(number + 1)])

    def read(self, partition: Files) -> Iterator[tuple]:
        return read_files(self.where, partition)

    def __getstate__(self) -> dict:
        # Tasks only need to know where the files are.
        return {"where": self.where}


class WholeFiles(DataSource):
    """``path``: a folder or a glob; streams also take ``arrivals``, a folder of their own, and ``maxFilesPerTrigger``."""

    @classmethod
    def name(cls) -> str:
        return "whole_files"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> FilesReader:
        return FilesReader(self.options["path"])

    def streamReader(self, schema) -> FilesStreamReader:
        most = self.options.get("maxFilesPerTrigger")
        return FilesStreamReader(self.options["path"], self.options["arrivals"], int(most) if most else None)


def read_all_files(spark: SparkSession, where: str) -> DataFrame:
    """Each file of a folder or glob as one row: ``path, size_bytes, modified_time, content``."""
    spark.dataSource.register(WholeFiles)
    return spark.read.format("whole_files").load(where)


def watch_files(spark: SparkSession, where: str, arrivals: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the files that appear in a folder or match a glob, each read whole and once.

    ``arrivals`` is a folder that belongs to this stream as its checkpoint does; it remembers the files.
    """
    spark.dataSource.register(WholeFiles)
    reader = spark.readStream.format("whole_files").option("arrivals", arrivals)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(where)
