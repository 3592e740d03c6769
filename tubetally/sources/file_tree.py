"""Writing rows as files of a folder tree: a Spark data source with commit and abort.

Each row ``path, content`` becomes one file. Tasks write below a hidden staging
folder, every file under a passing name first, so that a task which is tried again
replaces its files whole. The folders appear in their place only when all
tasks have ended well; a failed job removes its staging folder and leaves nothing.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from tubetally.session import ship_package

FORMAT = "file_tree"
ABORT_TRIES = 6


def open_folder(url: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder, given as a local path or as a URL such as ``hdfs://`` or ``s3://``."""
    return fs.FileSystem.from_uri(url if "://" in url or url.startswith("file:") else os.path.abspath(url))


@dataclass
class Written(WriterCommitMessage):
    """How many files one task has written."""

    files: int


class FileTreeWriter(DataSourceArrowWriter):
    def __init__(self, url: str) -> None:
        self.url = url
        self.staging = f".staging-{uuid.uuid4().hex}"
        files, root = open_folder(url)
        files.create_dir(f"{root}/{self.staging}", recursive=True)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, root = open_folder(self.url)
        folders, n = set(), 0
        for batch in iterator:
            for path, content in zip(*(batch.column(name) for name in ("path", "content")), strict=True):
                parts = path.as_py().split("/")
                if any(part in ("", ".", "..") for part in parts):
                    raise ValueError(f"not a path below the folder: {path}")
                folder = f"{root}/{self.staging}"
                for part in parts[:-1]:
                    # Level by level, so that a task of an aborted job cannot bring the staging folder back.
                    folder = f"{folder}/{part}"
                    if folder not in folders:
                        files.create_dir(folder, recursive=False)
                        folders.add(folder)
                passing = f"{folder}/.{uuid.uuid4().hex}"
                with files.open_output_stream(passing) as out:
                    out.write(content.as_buffer() if content.is_valid else b"")
                files.move(passing, f"{folder}/{parts[-1]}")
                n += 1
        return Written(n)

    def commit(self, messages: list[Written | None]) -> None:
        """Move what lies directly below the staging folder, a few folders as a rule, to its place."""
        files, root = open_folder(self.url)
        staging = f"{root}/{self.staging}"
        for entry in files.get_file_info(fs.FileSelector(staging)):
            files.move(entry.path, f"{root}/{entry.base_name}")
        files.delete_dir(staging)

    def abort(self, messages: list[Written | None]) -> None:
        files, root = open_folder(self.url)
        for left in range(ABORT_TRIES - 1, -1, -1):
            try:
                files.delete_dir(f"{root}/{self.staging}")
                return
            except FileNotFoundError:
                return
            except OSError:  # a task that is being stopped may still put a file into a folder
                if not left:
                    raise
                time.sleep(0.5)


class FileTreeSource(DataSource):
    """``df.write.format("file_tree").mode("append").save(folder)`` for rows ``path string, content binary``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema: StructType, overwrite: bool) -> FileTreeWriter:
        if overwrite:
            raise ValueError("existing files are never removed; write to a new folder")
        return FileTreeWriter(self.options["path"])


def write_files(rows: DataFrame, folder: str) -> None:
    """Write ``path, content`` rows as files below ``folder``, which must be new or empty.

    All executors must reach it. Paths are relative, and each may occur once.
    """
    files, root = open_folder(folder)
    files.create_dir(root, recursive=True)
    if files.get_file_info(fs.FileSelector(root)):
        raise FileExistsError(f"{folder} is not empty")
    ship_package(rows.sparkSession)
    rows.sparkSession.dataSource.register(FileTreeSource)
    rows.select("path", "content").write.format(FORMAT).mode("append").save(folder)
