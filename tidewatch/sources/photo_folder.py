"""A photo store kept as files in a folder, as cameras upload them."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def open_folder(folder: str):
    """The file system of a folder and the folder's path on it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/(?!/)", "file:///", folder)))


def store_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each ``content`` as a file at ``path`` below ``folder``; executors do this when the result is read.

    Returns the paths. A task that is tried again writes the same bytes to the same place.
    """
    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        for table in tables:
            for path, content in zip(table["path"].to_pylist(), table["content"]):
                target = f"{root}/{path.lstrip('/')}"
                store.create_dir(target.rsplit("/", 1)[0], recursive=True)
                with store.open_output_stream(target) as out:
                    out.write(content.as_buffer())
            yield table.select(["path"])

    return files.select("path", F.coalesce("content", F.lit(b"")).alias("content")).mapInArrow(run, "path string")


def read_files(paths: DataFrame, folder: str) -> DataFrame:
    """(path, modified, length, content) of the files at ``path`` below ``folder``.

    Only these files are looked up and opened. A path without a file, or of a folder, gives no row.
    """
    from pyarrow import fs

    columns = ["path", "modified", "length", "content"]

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        for table in tables:
            for path in table["path"].to_pylist():
                # The path must be the file's own name, not another way to write it.
                info = store.get_file_info(f"{root}/{path.lstrip('/')}") if path == posixpath.normpath(path) else None
                if info is not None and info.type == fs.FileType.File:
                    with store.open_input_stream(info.path) as file:
                        content = file.read()
                    modified = pa.array([info.mtime], pa.timestamp("us", "UTC"))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path]), modified, pa.array([len(content)], pa.int64()), pa.array([content], pa.binary())], columns)

    return paths.select("path").mapInArrow(run, "path string, modified timestamp, length bigint, content binary")
