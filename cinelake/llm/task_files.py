"""Executor-side file I/O on shared storage, for formats that have no Spark writer."""

import posixpath
import re
import uuid
from collections.abc import Iterable
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from cinelake.sources import storage


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified output path, raising ``FileExistsError`` if it is not empty."""
    if storage.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return storage.qualify_path(spark, folder)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def write_file(path: str, chunks: Iterable[bytes | pa.Buffer]) -> int:
    """Stream ``chunks`` to a file and return the number of bytes written.

    Data goes to a hidden temporary file that is renamed once complete. A failed task leaves at most
    that temporary file, and a retried task overwrites its previous output.
    """
    fs, fs_path = _resolve_filesystem(path)
    parent_dir = posixpath.dirname(fs_path)
    temp_path = f"{parent_dir}/_{uuid.uuid4().hex}"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        n_bytes = sum(stream.write(chunk) for chunk in chunks)
    fs.move(temp_path, fs_path)
    return n_bytes


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads of its raw bytes."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)
