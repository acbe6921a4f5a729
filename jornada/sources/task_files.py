"""Streaming file I/O from within Spark tasks, on any file system that Arrow supports."""

from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI in Spark's format (not percent-encoded) to an Arrow file system and path."""
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = resolve_uri(uri)
    return file_system.open_input_file(path)


def create_file(uri: str) -> pa.NativeFile:
    file_system, path = resolve_uri(uri)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)
