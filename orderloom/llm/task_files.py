"""Binary file I/O from within tasks, for formats that Spark has no writer for.

Paths must be fully qualified, as returned by ``Folder.path``, and can be on any file system that Arrow supports.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_BUFFER_BYTES = 2**20


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def partition_name() -> str:
    """Return a name for the current partition that is stable across task attempts and sorts in partition order."""
    return f"part-{TaskContext.get().partitionId():08d}"


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success.

    A failed attempt leaves nothing visible to readers, and a retry overwrites the file.
    """
    file_system, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(temp_path, f"{path}/{name}")


def open_stream(path: str) -> pa.NativeFile:
    """Open a file for sequential reading, detecting compression from its extension."""
    file_system, path = _resolve_filesystem(path)
    return file_system.open_input_stream(path)


def read_range(path: str, offset: int, length: int) -> bytes:
    """Read ``length`` bytes from a file, starting at ``offset``."""
    file_system, path = _resolve_filesystem(path)
    with file_system.open_input_file(path) as file:
        return file.read_at(length, offset)
