"""Read and write files in shared storage from inside tasks, for formats that have no Spark data source."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

_BUFFER_BYTES = 2**20


def open_file(uri: str, *, mapped: bool = False) -> pa.NativeFile:
    """Open a file for random access. With ``mapped``, a file on a locally mounted file system is memory-mapped."""
    filesystem, path = _resolve_filesystem(uri)
    return (
        pa.memory_map(path)
        if mapped and isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``uri`` once the write completes.

    Each task attempt writes its own hidden temporary file, so a failed attempt leaves nothing visible to readers.
    Retries are idempotent: they overwrite the earlier output with the same records.
    """
    filesystem, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop path string, which is not percent-encoded."""
    scheme, authority, path = re.fullmatch(r"(\w+):(?://([^/]*))?(/.*)", uri).groups("")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, root.rstrip("/") + path
