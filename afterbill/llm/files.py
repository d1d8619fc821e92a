"""Binary files that tasks write and read themselves, on any file system that PyArrow reaches."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading at any offset."""
    system, inner = _resolve_path(path)
    return system.open_input_file(inner)


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears whole or not at all.

    Each attempt of a task writes a hidden draft of its own, so one that is lost leaves nothing visible.
    """
    system, inner = _resolve_path(folder)
    system.create_dir(inner)
    draft = f"{inner}/.{uuid4().hex}"
    with system.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    system.move(draft, f"{inner}/{name}")


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Translate an absolute path as Hadoop spells it."""
    uri = f"file://{path}" if path.startswith("/") else re.sub(r"^s3[an]:", "s3:", path)
    return FileSystem.from_uri(quote(uri, safe=":/@"))
