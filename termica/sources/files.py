"""Files of a shared folder, opened by tasks themselves rather than through Spark's readers."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path in it; Hadoop's names for S3 are understood too.

    Raises ``pyarrow.ArrowInvalid`` for a file system that only Spark can open.
    """
    if uri.startswith(("s3a://", "s3n://")):
        uri = "s3" + uri[3:]
    return fs.FileSystem.from_uri(uri)


def can_open(uri: str) -> bool:
    """Whether tasks can open files there themselves."""
    try:
        open_store(uri)
    except pa.ArrowInvalid:
        return False
    return True


def replace_file(store: fs.FileSystem, path: str, content: bytes) -> None:
    """Write a small file whole or not at all, in place of an earlier one of that name."""
    store.create_dir(path.rpartition("/")[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(part) as out:
        out.write(content)
    store.move(part, path)
