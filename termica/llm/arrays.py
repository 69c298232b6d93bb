"""Numpy arrays in a folder that all workers share, read through memory maps."""

from __future__ import annotations

import shutil
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def write_array(folder: str, name: str, array: np.ndarray) -> None:
    """Write ``array`` whole or not at all, so a task that runs again just replaces its file."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    part = f"{path}/{name}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(array))
    store.move(part, f"{path}/{name}")


def map_array(folder: str, name: str, dtype: type) -> np.ndarray:
    """The array as a memory map: of the file itself if the folder is mounted, else of a copy that has no name left."""
    store, path = fs.FileSystem.from_uri(folder)
    size = store.get_file_info(f"{path}/{name}").size
    if not size:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", dtype, "r")
    with tempfile.TemporaryFile() as copy:
        with store.open_input_stream(f"{path}/{name}") as source:
            shutil.copyfileobj(source, copy)
        copy.flush()
        return np.memmap(copy, dtype, "r")
