"""Number arrays as files in a shared folder, memory-mapped by the workers that read them."""

from __future__ import annotations

import posixpath
import shutil
import tempfile
import uuid

import numpy as np
from pyarrow.fs import FileSystem, LocalFileSystem


def save_array(path: str, values: np.ndarray) -> None:
    """Write ``values`` whole or not at all, so that a repeated task leaves one good file."""
    files, place = FileSystem.from_uri(path)
    files.create_dir(posixpath.dirname(place), recursive=True)
    part = f"{place}.{uuid.uuid4().hex}"
    with files.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(values).view(np.uint8).data)
    files.move(part, place)


def map_array(path: str, dtype: np.dtype | type) -> np.ndarray:
    """The saved values without reading them into memory.

    A remote file is first copied to a local one that has no name any more, so
    nothing stays behind when the worker ends.
    """
    files, place = FileSystem.from_uri(path)
    if not files.get_file_info(place).size:
        return np.empty(0, dtype)
    if isinstance(files, LocalFileSystem):
        return np.asarray(np.memmap(place, dtype, "r"))
    with tempfile.TemporaryFile() as copy, files.open_input_stream(place) as source:
        shutil.copyfileobj(source, copy)
        copy.flush()
        return np.asarray(np.memmap(copy, dtype, "r"))


def pack_sorted(values: np.ndarray) -> bytes:
    """Sorted 64-bit numbers as eight planes of bytes, of which the leading ones compress to little."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack_sorted(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()
