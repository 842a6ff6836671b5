"""Arrays kept as files in the cluster's shared folder and mapped into memory by tasks.

A file is written under a temporary name and renamed, so a repeated or speculative task
replaces it with the same content and a reader never sees half of it.  Where the folder
is a mounted path, arrays are memory-mapped; in an object store or HDFS they are read
through Arrow's file systems, one array at a time.
"""

from __future__ import annotations

import io
import os
import re
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs


def _open(folder: str) -> tuple[fs.FileSystem, str, bool]:
    local = re.sub(r"^file:/*", "/", folder)
    if "://" in local:
        system, path = fs.FileSystem.from_uri(folder)
        return system, path, False
    return fs.LocalFileSystem(), local, True


def write_array(folder: str, name: str, array: np.ndarray) -> None:
    system, path, _ = _open(folder)
    system.create_dir(path, recursive=True)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(part) as out:
        np.save(out, np.ascontiguousarray(array))
    system.move(part, f"{path}/{name}.npy")


def read_array(folder: str, name: str) -> np.ndarray:
    system, path, local = _open(folder)
    if local:
        file = f"{path}/{name}.npy"
        return np.load(file, mmap_mode="r") if os.path.getsize(file) > 256 else np.load(file)
    with system.open_input_file(f"{path}/{name}.npy") as source:
        return np.load(io.BytesIO(source.read()))


def pack(*columns: np.ndarray) -> bytes:
    """Equally long columns of whole numbers, byte plane by byte plane and without the empty
    ones, compressed.  Sorted columns get smallest."""
    n = len(columns[0])
    widths = [(int(c.max(initial=0)).bit_length() + 7) // 8 for c in columns]
    planes = [np.ascontiguousarray(c, "<u8").view(np.uint8).reshape(n, 8)[:, :w].T.tobytes() for c, w in zip(columns, widths)]
    return n.to_bytes(8, "little") + bytes(widths) + pa.compress(b"".join(planes), codec="zstd", asbytes=True)


def unpack(blocks: list[bytes], columns: int, narrow: bool = False) -> list[np.ndarray]:
    """The columns of several packed blocks, one after the other.  ``narrow`` columns have the
    smallest type that holds their numbers, the others 64 bits."""
    sizes = [int.from_bytes(block[:8], "little") for block in blocks]
    most = [max((block[8 + c] for block in blocks), default=0) if narrow else 8 for c in range(columns)]
    out, at = [np.zeros((sum(sizes), next(w for w in (1, 2, 4, 8) if w >= m)), np.uint8) for m in most], 0
    for block, n in zip(blocks, sizes):
        widths = block[8:8 + columns]
        raw = pa.decompress(block[8 + columns:], decompressed_size=n * sum(widths), codec="zstd", asbytes=True)
        planes, first = np.frombuffer(raw, np.uint8).reshape(sum(widths), n), 0
        for column, width in zip(out, widths):
            column[at:at + n, :width] = planes[first:first + width].T
            first += width
        at += n
    return [column.reshape(-1).view(f"<u{column.shape[1]}") for column in out]


def merged(keys: list[np.ndarray], values: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Distinct rows of ``keys`` in order, with their summed ``values``."""
    order = np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]
    first = np.flatnonzero(np.r_[True, np.any([k[1:] != k[:-1] for k in keys], axis=0)])
    return [k[first] for k in keys], [np.add.reduceat(v[order], first) for v in values]
