"""Arrays in files of the shared folder, written by one task and mapped by others."""

from __future__ import annotations

import json
import mmap
import tempfile
from functools import lru_cache

import numpy as np
from pyarrow import fs


def write_arrays(file: str, arrays: dict[str, np.ndarray]) -> None:
    """Write named one-dimensional arrays: a line that describes them, then their bytes."""
    system, path = fs.FileSystem.from_uri(file)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    parts = {name: (a.dtype.str, len(a)) for name, a in arrays.items()}
    with system.open_output_stream(path) as out:
        out.write(json.dumps(parts).encode().ljust(1023) + b"\n")
        for a in arrays.values():
            out.write(np.ascontiguousarray(a).tobytes().ljust(-(-a.nbytes // 8) * 8, b"\0"))


@lru_cache(maxsize=4096)
def map_arrays(file: str) -> dict[str, np.ndarray]:
    """The arrays of ``file`` in mapped memory.

    A remote file is first copied to a nameless local one, which the system
    removes together with the process.
    """
    system, path = fs.FileSystem.from_uri(file)
    if isinstance(system, fs.LocalFileSystem):
        with open(path, "rb") as local:
            memory = mmap.mmap(local.fileno(), 0, access=mmap.ACCESS_READ)
    else:
        with tempfile.TemporaryFile() as local, system.open_input_stream(path) as remote:
            while part := remote.read(1 << 24):
                local.write(part)
            local.flush()
            memory = mmap.mmap(local.fileno(), 0, access=mmap.ACCESS_READ)
    found, at = {}, 1024
    for name, (kind, count) in json.loads(memory[:1024]).items():
        found[name] = np.frombuffer(memory, dtype=kind, count=count, offset=at)
        at += -(-found[name].nbytes // 8) * 8
    return found
