"""Files that tasks write to and read from the folder shared by the cluster."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyarrow import fs


def resolve(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a plain path or URI, and the path in it."""
    if "://" in path or path.startswith("file:"):
        return fs.FileSystem.from_uri(path if "://" in path else "file://" + path.removeprefix("file:"))
    return fs.LocalFileSystem(), path


def write_file(folder: str, name: str, fill: Callable[[pa.NativeFile], None]) -> str:
    """Write a new file below ``folder`` and return its path once it is complete.

    The name gets a random part, so a task that runs twice never writes to the file of its other run;
    the path that a task returns is the one to read.
    """
    system, where = resolve(folder)
    system.create_dir(where, recursive=True)
    name = f"{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(f"{where}/{name}") as out:
        fill(out)
    return f"{folder}/{name}"


def map_file(path: str) -> pa.NativeFile:
    """Memory-map a shared file.

    A file that no local path leads to is first copied to an unnamed temporary file, which the system
    frees when the process lets go of it.
    """
    system, where = resolve(path)
    if isinstance(system, fs.LocalFileSystem):
        return pa.memory_map(where)
    with tempfile.NamedTemporaryFile() as copy:
        with system.open_input_stream(where) as source:
            while part := source.read(1 << 22):
                copy.write(part)
        copy.flush()
        return pa.memory_map(copy.name)


def write_arrays(folder: str, name: str, **arrays: np.ndarray) -> None:
    """Write arrays of one length as an uncompressed Arrow file called ``name``.

    The file gets its name once it is complete. A task that runs twice puts the same arrays in its place.
    """
    batch = pa.RecordBatch.from_arrays([pa.array(a) for a in arrays.values()], list(arrays))

    def fill(out: pa.NativeFile) -> None:
        with pa.ipc.new_file(out, batch.schema) as file:
            file.write_batch(batch)

    system, where = resolve(write_file(folder, name, fill))
    system.move(where, f"{resolve(folder)[1]}/{name}")


def map_arrays(path: str) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped into memory rather than read. The mapping outlives the closed file."""
    with map_file(path) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch.column(name).to_numpy() for name in batch.schema.names}
