"""Intermediate tables and arrays in the shared folder of the session."""

from __future__ import annotations

import json
import uuid

import numpy as np
from pyspark.sql import DataFrame

from quoteflow import session


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    Later jobs start from the files, also after executors were lost, and Spark knows their size.
    """
    path = session.job_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_files(path: str):
    """File system and folder of ``path``, for tasks that read or write bytes there."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(path)


def save_arrays(path: str, arrays: dict[str, np.ndarray]) -> str:
    """Write arrays as one file below ``path`` and return its name, new for each attempt of a task."""
    files, folder = shared_files(path)
    files.create_dir(folder)
    name = f"{uuid.uuid4().hex}.arrays"
    head = json.dumps([(k, a.dtype.str, len(a)) for k, a in arrays.items()]).encode()
    with files.open_output_stream(f"{folder}/{name}") as out:
        out.write(len(head).to_bytes(8, "little") + head)
        for array in arrays.values():
            out.write(np.ascontiguousarray(array).tobytes())
    return name


def map_arrays(path: str, name: str) -> dict[str, np.ndarray]:
    """The arrays of :func:`save_arrays`, mapped into memory and not read until they are used.

    From a store that can't be mapped they are copied to a local file, which goes with the last use of the arrays.
    """
    import mmap
    import shutil
    import tempfile

    from pyarrow.fs import LocalFileSystem

    def mapped(file) -> np.ndarray:
        # no file stays open, so that a task can map thousands
        return np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ, trackfd=False), np.uint8)

    files, folder = shared_files(path)
    if isinstance(files, LocalFileSystem):
        with open(f"{folder}/{name}", "rb") as file:
            data = mapped(file)
    else:
        with tempfile.TemporaryFile() as copy, files.open_input_stream(f"{folder}/{name}") as source:
            shutil.copyfileobj(source, copy)
            copy.flush()
            data = mapped(copy)
    at = 8 + int.from_bytes(data[:8].tobytes(), "little")
    found = {}
    for key, kind, n in json.loads(data[8:at].tobytes()):
        size = np.dtype(kind).itemsize * n
        found[key] = np.frombuffer(data, kind, n, at) if n else np.empty(0, kind)
        at += size
    return found
