"""Numpy arrays as files in the shared work folder, memory-mapped by the tasks that read them."""

from __future__ import annotations

import tempfile
import uuid
import zlib
from urllib.parse import urlparse

import numpy as np
from pyarrow import fs
from pyspark.sql import SparkSession


def use_small_batches(spark: SparkSession) -> None:
    """Let this session send at most 1,000 rows at once to Python, which bounds a task's memory where texts are long."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= 1000:
        spark.conf.set(name, "1000")


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address and the path in it; an address without a scheme is a mounted folder."""
    if urlparse(uri).scheme in ("", "file"):
        return fs.LocalFileSystem(), urlparse(uri).path
    return fs.FileSystem.from_uri(uri)


def save_array(folder: str, array: np.ndarray) -> str:
    """Write an array to a new file and return its address.

    Each attempt of a task writes a file of its own, and only the addresses that reach the result are read, so a
    lost executor or a repeated task does no harm.
    """
    store, path = locate(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}.{array.dtype.str[1:]}"
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(np.ascontiguousarray(array).data if len(array) else b"")
    return f"{folder}/{name}"


def map_array(uri: str) -> np.ndarray:
    """Memory-map an array written by ``save_array``.

    A file on a mounted folder is mapped where it lies.  One in another store is first copied to a nameless
    temporary file, which vanishes with the mapping.
    """
    kind = np.dtype("<" + uri.rpartition(".")[2])
    store, path = locate(uri)
    if store.get_file_info(path).size == 0:
        return np.empty(0, dtype=kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=kind, mode="r")
    with tempfile.TemporaryFile() as held, store.open_input_stream(path) as stream:
        while block := stream.read(1 << 24):
            held.write(block)
        held.flush()
        return np.memmap(held, dtype=kind, mode="r")


def pack(array: np.ndarray) -> bytes:
    """Integers as bytes grouped by place value, so that the shuffle's compression removes the leading zeros."""
    return np.ascontiguousarray(array.view(np.uint8).reshape(len(array), array.itemsize).T).tobytes()


def unpack(data: bytes, kind: type = np.uint64) -> np.ndarray:
    """The array that ``pack`` was given."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(size, -1).T).view(kind).ravel()


def pack_small(array: np.ndarray) -> bytes:
    """``pack`` for 64-bit integers that are mostly small, compressed at once.

    Rows of such arrays would otherwise cross the JVM at full width and fill its memory with zeros.
    """
    return zlib.compress(pack(array), 1)


def unpack_small(data: bytes) -> np.ndarray:
    """The signed integers that ``pack_small`` was given."""
    return unpack(zlib.decompress(data), np.int64)


def pack_sorted(keys: np.ndarray) -> bytes:
    """``pack`` of the steps between ascending 64-bit keys."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    """The keys that ``pack_sorted`` was given."""
    return np.cumsum(unpack(data), dtype=np.uint64)


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, with the sums of their values (one column or several)."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(values[order], first, axis=0)


def count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, with how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.diff(first, append=len(keys))
