"""Helpers for functions that Spark runs over Arrow batches."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs

#: Text handled at once, so that memory depends neither on the batch size setting nor on long texts.
SLICE_BYTES = 2 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds at most ``most`` bytes in each, or one longer value."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, end - start)
            start = end


def texts(batch: pa.RecordBatch, column: str) -> Iterator[str]:
    """The texts of a column, NULL as empty text."""
    return (value or "" for value in batch.column(column).to_pylist())


def encoded(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The texts of a column as UTF-8 bytes, NULL as no bytes."""
    return [value or b"" for value in batch.column(column).cast(pa.binary()).to_pylist()]


def groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """The rows of each value of the first column, an integer by which the batches are sorted."""
    held: list[pa.RecordBatch] = []
    value = None
    for batch in batches:
        ids = batch.column(0).to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]])) if len(ids) else []
        for start, end in zip(starts, [*starts[1:], len(ids)]):
            if held and ids[start] != value:
                yield value, pa.Table.from_batches(held)
                held = []
            value = int(ids[start])
            held.append(batch.slice(start, end - start))
    if held:
        yield value, pa.Table.from_batches(held)


def store_arrays(path: str, **arrays: np.ndarray) -> None:
    """Write arrays to a file in a folder that all executors share."""
    data = io.BytesIO()
    np.savez(data, **arrays)
    store, name = fs.FileSystem.from_uri(path)
    store.create_dir(name.rpartition("/")[0])
    with store.open_output_stream(name) as file:
        file.write(zstandard.ZstdCompressor(level=1).compress(data.getbuffer()))


def load_arrays(path: str) -> dict[str, np.ndarray]:
    """The arrays of a file written by ``store_arrays``."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_stream(name) as file:
        data = zstandard.ZstdDecompressor().decompress(file.read())
    with np.load(io.BytesIO(data)) as arrays:
        return dict(arrays)
