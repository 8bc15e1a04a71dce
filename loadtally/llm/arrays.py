"""Executor-side helpers for converting between Arrow and NumPy in bounded-size chunks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 3 << 20
_MAX_ROWS = 50_000

Batches = Iterator[pa.RecordBatch]


def use_system_memory_pool() -> None:
    """Make Arrow share NumPy's system allocator. Arrow's default pool would retain freed memory separately."""
    pa.set_memory_pool(pa.system_memory_pool())


def chunk_bounds(values: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of at most ``limit`` bytes over a string or binary array. An oversized value gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def chunks(batches: Batches, column: str = "text", limit: int = CHUNK_BYTES) -> Batches:
    """Rebatch rows so each batch has at most ``limit`` bytes in ``column``, or a single oversized value."""
    use_system_memory_pool()
    pending, pending_bytes = [], 0
    for batch in batches:
        for bounds in chunk_bounds(batch[column], limit):
            slice_bytes = pc.sum(
                pc.binary_length(batch[column][bounds]), min_count=0
            ).as_py()
            if pending and (
                pending_bytes + slice_bytes > limit
                or sum(map(len, pending)) >= _MAX_ROWS
            ):
                yield pa.concat_batches(pending)
                pending, pending_bytes = [], 0
            pending.append(batch[bounds])
            pending_bytes += slice_bytes
    if pending:
        yield pa.concat_batches(pending)
    # Python workers are reused across tasks, so release the freed memory that the allocator would otherwise retain.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's data buffer, and the value offsets into it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``values`` at ``offsets``."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into parallel arrays of row indices and elements."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(column)), lengths), pc.list_flatten(column).to_numpy(
        zero_copy_only=False
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct integers in ascending order. Sorting is several times faster than ``np.unique``'s hashing."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
