"""Arrays of 64-bit numbers as compressed bytes, for columns that are shuffled or stored."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray) -> bytes:
    """``values`` (64-bit each) with the lowest bytes of all first, which leaves long runs of zeros."""
    data = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    """The numbers given to ``pack``, as signed integers."""
    n = int.from_bytes(data[:8], "little")
    values = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(values.reshape(8, n).T).view(np.int64).reshape(n)


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending unsigned numbers, by their differences."""
    return pack(np.diff(values, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data).view(np.uint64), dtype=np.uint64)
