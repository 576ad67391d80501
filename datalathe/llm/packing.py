"""Arrays of numbers in few bytes, for rows that carry many numbers at once."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

_CODEC = "zstd"


def pack(*arrays: np.ndarray) -> bytes:
    """One-dimensional arrays, compressed with the first bytes of all numbers side by side, then the second ones and so on."""
    raw = b"".join(a.view(np.uint8).reshape(-1, a.itemsize).T.tobytes() for a in map(np.ascontiguousarray, arrays))
    head = b"".join(struct.pack("<2sq", a.dtype.str[1:].encode(), len(a)) for a in arrays)
    return struct.pack("<B", len(arrays)) + head + (pa.compress(raw, _CODEC, asbytes=True) if raw else b"")


def unpack(data: bytes) -> list[np.ndarray]:
    """The arrays given to ``pack``."""
    heads = [struct.unpack_from("<2sq", data, 1 + 10 * i) for i in range(data[0])]
    types = [(np.dtype(t.decode()), n) for t, n in heads]
    size = sum(t.itemsize * n for t, n in types)
    raw = np.frombuffer(pa.decompress(data[1 + 10 * len(heads):], size, _CODEC, asbytes=True) if size else b"", np.uint8)
    result, start = [], 0
    for t, n in types:
        planes = raw[start:start + t.itemsize * n].reshape(t.itemsize, n)
        result.append(np.ascontiguousarray(planes.T).reshape(-1).view(t))
        start += t.itemsize * n
    return result


def steps(ordered: np.ndarray) -> np.ndarray:
    """The first number and the differences to the next ones, which pack better; ``np.cumsum`` restores them."""
    return np.diff(ordered, prepend=ordered.dtype.type(0))
