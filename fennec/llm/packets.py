"""Arrays of numbers as small binary values, for rows that carry the numbers of many texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack_numbers(x: np.ndarray) -> bytes:
    """Compressed 32-bit numbers, byte by byte of their places, as small numbers leave most places empty."""
    flat = np.ascontiguousarray(x.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()
    return len(x).to_bytes(8, "little") + pa.Codec("zstd", compression_level=7).compress(flat, asbytes=True)


def unpack_numbers(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    flat = np.frombuffer(pa.decompress(data[8:], 4 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(flat.reshape(4, n).T).view("<u4").ravel()
