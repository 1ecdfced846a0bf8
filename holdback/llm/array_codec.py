"""Compact binary encoding of non-negative integer arrays, for shuffles where one row per value is too expensive."""

from __future__ import annotations

import struct
from functools import cache

import numpy as np
import zstandard

_ARRAY_HEADER = struct.Struct("<IB")
_PLANE_HEADER = struct.Struct("<I")


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays, compressing each byte plane separately so that small values take few bits."""
    compressor, _ = _get_zstd_codecs()
    parts = []
    for array in arrays:
        byte_width = (int(array.max(initial=0)).bit_length() + 7) // 8
        parts.append(_ARRAY_HEADER.pack(len(array), byte_width))
        for byte_index in range(byte_width):
            plane = compressor.compress(
                (array >> 8 * byte_index if byte_index else array)
                .astype(np.uint8)
                .tobytes()
            )
            parts += [_PLANE_HEADER.pack(len(plane)), plane]
    return b"".join(parts)


def unpack_arrays(content: bytes) -> list[np.ndarray]:
    """Deserialize packed arrays, each with the narrowest unsigned dtype that fits its values."""
    _, decompressor = _get_zstd_codecs()
    arrays, offset = [], 0
    while offset < len(content):
        length, byte_width = _ARRAY_HEADER.unpack_from(content, offset)
        offset += _ARRAY_HEADER.size
        planes = np.zeros((length, 1 << max(0, byte_width - 1).bit_length()), np.uint8)
        for byte_index in range(byte_width):
            (compressed_size,) = _PLANE_HEADER.unpack_from(content, offset)
            offset += _PLANE_HEADER.size + compressed_size
            planes[:, byte_index] = np.frombuffer(
                decompressor.decompress(content[offset - compressed_size : offset]),
                np.uint8,
            )
        arrays.append(planes.view(f"<u{planes.shape[1]}").ravel())
    return arrays


@cache
def _get_zstd_codecs() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    # Byte planes rarely contain repeated sequences, and short spurious matches make entropy coding less effective.
    params = zstandard.ZstdCompressionParameters.from_level(1, min_match=7, hash_log=10)
    return (
        zstandard.ZstdCompressor(compression_params=params),
        zstandard.ZstdDecompressor(),
    )
