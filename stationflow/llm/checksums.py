"""Vectorized checksums for arrays of words, where a Python call per word would cost more than the checksum itself."""

import zlib

import numpy as np
import pyarrow as pa

_LONG_BYTES = 32
_ZERO_CRCS = np.array(
    [zlib.crc32(bytes(length)) for length in range(_LONG_BYTES)], np.uint32
)
# XOR delta from the CRC of eight zero bytes, for each byte value at each of the eight positions.
_BYTE_CRC_DELTAS = _ZERO_CRCS[8] ^ np.array(
    [
        [zlib.crc32((byte << 8 * pos).to_bytes(8, "little")) for byte in range(256)]
        for pos in range(8)
    ],
    np.uint32,
)


def crc32(values: pa.Array) -> np.ndarray:
    """Compute ``zlib.crc32`` for each value of a binary or string array. The array must not contain nulls.

    A value's CRC is the CRC of the same number of zero bytes, XORed with a delta for each byte that depends on its
    distance from the end. Deltas are accumulated in 8-byte blocks, after the leading ``length % 8`` bytes. Long
    values fall back to ``zlib``.
    """
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    lengths = np.diff(offsets)
    blocks_by_offset = np.ndarray(
        data.size + 1, "<u8", b"".join([data, bytes(8)]), strides=1
    )
    pair_deltas = [
        (second[:, None] ^ first).ravel()
        for first, second in _BYTE_CRC_DELTAS.reshape(4, 2, 256)
    ]

    def compute_deltas(blocks: np.ndarray) -> np.ndarray:
        total = np.zeros(len(blocks), np.uint32)
        for deltas, pairs in zip(
            pair_deltas, blocks.view("<u2").reshape(-1, 4).T, strict=True
        ):
            total ^= deltas.take(pairs)
        return total

    prefix_lengths = lengths.astype(np.uint8) & 7
    crcs = compute_deltas(blocks_by_offset[offsets[:-1]] << (64 - 8 * prefix_lengths))
    pending = np.flatnonzero(lengths >= 8)
    for pos in range(0, _LONG_BYTES - 8, 8):
        crcs[pending] = compute_deltas(
            blocks_by_offset[offsets[pending] + prefix_lengths[pending] + pos]
            ^ crcs[pending]
        )
        pending = pending[lengths[pending] >= pos + 16]
    crcs ^= _ZERO_CRCS.take(lengths, mode="clip")
    crcs[pending] = np.fromiter(
        map(zlib.crc32, values.take(pending).to_numpy(False)), np.uint32
    )
    return crcs
