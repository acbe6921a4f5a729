"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, vectorized across blocks.

A block of 128 values is stored as::

    minimum (4 bytes, little-endian) | width | number of exceptions | bytes per exception    (1 byte each)
    ``width`` bit planes of 16 bytes: bit 0 of every delta (value minus the minimum), then bit 1, and so on
    for each delta that exceeds the bit width: its position (1 byte) and its high bits (little-endian)

Based on Zukowski et al., "Super-Scalar RAM-CPU Cache Compression" (2006).
"""

import math

import numpy as np

BLOCK = 128

_HEADER = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("n_exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)
_EXCEPTION = np.dtype([("position", "u1"), ("high", "<u4")])
_PLANE_BYTES = BLOCK // 8


def encode_blocks(values: np.ndarray, percentile: float) -> tuple[bytes, np.ndarray]:
    """Encode full blocks, each at the bit width that fits ``percentile`` percent of its values.

    Returns the encoded data and the size of each block in bytes.
    """
    blocks = values.astype(np.uint32, copy=False).reshape(-1, BLOCK)
    headers = np.zeros(len(blocks), _HEADER)
    headers["minimum"] = blocks.min(axis=1)
    deltas = blocks - headers["minimum"][:, None]
    rank = max(math.ceil(percentile / 100 * BLOCK) - 1, 0)
    headers["width"] = _bit_length(np.sort(deltas, axis=1)[:, rank])

    high_bits = deltas >> headers["width"][:, None].astype(np.uint32)
    block_idx, position = np.divmod(np.flatnonzero(high_bits != 0), BLOCK)
    headers["n_exceptions"] = np.bincount(block_idx, minlength=len(blocks))
    headers["exception_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8
    exceptions = np.zeros((len(blocks), headers["n_exceptions"].max()), _EXCEPTION)
    used_mask = _prefix_mask(headers["n_exceptions"])
    exceptions["position"][used_mask], exceptions["high"][used_mask] = (
        position,
        high_bits[block_idx, position],
    )

    planes = [
        np.packbits(deltas & (1 << bit) != 0).reshape(-1, _PLANE_BYTES)
        for bit in range(headers["width"].max())
    ]
    padded = np.hstack(
        [headers[:, None].view(np.uint8), *planes, exceptions.view(np.uint8)]
    )
    stored_mask = _stored_bytes_mask(headers)
    return padded[stored_mask].tobytes(), np.count_nonzero(stored_mask, axis=1)


def decode_blocks(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Decode the contiguous blocks that make up ``data``, given their starting byte ``offsets``."""
    raw = np.frombuffer(data, np.uint8)
    headers = raw[offsets[:, None] + np.arange(_HEADER.itemsize)].view(_HEADER)[:, 0]
    stored_mask = _stored_bytes_mask(headers)
    padded = np.zeros(stored_mask.shape, np.uint8)
    padded[stored_mask] = raw

    deltas = np.zeros((len(headers), BLOCK), np.uint32)
    column = _HEADER.itemsize
    for bit in range(headers["width"].max()):
        deltas |= np.unpackbits(padded[:, column : column + _PLANE_BYTES]).reshape(
            -1, BLOCK
        ) * np.uint32(1 << bit)
        column += _PLANE_BYTES
    used_mask = _prefix_mask(headers["n_exceptions"])
    block_idx = np.nonzero(used_mask)[0]
    exceptions = padded[:, column:].copy().view(_EXCEPTION)[used_mask]
    deltas[block_idx, exceptions["position"]] |= (
        exceptions["high"] << headers["width"][block_idx]
    )
    return (deltas + headers["minimum"][:, None]).ravel()


def _stored_bytes_mask(headers: np.ndarray) -> np.ndarray:
    """Return a mask of non-padding bytes, with one row per block and each section padded to its maximum length."""
    fields = np.arange(_EXCEPTION.itemsize) <= headers["exception_bytes"][:, None, None]
    exceptions = _prefix_mask(headers["n_exceptions"])[:, :, None] & fields
    planes = np.repeat(_prefix_mask(headers["width"]), _PLANE_BYTES, axis=1)
    return np.hstack(
        [
            np.ones((len(headers), _HEADER.itemsize), bool),
            planes,
            exceptions.reshape(len(headers), -1),
        ]
    )


def _prefix_mask(counts: np.ndarray) -> np.ndarray:
    return np.arange(counts.max()) < counts[:, None]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]
