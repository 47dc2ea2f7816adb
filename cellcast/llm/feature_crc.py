"""CRC-32 of many stretches of a byte array at once, from a table of positions.

A checksum is linear: it is the XOR of what every byte contributes, given how
many bytes follow it, and of a constant for the length. Both come from tables
of the first ``REACH`` distances. Longer stretches are folded block by block:
the checksum so far enters the next block as its first four bytes.
"""

from __future__ import annotations

import numpy as np

REACH = 64
# Stretches handled at once, so that their bytes stay in the processor's cache.
TOGETHER = 1 << 14
_POLYNOMIAL = 0xEDB88320
_ONES = np.uint32(0xFFFFFFFF)


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What byte b adds with d bytes behind it (at 256 * d + b), and the constant of each length up to REACH."""
    last = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        last = np.where(last & 1, (last >> 1) ^ np.uint32(_POLYNOMIAL), last >> 1).astype(np.uint32)
    adds, lengths = [last], [np.array([_ONES])]
    for _ in range(REACH - 1):
        adds.append(last[adds[-1] & 255] ^ (adds[-1] >> 8))
    for _ in range(REACH):
        lengths.append(last[lengths[-1] & 255] ^ (lengths[-1] >> 8))
    return np.concatenate(adds), np.concatenate(lengths)


_ADDS, _LENGTHS = _tables()


def _bytes_xor(data: np.ndarray, end: np.ndarray, length: np.ndarray) -> np.ndarray:
    """XOR of the contributions of the ``length`` bytes (1 to REACH) before each ``end``."""
    stop = np.cumsum(length)
    # Bytes of all stretches in a row: how many follow each in its own, and where it stands in the data.
    behind = np.repeat(stop.astype(np.int32) - 1, length)
    behind -= np.arange(stop[-1], dtype=np.int32)
    place = np.repeat(end.astype(np.int32) - 1, length)
    place -= behind
    behind <<= 8
    behind |= data[place]
    return np.bitwise_xor.reduceat(_ADDS[behind], stop - length)


def _checksums(data: np.ndarray, end: np.ndarray, length: np.ndarray) -> np.ndarray:
    first = (length - 1) % REACH + 1
    done = end - length + first
    out = _LENGTHS[first] ^ _bytes_xor(data, done, first)
    at = np.flatnonzero(length > first)
    while len(at):
        done[at] += REACH
        so_far = out[at]
        carried = np.zeros(len(at), np.uint32)
        for i in range(4):
            carried ^= _ADDS[((REACH - 1 - i) << 8) | ((so_far >> np.uint32(8 * i)) & np.uint32(255)).astype(np.int64)]
        out[at] = carried ^ _bytes_xor(data, done[at], np.full(len(at), REACH))
        at = at[done[at] < end[at]]
    return out ^ _ONES


def stretch_crc32(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Unsigned CRC-32 of every data[start:end], none of them empty."""
    out = np.empty(len(start), np.uint32)
    for i in range(0, len(start), TOGETHER):
        some, base = slice(i, i + TOGETHER), int(start[i:i + TOGETHER].min())
        out[some] = _checksums(data[base:], end[some] - base, end[some] - start[some])
    return out
