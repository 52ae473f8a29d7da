"""Elias-Fano codes of number sequences that never fall.

A number's upper bits are written as steps in a bitmap and its lower bits as
they are, which takes about two bits a number more than the least possible.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER = struct.Struct("<QB")


def encode(values: np.ndarray) -> bytes:
    """Pack non-negative 64-bit integers in rising order; equal neighbours are fine."""
    n = len(values)
    if not n:
        return b""
    low = max(0, (int(values[-1]) // n).bit_length() - 1)
    steps = np.zeros((int(values[-1]) >> low) + n, bool)
    steps[(values >> low) + np.arange(n)] = True
    bits = np.unpackbits(values.astype("<i8").view(np.uint8).reshape(n, 8), axis=1, count=low, bitorder="little")
    return _HEADER.pack(n, low) + np.packbits(bits, bitorder="little").tobytes() + np.packbits(steps).tobytes()


def decode(data: bytes) -> np.ndarray:
    """The numbers that ``encode`` has packed."""
    if not data:
        return np.zeros(0, np.int64)
    n, low = _HEADER.unpack_from(data)
    packed = np.frombuffer(data, np.uint8, offset=_HEADER.size)
    size = (n * low + 7) // 8
    bits = np.zeros((n, 64), np.uint8)
    bits[:, :low] = np.unpackbits(packed[:size], count=n * low, bitorder="little").reshape(n, low)
    lows = np.packbits(bits, bitorder="little").view("<i8")
    return ((np.flatnonzero(np.unpackbits(packed[size:])) - np.arange(n)) << low) | lows
