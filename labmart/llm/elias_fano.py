"""Elias-Fano encoding of a non-decreasing sequence (Elias, 1974; Vigna, 2013).

For n values with upper bound u, the low log2(u / n) bits of each value are stored verbatim. The
high bits are unary coded: value i sets bit ``(value >> width) + i`` in a second array. This uses at
most 2 + ceil(log2(u / n)) bits per value. A select index samples the position of every 256th set
bit, so locating the i-th set bit, and hence the i-th value, needs only a short scan.

Binary layout (little-endian): count (uint32), low-bit width (uint8), select samples (uint32 each),
low bits, high bits.
"""

import struct

import numpy as np

SELECT_SAMPLE_INTERVAL = 256

_HEADER = struct.Struct("<IB")


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of unsigned 64-bit integers."""
    values = np.asarray(values, np.uint64)
    count = len(values)
    if not count:
        return _HEADER.pack(0, 0)
    if (values[1:] < values[:-1]).any():
        raise ValueError("The values must not decrease.")
    width = max((int(values[-1]) // count).bit_length() - 1, 0)
    low_bits = (values[:, None] >> np.arange(width, dtype=np.uint64)) & 1 == 1
    positions = (values >> width).astype(np.int64) + np.arange(count)
    high_bits = np.zeros(positions[-1] + 1, bool)
    high_bits[positions] = True
    packed = (
        np.packbits(bits, bitorder="little").tobytes() for bits in (low_bits, high_bits)
    )
    select_samples = positions[::SELECT_SAMPLE_INTERVAL].astype("<u4").tobytes()
    return b"".join([_HEADER.pack(count, width), select_samples, *packed])


class EliasFano:
    """Zero-copy reader that provides random access to an encoded sequence without fully decoding it."""

    def __init__(self, buffer: bytes | memoryview) -> None:
        self._count, self._width = _HEADER.unpack_from(buffer)
        self._noted = np.frombuffer(
            buffer, "<u4", -(-self._count // SELECT_SAMPLE_INTERVAL), _HEADER.size
        )
        packed = np.frombuffer(
            buffer, np.uint8, offset=_HEADER.size + self._noted.nbytes
        )
        self._lows, self._highs = np.split(packed, [-(-self._count * self._width // 8)])

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        return int(self.between(index, index + 1)[0])

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in the index range ``[start, stop)``."""
        if not 0 <= start <= stop <= self._count:
            raise IndexError(
                f"There are {self._count} values, not those from {start} to {stop}."
            )
        if start == stop:
            return np.zeros(0, np.uint64)
        high_parts = (self._select(start, stop) - np.arange(start, stop)).astype(
            np.uint64
        )
        low_bits = _unpack_bits(self._lows, start * self._width, stop * self._width)
        powers = np.uint64(1) << np.arange(self._width, dtype=np.uint64)
        return (high_parts << self._width) | (
            low_bits.reshape(stop - start, self._width) @ powers
        )

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Locate the set bits with ranks in ``[start, stop)``, scanning between the nearest samples."""
        lo_sample = start // SELECT_SAMPLE_INTERVAL
        hi_sample = -(-stop // SELECT_SAMPLE_INTERVAL)
        start_bit = int(self._noted[lo_sample])
        stop_bit = (
            int(self._noted[hi_sample])
            if hi_sample < len(self._noted)
            else 8 * len(self._highs)
        )
        positions = start_bit + np.flatnonzero(
            _unpack_bits(self._highs, start_bit, stop_bit)
        )
        return positions[
            start
            - lo_sample * SELECT_SAMPLE_INTERVAL : stop
            - lo_sample * SELECT_SAMPLE_INTERVAL
        ]


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    unpacked = np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")
    return unpacked[start % 8 :][: stop - start]
