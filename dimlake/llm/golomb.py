"""Golomb coding of sorted integers with a power-of-two divisor (Rice coding).

Deltas between sorted hashes are roughly geometric, so this coding is near-optimal: n values below
U take about log2(U / n) + 1.5 bits each. All remainders are stored before all unary quotients, so
both encoding and decoding can be vectorized.
"""

import struct

import numpy as np

# Value count and remainder width in bits.
_HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode ascending, non-negative 64-bit integers. Duplicates are allowed."""
    count = len(values)
    if not count:
        return struct.pack(_HEADER_FORMAT, 0, 0)
    width = max((int(values[-1]) // count).bit_length() - 1, 0)
    deltas = np.diff(values, prepend=0)
    stop_positions = count * width + np.cumsum((deltas >> width) + 1) - 1

    bits = np.zeros(stop_positions[-1] + 1, np.uint8)
    octets = deltas.astype("<i8").view(np.uint8).reshape(count, 8)
    bits[: count * width] = np.unpackbits(
        octets, axis=1, count=width, bitorder="little"
    ).ravel()
    bits[stop_positions] = 1
    return struct.pack(_HEADER_FORMAT, count, width) + np.packbits(bits).tobytes()


def decode(data: bytes) -> np.ndarray:
    """Decode the output of :func:`encode` back into the original integers."""
    count, width = struct.unpack_from(_HEADER_FORMAT, data)
    bits = np.unpackbits(
        np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    remainders = bits[: count * width].reshape(count, width) @ (1 << np.arange(width))
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum((quotients << width) | remainders)
