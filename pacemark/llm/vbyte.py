"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): encodes each 32-bit integer in one to four bytes.

Lengths are stored separately from the data, in control bytes that describe four integers each, lowest two
bits first. A single vectorized table lookup therefore locates all data bytes, with no loop over the values.
"""

import numpy as np

_VALUE_DTYPE = np.dtype("<u4")

# Maps each control byte to a mask of the stored bytes among the 16 bytes of its four little-endian integers.
_STORED_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3)[:, :, None]
).reshape(256, 16)


def encode(values: np.ndarray) -> bytes:
    """Encode ``values`` as control bytes followed by data bytes, zero-padding the last group of four."""
    padded = np.zeros(_count_control_bytes(len(values)) * 4, _VALUE_DTYPE)
    padded[: len(values)] = values
    length_codes = (
        (padded > 0xFF).view(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    )
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    return (
        control.tobytes()
        + padded.view(np.uint8).take(_stored_byte_positions(control)).tobytes()
    )


def decode(coded: bytes | memoryview, count: int) -> np.ndarray:
    """Decode ``count`` integers from ``coded``, the output of ``encode``."""
    buffer = np.frombuffer(coded, np.uint8)
    control = buffer[: _count_control_bytes(count)]
    data = buffer[_count_control_bytes(count) :]
    positions = _stored_byte_positions(control)
    if len(control) != _count_control_bytes(count) or len(positions) != len(data):
        raise ValueError(f"{len(buffer)} bytes don't hold {count} numbers")
    values = np.zeros(len(control) * 4, _VALUE_DTYPE)
    values.view(np.uint8)[positions] = data
    return values[:count]


def _count_control_bytes(count: int) -> int:
    return -(-count // 4)


def _stored_byte_positions(control: np.ndarray) -> np.ndarray:
    return _STORED_BYTE_MASKS.take(control, axis=0).ravel().nonzero()[0]
