"""Whole numbers in one to four bytes each, their lengths in separate control bytes.

A control byte holds the lengths (less one) of four numbers, two bits each, the
first in the lowest bits. Numbers stand one after another in little-endian bytes.
"""

from __future__ import annotations

import numpy as np

#: Lengths of the four numbers that a control byte describes.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    values = values.astype("<u4")
    lengths = (1 + (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)).astype(np.uint8)
    used = np.arange(4) < lengths[:, None]
    data = values.view(np.uint8).reshape(-1, 4)[used]
    padded = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    padded[:len(values)] = lengths - 1
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), data.tobytes()


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``encode`` packed."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    out = np.zeros((count, 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()
