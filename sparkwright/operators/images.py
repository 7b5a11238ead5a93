"""Image kernels: cross-correlation with SAME padding, max pooling, and helpers
to run them over image tables.

Images are rows ``(height, width, channels, pixels)`` with ``pixels`` flat,
row-major, channel last. Kernels run with NumPy inside Arrow-batched tasks
(``mapInPandas``), so the work is map-only - no shuffle - and each image is
processed where its row lives.

SAME padding: ``out = ceil(in / stride)`` and a total padding of
``max((out - 1) * stride + k - in, 0)``, split with the odd cell at the bottom
or right. Convolution pads with zeros; pooling ignores padded cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

# Images that a task works on at a time.
IMAGES = 256


def few_at_a_time(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in frames of at most ``IMAGES``, so that a task's memory depends on the size of its images only."""
    for pdf in batches:
        for at in range(0, len(pdf), IMAGES):
            yield pdf.iloc[at:at + IMAGES]


def same_padding(size: int, k: int, stride: int) -> tuple[int, int, int]:
    """``(out, before, after)`` for SAME padding along one axis."""
    out = math.ceil(size / stride)
    total = max((out - 1) * stride + k - size, 0)
    return out, total // 2, total - total // 2


def conv2d(images: np.ndarray, kernels: np.ndarray, stride: int = 1) -> np.ndarray:
    """Cross-correlate ``images (B, H, W, C)`` with ``kernels (kh, kw, C, O)``, SAME padding."""
    b, h, w, c = images.shape
    kh, kw, kc, o = kernels.shape
    oh, top, bottom = same_padding(h, kh, stride)
    ow, left, right = same_padding(w, kw, stride)
    padded = np.pad(images, ((0, 0), (top, bottom), (left, right), (0, 0)))
    out = np.zeros((b, oh, ow, o), dtype=np.float64)
    for dy in range(kh):
        for dx in range(kw):
            window = padded[:, dy:dy + (oh - 1) * stride + 1:stride, dx:dx + (ow - 1) * stride + 1:stride, :]
            out += np.tensordot(window, kernels[dy, dx], axes=([3], [0]))
    return out


def max_pool(images: np.ndarray, size: int = 2, stride: int = 2) -> np.ndarray:
    """Block maximum per channel of ``images (B, H, W, C)``; padded cells are ignored."""
    b, h, w, c = images.shape
    oh, top, bottom = same_padding(h, size, stride)
    ow, left, right = same_padding(w, size, stride)
    padded = np.pad(images.astype(np.float64), ((0, 0), (top, bottom), (left, right), (0, 0)),
                    constant_values=-np.inf)
    out = np.full((b, oh, ow, c), -np.inf)
    for dy in range(size):
        for dx in range(size):
            out = np.maximum(out, padded[:, dy:dy + (oh - 1) * stride + 1:stride,
                                         dx:dx + (ow - 1) * stride + 1:stride, :])
    return out


def line_kernels(size: int = 7, channels: int = 3) -> np.ndarray:
    """Two filters over all channels: 1 on the middle column (vertical) and the middle row."""
    k = np.zeros((size, size, channels, 2))
    k[:, size // 2, :, 0] = 1.0
    k[size // 2, :, :, 1] = 1.0
    return k


def stack_square(pixels, side: int) -> np.ndarray:
    """A pandas Series of flat single-channel images as ``(B, side, side, 1)``."""
    if len(pixels) == 0:
        return np.zeros((0, side, side, 1))
    return np.stack([np.asarray(p, dtype=np.float64) for p in pixels]).reshape(-1, side, side, 1)
