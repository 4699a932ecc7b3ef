"""Components of links held in arrays, for use inside one task."""

from __future__ import annotations

import numpy as np


def smallest_linked(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest index linked to each of n indices, itself included, by links a-b."""
    label = np.arange(n)
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]
