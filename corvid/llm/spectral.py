"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The orthogonal polar factor of ``a - shift * I`` is +1 on the eigenvectors above the
shift and -1 on those below, so it gives the projector on either side.  The matrix is
split into two smaller ones by orthonormal bases of both sides, until each holds one
eigenvalue.  Everything is matrix products and QR factorisations of well-conditioned
matrices.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
#: Places for a shift, in standard deviations of the eigenvalues from their mean, tried until a split is clean.
_SHIFTS = (0.0, 0.1, -0.1, 0.23, -0.23, 0.41, -0.41, 0.67, -0.67)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a square matrix by QR-based dynamically weighted Halley steps (QDWH).

    The weights come from a lower bound of the smallest singular value, so that even the
    worst condition needs about six steps.
    """
    x, low = a / np.linalg.norm(a), _EPS
    n = len(a)
    while True:
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        weight = root + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root)) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.concatenate([np.sqrt(c) * x, np.eye(n)]))
        step = b / c * x + (weight - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        low = min(low * (weight + b * low**2) / (1 + c * low**2), 1.0)
        moved, x = np.linalg.norm(step - x), step
        if 1 - low < 10 * _EPS and moved < 1e-8:
            return x


def _sides(a: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the eigenvectors above and below the shift."""
    n = len(a)
    projector = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
    rank = min(max(round(np.trace(projector)), 1), n - 1)
    start = projector @ np.random.default_rng(n).normal(size=(n, rank))
    for _ in range(2):
        start, _ = np.linalg.qr(projector @ start)
    both, _ = np.linalg.qr(start, mode="complete")
    return both[:, :rank], both[:, rank:]


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and their unit eigenvectors as columns."""
    scale, found, open_blocks = np.linalg.norm(a), [], [(a, np.eye(len(a)))]
    while open_blocks:
        block, basis = open_blocks.pop()
        n, mean = len(block), np.trace(block) / max(len(block), 1)
        spread = np.linalg.norm(block - mean * np.eye(n)) / np.sqrt(max(n, 1))
        if spread <= 4 * _EPS * scale:
            found.append(basis)
            continue
        best = None
        for place in _SHIFTS:
            above, below = _sides(block, mean + place * spread)
            coupling = np.linalg.norm(above.T @ block @ below)
            if best is None or coupling < best[0]:
                best = coupling, above, below
            if coupling <= 10 * n * _EPS * scale:
                break
        for side in best[1:]:
            part = side.T @ block @ side
            open_blocks.append(((part + part.T) / 2, basis @ side))
    vectors = np.concatenate(found, axis=1) if found else np.zeros((len(a), 0))
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
