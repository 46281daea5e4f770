"""Eigenvectors of symmetric matrices by spectral divide and conquer on polar decompositions.

The orthogonal polar factor of A - sI is +1 on the eigenvectors above the shift s and -1 on those
below, so it gives the projectors onto both invariant subspaces. A is then split into a smaller matrix
for each, until single components are left.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a square matrix, by Halley's iteration with weights chosen anew in each turn
    from a lower bound of the singular values (QDWH). No inverses are taken."""
    size = len(a)
    x = a / np.linalg.norm(a)
    low = _EPS / 4  # holds for every matrix that is regular in double precision
    for _ in range(12):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        p = root + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(size)]))[0]
        new = q / r * x + (p - q / r) / np.sqrt(r) * basis[:size] @ basis[size:].T
        low = min(1.0, low * (p + q * low**2) / (1 + r * low**2))
        moved, x = np.linalg.norm(new - x), new
        if 1 - low < 10 * _EPS and moved < np.cbrt(_EPS):
            break
    return x


def _split(a: np.ndarray, shift: float, chance: np.random.Generator) -> tuple[float, int, np.ndarray]:
    """A basis whose first k vectors span the eigenvectors above the shift; and how far both parts still mix."""
    size = len(a)
    above = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
    k = round(float(np.trace(above)))
    if not 0 < k < size:
        return np.inf, k, above
    start = np.linalg.qr(chance.standard_normal((size, size)))[0]
    basis = np.hstack([np.linalg.qr(above @ start[:, :k])[0], np.linalg.qr(start[:, k:] - above @ start[:, k:])[0]])
    basis = np.linalg.qr(basis)[0]
    return float(np.linalg.norm(basis[:, k:].T @ a @ basis[:, :k])), k, basis


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and their unit eigenvectors as columns."""
    chance = np.random.default_rng(0)
    scale = np.linalg.norm(a)

    def divide(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, size = (a + a.T) / 2, len(a)
        middle = np.trace(a) / size
        spread = np.linalg.norm(a - middle * np.eye(size))
        if size == 1 or spread <= 4 * _EPS * scale:  # all the same
            return np.diag(a), np.eye(size)
        # The mean lies between the eigenvalues. Should it be one of them, a shift beside it splits better.
        best = (np.inf, 0, a)
        for aside in (0, 0.1, -0.1, 0.23, -0.23, 0.37, -0.37):
            best = min(best, _split(a, middle + aside * spread / np.sqrt(size), chance), key=lambda found: found[0])
            if best[0] <= 8 * size * _EPS * scale:
                break
        _, k, basis = best
        parts = [(basis[:, part], *divide(basis[:, part].T @ a @ basis[:, part])) for part in (slice(0, k), slice(k, size))]
        return np.concatenate([values for _, values, _ in parts]), np.hstack([own @ vectors for own, _, vectors in parts])

    values, vectors = divide(np.asarray(a, float))
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
