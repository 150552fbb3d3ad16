"""Leading eigenvectors of a symmetric matrix by dividing its spectrum.

The polar factor U of A - s I has the eigenvectors of A and the signs of its shifted
eigenvalues, so (U + I) / 2 projects on the space that belongs to eigenvalues above s.
A basis of that space and one of its complement split A into two smaller matrices; this
repeats until single eigenvectors are left. The polar factor comes from the dynamically
weighted Halley iteration in its QR form, which needs no inverse and is stable.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix that is not singular."""
    n = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    low = min(1.0, 0.9 / np.linalg.norm(np.linalg.inv(x)))  # no more than the smallest singular value
    while True:
        square = low * low
        root = np.cbrt(4 * (1 - square) / square ** 2)
        a = np.sqrt(1 + root) + 0.5 * np.sqrt(8 - 4 * root + 8 * (2 - square) / (square * np.sqrt(1 + root)))
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))
        after = b / c * x + (a - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        after = (after + after.T) / 2
        moved = np.linalg.norm(after - x)
        x, low = after, min(1.0, low * (a + b * square) / (1 + c * square))
        if moved < np.cbrt(_EPS) and 1 - low < 10 * _EPS:  # cubic convergence: the next step would change nothing
            return x


def _split(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of two invariant spaces, that of the larger eigenvalues first; None if all eigenvalues are equal."""
    n = len(matrix)
    middle = np.trace(matrix) / n
    spread = np.linalg.norm(matrix - middle * np.eye(n))
    if spread <= 4 * n * _EPS * np.linalg.norm(matrix):
        return None
    best = None
    # The mean lies strictly inside the spectrum. Other shifts serve if an eigenvalue lies on it.
    for shift in middle + spread / n * np.array([0, 0.11, -0.13, 0.29, -0.31, 0.47, -0.53]):
        shifted = matrix - shift * np.eye(n)
        if 1 / np.linalg.cond(shifted, 1) < 1e3 * _EPS:
            continue
        projector = (polar_factor(shifted) + np.eye(n)) / 2
        rank = round(np.trace(projector))
        if not 0 < rank < n:
            continue
        # A generic start spans the space; the second pass removes what rounding left.
        start = np.linalg.qr(np.random.default_rng(n).standard_normal((n, n)))[0][:, :rank]
        inside = np.linalg.qr(projector @ np.linalg.qr(projector @ start)[0])[0]
        whole = np.linalg.qr(np.hstack([inside, np.eye(n)]))[0][:, :n]
        inside, outside = whole[:, :rank], whole[:, rank:]
        error = np.linalg.norm(outside.T @ matrix @ inside)
        if best is None or error < best[0]:
            best = error, inside, outside
        if error <= 10 * n * _EPS * np.linalg.norm(matrix):
            break
    if best is None:
        raise ArithmeticError("no shift separates the eigenvalues; the matrix may hold values that are not finite")
    return best[1:]


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    values, vectors = _components((matrix + matrix.T) / 2, count)
    order = np.argsort(-values, kind="stable")[:count]
    return values[order], vectors[:, order]


def _components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    n = len(matrix)
    halves = _split(matrix) if n > 1 else None
    if halves is None:  # one direction, or directions that are all alike
        return np.diag(matrix).copy(), np.eye(n)
    values, vectors = [], []
    for basis in halves:
        if count > 0:  # the lower half matters only as far as the upper one is too small
            inner = basis.T @ matrix @ basis
            below, directions = _components((inner + inner.T) / 2, count)
            values.append(below)
            vectors.append(basis @ directions)
            count -= basis.shape[1]
    return np.concatenate(values), np.hstack(vectors)
