"""Singular values and right singular vectors of a small square matrix, to high relative accuracy.

The matrix is reduced to an upper bidiagonal one by Householder reflections.  Differential
quotient-difference steps with shifts (dqds) give its singular values without subtractions
that cancel, and a twisted factorisation gives each value's vector directly.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector of the reflection that maps ``x`` onto its first axis; zero if ``x`` lies there already."""
    v = x.copy()
    norm = np.linalg.norm(x)
    if norm == 0 or not np.any(x[1:]):
        return np.zeros_like(x)
    v[0] += np.copysign(norm, x[0])
    return v / np.linalg.norm(v)


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor ``v`` with ``matrix @ v`` equal to a rotated bidiagonal matrix."""
    a = np.array(matrix, float)
    size = len(a)
    right = np.eye(size)
    for k in range(size - 1):
        u = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        w = _reflector(a[k, k + 1 :])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ w, w)
        right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _dqds(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]] | None:
    """One step: the arrays of the matrix whose squared singular values are less by ``shift``, and its pivots.

    None if ``shift`` exceeds the smallest squared singular value.
    """
    d = q[0] - shift
    next_q, next_e, pivots = [], [], [d]
    for above, below in zip(e, q[1:]):
        if d < 0:
            return None
        total = d + above
        ratio = below / total if total else 0.0
        next_q.append(total)
        next_e.append(above * ratio)
        d = d * ratio - shift if total else below - shift
        pivots.append(d)
    return None if d < 0 else (next_q + [d], next_e, pivots)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, in falling order."""
    found: list[float] = []
    parts = [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while parts:
        q, e, done = parts.pop()
        while q:
            # A negligible coupling splits the matrix in two, the last one settles a value.
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= (4 * _EPS) ** 2 * (done + min(q[i], q[i + 1]))), None)
            if len(q) == 1 or cut == len(e) - 1:
                found.append(done + q[-1])
                q, e = q[:-1], e[:-1]
                continue
            if cut is not None:
                parts.append((q[: cut + 1], e[:cut], done))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            # The pivots of an unshifted step bound the smallest value from below.
            step = _dqds(q, e, 0.0)
            q, e, pivots = step
            if min(pivots) > 0:
                shift = 1 / sum(1 / d for d in pivots)
                while shift > _EPS * min(pivots):
                    if (step := _dqds(q, e, shift)) is not None:
                        q, e, _ = step
                        done += shift
                        break
                    shift *= 0.5
    return np.array(sorted(found, reverse=True))


def _twisted_vectors(diagonal: np.ndarray, above: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multipliers of the factorisations of ``b.T @ b - value`` from the top and from the bottom, and the twists' pivots."""
    size = len(diagonal)
    tiny = max(_EPS**2 * (value + float(np.max(diagonal**2, initial=0.0))), np.finfo(float).tiny)
    pivots, lower = diagonal**2, above**2
    down, up = np.zeros(size), np.zeros(size)
    s = np.empty(size)
    s[0] = -value
    for i in range(size - 1):
        total = s[i] + pivots[i]
        total = total if abs(total) > tiny else -tiny
        down[i] = diagonal[i] * above[i] / total
        s[i + 1] = lower[i] * s[i] / total - value
    p = np.empty(size)
    p[-1] = pivots[-1] - value
    for i in range(size - 2, -1, -1):
        total = lower[i] + p[i + 1]
        total = total if abs(total) > tiny else -tiny
        up[i] = diagonal[i] * above[i] / total
        p[i] = pivots[i] * p[i + 1] / total - value
    return down, up, s + p + value


def _vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors of an upper bidiagonal matrix, one column per squared singular value."""
    size = len(diagonal)
    out = np.zeros((size, len(values)))
    zero = (16 * _EPS) ** 2 * size * float(values.max(initial=0.0))
    for j, value in enumerate(values):
        down, up, twist = _twisted_vectors(diagonal, above, value)
        # Vectors of values this close to the last ones have to be kept apart from them.
        near = [i for i in range(j) if values[i] - value <= 1e-6 * value or values[i] <= zero]
        best, left = np.zeros(size), 0.0
        for at in np.argsort(np.abs(twist))[: len(near) + 1]:
            z = np.zeros(size)
            z[at] = 1.0
            for i in range(at - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(at, size - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= out[:, near] @ (out[:, near].T @ z)
            norm = np.linalg.norm(z)
            if norm > left:
                best, left = z / norm, norm
            if left > 0.1:
                break
        out[:, j] = best
    return out


def right_singular(matrix: np.ndarray, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of a square matrix, falling, and their right vectors as columns.

    At most ``most`` of them, and none that rounding can't tell from zero.
    """
    diagonal, above, right = bidiagonalise(matrix)
    values = squared_singular_values(diagonal, above)
    known = values > (1000 * _EPS * len(matrix)) ** 2 * values[:1].sum()
    values = values[known][:most]
    return values, right @ _vectors(diagonal, above, values)
