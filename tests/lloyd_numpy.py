"""A small NumPy Lloyd loop that the tests check the Spark fits against.

It follows the same rules as the Spark fit: ties to the lowest cluster id,
empty clusters dropped for good, 'all' / 'any' stop rules, passes counted
including the stopping one, final sizes from one more assignment.
"""

from __future__ import annotations

import hashlib

import numpy as np


def md5_order(ids, seed: int = 42):
    """Indices of ``ids`` sorted by md5 of '<seed>:<id>', ties by id."""
    keys = [(hashlib.md5(f"{seed}:{i}".encode()).hexdigest(), i, n) for n, i in enumerate(ids)]
    return [n for _, _, n in sorted(keys)]


def nearest(x: np.ndarray, cids: list[int], cents: np.ndarray):
    d = np.sqrt(((x[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2))
    j = d.argmin(axis=1)
    return np.asarray(cids)[j], d[np.arange(len(x)), j]


def lloyd(x: np.ndarray, init: dict[int, np.ndarray], max_iter: int, tol: float = 1e-9, stop: str = "all"):
    cents = {c: np.asarray(v, dtype=float) for c, v in init.items()}
    it, converged = 0, False
    while it < max_iter:
        it += 1
        ids = sorted(cents)
        lab, _ = nearest(x, ids, np.array([cents[c] for c in ids]))
        new, shifts = {}, []
        for c in ids:
            m = lab == c
            if m.any():
                new[c] = x[m].mean(axis=0)
                shifts.append(float(np.sqrt(((new[c] - cents[c]) ** 2).sum())))
        cents = new
        test = max(shifts) if stop == "all" else min(shifts)
        if test < tol:
            converged = True
            break
    ids = sorted(cents)
    lab, dist = nearest(x, ids, np.array([cents[c] for c in ids]))
    sizes = {c: int((lab == c).sum()) for c in ids}
    return cents, sizes, it, converged, lab, dist
