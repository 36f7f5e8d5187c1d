"""SetSketch: registers holding exponentially spaced, truncated minima.

Every element of a set sends a stream of points in time to random registers;
a register keeps its earliest point t as the integer floor(1 - log_b t), cut
off at 0 and 255.  Two sketches merge by the registers' maximum.  Registers of
two sets agree with a probability close to the sets' Jaccard similarity, and
how many agree, lead or trail gives its likelihood.
"""

from __future__ import annotations

import numpy as np

from lendwise.llm.shingles import mix

BASE = 1.09
#: Added to every register so that sets of one element stay above zero.
_SHIFT = 1 + int(np.log(50) / np.log(BASE))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def registers(hashes: np.ndarray, sizes: np.ndarray, m: int) -> np.ndarray:
    """A row of ``m`` registers (uint8) for each set; empty sets get zeros.

    ``hashes`` holds the distinct elements of one set after the other.  Points
    are drawn in order of time and only up to a horizon by which most sets
    have filled all registers; the others go on with a later horizon, so the
    result does not depend on it.
    """
    out = np.zeros((len(sizes), m), np.uint8)
    ends = np.cumsum(sizes)
    todo = np.flatnonzero(sizes)
    spread = np.log(m) + 3.0
    while len(todo):
        owner = np.repeat(np.arange(len(todo)), sizes[todo])
        own = np.concatenate([hashes[ends[i] - sizes[i] : ends[i]] for i in todo])
        earliest = _earliest(own, owner, spread / sizes[todo], m)
        full = np.isfinite(earliest).all(axis=1)
        levels = np.floor(1 - np.log(earliest[full]) / np.log(BASE)) + _SHIFT
        out[todo[full]] = np.clip(levels, 0, 255)
        todo = todo[~full]
        spread *= 2
    return out


def _earliest(state: np.ndarray, owner: np.ndarray, horizon: np.ndarray, m: int) -> np.ndarray:
    """Each register's earliest point, infinite where none is in the horizon.

    Draws one point for each element at a time, or several when few elements
    are left; a running sum adds them in the same order either way.
    """
    earliest = np.full(len(horizon) * m, np.inf)
    time = np.zeros(len(state))
    while len(state):
        steps = np.arange(1, max(1, 8192 // len(state)) + 1, dtype=np.uint64) * _STEP
        drawn = mix(state[:, None] + steps)
        waits = np.log(((drawn >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / -m
        times = np.cumsum(np.column_stack([time, waits]), axis=1)[:, 1:]
        live = times < horizon[owner][:, None]
        register = (mix(drawn[live] ^ _STEP) % np.uint64(m)).astype(np.int64)
        np.minimum.at(earliest, np.broadcast_to((owner * m)[:, None], live.shape)[live] + register, times[live])
        on = live[:, -1]
        state, owner, time = state[on] + steps[-1], owner[on], times[on, -1]
    return earliest.reshape(len(horizon), m)


def band_keys(sketches: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` registers, band number included."""
    n, m = sketches.shape
    bands = m // rows
    values = sketches[:, : bands * rows].reshape(n, bands, rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64) * _STEP, (n, bands))
    for i in range(rows):
        keys = mix(keys * _STEP + values[:, :, i])
    return keys.view(np.int64)


def likely_similar(sketches: np.ndarray, sizes: np.ndarray, pairs: np.ndarray, similarity: float) -> np.ndarray:
    """Which of ``pairs`` (a symmetric matrix) may reach ``similarity``.

    The most likely Jaccard similarity, given the set sizes and how many
    registers lead, trail and agree, must reach ``similarity`` less four
    standard errors.  The likelihood has one peak, so it lies above that bound
    if the likelihood rises there.  The sizes alone rule out other pairs.
    """
    n, m = sketches.shape
    least = max(0.0, similarity - 4 * np.sqrt(similarity * (1 - similarity) / m))
    ratio = np.minimum.outer(sizes, sizes) / np.maximum.outer(sizes, sizes)
    a, b = np.nonzero(np.triu(pairs & (ratio >= similarity - 1e-9), 1))
    result = np.zeros((n, n), bool)
    for start in range(0, len(a), 1 << 14):
        i, j = a[start : start + (1 << 14)], b[start : start + (1 << 14)]
        leads = (sketches[i] > sketches[j]).sum(axis=1)
        trails = (sketches[i] < sketches[j]).sum(axis=1)
        u = sizes[i] / (sizes[i] + sizes[j])
        rises = _fit(least + 1e-4, u, leads, trails, m) >= _fit(least, u, leads, trails, m)
        result[i[rises], j[rises]] = True
    return result | result.T


def _fit(jaccard: float, u: np.ndarray, leads: np.ndarray, trails: np.ndarray, m: int) -> np.ndarray:
    """Log-likelihood of a similarity, ``u`` being the first set's share of
    both sets' sizes."""
    lead, trail = _ahead(u - (1 - u) * jaccard), _ahead(1 - u - u * jaccard)
    return leads * np.log(lead) + trails * np.log(trail) + (m - leads - trails) * np.log(np.maximum(1 - lead - trail, 1e-12))


def _ahead(x: np.ndarray) -> np.ndarray:
    """Probability that a register leads, for the share ``x`` of points."""
    return np.maximum(-np.log(1 - np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-12)
