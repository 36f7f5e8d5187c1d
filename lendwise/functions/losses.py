"""Probability and loss expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendwise.spec import LOG_LOSS_EPS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sigmoid(margin: Column) -> Column:
    """1 / (1 + exp(-m))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def linear_margin(weights: Sequence[float], features: Sequence[str | Column]) -> Column:
    """Sum of weight times feature, with no intercept."""
    terms = [F.lit(float(w)) * _col(f) for w, f in zip(weights, features, strict=True)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def clipped_log_loss(p: str | Column, label: str | Column, eps: float = LOG_LOSS_EPS) -> Column:
    """Binary cross-entropy, natural log, with p clipped to [eps, 1 - eps].

    Null when p or the label is null.  Clipping keeps a score of exactly 0 or
    1 finite, so a mean over rows never silently drops or overflows.
    """
    p, y = _col(p), _col(label)
    q = F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))
    loss = -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))
    return F.when(p.isNotNull() & y.isNotNull(), loss)
