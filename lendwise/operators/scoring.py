"""Scoring loan records with published scorecards.

A scorecard is ten weights in feature order with no intercept; the score is
p = 1 / (1 + exp(-w.x)), the probability that the loan is good.

Scorecards are small (ten numbers each), so all of them travel as one array
constant: the plan stays the same size however many there are, and every
record meets every scorecard without a join.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.losses import sigmoid
from lendwise.spec import FEATURES, FILE, KEY


def load_scorecards(weights: DataFrame, features: Sequence[str] = FEATURES) -> dict[int, list[float]]:
    """Read scorecard weights as {model_id: ten weights in feature order}.

    Rows equal in (model_id, position) are copies, so one of each is used.
    A position a scorecard lacks has weight 0.
    """
    position = F.when(F.col("position").between(0, len(features) - 1), F.col("position"))
    rows = weights.groupBy("model_id", position.alias("position")).agg(F.first("weight").alias("weight")).collect()
    cards: dict[int, list[float]] = {int(r["model_id"]): [0.0] * len(features) for r in rows}
    for r in rows:
        if r["position"] is not None:
            cards[int(r["model_id"])][int(r["position"])] = float(r["weight"])
    return dict(sorted(cards.items()))


def one_per_file(examples: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """One example per (listing, file): exact repeats collapse, and differing
    rows of one listing in one file keep the greatest feature tuple, so the
    choice never depends on row order.  A partial aggregation, skew-proof."""
    best = examples.groupBy(KEY, FILE).agg(F.max(F.struct(*[F.col(f) for f in features])).alias("_x"))
    return best.select(KEY, FILE, *[F.col(f"_x.{f}").alias(f) for f in features])


def score_all(
    examples: DataFrame,
    cards: Mapping[int, Sequence[float]],
    features: Sequence[str] = FEATURES,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """One row per input row and scorecard: ``keep`` columns, model_id, p.

    ``keep`` defaults to every non-feature column of ``examples``.
    """
    if keep is None:
        keep = [c for c in examples.columns if c not in set(features)]
    listed = json.dumps([{"model_id": m, "_w": [float(w) for w in card]} for m, card in cards.items()])
    every = F.from_json(F.lit(listed), "array<struct<model_id:bigint,_w:array<double>>>")
    paired = examples.select(*keep, F.struct(*features).alias("_x"), F.inline(every))
    margin = sum((F.col("_w")[i] * F.col(f"_x.{f}") for i, f in enumerate(features[1:], 1)), F.col("_w")[0] * F.col(f"_x.{features[0]}"))
    return paired.select(*keep, "model_id", sigmoid(margin).alias("p"))


def score_reasons(
    examples: DataFrame, cards: Mapping[int, Sequence[float]], means: Sequence[float], k: int = 4, features: Sequence[str] = FEATURES,
    keep: Sequence[str] = (KEY, FILE),
) -> DataFrame:
    """Per row and scorecard, the up to ``k`` features that lower the score most
    against a loan with mean features: rank, feature and contribution (weight
    times distance from the mean), ties to the earlier feature.

    The ranking is a sort of ten values within each row; no row moves.
    """
    listed = json.dumps([{"model_id": m, "_w": [float(w) for w in card]} for m, card in cards.items()])
    every = F.from_json(F.lit(listed), "array<struct<model_id:bigint,_w:array<double>>>")
    paired = examples.select(*keep, F.array(*[F.col(f) - F.lit(float(mean)) for f, mean in zip(features, means, strict=True)]).alias("_d"), F.inline(every))
    parts = F.transform("_d", lambda d, i: F.struct((F.get("_w", i) * d).alias("contribution"), i.alias("position")))
    lowest = F.slice(F.array_sort(F.filter(parts, lambda part: part["contribution"] < 0)), 1, k)
    names = F.array(*[F.lit(f) for f in features])
    return paired.select(*keep, "model_id", F.posexplode(lowest).alias("_i", "_part")).select(
        *keep, "model_id", (F.col("_i") + 1).alias("rank"), F.get(names, F.col("_part.position")).alias("feature"), "_part.contribution"
    )
