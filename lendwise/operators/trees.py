"""A boosted-trees challenger to the scorecards, which can learn thresholds and
interactions that ten weights cannot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.spec import DEFAULT_SEED, FEATURES


def _assembled(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="_features").transform(rows)


def fit_trees(
    rows: DataFrame, features: Sequence[str] = FEATURES, trees: int = 30, depth: int = 3, step: float = 0.2, seed: int = DEFAULT_SEED
) -> GBTClassificationModel:
    """Fit on the rows whose ``split`` is train; those of the validation split, if
    any, tell after how many trees to stop.  Other rows are never read.

    Each level of a tree is one pass that sends histograms of the features, whose
    size does not depend on the rows, to the driver.
    """
    used = _assembled(rows.where("split IN ('train', 'validation')"), features)
    used = used.select("label", "_features", (F.col("split") == "validation").alias("_held"))
    learner = GBTClassifier(
        featuresCol="_features", labelCol="label", maxIter=trees, maxDepth=depth, stepSize=step, maxBins=128, minInstancesPerNode=20,
        validationTol=0.0, seed=seed,
    )
    if used.where("_held").isEmpty():
        return learner.fit(used)
    return learner.setValidationIndicatorCol("_held").fit(used)


def score_with_trees(rows: DataFrame, model: GBTClassificationModel, name: str = "p", features: Sequence[str] = FEATURES) -> DataFrame:
    """``rows`` with the probability that the loan is good as column ``name``."""
    scored = model.setProbabilityCol("_both").setRawPredictionCol("").setPredictionCol("").transform(_assembled(rows, features))
    return scored.withColumn(name, vector_to_array("_both")[1]).drop("_features", "_both")
