"""Document quality: a text classifier combined with what its site is like.

The classifier compares a text's words, word pairs and word shapes with those of
labelled texts.  Its evidence on each document is pooled by host and by path.  A
host's good share shrinks toward the corpus's, a path's toward its host's, the
more so the fewer documents they have and the less such groups differ
(empirical Bayes).  A document's odds are the classifier's, moved by how much
its path's share departs from the corpus's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.shingles import mix, text_slices, word_hashes
from lendwise.llm.storage import settle, small_side
from lendwise.operators.joins import join_on_groups

#: Labelled documents that the classifier is fitted on, at most.
TRAINING_ROWS = 20_000
#: What a text is compared by: its words, pairs of neighbours, and word shapes.
KINDS = 3
#: Hash buckets of each kind.
BUCKETS = 1 << 15
#: Share of a class's texts that is added to every bucket, so that rare ones say little.
SMOOTHING = 1e-4
FEATURES = KINDS + 3
#: A text of so many words is trusted half as far as a long one.
FEW_WORDS = 4
#: Features that hardly vary among the labelled texts are not stretched beyond this.
LEAST_SCALE = 0.05

# Capitals, other letters and digits each look alike in a word's shape; white
# space and the ASCII symbols stand for themselves.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[65:91] = 1
_SHAPE[97:123] = 2
_SHAPE[128:] = 2
_SHAPE[48:58] = 3


@dataclass(frozen=True)
class Classifier:
    """Logistic regression on :func:`text_features`; weights include the intercept."""

    evidence: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        features, trust = text_features(texts, self.evidence)
        odds = np.clip(_scaled(features, trust, self.centre, self.scale) @ self.weights[1:] + self.weights[0], -12, 12)
        return np.where(trust > 0, odds, 0.0)  # a blank text says nothing


def _scaled(features: np.ndarray, trust: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.clip((features - centre) / scale, -8, 8) * trust[:, None]


def _buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, a bucket per kind and word, and how many words each text has."""
    words, counts = word_hashes(data, offsets)
    shapes = _SHAPE[data]
    fresh = np.append(True, shapes[1:] != shapes[:-1])[: len(data)]
    fresh[offsets[:-1][offsets[:-1] < len(data)]] = True
    shape_words, _ = word_hashes(shapes[fresh], np.concatenate([[0], np.cumsum(fresh)])[offsets])
    before = np.roll(words, 1)
    before[(np.cumsum(counts) - counts)[counts > 0]] = 0  # a text's first word has none before it
    kinds = np.stack([words, mix(words + mix(before)), shape_words])
    return words, (kinds % np.uint64(BUCKETS)).astype(np.int64), counts


def text_features(texts: pa.Array, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of ``FEATURES`` numbers per text, and how far to trust it: from 0 for
    a text without words to nearly 1 for one of many.

    They are the mean evidence of its words, pairs and shapes, and how much it
    repeats itself.  None grows with a text's length, so a small part of a text
    that looks unlike the rest says little.  Null counts as empty.
    """
    out, trust = np.zeros((len(texts), FEATURES)), np.zeros(len(texts))
    for first, data, offsets in text_slices(texts):
        words, buckets, counts = _buckets(data, offsets)
        sums = np.concatenate([np.zeros((KINDS, 1)), np.cumsum(np.take_along_axis(evidence, buckets, axis=1), axis=1)], axis=1)
        end = 0
        for i, count in enumerate(counts.tolist()):
            if count == 0:
                continue
            own = words[end : end + count]
            runs = np.unique(own, return_counts=True)[1]
            repeated = np.count_nonzero(own[1:] == own[:-1]) / count
            means = (sums[:, end + count] - sums[:, end]) / count
            variety = np.log(len(runs)) / np.log(count) if count > 1 else 1.0
            out[first + i] = [*means, variety, (runs.max() - 1) / count, repeated]
            trust[first + i] = count / (count + FEW_WORDS)
            end += count
    return out, trust


def _class_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How much of the texts (label, text) of a task lies in each bucket, every
    text counting as one, by label and kind."""
    shares = np.zeros((2, KINDS, BUCKETS))
    for batch in batches:
        labels = batch.column(0).to_pylist()
        for first, data, offsets in text_slices(batch.column(1)):
            _, buckets, counts = _buckets(data, offsets)
            end = 0
            for i, count in enumerate(counts.tolist()):
                for kind in range(KINDS if count else 0):
                    np.add.at(shares[labels[first + i], kind], buckets[kind, end : end + count], 1 / count)
                end += count
    place = np.flatnonzero(shares)
    yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(shares.ravel()[place])], names=["place", "share"])


def fit_classifier(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id", label_col: str = "quality") -> Classifier:
    """Fit on at most ``TRAINING_ROWS`` labelled documents, by hash of their id.

    Half of them give the evidence of each bucket, the other half the weights.
    Labels other than 0 and 1 are left out.  Without labels of both kinds in both
    halves the classifier finds every document as likely good as not.
    """
    chosen = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64(id_col), id_col).limit(TRAINING_ROWS).select(F.col(id_col).alias("labelled"), "label")
    joined = docs.select(id_col, F.col(text_col).alias("body")).join(F.broadcast(chosen), F.col(id_col) == F.col("labelled"))
    half = F.pmod(F.xxhash64("labelled", F.lit("half")), F.lit(2)).alias("half")
    texts = settle(joined.select("labelled", "label", "body", half), "quality")
    counts = {(row["half"], row["label"]): row["count"] for row in texts.groupBy("half", "label").count().collect()}
    evidence = np.zeros((KINDS, BUCKETS))
    if len(counts) < 4:
        return Classifier(evidence, np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES + 1))
    in_tasks = texts.where("half = 0").select("label", "body").mapInArrow(_class_shares, "place bigint, share double")
    summed = in_tasks.groupBy("place").agg(F.sum("share").alias("share")).toArrow()
    shares = np.zeros(2 * KINDS * BUCKETS)
    shares[summed["place"].to_numpy()] = summed["share"].to_numpy()
    bad, good = (own / counts[0, label] + SMOOTHING for label, own in enumerate(shares.reshape(2, KINDS, BUCKETS)))
    evidence = np.log(good / bad).round(6)  # sums may differ in their last digits between runs
    features = F.arrow_udf(lambda texts: pa.array(list(np.column_stack(text_features(texts, evidence))), pa.list_(pa.float64())), "array<double>")
    rows = texts.where("half = 1").select("labelled", "label", features(F.col("body")).alias("x")).collect()
    rows.sort(key=lambda row: (row["labelled"], row["x"]))
    x, y = np.array([row["x"] for row in rows]), np.array([row["label"] for row in rows], float)
    return Classifier(evidence, *_fitted(x[:, :-1], x[:, -1], y))


def _fitted(x: np.ndarray, trust: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centre, scale and weights of a ridge-penalised logistic regression."""
    centre, scale = x.mean(axis=0), np.maximum(x.std(axis=0), LEAST_SCALE)
    inputs = np.column_stack([np.ones(len(x)), _scaled(x, trust, centre, scale)])
    weights, ridge = np.zeros(FEATURES + 1), np.diag([0.0] + [1.0] * FEATURES)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        step = np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + ridge + 1e-9 * np.eye(FEATURES + 1), inputs.T @ (y - p) - ridge @ weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return centre, scale, weights


def score_quality(docs: DataFrame, classifier: Classifier, host_col: str, path_col: str, text_col: str = "text", into: str = "quality") -> DataFrame:
    """``docs`` with a struct of good shares and probabilities as ``into``.

    ``host_col`` names where a document is from, and ``path_col`` a part of that
    place: the first folder of its address, say, or where documents have none,
    another column that divides a host, such as the language.

    Fields: ``document`` (the classifier's probability), ``host`` and ``path``
    (the groups' shrunken shares of good documents), ``probability`` (all
    combined) and ``keep`` (it is at least a half, or there is nothing to
    judge: a null or blank text is kept only if its path is mostly good).
    Null hosts and paths are groups of their own.  An existing column of that
    name is replaced.
    """

    @F.arrow_udf("double")
    def log_odds(texts: pa.Array) -> pa.Array:
        return pa.array(classifier.log_odds(texts))

    def chance(odds):
        return 1 / (1 + F.exp(-odds))

    sites = docs.select(F.col(host_col).alias("site_host"), F.col(path_col).alias("site_path"), log_odds(F.col(text_col)).alias("odds"))
    paths = settle(sites.groupBy("site_host", "site_path").agg(F.count("*").alias("n"), F.sum(chance(F.col("odds"))).alias("good")), "quality")
    hosts = paths.groupBy("site_host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    n, good, groups = hosts.agg(F.sum("host_n"), F.sum("host_good"), F.count("*")).first()
    share = min(max((good or 0.0) / (n or 1), 1e-3), 1 - 1e-3)
    hosts = hosts.withColumn("host_share", _shrunken(hosts, "host_good", "host_n", F.lit(share), share))
    paths = join_on_groups(paths, hosts.select("site_host", "host_share"), ["site_host"])
    paths = paths.withColumn("path_share", _shrunken(paths, "good", "n", F.col("host_share"), share))
    paths = settle(paths.select("site_host", "site_path", "host_share", "path_share"), "quality")
    known = small_side(paths)
    shift = F.log(known["path_share"] / (1 - known["path_share"])) - float(np.log(share / (1 - share)))
    kept = [docs[c] for c in docs.columns if c != into]
    own_odds = "_odds"
    while own_odds in docs.columns:
        own_odds += "_"
    # Spark repeats a deterministic function in a filter on what follows from it.
    scored = docs.withColumn(own_odds, log_odds.asNondeterministic()(F.col(text_col)))
    joined = scored.join(known, scored[host_col].eqNullSafe(known["site_host"]) & scored[path_col].eqNullSafe(known["site_path"]))
    probability = chance(F.col(own_odds) + shift)
    struct = F.struct(
        chance(F.col(own_odds)).alias("document"), known["host_share"].alias("host"), known["path_share"].alias("path"),
        probability.alias("probability"), (probability >= 0.5).alias("keep"),
    )
    return joined.select(*kept, struct.alias(into))


def _shrunken(groups: DataFrame, good: str, n: str, toward, share: float):
    """Posterior mean of each group's good share under a beta prior.

    The prior's weight follows from how much the groups' shares vary beyond
    what chance alone explains (method of moments), within 2 and 10,000.
    """
    spread = groups.agg(
        F.sum(F.col(n) * F.pow(F.col(good) / F.col(n) - share, 2)) / F.sum(n) - share * (1 - share) * F.count("*") / F.sum(n)
    ).first()[0]
    weight = min(max(share * (1 - share) / max(spread or 0.0, 1e-9) - 1, 2.0), 10_000.0)
    return (F.col(good) + weight * toward) / (F.col(n) + weight)
