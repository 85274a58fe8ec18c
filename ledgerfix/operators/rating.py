"""Imputing the single rating class from the average default probability.

The model is a monotone step function: the best non-decreasing assignment
of classes to PD_MEDIA intervals. Interval edges are approximate quantiles
of PD_MEDIA (a bounded number of candidates); the rows are counted per
(interval, class) with one distributed aggregation, and only that small
count table reaches the Spark driver, where a dynamic program picks the
assignment with the fewest training errors. Prediction is a JVM-side bucket
lookup, so scoring every customer row is a plain projection.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of candidate interval edges taken from the PD_MEDIA distribution.
CANDIDATE_EDGES = 1000


@dataclass(frozen=True)
class RatingModel:
    edges: list[float]
    bucket_labels: list[str]

    def predict(self, df: DataFrame, pd_col: str = "PD_MEDIA", out_col: str = "predicted_class") -> DataFrame:
        splits = [-float("inf")] + self.edges + [float("inf")]
        buck = Bucketizer(splits=splits, inputCol="__pd", outputCol="__bucket", handleInvalid="keep")
        scored = buck.transform(df.withColumn("__pd", F.col(pd_col).cast("double")))
        labels = F.array(*[F.lit(lab) for lab in self.bucket_labels])
        return scored.withColumn(out_col, F.element_at(labels, F.col("__bucket").cast("int") + 1)).drop(
            "__pd", "__bucket"
        )


def fit_rating_model(training: DataFrame, pd_col: str = "PD_MEDIA", label_col: str = "CLASSE_UNICA_RATING",
                     candidates: int = CANDIDATE_EDGES) -> RatingModel:
    """Fits the monotone PD -> class step function on labelled rows."""
    rows = training.where(F.col(pd_col).isNotNull() & F.col(label_col).isNotNull())
    probs = [i / candidates for i in range(1, candidates)]
    qs = rows.agg(F.percentile_approx(F.col(pd_col).cast("double"), probs, 10 * candidates)).first()[0] or []
    edges = sorted(set(float(q) for q in qs)) or [0.0]  # a bucketizer needs one edge at least
    splits = [-float("inf")] + edges + [float("inf")]
    buck = Bucketizer(splits=splits, inputCol="__pd", outputCol="__bucket")
    counted = (
        buck.transform(rows.select(F.col(pd_col).cast("double").alias("__pd"), F.col(label_col).alias("label")))
        .groupBy("__bucket", "label").count()
        .collect()
    )
    labels = sorted({r["label"] for r in counted})
    if not labels:
        return RatingModel(edges, [None] * (len(edges) + 1))
    index = {lab: i for i, lab in enumerate(labels)}
    n_buckets = len(edges) + 1
    counts = np.zeros((n_buckets, len(labels)), dtype=np.int64)
    for r in counted:
        counts[int(r["__bucket"]), index[r["label"]]] += r["count"]
    assignment = _best_monotone_assignment(counts)
    return RatingModel(edges, [labels[a] for a in assignment])


def _best_monotone_assignment(counts: np.ndarray) -> list[int]:
    """Non-decreasing class per bucket that keeps the most training rows right."""
    n_b, n_l = counts.shape
    cost = counts.sum(axis=1, keepdims=True) - counts
    dp = np.zeros((n_b, n_l))
    back = np.zeros((n_b, n_l), dtype=np.int64)
    dp[0] = cost[0]
    for b in range(1, n_b):
        best = np.minimum.accumulate(dp[b - 1])
        arg = np.zeros(n_l, dtype=np.int64)
        for lab in range(1, n_l):
            arg[lab] = arg[lab - 1] if dp[b - 1][arg[lab - 1]] <= dp[b - 1][lab] else lab
        dp[b] = cost[b] + best
        back[b] = arg
    out = [int(np.argmin(dp[-1]))]
    for b in range(n_b - 1, 0, -1):
        out.append(int(back[b][out[-1]]))
    return out[::-1]


def impute_rating_class(customers: DataFrame) -> DataFrame:
    """Every customer row with a PD_MEDIA, with the class the model predicts."""
    model = fit_rating_model(customers)
    rows = customers.where(F.col("PD_MEDIA").isNotNull()).select("BANCA", "NDG", "PERIODO_RIF", "PD_MEDIA")
    return model.predict(rows)
