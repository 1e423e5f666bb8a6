"""What the trained text scores share: a bounded training sample and the
calibration that turns a measured value into a probability."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Scores from here on count as label 1.  The curves are fitted as if this
# share of the texts had label 1, so that at the cut both labels are equally
# well supported.
CUT = 0.7


def training_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Texts of at most ``per_class`` labelled documents of each class.

    Returns (text, label).  The rows are picked by a hash of doc_id, so the
    sample is the same on every run and does not follow the order of ids.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label"))
    picked = [known.where(f"label = {c}").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    # At most 2 * per_class rows of two numbers.
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked[0].union(picked[1])), "doc_id").select("text", "label")


def fit_logistic(values: np.ndarray, labels: np.ndarray, share: float = CUT) -> tuple[float, float]:
    """Slope and intercept of a logistic curve through labelled values.

    The classes weigh as if ``share`` of the values had label 1.  A small
    penalty keeps the slope finite when a threshold separates the classes.
    Without both classes the curve is flat at one half.
    """
    if len(set(labels.tolist())) < 2:
        return 0.0, 0.0
    centre, scale = values.mean(), values.std() or 1.0
    x = np.column_stack([(values - centre) / scale, np.ones(len(values))])
    weight = np.where(labels == 1, share / labels.mean(), (1 - share) / (1 - labels.mean()))
    beta = np.zeros(2)
    penalty = np.diag([1e-3, 1e-6]) * len(values)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (labels - p)) - penalty @ beta
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty, gradient)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0] / scale), float(beta[1] - beta[0] * centre / scale)


def logistic(values: np.ndarray, curve: tuple[float, float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(curve[0] * values + curve[1], -30, 30)))
