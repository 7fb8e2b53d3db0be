"""Bounded sampling and an L-BFGS optimiser for fitting small linear models."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from linkloom.llm.columns import sanitise_text
from linkloom.operators.placement import choose_join_strategy

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def bounded_sample(df: DataFrame, key_col: str, size: int) -> DataFrame:
    """Sample the rows with the ``size`` smallest distinct key hashes. Deterministic across runs and partitionings."""
    smallest_hashes = (
        df.select(xxhash64(key_col).alias("draw"))
        .distinct()
        .orderBy("draw")
        .limit(size)
    )
    return df.where(
        xxhash64(key_col) <= lit(smallest_hashes.agg(F.max("draw")).first()[0])
    )


def sample_labelled_texts(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Return ``(example, text, label)`` for at most ``size`` documents that have ``(doc_id, label)`` rows.

    Labels are 0 or 1. Null labels, null ids and documents with conflicting labels are excluded.
    If an id has several texts, the minimum is used. ``example`` is a hash shared by exact duplicates.
    """
    consistent_labels = (
        labels.where(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.min("label").cast("int").alias("label"),
            F.max("label").cast("int").alias("highest"),
        )
        .where(col("label") == col("highest"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    texts = docs.select("doc_id", "text").join(
        choose_join_strategy(size)(bounded_sample(consistent_labels, "doc_id", size)),
        "doc_id",
    )
    return (
        texts.groupBy("doc_id", "label")
        .agg(F.min(sanitise_text()).alias("text"))
        .select(xxhash64("text", "label").alias("example"), "text", "label")
        .distinct()
        .repartition(docs.sparkSession.sparkContext.defaultParallelism, "example")
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def logistic_loss(
    log_odds: np.ndarray, labels: np.ndarray, weights: np.ndarray | float = 1.0
):
    """Return the weighted negative log-likelihood of the labels and its gradient with respect to the log-odds."""
    loss = np.sum(weights * (np.logaddexp(0, log_odds) - labels * log_odds))
    return loss, weights * (sigmoid(log_odds) - labels)


def minimise(
    objective: Objective,
    initial_params: np.ndarray,
    steps: int = 200,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Minimise ``objective`` with L-BFGS. It must return its value and gradient for the given parameters."""
    params = initial_params.astype(float)
    history = deque(maxlen=10)
    value, gradient = objective(params)
    for _ in range(steps):
        direction = _lbfgs_direction(gradient, history)
        step_size = 1.0
        while (trial := objective(params + step_size * direction))[
            0
        ] > value + 1e-4 * step_size * (gradient @ direction):
            step_size /= 2
        step = step_size * direction
        grad_delta = trial[1] - gradient
        improvement = value - trial[0]
        params, (value, gradient) = params + step, trial
        if improvement <= tolerance * max(abs(value), 1):
            break
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append((step @ direction) / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction = (
            direction
            + (alphas.pop() - (grad_delta @ direction) / (step @ grad_delta)) * step
        )
    return direction
