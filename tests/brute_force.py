"""Single-machine reference implementations of the library, written for clarity over speed."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd

from cytoscore.spec import BIOPSY_SPEC, MEASUREMENTS, TableSpec


def read(data_dir: str, name: str) -> pd.DataFrame:
    """Read a table, deduplicated and sorted by id (its first column)."""
    df = pd.read_parquet(Path(data_dir, f"{name}.parquet"))
    return df.drop_duplicates(df.columns[0]).sort_values(
        df.columns[0], ignore_index=True
    )


def split_samples(
    data_dir: str, name: str = "biopsies", spec: TableSpec = BIOPSY_SPEC
) -> pd.DataFrame:
    """Return valid samples sorted by id, with ``label``, ``is_test`` and ``fold`` (-1 for test)."""
    df = read(data_dir, name)
    is_finite = np.isfinite(df[list(spec.features)].astype(float)).all(axis=1)
    df = df[is_finite & df[spec.label_column].isin(spec.labels)].copy()
    df["label"] = df[spec.label_column].astype(int)
    df["draw"] = [
        hashlib.md5(f"42:{key}".encode()).hexdigest() for key in df[spec.id_column]
    ]
    df = df.sort_values(["label", "draw"])

    n_test = -(-len(df) // 5)
    class_counts = df.groupby("label").size()
    quotas, remainders = divmod(class_counts * n_test, len(df))
    quotas[(-remainders).sort_values(kind="stable").index[: n_test - quotas.sum()]] += 1
    df["is_test"] = df.groupby("label").cumcount() < df["label"].map(quotas)
    df["fold"] = np.where(df["is_test"], -1, ((~df["is_test"]).cumsum() - 1) % 5)
    return df.sort_values(spec.id_column, ignore_index=True)


@dataclass
class ReferenceLogistic:
    features: list[str]
    centers: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray
    intercept: float
    c: float = 1.0

    def contributions(self, df: pd.DataFrame) -> np.ndarray:
        return (
            self.weights * (df[self.features].to_numpy() - self.centers) / self.spreads
        )

    def margin(self, df: pd.DataFrame) -> np.ndarray:
        return self.intercept + self.contributions(df).sum(axis=1)

    def p_malignant(self, df: pd.DataFrame) -> np.ndarray:
        return np.exp(-np.logaddexp(0, self.margin(df)))

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        return (self.margin(df) > 0).astype(int)

    def accuracy(self, df: pd.DataFrame) -> float:
        return float((self.predict(df) == df["label"]).mean())

    def missed(self, df: pd.DataFrame) -> int:
        return int(((df["label"] == 0) & (self.predict(df) == 1)).sum())

    def log_loss(self, df: pd.DataFrame) -> float:
        return float(np.logaddexp(0, self.margin(df) * (1 - 2 * df["label"])).mean())

    def objective(self, df: pd.DataFrame) -> float:
        return (
            self.c * self.log_loss(df) * len(df)
            + float(self.weights @ self.weights) / 2
        )


def fit(
    df: pd.DataFrame, features: Sequence[str] = MEASUREMENTS, c: float = 1.0
) -> ReferenceLogistic:
    """Fit a logistic regression with full-batch damped Newton steps and assert convergence."""
    values = df[list(features)].to_numpy()
    means, stds = fit_scaler(values)
    design = np.column_stack([(values - means) / stds, np.ones(len(df))])
    penalty = np.diag([1.0] * len(features) + [0.0])
    beta = np.zeros(len(features) + 1)
    for _ in range(80):
        p = np.exp(-np.logaddexp(0, -design @ beta))
        gradient = c * design.T @ (p - df["label"].to_numpy()) + penalty @ beta
        beta -= 0.5 * np.linalg.solve(
            c * (design.T * p * (1 - p)) @ design + penalty, gradient
        )
    assert np.abs(gradient).max() < 1e-9
    return ReferenceLogistic(list(features), means, stds, beta[:-1], float(beta[-1]), c)


def softmax_probabilities(
    train_df: pd.DataFrame, test_df: pd.DataFrame, features: Sequence[str]
) -> np.ndarray:
    """Fit an L2-regularised softmax model on ``train_df`` and return ``test_df`` probabilities."""
    means, stds = fit_scaler(train_df[list(features)].to_numpy(float))

    def predict_proba(z: np.ndarray) -> np.ndarray:
        exp_logits = np.exp(z @ weights + intercepts)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    z = (train_df[list(features)].to_numpy(float) - means) / stds
    one_hot_labels = pd.get_dummies(train_df["label"]).to_numpy(float)
    weights, intercepts = np.zeros((len(features), one_hot_labels.shape[1])), np.zeros(
        one_hot_labels.shape[1]
    )
    for _ in range(20_000):
        error = predict_proba(z) - one_hot_labels
        weights -= (z.T @ error + weights) / len(z)
        intercepts -= error.mean(axis=0)
    assert np.abs(z.T @ error + weights).max() < 1e-6
    return predict_proba((test_df[list(features)].to_numpy(float) - means) / stds)


def fit_scaler(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return values.mean(axis=0), np.where(
        np.ptp(values, axis=0) > 0, values.std(axis=0), 1.0
    )


def saved_linear(data_dir: str) -> ReferenceLogistic:
    df = read(data_dir, "saved_linear")
    params = (df[name].to_numpy() for name in ("center", "spread", "weight"))
    return ReferenceLogistic(list(df["feature"]), *params, df["intercept"][0])


class ReferenceForest:
    """Scores one record at a time by traversing each tree in a node table from its root."""

    def __init__(self, nodes: pd.DataFrame) -> None:
        self.nodes = {node.node_id: node for node in nodes.itertuples()}
        self.roots = [node for node in self.nodes.values() if node.node_depth == 0]

    def p_malignant(self, values: Sequence[float]) -> float:
        total = 0.0
        for node in self.roots:
            while node.feature_no >= 0:
                goes_left = values[node.feature_no] <= node.threshold
                node = self.nodes[node.left_id if goes_left else node.right_id]
            total += node.malignant_share
        return total / len(self.roots)
