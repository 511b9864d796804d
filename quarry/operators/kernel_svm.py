"""Support vector machines with a Gaussian or linear kernel, many settings at a time.

Random Fourier features turn the kernel exp(-gamma |a - b|^2) into a plain
inner product.  All machines (every setting on every split) are then fitted
together: a pass over the rows sums up, for each machine, the rows inside its
margin, and a linear system of fixed size gives its next weights (Newton steps
for the squared hinge loss).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package


@dataclass(frozen=True)
class Setting:
    """Penalty ``c`` and kernel width ``gamma``; no ``gamma`` means a linear machine."""

    c: float
    gamma: float | None = None


def kernel_features(x: np.ndarray, gamma: float | None, size: int = 64, seed: int = 1) -> np.ndarray:
    """Features whose inner products approximate the kernel, and a constant one."""
    if gamma is not None:
        rng = np.random.default_rng(seed)
        directions, shifts = rng.normal(size=(x.shape[1], size)), rng.uniform(0, 2 * np.pi, size)
        x = np.sqrt(2 / size) * np.cos(np.sqrt(2 * gamma) * x @ directions + shifts)
    return np.hstack([x, np.ones((len(x), 1))])


def fit_machines(rows: DataFrame, settings: list[Setting], folds: int, steps: int = 12) -> pd.DataFrame:
    """Fit every setting on all rows, and on all but each of the ``folds``.

    ``rows`` has ``features`` (array of doubles), ``positive`` (boolean) and
    ``fold`` (from 0).  Returns one row for each machine: its ``setting`` (a
    place in ``settings``), the ``fold`` left out (-1: none), ``weights``, and
    the number of ``right`` predictions among the ``tested`` rows of that fold.
    """
    ship_package(rows.sparkSession)
    machines = [(s, fold) for s in range(len(settings)) for fold in range(-1, folds)]
    weights: dict[int, np.ndarray] = {}

    def batches_of(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch.features.to_numpy())
                features = {g: kernel_features(x, g) for g in {s.gamma for s in settings}}
                yield features, np.where(batch.positive, 1.0, -1.0), batch.fold.to_numpy()

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for features, y, fold in batches_of(batches):
            for m, (s, out) in enumerate(machines):
                z = features[settings[s].gamma]
                inside = fold != out
                if m in weights:
                    inside &= y * (z @ weights[m]) < 1
                near = z[inside]
                part = np.hstack([near.T @ near, (near.T @ y[inside])[:, None]])
                total[m] = total.get(m, 0) + part
        yield pd.DataFrame({"machine": list(total), "sums": [t.ravel() for t in total.values()]})

    def solve(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        system = np.sum(np.stack(parts.sums.to_numpy()), axis=0)
        size = int(np.sqrt(len(system) + 0.25))
        system = system.reshape(size, size + 1)
        ridge = np.eye(size) / (2 * settings[machines[key[0]][0]].c)
        ridge[-1, -1] = 1e-9  # the constant is not penalised
        return pd.DataFrame({"machine": [key[0]], "weights": [np.linalg.solve(system[:, :-1] + ridge, system[:, -1])]})

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for features, y, fold in batches_of(batches):
            yield pd.DataFrame([(m, int(((y * (features[settings[s].gamma] @ weights[m]) > 0) & (fold == out)).sum()),
                                 int((fold == out).sum())) for m, (s, out) in enumerate(machines)],
                               columns=["machine", "right", "tested"])

    for _ in range(steps):
        solved = rows.mapInPandas(sums, "machine int, sums array<double>").groupBy("machine").applyInPandas(
            solve, "machine int, weights array<double>").collect()
        new = {r.machine: np.array(r.weights) for r in solved}
        settled = weights and all(np.allclose(new[m], weights[m], atol=1e-8) for m in new)
        weights = new
        if settled:
            break
    judged = rows.mapInPandas(judge, "machine int, right bigint, tested bigint").groupBy("machine").agg(
        F.sum("right").alias("right"), F.sum("tested").alias("tested")).toPandas().set_index("machine")
    return pd.DataFrame([(s, fold, weights[m], judged.right[m], judged.tested[m]) for m, (s, fold) in enumerate(machines)],
                        columns=["setting", "fold", "weights", "right", "tested"])


def margins(rows: DataFrame, setting: Setting, weights: np.ndarray, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of each row and its ``margin``: positive on the positive side."""
    ship_package(rows.sparkSession)

    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                z = kernel_features(np.stack(batch.features.to_numpy()), setting.gamma)
                yield batch[keep].assign(margin=z @ weights)

    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.select(*keep, "features").mapInPandas(decide, f"{kinds}, margin double")
