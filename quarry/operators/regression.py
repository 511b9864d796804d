"""Least squares from sufficient statistics.

Spark reduces the rows to ``XᵀX``, ``Xᵀy`` and ``yᵀy`` in one aggregate (or,
for categorical designs, to the sums of cells); only these model-sized
numbers reach the driver, which solves the normal equations with a
pseudo-inverse.  The minimum-norm solution makes fitted values unique even
when the design is rank-deficient.  Predictions are column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint, ship_package

RANK_TOL = 1e-10


@dataclass
class OlsFit:
    terms: list[str]              # "intercept" first
    coef: np.ndarray
    std_error: np.ndarray
    n: int
    rank: int
    sse: float
    sst: float
    extra: dict = field(default_factory=dict)

    @property
    def r2(self) -> float:
        return 1.0 - self.sse / self.sst if self.sst > 0 else float("nan")

    @property
    def p(self) -> int:
        """Rank of the design without the intercept."""
        return self.rank - 1

    @property
    def adj_r2(self) -> float:
        return 1.0 - (1.0 - self.r2) * (self.n - 1) / (self.n - self.p - 1)

    @property
    def mse(self) -> float:
        return self.sse / self.n

    def predict(self, features: list[str]) -> Column:
        expr = F.lit(float(self.coef[0]))
        for name, b in zip(features, self.coef[1:]):
            expr = expr + F.lit(float(b)) * F.col(name).cast("double")
        return expr


def solve_normal(gram: np.ndarray, xty: np.ndarray, tol: float = RANK_TOL):
    """Minimum-norm solution of ``G β = Xᵀy``, the rank, and the pseudo-inverse."""
    d = np.sqrt(np.clip(np.diag(gram), 0, None))
    d[d == 0] = 1.0
    gs = gram / np.outer(d, d)
    vals, vecs = np.linalg.eigh(gs)
    keep = vals > tol * max(vals.max(), 1e-300)
    inv_s = (vecs[:, keep] / vals[keep]) @ vecs[:, keep].T
    pinv = inv_s / np.outer(d, d)
    beta = pinv @ xty
    return beta, int(keep.sum()), pinv


def ols(df: DataFrame, features: list[str], label: str) -> OlsFit:
    """Ordinary least squares with an intercept over rows with no nulls in the columns."""
    cols = ["__one", *features]
    data = df.select(
        F.lit(1.0).alias("__one"), *[F.col(c).cast("double").alias(c) for c in features],
        F.col(label).cast("double").alias("__y"),
    ).dropna()
    pairs = list(combinations_with_replacement(range(len(cols)), 2))
    aggs = [F.sum(F.col(cols[i]) * F.col(cols[j])).alias(f"g{i}_{j}") for i, j in pairs]
    aggs += [F.sum(F.col(c) * F.col("__y")).alias(f"xy{i}") for i, c in enumerate(cols)]
    aggs += [F.sum(F.col("__y") * F.col("__y")).alias("yy"), F.avg("__y").alias("ybar")]
    row = data.agg(*aggs).first().asDict()
    k = len(cols)
    gram = np.zeros((k, k))
    for i, j in pairs:
        gram[i, j] = gram[j, i] = row[f"g{i}_{j}"] or 0.0
    xty = np.array([row[f"xy{i}"] or 0.0 for i in range(k)])
    n = int(round(gram[0, 0]))
    beta, rank, pinv = solve_normal(gram, xty)
    sse = float(row["yy"] - 2 * beta @ xty + beta @ gram @ beta) if n else float("nan")
    sse = max(sse, 0.0)
    sst = float(row["yy"] - n * (row["ybar"] or 0.0) ** 2) if n else float("nan")
    s2 = sse / (n - rank) if n > rank else float("nan")
    se = np.sqrt(np.clip(np.diag(pinv), 0, None) * s2)
    return OlsFit(["intercept", *features], beta, se, n, rank, sse, sst)


def fit_table(spark, fit: OlsFit) -> DataFrame:
    """One row per term: coefficient and standard error."""
    rows = [(t, float(b), float(s)) for t, b, s in zip(fit.terms, fit.coef, fit.std_error)]
    return spark.createDataFrame(rows, "term string, coefficient double, standard_error double")


# ---------------------------------------------------------------- categorical designs

CELLS_PER_TASK = 50_000


@dataclass
class GroupedFit:
    """A least-squares fit with terms of each group and terms that all groups share."""

    group: str
    label: str
    levels: dict[tuple[str, ...], dict[str, float]]   # shared terms: effect of each level
    numeric: dict[str, float]                         # coefficient of each number
    n: int
    p: int                                            # rank of the design without the intercept
    sse: float
    sst: float

    def statistics(self) -> dict:
        r2 = 1 - self.sse / self.sst if self.sst else float("nan")
        return {"n": self.n, "p": self.p, "r2": r2, "adj_r2": 1 - (1 - r2) * (self.n - 1) / (self.n - self.p - 1),
                "mse": self.sse / self.n, "rmse": float(np.sqrt(self.sse / self.n))}

    def residuals(self, df: DataFrame) -> DataFrame:
        """``residual`` of every complete row, for a fit whose groups have no terms but their own level."""
        shared = sum((F.lit(b) * F.col(c).cast("double") for c, b in self.numeric.items()), F.lit(0.0))
        for term, effects in self.levels.items():
            shared += F.create_map(*[F.lit(v) for pair in effects.items() for v in pair])[_level(term)]
        rest = df.dropna(subset=[*self.numeric, self.label]).select(
            _level((self.group,)).alias("__group"), (F.col(self.label) - shared).alias("__rest"))
        means = rest.groupBy("__group").agg(F.avg("__rest").alias("__mean"))
        return rest.join(means, "__group").select((F.col("__rest") - F.col("__mean")).alias("residual"))


def _level(term: tuple[str, ...]) -> Column:
    """The level of a term as text; a null is a level of its own."""
    return F.concat_ws("\x1f", *[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in term])


def grouped_ols(df: DataFrame, group: str, own: list[tuple[str, ...]], shared: list[tuple[str, ...]], numeric: list[str],
                label: str) -> GroupedFit:
    """Least squares of ``label`` on indicators and numbers, for a ``group`` column with any number of levels.

    Every group has an intercept and indicators for the levels of the ``own``
    terms within it.  These are eliminated group by group on Spark, from sums
    over cells of equal categories.  Only the system of the ``shared`` terms
    and numbers, whose size does not depend on the groups, is solved on the
    driver.  Rows with a null number are left out.
    """
    ship_package(df.sparkSession)
    data = df.dropna(subset=[*numeric, label])
    means = data.agg(*[F.avg(c).alias(c) for c in {*numeric, label}]).first()
    numbers = [(F.col(c).cast("double") - F.lit(means[c] or 0.0)) for c in [*numeric, label]]
    terms = [f"o{i}" for i in range(len(own))], [f"s{i}" for i in range(len(shared))]
    rows = data.select(_level((group,)).alias("g"), *[_level(t).alias(c) for c, t in zip(terms[0] + terms[1], own + shared)],
                       *[x.alias(f"x{i}") for i, x in enumerate(numbers)])
    q = len(numeric)
    pairs = [(i, j) for i in range(q + 1) for j in range(i, q + 1)]
    cells = checkpoint(rows.groupBy("g", *terms[0], *terms[1]).agg(
        F.count(F.lit(1)).cast("double").alias("n"), *[F.sum(f"x{i}").alias(f"m{i}") for i in range(q + 1)],
        *[F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"m{i}_{j}") for i, j in pairs]))
    levels = [sorted(r[0] for r in cells.select(c).distinct().collect()) for c in terms[1]]
    places = {(c, level): i for i, (c, level) in enumerate((c, v) for c, vs in zip(terms[1], levels) for v in vs)}
    size = len(places) + q

    def eliminate(part: pd.DataFrame) -> pd.DataFrame:
        total, tally = np.zeros((size + 1, size + 1)), np.zeros(2)
        for _, cell in part.groupby("g"):
            n, moments = cell.n.to_numpy(), cell[[f"m{i}" for i in range(q + 1)]].to_numpy()
            mine = np.hstack([np.ones((len(cell), 1)), *[pd.get_dummies(cell[c]).to_numpy(float) for c in terms[0]]])
            level = np.zeros((len(cell), len(places)))
            for c in terms[1]:
                level[np.arange(len(cell)), [places[c, v] for v in cell[c]]] = 1
            squares = np.zeros((q + 1, q + 1))
            for i, j in pairs:
                squares[i, j] = squares[j, i] = cell[f"m{i}_{j}"].sum()
            whole = np.block([[level.T @ (level * n[:, None]), level.T @ moments], [moments.T @ level, squares]])
            across = np.hstack([mine.T @ (level * n[:, None]), mine.T @ moments])
            _, rank, inverse = solve_normal(mine.T @ (mine * n[:, None]), across[:, -1])
            total += whole - across.T @ inverse @ across
            tally += [rank, n.sum()]
        return pd.DataFrame({"row": range(size + 2), "sums": [*total, tally]})

    def add_up(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": [key[0]], "sums": [np.sum(np.stack(parts.sums.to_numpy()), axis=0)]})

    tasks = 1 + cells.count() // CELLS_PER_TASK
    summed = {r.row: np.array(r.sums) for r in cells.groupBy(F.pmod(F.xxhash64("g"), F.lit(tasks))).applyInPandas(
        eliminate, "row int, sums array<double>").groupBy("row").applyInPandas(add_up, "row int, sums array<double>").collect()}
    system = np.stack([summed[i] for i in range(size + 1)])
    own_rank, n = summed[size + 1]
    sst = cells.agg(F.sum(f"m{q}_{q}")).first()[0]
    gram, xty = system[:-1, :-1], system[:-1, -1]
    # What the groups explain entirely leaves rounding errors, which must not count as terms.
    before = cells.agg(*[F.sum(f"m{i}_{i}") for i in range(q)]).first() if q else []
    scale = np.array([n] * len(places) + list(before))
    gone = np.diag(gram) <= 1e-10 * scale if size else np.zeros(0, bool)
    gram[gone], gram[:, gone], xty[gone] = 0, 0, 0
    beta, rank, _ = solve_normal(gram, xty) if size and not gone.all() else (np.zeros(size), 0, None)
    effects = {term: {v: float(beta[places[c, v]]) for v in vs} for term, c, vs in zip(shared, terms[1], levels)}
    return GroupedFit(group, label, effects, dict(zip(numeric, map(float, beta[len(places):]))), int(n),
                      int(own_rank) + rank - 1, max(float(system[-1, -1] - beta @ xty), 0.0), float(sst))
