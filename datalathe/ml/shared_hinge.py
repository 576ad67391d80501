"""Support vector classifiers for all costs and folds of a grid search, fitted at once.

They take Newton steps together: each step costs two passes over the rows,
however many costs and folds there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Half the width in which the corner of the hinge loss is rounded off in the end.
CORNER = 0.1
STEPS = 2.0 ** -np.arange(9)


class HingeFits:
    """Support vector classifiers of one kernel, for all costs and folds.

    ``rows`` has ``x`` (array), ``y`` (0 or 1) and ``fold``; ``expand`` turns a matrix of
    ``x`` into features. The loss is the mean hinge loss, its corner rounded off, plus
    ``|w|^2 / (2 c n)`` without the intercept.
    """

    def __init__(self, rows: DataFrame, expand: Callable[[np.ndarray], np.ndarray], width: int, sizes: dict[int, int],
                 costs: Sequence[float]) -> None:
        self.rows, self.expand = rows, expand
        total = sum(sizes.values())
        self.folds = np.array([k for _ in costs for k in sizes])
        self.n = np.array([max(1, total - sizes[k]) for k in self.folds], float)
        self.ridge = np.outer(1 / (np.repeat(costs, len(sizes)) * self.n), np.append(np.ones(width), 0.0))
        self.weights = np.zeros((len(self.folds), width + 1))

    def _sum(self, part: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum ``part`` (features, signs, which models learn from the row) over all rows."""
        expand, folds = self.expand, self.folds

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = 0.0
            for batch in batches:
                if len(batch):
                    x = expand(np.stack(batch["x"]))
                    total = total + part(np.column_stack([x, np.ones(len(x))]), 2.0 * batch["y"].to_numpy()[:, None] - 1,
                                         batch["fold"].to_numpy()[:, None] != folds)
            if not np.isscalar(total):
                yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

        sums = self.rows.mapInPandas(add, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
        return sums.sort_values("place")["value"].to_numpy()

    def fit(self, steps: int) -> None:
        for step in range(steps):
            weights, models, width = self.weights, *self.weights.shape
            # A wide corner at first, so that every row bends the loss.
            corner = max(CORNER, 2.0 ** (1 - step))

            def slopes(x: np.ndarray, y: np.ndarray, learns: np.ndarray) -> np.ndarray:
                short = 1 + corner - y * (x @ weights.T)
                slope = -y * np.clip(short / (2 * corner), 0, 1) * learns
                bent = (short > 0) & (short < 2 * corner) & learns
                return np.concatenate([(slope.T @ x)[:, :, None], [x[b].T @ x[b] / (2 * corner) for b in bent.T]], axis=2)

            sums = self._sum(slopes).reshape(models, width, width + 1) / self.n[:, None, None]
            slope = sums[:, :, 0] + self.ridge * weights
            bend = sums[:, :, 1:] + np.array([np.diag(r + 1e-3 / (1 + step)) for r in self.ridge])
            toward = -np.linalg.solve(bend, slope[:, :, None])[:, :, 0]

            def losses(x: np.ndarray, y: np.ndarray, learns: np.ndarray) -> np.ndarray:
                at, change = 1 + corner - y * (x @ weights.T), -y * (x @ toward.T)
                short = [np.maximum(at + s * change, 0) for s in (0, *STEPS)]
                return np.array([(np.where(v < 2 * corner, v ** 2 / (4 * corner), v - corner) * learns).sum(axis=0) for v in short])

            tried = np.array([weights + s * toward for s in (0, *STEPS)])
            loss = self._sum(losses).reshape(len(tried), models) / self.n + (self.ridge * tried ** 2).sum(axis=2) / 2
            best = loss.argmin(axis=0)
            self.weights = tried[best, np.arange(models)]
            if corner == CORNER and (loss[0] - loss.min(axis=0) <= 1e-4 * loss[0]).all():
                break

    def accuracies(self) -> np.ndarray:
        """Accuracy outside and inside the fold of each model, by cost and fold."""
        weights = self.weights

        def right(x: np.ndarray, y: np.ndarray, learns: np.ndarray) -> np.ndarray:
            hit = (x @ weights.T > 0) == (y > 0)
            return np.array([(hit & learns).sum(axis=0), (hit & ~learns).sum(axis=0), learns.sum(axis=0), (~learns).sum(axis=0)], float)

        sums = self._sum(right).reshape(4, -1)
        return sums[:2] / np.maximum(sums[2:], 1)
