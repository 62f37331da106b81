"""Fit a linear regression per key under the Huber loss, using iteratively reweighted least squares (IRLS).

Keys are split into shards of bounded size, and each task fits thousands of shards at once. Nearly all keys need
nothing more. A key that has multiple shards or has not converged starts from the mean of its shard coefficients
and is refined by Spark aggregations over all its rows.

Both stages test convergence by the duality gap rather than a fixed iteration count: the weighted residuals of a
least-squares step, scaled into [-1, 1], are dual feasible and so give a lower bound on the optimal loss.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitalstrata.functions import named_exprs
from vitalstrata.operators.frames import union_all
from vitalstrata.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

SHARD_ROWS = 20_000

# A fit has converged when its duality gap is within either tolerance.
_RELATIVE_TOLERANCE = 2e-4
_ABSOLUTE_TOLERANCE = 1e-7
# Shards that need more iterations fall back to the distributed stage, so that they do not stall their task.
MAX_LOCAL_ITERATIONS = 20_000
# Fail after this many consecutive distributed iterations in which no fit improves or converges.
_PATIENCE = 5

_RESIDUAL = "(y - intercept - slope * x)"
_HUBER_LOSS = (
    f"sum(IF(abs({_RESIDUAL}) <= 1, pow({_RESIDUAL}, 2) / 2, abs({_RESIDUAL}) - 0.5))"
)


def fit_huber_lines(
    points: DataFrame,
    key: str,
    row_id: str,
    rows_per_shard: int = SHARD_ROWS,
    max_local_iterations: int = MAX_LOCAL_ITERATIONS,
) -> DataFrame:
    """Regress `y` on `x` for each key, returning the key, points, intercept, slope and loss.

    The loss of a residual r is r^2 / 2 for |r| <= 1 and |r| - 1/2 otherwise. `key` is an integer column with
    at least two distinct x per value, `key_rows` holds the key's row count, and `row_id` is unique within a key.
    `points` is read several times. Raises ArithmeticError if a fit cannot converge, which happens only when values
    are too large for floating point to resolve the loss.
    """
    agg_exprs = named_exprs(
        points="sum(points)",
        intercept="avg(intercept)",
        slope="avg(slope)",
        loss="sum(loss)",
        done="count(*) = 1 AND every(proven)",
    )
    fits = materialize(
        fit_shard_lines(points, key, row_id, rows_per_shard, max_local_iterations)
        .groupBy(key)
        .agg(*agg_exprs)
    )
    converged_dfs = [fits.filter("done")]
    pending = fits.filter("NOT done").selectExpr(
        "*", "double(NULL) AS a", "double(NULL) AS b"
    )
    best_progress = (math.inf, math.inf)
    stalled_iterations = 0
    while not pending.isEmpty():
        shards_sql = (
            f"explode(sequence(0, ceil(points / {rows_per_shard}) - 1)) AS shard"
        )
        estimates = pending.selectExpr(key, shards_sql, "intercept", "slope", "a", "b")
        fits = materialize(
            _refine_lines(
                _assign_shards(points, row_id, rows_per_shard), estimates, key
            )
        )
        converged_dfs.append(fits.filter("done"))
        pending = fits.filter("NOT done").selectExpr(
            key,
            "points",
            "next_intercept AS intercept",
            "next_slope AS slope",
            "intercept AS a",
            "slope AS b",
            "loss",
        )
        progress = tuple(pending.selectExpr("count(*)", "sum(ln(loss))").first())
        best_progress, stalled_iterations = min(best_progress, progress), (
            0 if progress < best_progress else stalled_iterations + 1
        )
        if stalled_iterations >= _PATIENCE:
            raise ArithmeticError(
                f"The line of {key} {pending.first()[0]} cannot be proven: its values are too large"
            )
    return union_all(
        df.select(key, "points", "intercept", "slope", "loss") for df in converged_dfs
    )


def fit_shard_lines(
    points: DataFrame,
    key: str,
    row_id: str,
    rows_per_shard: int = SHARD_ROWS,
    steps: int = MAX_LOCAL_ITERATIONS,
) -> DataFrame:
    """Fit each shard independently, flagging convergence in `proven`. A key's shards are spread across tasks."""
    schema = f"{key} bigint, intercept double, slope double, loss double, proven boolean, points bigint"
    return (
        _assign_shards(points, row_id, rows_per_shard)
        .repartition(key, "shard")
        .groupBy(key, "shard")
        .agg(*named_exprs(pairs="collect_list(struct(x, y))"))
        .select(key, "pairs")
        .mapInArrow(partial(_fit_shards, steps=steps), schema)
    )


def _assign_shards(points: DataFrame, row_id: str, rows_per_shard: int) -> DataFrame:
    return points.selectExpr(
        "*", f"pmod(xxhash64({row_id}), ceil(key_rows / {rows_per_shard})) AS shard"
    )


def _refine_lines(points: DataFrame, estimates: DataFrame, key: str) -> DataFrame:
    """Check each estimate for convergence and run one more IRLS step. Its weights came from the prior fit a + b x."""
    dual_scale = "1 / greatest(1, max(abs(dual)))"
    gap_tolerance = (
        f"greatest({_ABSOLUTE_TOLERANCE}, {_RELATIVE_TOLERANCE} * nanvl(floor, 0))"
    )
    return (
        points.join(estimates, [key, "shard"])
        .selectExpr(
            "*",
            f"1 / greatest(1, abs({_RESIDUAL})) AS w",
            f"IF(a IS NULL, 0, {_RESIDUAL} / greatest(1, abs(y - a - b * x))) AS dual",
        )
        .groupBy(key, "intercept", "slope")
        .agg(
            *named_exprs(
                points="count(*)",
                loss=_HUBER_LOSS,
                floor=f"{dual_scale} * sum(dual * {_RESIDUAL}) - pow({dual_scale}, 2) * sum(dual * dual) / 2",
                mean_x="sum(w * x) / sum(w)",
                mean_y="sum(w * y) / sum(w)",
                mean_xx="sum(w * x * x) / sum(w)",
                mean_xy="sum(w * x * y) / sum(w)",
            )
        )
        .selectExpr(
            "*",
            f"loss < double('inf') AND loss - floor <= {gap_tolerance} AS done",
            "coalesce(try_divide(mean_xy - mean_x * mean_y, mean_xx - mean_x * mean_x), 0) AS next_slope",
        )
        .selectExpr("*", "mean_y - next_slope * mean_x AS next_intercept")
    )


def _fit_shards(
    batches: Iterator[pa.RecordBatch], steps: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = batch["pairs"]
        x, y = (column.to_numpy() for column in pairs.flatten().flatten())
        sizes = pairs.value_lengths().to_numpy().astype(np.int64)
        names = [
            batch.schema.names[0],
            "intercept",
            "slope",
            "loss",
            "proven",
            "points",
        ]
        yield pa.record_batch(
            [batch[0], *_fit_irls(x, y, sizes, steps), sizes], names=names
        )


def _fit_irls(
    x: np.ndarray, y: np.ndarray, sizes: np.ndarray, steps: int
) -> tuple[np.ndarray, ...]:
    """Return the intercept, slope, loss and convergence flag of each contiguous shard. Finished shards stop early."""
    fits = np.empty((3, len(sizes)))
    converged = np.zeros(len(sizes), bool)
    active_shards = np.arange(len(sizes))
    weight = np.ones_like(x)
    for _ in range(steps):
        if not len(active_shards):
            break
        offsets = np.cumsum(sizes) - sizes
        total_weight, total_x, total_y = np.add.reduceat(
            [weight, weight * x, weight * y], offsets, axis=1
        )
        mean_x = total_x / total_weight
        mean_y = total_y / total_weight
        dx = x - mean_x.repeat(sizes)
        dy = y - mean_y.repeat(sizes)
        sxx, sxy = np.add.reduceat(
            [weight * dx * dx, weight * dx * dy], offsets, axis=1
        )
        slope = np.divide(sxy, sxx, out=np.zeros_like(sxx), where=sxx > 1e-18)

        residual = dy - slope.repeat(sizes) * dx
        abs_residual = np.abs(residual)
        dual = weight * residual
        dual /= np.maximum(1, np.maximum.reduceat(np.abs(dual), offsets)).repeat(sizes)
        terms = [
            np.where(
                abs_residual <= 1, abs_residual * abs_residual / 2, abs_residual - 0.5
            ),
            dual * (residual - dual / 2),
        ]
        loss, lower_bound = np.add.reduceat(terms, offsets, axis=1)
        fits[:, active_shards] = mean_y - slope * mean_x, slope, loss

        converged[active_shards] = loss - lower_bound <= np.maximum(
            _ABSOLUTE_TOLERANCE, _RELATIVE_TOLERANCE * lower_bound
        )
        still_active = ~converged[active_shards] & np.isfinite(loss)
        row_mask = still_active.repeat(sizes)
        x = x[row_mask]
        y = y[row_mask]
        weight = 1 / np.maximum(1, abs_residual[row_mask])
        active_shards = active_shards[still_active]
        sizes = sizes[still_active]
    return *fits, converged
