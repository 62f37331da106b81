"""k-means for low-dimensional vectors, with results that do not depend on partitioning.

MLlib initializes once, from a sample that varies with the partitioning, so it sometimes converges to a poor local
optimum. This implementation runs many k-means++ starts in parallel, deriving random draws from each vector's hash.
Each iteration is one aggregation over all rows, after which the higher-cost half of the starts is pruned.
"""

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vitalstrata.functions import named_exprs

NUM_STARTS = 32
# Convergence threshold: stop once at most this fraction of rows would change cluster.
MAX_REASSIGNED_FRACTION = 0.005


def distance(vector: str, centre: str, dimensions: int) -> str:
    """Return SQL for the Euclidean distance between two arrays."""
    diffs = [f"({vector}[{axis}] - {centre}[{axis}])" for axis in range(dimensions)]
    return f"sqrt({' + '.join(f'{diff} * {diff}' for diff in diffs)})"


def nearest_centre_sql(vector: str, centres: str, shape: tuple[int, int]) -> str:
    """Return SQL for the distance `d` and index `n` of the nearest centre. Ties go to the lowest index."""
    candidates = (
        f"struct({distance(vector, f'{centres}[{n}]', shape[1])} AS d, {n} AS n)"
        for n in range(shape[0])
    )
    return f"array_min(array({', '.join(candidates)}))"


def array_literal(values: np.ndarray) -> str:
    """Return SQL for a nested array of doubles. Using a single literal avoids new codegen when centres change."""
    return f"from_json('{json.dumps(values.tolist())}', '{'array<' * values.ndim}double{'>' * values.ndim}')"


def fit(
    rows: DataFrame, vector_col: str, dimensions: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centres that assign `rows` to `k` clusters via `nearest_centre_sql`, and the cluster means.

    No cluster is empty, so there are fewer than `k` only if there are fewer distinct vectors. `rows` must not be
    empty and is read several times.
    """
    vectors = rows.selectExpr(f"{vector_col} AS vector")
    prev_centres = centres = _init_centres(vectors, dimensions, k)
    prev_all_nonempty = False
    while True:
        means, sizes, costs, reassigned = _run_iteration(vectors, centres, prev_centres)
        if (
            len(centres) == 1
            and prev_all_nonempty
            and reassigned.sum() <= MAX_REASSIGNED_FRACTION * sizes.sum()
        ):
            return prev_centres[0], centres[0]
        # Round so that floating-point summation order cannot break ties between starts with the same clusters.
        ranking = np.round(
            costs.sum(axis=1) / (costs.sum(axis=1).max() or 1), 9
        ).argsort(kind="stable")
        best_starts = np.sort(ranking[: (len(centres) + 1) // 2])
        prev_centres = centres[best_starts]
        centres = means[best_starts]
        prev_all_nonempty = sizes[best_starts].all()


def _explode_starts(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    return vectors.selectExpr(
        "vector", f"posexplode({array_literal(centres)}) AS (start, centres)"
    )


def _init_centres(vectors: DataFrame, dimensions: int, k: int) -> np.ndarray:
    """Initialize each start by k-means++, weighting samples by squared distance to the nearest existing centre."""
    centres = np.zeros((NUM_STARTS, 0, dimensions))
    for centre_index in range(k):
        weight_sql = (
            f"pow({nearest_centre_sql('vector', 'centres', centres.shape[1:])}.d, 2)"
            if centre_index
            else "1D"
        )
        uniform_sql = f"(shiftrightunsigned(xxhash64(vector, start, {centre_index}), 12) + 0.5D) / pow(2, 52)"
        samples = (
            _explode_starts(vectors, centres)
            .selectExpr("start", "vector", f"{weight_sql} / -ln({uniform_sql}) AS draw")
            .groupBy("start")
            .agg(*named_exprs(best="max(struct(draw, vector))"))
            .collect()
        )
        if not all(row.best.draw for row in samples):
            break
        centres = np.concatenate(
            [centres, [[row.best.vector] for row in sorted(samples)]], axis=1
        )
    return centres


def _run_iteration(
    vectors: DataFrame, centres: np.ndarray, prev_centres: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the mean, size, within-cluster sum of squares and reassigned row count per start and cluster.

    Reassignments are relative to `prev_centres`. An empty cluster is reseeded with the vector furthest from its centre.
    """
    shape = centres.shape[1:]
    assigned = _explode_starts(vectors, centres).withColumn(
        "earlier", expr(f"{array_literal(prev_centres)}[start]")
    )
    assigned = assigned.select(
        "start",
        "vector",
        *named_exprs(now=nearest_centre_sql("vector", "centres", shape)),
        "earlier",
    )
    agg_exprs = named_exprs(
        mean=f"array({', '.join(f'avg(vector[{axis}])' for axis in range(shape[1]))})",
        size="count(*)",
        cost="sum(now.d * now.d)",
        moved=f"count_if(now.n != {nearest_centre_sql('vector', 'earlier', shape)}.n)",
    )
    means, (sizes, costs, reassigned) = centres.copy(), np.zeros(
        (3, *centres.shape[:2])
    )
    for start, cluster, *stats in (
        assigned.groupBy("start", "now.n").agg(*agg_exprs).collect()
    ):
        (
            means[start, cluster],
            sizes[start, cluster],
            costs[start, cluster],
            reassigned[start, cluster],
        ) = stats
    costs -= sizes * np.square(means - centres).sum(axis=2)
    if not sizes.all():
        for start, furthest in (
            assigned.groupBy("start")
            .agg(expr("max(struct(now.d, vector)).vector"))
            .collect()
        ):
            means[start, np.flatnonzero(sizes[start] == 0)[:1]] = furthest
    return means, sizes, costs.clip(0), reassigned
