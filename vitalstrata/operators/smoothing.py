"""Exponential smoothing with clipped steps, for series of any length.

Each trend value depends on the previous one, and clipping rules out a closed form. To avoid processing a whole
series in one task, rows are range-partitioned into sorted, equally sized partitions that are scanned in parallel
from estimated start states. Each scan also returns the sensitivity of its final state to that estimate, so one
pass over one row per partition corrects all estimates (multiple shooting). This repeats until convergence and
reads only the last series of each partition, since no other series can continue into the next one.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from vitalstrata.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_CONVERGENCE_TOLERANCE = 1e-10


class _State(NamedTuple):
    series: int | None = None
    time: int = 0
    trend: float = 0.0


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters: the residual is clipped to `max_step`, and the trend absorbs half of it per `half_life`.

    `series` and `time` name integer columns, `value` a double column, and `tie_break` orders rows with equal times.
    """

    series: str
    time: str
    tie_break: str
    value: str
    half_life: float
    max_step: float


StartStates = dict[int, _State]
Batches = Iterator[pa.RecordBatch]


def with_trend(
    df: DataFrame, how: Smoothing, num_partitions: int | None = None
) -> DataFrame:
    """Add a `trend` column. Each series starts at its first value, and later rows never affect earlier ones.

    By default Spark chooses the number of partitions based on the data size.
    """
    sort_cols = (how.series, how.time, how.tie_break)
    sorted_df = df.repartitionByRange(
        *([num_partitions] if num_partitions else []), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    sorted_df = materialize(
        sorted_df.selectExpr("*", "spark_partition_id() AS range_no")
    )
    starts = (
        _solve_start_states(sorted_df, how)
        if sorted_df.rdd.getNumPartitions() > 1
        else {}
    )
    schema = StructType([*sorted_df.schema]).add("trend", "double")
    return sorted_df.mapInArrow(
        partial(_append_trends, how=how, starts=starts), schema
    ).drop("range_no")


def _solve_start_states(sorted_df: DataFrame, how: Smoothing) -> StartStates:
    last_series_df = sorted_df.groupBy("range_no").agg(
        F.max(how.series).alias(how.series)
    )
    tails_df = materialize(
        sorted_df.join(broadcast(last_series_df), ["range_no", how.series], "left_semi")
    )
    starts, converged = {}, False
    while not converged:
        starts, converged = _refine_start_states(tails_df, how, starts)
    return starts


def _refine_start_states(
    sorted_df: DataFrame, how: Smoothing, estimates: StartStates
) -> tuple[StartStates, bool]:
    """Return refined start states and whether the given estimates had already converged."""
    schema = (
        "range_no bigint, series bigint, time bigint, trend double, sensitivity double"
    )
    end_states = sorted(
        sorted_df.mapInArrow(
            partial(_compute_final_state, how=how, starts=estimates), schema
        ).collect()
    )
    starts = {}
    converged = bool(estimates) or len(end_states) <= 1
    correction = 0.0
    for end, next_end in pairwise(end_states):
        start = starts[next_end.range_no] = _State(
            end.series, end.time, end.trend + end.sensitivity * correction
        )
        correction = start.trend - estimates.get(next_end.range_no, start).trend
        converged = converged and not abs(correction) > _CONVERGENCE_TOLERANCE
    return starts, converged


def _append_trends(batches: Batches, how: Smoothing, starts: StartStates) -> Batches:
    for batch, trends, _, _ in _scan(batches, how, starts):
        yield batch.append_column("trend", pa.array(trends, pa.float64()))


def _compute_final_state(
    batches: Batches, how: Smoothing, starts: StartStates
) -> Batches:
    for batch, _, state, sensitivity in deque(_scan(batches, how, starts), maxlen=1):
        end_state = {
            "range_no": batch["range_no"][0].as_py(),
            **state._asdict(),
            "sensitivity": sensitivity,
        }
        yield pa.RecordBatch.from_pylist([end_state])


def _scan(
    batches: Batches, how: Smoothing, starts: StartStates
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, _State, float]]:
    """Yield each batch of a partition with its trends, its end state, and d(end trend) / d(partition start trend)."""
    state, sensitivity = None, 1.0
    for batch in batches:
        state = state or starts.get(batch["range_no"][0].as_py(), _State())
        series, times, values = (
            batch[name].to_numpy() for name in (how.series, how.time, how.value)
        )
        same_series = np.concatenate(
            ([series[0] == state.series], series[1:] == series[:-1])
        )
        gains = 1 - 0.5 ** np.where(
            same_series, np.diff(times, prepend=state.time) / how.half_life, np.inf
        )
        trends, batch_sensitivity = _compute_trends(
            values, gains, np.where(same_series, how.max_step, np.inf), state.trend
        )
        state = _State(int(series[-1]), int(times[-1]), float(trends[-1]))
        sensitivity = sensitivity * batch_sensitivity
        yield batch, trends, state, sensitivity


def _compute_trends(
    values: np.ndarray, gains: np.ndarray, limits: np.ndarray, start: float
) -> tuple[np.ndarray, float]:
    """Return all trend values of a batch and the derivative of the last one with respect to `start`.

    Once the clipped steps are known, each step is an affine map, so a prefix scan composes them in O(log n) array
    operations. The clipped steps are estimated from the previous iteration, and each iteration gets more of them right.
    """
    clipped = np.zeros_like(values)
    while True:
        factor = np.where(clipped == 0, 1 - gains, 1)
        offset = gains * np.where(clipped == 0, values, clipped)
        for shift in 2 ** np.arange((len(values) - 1).bit_length()):
            offset[shift:] += factor[shift:] * offset[:-shift]
            factor[shift:] = factor[shift:] * factor[:-shift]
        trends = factor * start + offset
        residuals = values - np.concatenate(([start], trends[:-1]))
        prev_clipped = clipped
        clipped = np.where(
            np.abs(residuals) > limits, np.copysign(limits, residuals), 0
        )
        if np.array_equal(prev_clipped, clipped):
            return trends, float(factor[-1])
