"""Aggregate time series values over many time ranges, without joining each range to individual points."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vitalstrata.functions import named_exprs
from vitalstrata.functions.times import DAY, HOUR, MICROS_PER_SECOND, MINUTE

# Bucket widths in microseconds, from one microsecond to one day. The last is wider than the supported date range.
_BUCKET_WIDTHS = (
    1,
    *(seconds * MICROS_PER_SECOND for seconds in (1, MINUTE, HOUR, DAY)),
    2**61,
)
_TIERS = ", ".join(
    f"struct({width}L AS width, {parent_width}L AS outer_width)"
    for width, parent_width in pairwise(_BUCKET_WIDTHS)
)

# The first and the last microsecond of a range.
_RANGE_ENDPOINTS = ("low", "high - 1")


def _floor_to_bucket(micros: str, width: int | str) -> str:
    return f"({micros} - pmod({micros}, {width}))"


def _minute_of_hour(micros: str) -> str:
    return f"int(pmod({micros}, {HOUR * MICROS_PER_SECOND}) DIV {MINUTE * MICROS_PER_SECOND})"


def _get_covered_hours(ranges: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the hours that overlap any range, with a bitmask of the minutes in which a range starts or ends.

    Ranges are exploded into days first, so that a multi-year range does not produce one huge array of hours.
    """
    hour_micros = HOUR * MICROS_PER_SECOND
    day_micros = DAY * MICROS_PER_SECOND
    first_hour, last_hour = (
        _floor_to_bucket(endpoint, hour_micros) for endpoint in _RANGE_ENDPOINTS
    )
    minute_masks = (
        f"IF(hour = {_floor_to_bucket(endpoint, hour_micros)}, shiftleft(1L, {_minute_of_hour(endpoint)}), 0)"
        for endpoint in _RANGE_ENDPOINTS
    )
    return (
        ranges.selectExpr(
            "*", f"explode(sequence({first_hour}, {last_hour}, {day_micros})) AS day"
        )
        .selectExpr(
            "*",
            f"explode(sequence(day, least({last_hour}, day + {day_micros - hour_micros}), {hour_micros})) AS hour",
        )
        .groupBy(*key, "hour")
        .agg(*named_exprs(cut_minutes=f"bit_or({' | '.join(minute_masks)})"))
    )


def join_partial_aggregates(
    ranges: DataFrame,
    points: DataFrame,
    key: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Join each range to partial aggregates that together cover exactly the key's points within it.

    `ranges` needs range_start (inclusive) before range_end (exclusive). The result repeats each range with
    `points`, `total` and `peak`, the count, sum and maximum of `value_col`, for the caller to combine. They are
    null where no points match.

    Points are pre-aggregated into microsecond, second, minute, hour and day buckets. A range matches each bucket
    that it fully contains unless it also contains the parent bucket, so the matches at each tier have at most two
    parents. The cost therefore scales with ranges plus points, regardless of how densely they overlap.

    Duplicate rows in `points` are counted once. `ranges` is read twice.
    """
    micro_ranges = ranges.selectExpr(
        "*", "unix_micros(range_start) AS low", "unix_micros(range_end) AS high"
    )
    buckets = (
        points.selectExpr("*", f"unix_micros({time_col}) AS at")
        .selectExpr("*", f"{_floor_to_bucket('at', HOUR * MICROS_PER_SECOND)} AS hour")
        .join(_get_covered_hours(micro_ranges, key), [*key, "hour"])
        .drop(time_col, "hour")
        .distinct()
        .selectExpr("*", f"inline(array({_TIERS}))")
        .filter(
            f"width >= {MINUTE * MICROS_PER_SECOND} OR bit_get(cut_minutes, {_minute_of_hour('at')}) = 1"
        )
        .groupBy(
            *key,
            "width",
            *named_exprs(
                outer=_floor_to_bucket("at", "outer_width"),
                cell=_floor_to_bucket("at", "width"),
            ),
        )
        .agg(
            *named_exprs(
                points="count(*)", total=f"sum({value_col})", peak=f"max({value_col})"
            )
        )
    )
    parent_buckets_sql = ", ".join(
        _floor_to_bucket(endpoint, "outer_width") for endpoint in _RANGE_ENDPOINTS
    )
    range_edges = (
        micro_ranges.selectExpr("*", f"inline(array({_TIERS}))")
        .selectExpr(
            "*", f"explode(array_distinct(array({parent_buckets_sql}))) AS outer"
        )
        .filter("outer < low OR outer + outer_width > high")
    )
    same_parent_sql = " AND ".join(
        f"edges.{name} = cells.{name}" for name in (*key, "width", "outer")
    )
    join_condition = expr(
        f"{same_parent_sql} AND cell >= low AND cell + cells.width <= high"
    )
    joined = range_edges.alias("edges").join(
        buckets.alias("cells"), join_condition, "left"
    )
    return joined.select(
        *(f"edges.{name}" for name in ranges.columns), "points", "total", "peak"
    )
