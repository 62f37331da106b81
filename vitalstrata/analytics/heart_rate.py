"""Time-series analytics on raw heart-rate samples.

The data is skewed: one subject may have a third of all samples, so no window spans all of a subject's samples.
Each analysis pre-aggregates into short time buckets and sorts only those, whose count is bounded by the time range.
"""

from pyspark.sql import DataFrame

from vitalstrata.functions import named_exprs
from vitalstrata.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    local_date,
    time_bucket,
    slot_start,
)
from vitalstrata.operators.frames import estimate_partition_count
from vitalstrata.operators.runs import label_runs
from vitalstrata.sources.heart_rate import readings, samples

# Zone -> lower bound as a percentage of the age-predicted maximum heart rate, highest first.
ZONES = {"PEAK": 85, "CARDIO": 70, "FAT_BURN": 50}
MAX_HEART_RATE_BASE = 220
DEFAULT_AGE = 40
PLAUSIBLE_AGES = (5, 105)
MAX_READING_DURATION_S = 10 * MINUTE

GRID_STEP_S = 5 * MINUTE
MAX_INTERPOLATION_GAP_S = 30 * MINUTE
_MAX_GAPS_PER_BLOCK = 50

WEAR_GAP_S = 15 * MINUTE

HIGH_BPM = 120
# Both the maximum gap within a high-heart-rate episode and the minimum episode duration.
EPISODE_S = 10 * MINUTE

RHYTHM_MIN_HOURS = 12


def audit_keys(raw_samples_df: DataFrame) -> DataFrame:
    """Find null or duplicate (subject_id, sample_time) keys. `versions` > 1 indicates conflicting values."""
    return (
        raw_samples_df.groupBy("subject_id", "sample_time", "utc_offset_s", "bpm")
        .agg(
            *named_exprs(
                rows="count(*)", earliest="min(landed_at)", latest="max(landed_at)"
            )
        )
        .groupBy("subject_id", "sample_time")
        .agg(
            *named_exprs(
                check_name="IF(sample_time IS NULL, 'not_null', 'unique')",
                row_count="sum(rows)",
                versions="count(*)",
                first_landed_at="min(earliest)",
                last_landed_at="max(latest)",
            )
        )
        .filter("sample_time IS NULL OR row_count > 1")
    )


def zone_minutes(
    raw_samples_df: DataFrame, subjects_df: DataFrame, year: int
) -> DataFrame:
    """Compute daily minutes per heart-rate zone, using ages in `year`. A reading lasts until the next, up to a cap."""
    min_age, max_age = PLAUSIBLE_AGES
    ages_df = subjects_df.selectExpr("subject_id", f"{year}L - birth_year AS age")
    max_heart_rate = f"({MAX_HEART_RATE_BASE} - IF(age BETWEEN {min_age} AND {max_age}, age, {DEFAULT_AGE}))"
    zone_cases = " ".join(
        f"WHEN 100 * bpm >= {min_pct} * {max_heart_rate} THEN '{zone}'"
        for zone, min_pct in ZONES.items()
    )

    def capped_duration_expr(start_col: str, end_col: str) -> str:
        return f"least(coalesce({end_col} - {start_col}, 0), {MAX_READING_DURATION_S * MICROS_PER_SECOND})"

    hourly_df = (
        readings(raw_samples_df)
        .groupBy("subject_id", "sample_time")
        .agg(*named_exprs(bpm="max(bpm)", offset_s="max(coalesce(utc_offset_s, 0))"))
        .selectExpr(
            "*",
            "unix_micros(sample_time) AS at",
            f"{time_bucket('sample_time', HOUR)} AS hour",
        )
        .selectExpr(
            "*", "lead(at) OVER (PARTITION BY hour, subject_id ORDER BY at) AS next_at"
        )
        .groupBy(
            "subject_id",
            "hour",
            "bpm",
            *named_exprs(date=local_date("sample_time", "offset_s")),
        )
        .agg(
            *named_exprs(
                instants="count(*)",
                micros=f"sum({capped_duration_expr('at', 'next_at')})",
                first_at="min(at)",
                open_at="max(IF(next_at IS NULL, at, NULL))",
            )
        )
        .join(ages_df, "subject_id", "left")
        .groupBy(
            "subject_id",
            "hour",
            "date",
            *named_exprs(zone=f"CASE {zone_cases} ELSE 'REST' END"),
        )
        .agg(
            *named_exprs(
                instants="sum(instants)",
                micros="sum(micros)",
                first_at="min(first_at)",
                open_at="max(open_at)",
            )
        )
    )
    # The last reading of each hour has no end time yet: it lasts until the first reading of any later hour.
    later_hours_window = "PARTITION BY subject_id ORDER BY hour DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    minutes_expr = f"sum(micros + {capped_duration_expr('open_at', 'next_at')}) / {MINUTE * MICROS_PER_SECOND}"
    return (
        hourly_df.selectExpr(
            "*", f"min(first_at) OVER ({later_hours_window}) AS next_at"
        )
        .groupBy("subject_id", "date", "zone")
        .agg(*named_exprs(instants="sum(instants)", minutes=minutes_expr))
    )


def resample_to_grid(
    raw_samples_df: DataFrame,
    step_s: int = GRID_STEP_S,
    max_gap_s: int = MAX_INTERPOLATION_GAP_S,
) -> DataFrame:
    """Resample to mean bpm per UTC slot, interpolating linearly between observed slots at most `max_gap_s` apart."""
    max_gap_slots = max_gap_s // step_s
    # Partition the window by block. Each block also gets the next block's first slots, to interpolate across the boundary.
    own_block, overlap_block = (
        f"floor((slot - {offset}) / {_MAX_GAPS_PER_BLOCK * (max_gap_slots + 1)})"
        for offset in (0, max_gap_slots)
    )
    block_window = "OVER (PARTITION BY subject_id, block ORDER BY slot)"
    step_offsets = f"sequence(0, IF(distance <= {max_gap_slots}, distance - 1, 0))"
    return (
        samples(raw_samples_df)
        .groupBy("subject_id", *named_exprs(slot=time_bucket("sample_time", step_s)))
        .agg(*named_exprs(samples="count(*)", bpm="avg(bpm)"))
        .selectExpr("*", f"explode(sequence({overlap_block}, {own_block})) AS block")
        .selectExpr(
            "*",
            f"lead(slot) {block_window} - slot AS distance",
            f"lead(bpm) {block_window} AS next_bpm",
        )
        .filter(f"block = {own_block}")
        .selectExpr("*", f"explode({step_offsets}) AS step")
        .selectExpr(
            "subject_id",
            f"timestamp_seconds((slot + step) * {step_s}) AS slot_start",
            "IF(step = 0, samples, 0) AS samples",
            "IF(step = 0, bpm, bpm + (next_bpm - bpm) * step / distance) AS bpm",
        )
    )


def fit_circadian_rhythm(
    raw_samples_df: DataFrame, min_hours: int = RHYTHM_MIN_HOURS
) -> DataFrame:
    """Fit a least-squares cosinor model (bpm = level + a cos + b sin) over local time of day for each subject.

    The fit needs only means and covariances, so it takes one aggregation and a closed-form solution.
    """
    micros_per_day = f"{DAY * MICROS_PER_SECOND}L"
    time_of_day = f"pmod(unix_micros(sample_time) + coalesce(utc_offset_s, 0) * {MICROS_PER_SECOND}L, {micros_per_day})"
    covariance_exprs = {
        f"{a}{b}": f"covar_pop({a}, {b})"
        for a, b in ("cc", "cs", "ss", "cy", "sy", "yy")
    }
    return (
        samples(raw_samples_df)
        .selectExpr("subject_id", "double(bpm) AS y", f"{time_of_day} AS micros")
        .selectExpr(
            "*",
            f"cos(2 * pi() * micros / {micros_per_day}) AS c",
            f"sin(2 * pi() * micros / {micros_per_day}) AS s",
        )
        .groupBy("subject_id")
        .agg(
            *named_exprs(
                samples="count(*)",
                hours=f"bit_count(bit_or(shiftleft(1, int(micros DIV {HOUR * MICROS_PER_SECOND}))))",
                **{name: f"avg({name})" for name in "csy"},
                **covariance_exprs,
            )
        )
        .filter(f"hours >= {min_hours}")
        .selectExpr(
            "*",
            "try_divide(cy * ss - sy * cs, cc * ss - cs * cs) AS cos_bpm",
            "try_divide(sy * cc - cy * cs, cc * ss - cs * cs) AS sin_bpm",
        )
        .selectExpr(
            "subject_id",
            "samples",
            "y - cos_bpm * c - sin_bpm * s AS level_bpm",
            "cos_bpm",
            "sin_bpm",
            "hypot(cos_bpm, sin_bpm) AS amplitude_bpm",
            "sqrt(greatest(yy - cos_bpm * cy - sin_bpm * sy, 0)) AS rmse_bpm",
        )
    )


def wear_slots(distinct_samples_df: DataFrame) -> DataFrame:
    """Aggregate samples into slots as wide as the session gap threshold, so no slot spans two wear sessions."""
    return distinct_samples_df.groupBy(
        "subject_id", *named_exprs(slot_start=slot_start("sample_time", WEAR_GAP_S))
    ).agg(
        *named_exprs(
            first_time="min(sample_time)",
            last_time="max(sample_time)",
            samples="count(*)",
            beats="sum(bpm)",
        )
    )


def wear_sessions(slots: DataFrame) -> DataFrame:
    """Sessionize the output of `wear_slots` into periods during which a device was worn."""
    return (
        label_runs(
            slots,
            ["subject_id"],
            "first_time",
            "last_time",
            f"INTERVAL {WEAR_GAP_S} SECONDS",
        )
        .groupBy("subject_id", *named_exprs(session_start="run_start"))
        .agg(
            *named_exprs(
                session_end="max(last_time)",
                samples="sum(samples)",
                avg_bpm="sum(beats) / sum(samples)",
            )
        )
    )


def high_rate_pieces(distinct_samples_df: DataFrame) -> DataFrame:
    """Split each `EPISODE_S`-wide slot into at most three segments that can be merged into episodes.

    The `high` segments hold the high readings before the slot's first low reading and after its last. Everything
    in between is a single non-high segment, because any high run inside it is too short to be an episode.
    """
    slot_start_expr = slot_start("sample_time", EPISODE_S)
    low_time_expr = f"IF(bpm < {HIGH_BPM}, sample_time, NULL)"
    slot_window = "OVER (PARTITION BY slot_start, subject_id)"
    side_expr = "CASE WHEN sample_time > last_low THEN 1 WHEN sample_time >= first_low THEN 0 ELSE -1 END"
    slotted_df = distinct_samples_df.select(
        "subject_id", "sample_time", "bpm", *named_exprs(slot_start=slot_start_expr)
    )
    partition_cols = ("slot_start", "subject_id")
    num_partitions = estimate_partition_count(distinct_samples_df)
    # All three steps below operate within a slot, so they can share one shuffle.
    partitioned_df = (
        slotted_df.repartition(num_partitions, *partition_cols)
        if num_partitions
        else slotted_df.repartition(*partition_cols)
    )
    return (
        partitioned_df.groupBy(*partition_cols, "sample_time")
        .agg(*named_exprs(bpm="max(bpm)"))
        .selectExpr(
            "*",
            f"min({low_time_expr}) {slot_window} AS first_low",
            f"max({low_time_expr}) {slot_window} AS last_low",
        )
        .groupBy("subject_id", "slot_start", *named_exprs(side=side_expr))
        .agg(
            *named_exprs(
                first_time="min(sample_time)",
                last_time="max(sample_time)",
                instants="count(*)",
                peak="max(bpm)",
            )
        )
        .selectExpr("* EXCEPT (side)", "side != 0 AS high")
    )


def merge_high_rate_intervals(pieces: DataFrame) -> DataFrame:
    """Merge the segments from `high_rate_pieces` into continuous high-heart-rate intervals of any duration."""
    subject_window = "OVER (PARTITION BY subject_id ORDER BY first_time)"
    is_continuation = f"lag(high) {subject_window} AND first_time <= lag(last_time) {subject_window} + INTERVAL {EPISODE_S} SECONDS"
    return (
        pieces.selectExpr("*", f"IF({is_continuation}, NULL, first_time) AS opening")
        .selectExpr("*", f"max(opening) {subject_window} AS episode_start")
        .filter("high")
        .groupBy("subject_id", "episode_start")
        .agg(
            *named_exprs(
                episode_end="max(last_time)",
                instants="sum(instants)",
                peak_bpm="bigint(max(peak))",
            )
        )
    )


def high_rate_episodes(pieces: DataFrame) -> DataFrame:
    """Return the high-heart-rate intervals that last long enough to raise an alert."""
    return merge_high_rate_intervals(pieces).filter(
        f"episode_end >= episode_start + INTERVAL {EPISODE_S} SECONDS"
    )
