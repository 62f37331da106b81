"""Builders for small test inputs. All readings, people and malformed payloads in the tests are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitalstrata.sources.inputs import SCHEMAS, Inputs

START = datetime(2025, 3, 1, tzinfo=UTC)

_ids = count(1)


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from midnight UTC on 1 March 2025."""
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


def day(number: int) -> date:
    """Return the given day of March 2025. Numbers outside 1 to 31 roll over into other months."""
    return at(days=number - 1).date()


def format_json_time(timestamp: datetime) -> str:
    return timestamp.isoformat().replace("+00:00", "Z")


def format_phone_time(timestamp: datetime) -> str:
    return timestamp.strftime("%Y-%m-%d %H:%M:%S %z")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples, nulls last. Timestamps are returned in UTC."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def make_input_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow input table. Ids auto-increment, so the later row wins a tie on `landed_at`."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    defaults = {"subject_id": 1, "landed_at": START, "run_id": 1, "page_no": 1}
    if name == "weather_responses":
        defaults |= {"location_id": 1, "latitude": 48.5, "longitude": 2.25}
    return pa.Table.from_pylist(
        [{schema.names[0]: next(_ids)} | defaults | row for row in rows], schema
    )


def make_input_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_input_table(name, rows), SCHEMAS[name])


class Landing:
    """A landing directory to which tests write input files one at a time."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.folder = folder
        self.inputs = Inputs(spark, str(folder))

    def land(self, name: str, rows: Iterable[dict] | pa.Table) -> None:
        table_dir = self.folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            rows if isinstance(rows, pa.Table) else make_input_table(name, rows),
            table_dir / f"{next(_ids)}.parquet",
        )


def make_weather_response(
    dates: list, highs=None, lows=None, rain=None, pressure=None, **columns
) -> dict:
    daily = {
        "time": [str(value) if isinstance(value, date) else value for value in dates],
        "temperature_2m_max": highs,
        "temperature_2m_min": lows,
        "precipitation_sum": rain,
        "pressure_msl_mean": pressure,
    }
    return {"payload": json.dumps({"latitude": 0.0, "daily": daily}), **columns}


def make_measure_group(
    grpid: int | None, *measures: tuple, when: datetime = START, **overrides
) -> dict:
    """Build a Withings measure group from (type, value, unit) tuples."""
    measure_dicts = [
        dict(zip(("type", "value", "unit"), measure, strict=True))
        for measure in measures
    ]
    return {
        "grpid": grpid,
        "date": int(when.timestamp()),
        "category": 1,
        "measures": measure_dicts,
    } | overrides


def weighing(grpid: int, when: datetime, grams: int) -> dict:
    return make_measure_group(grpid, (1, grams, -3), when=when)


def make_scale_response(*groups: dict, status: int | None = 0, **columns) -> dict:
    return {
        "payload": json.dumps({"status": status, "body": {"measuregrps": groups}}),
        **columns,
    }


def element(tag: str, *children: str, **attributes: object) -> str:
    attrs_xml = "".join(
        f' {name}="{escape(str(value), {chr(34): "&quot;"})}"'
        for name, value in attributes.items()
    )
    return (
        f"<{tag}{attrs_xml}>{''.join(children)}</{tag}>"
        if children
        else f"<{tag}{attrs_xml}/>"
    )


def make_timed_element(
    tag: str, start: datetime, end: datetime, *children: str, **attributes: object
) -> str:
    defaults = {
        "sourceName": "Phone",
        "startDate": format_phone_time(start),
        "endDate": format_phone_time(end),
    }
    return element(tag, *children, **defaults | attributes)


def export(*elements: str, **columns) -> dict:
    return {
        "payload": f'<?xml version="1.0"?>\n<HealthData>{"".join(elements)}</HealthData>\n',
        **columns,
    }


def make_page(
    data_type: str, *points: object, token: str | None = None, **columns
) -> dict:
    body = {"rollupDataPoints" if data_type == "heart-rate" else "dataPoints": points}
    return {
        "data_type": data_type,
        "payload": json.dumps(body | {"nextPageToken": token}),
        **columns,
    }


def make_interval_point(
    value_key: str, start: datetime, end: datetime, name=None, offset="0s", **fields
) -> dict:
    interval = {
        "startTime": format_json_time(start),
        "endTime": format_json_time(end),
        "startUtcOffset": offset,
    }
    return {
        "name": name,
        "dataSource": {"platform": "WATCH"},
        value_key: {"interval": interval, **fields},
    }


def make_instant_point(value_key: str, when: datetime, name=None, **fields) -> dict:
    return {
        "name": name,
        value_key: {
            "sampleTime": {"physicalTime": format_json_time(when), "utcOffset": "0s"},
            **fields,
        },
    }


def make_civil_date(value: date) -> dict:
    return {"year": value.year, "month": value.month, "day": value.day}


def make_daily_point(value_key: str, when: date, **fields) -> dict:
    return {value_key: {"date": make_civil_date(when), **fields}}


def session(
    name: str,
    start: datetime,
    minutes: float,
    exercise_type: str | None = "RUNNING",
    **metrics,
) -> dict:
    fields = {
        "exerciseType": exercise_type,
        "activeDuration": f"{minutes * 60}s",
        "metricsSummary": metrics,
    }
    return make_interval_point(
        "exercise", start, start + timedelta(minutes=minutes), name, **fields
    )


def make_synced_record(
    record_type: str | None, start: datetime, end: datetime, value: object, **columns
) -> dict:
    fields = {
        "start_date": format_phone_time(start),
        "end_date": format_phone_time(end),
        "value_text": str(value),
    }
    return {"record_type": record_type, "source_name": "Phone"} | fields | columns


def sample(when: datetime | None, bpm: int | None, **columns) -> dict:
    return {"sample_time": when, "utc_offset_s": 0, "bpm": bpm} | columns
