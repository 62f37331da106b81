"""Synthetic input data with readings clustered on a few timestamps, to exercise ties and boundary conditions."""

import random
from dataclasses import asdict
from datetime import timedelta

from tests.building import (
    Landing,
    at,
    make_civil_date,
    make_daily_point,
    day,
    make_synced_record,
    element,
    export,
    make_instant_point,
    make_interval_point,
    format_json_time,
    make_page,
    sample,
    make_measure_group,
    make_scale_response,
    session,
    make_input_table,
    make_timed_element,
    make_weather_response,
)
from vitalstrata.plans.pivot import DailyMetric
from vitalstrata.sources import apple


class RandomRowGenerator:
    """Generates random rows for each input table, skewed toward subject 1 and including some malformed rows."""

    def __init__(self, seed: int):
        self.chance = random.Random(seed)

    def pick(self, *options):
        return self.chance.choice(options)

    def moment(self, max_steps: int = 30, step_minutes: int = 5):
        """Return a random timestamp from a fixed-interval grid around midnight, with up to one second of jitter."""
        return at(
            self.pick(0, 0, 0, 0, 1, -1),
            minutes=step_minutes * self.chance.randint(-max_steps, max_steps),
        )

    def span(self):
        start = self.moment(40, 30)
        return start, start + timedelta(minutes=self.pick(-5, 0, 15, 30, 60, 60, 120))

    def amount(self):
        return self.pick(0, 1, 30, 30, 400, " 7 ", "2.5", "n/a", None)

    def date(self):
        return day(self.chance.randint(-15, 20))

    def landed(self) -> dict:
        return {
            "subject_id": self.pick(1, 1, 1, 2, 3, 9),
            "landed_at": at(hours=6 * self.chance.randint(-3, 9)),
        }

    def name(self):
        return self.pick(None, "", f"point-{self.chance.randint(1, 25)}")

    def weather_responses(self) -> dict:
        dates = [
            self.pick(self.date(), self.date(), day(-360), day(61), day(62), "soon")
            for _ in range(12)
        ]
        series = [
            [
                self.pick(-0.1, 1, 1, 1, 1, 1, 5, None)
                for _ in range(self.pick(10, 12, 14))
            ]
            for _ in range(4)
        ]
        return make_weather_response(
            dates,
            *series,
            location_id=self.pick(1, 1, 2),
            landed_at=self.landed()["landed_at"],
        )

    def withings_responses(self) -> dict:
        def generate_group() -> dict:
            grams = (70_000, 70_050, 70_101, 95_000, 0, None)
            measures = [
                (self.pick(1, 1, 1, 6, 91), self.pick(*grams), -3) for _ in range(2)
            ]
            return make_measure_group(
                self.chance.randint(1, 50), *measures, when=self.moment(6, 1)
            )

        return make_scale_response(
            *(generate_group() for _ in range(6)),
            status=self.pick(0, 0, 0, 0, 601),
            **self.landed(),
        )

    def apple_exports(self) -> dict:
        activity_rings = ("activeEnergyBurned", "appleExerciseTime", "appleStandHours")
        elements = []
        for _ in range(4):
            values = {
                name: self.pick(30, 30, 30, self.amount())
                for ring in activity_rings
                for name in (ring, f"{ring}Goal")
            }
            elements += [
                make_timed_element(
                    "Record",
                    *self.span(),
                    type=self.pick(apple.STEPS, apple.DISTANCE),
                    value=self.amount(),
                ),
                make_timed_element(
                    "Workout",
                    *self.span(),
                    sourceName=self.pick("Phone", 'A "watch" & <more>'),
                ),
                element("ActivitySummary", dateComponents=self.date(), **values),
            ]
        return export(*elements, **self.landed())

    def google_pages(self) -> dict:
        offset = self.pick("0s", "-18000s", "3600s", None)

        def generate_sleep_stage() -> dict:
            start, end = self.span()
            return {
                "type": self.pick("DEEP", "REM", None),
                "startTime": format_json_time(start),
                "endTime": format_json_time(end),
            }

        point_factories = {
            "steps": lambda: make_interval_point(
                "steps", *self.span(), self.name(), offset, count=self.amount()
            ),
            "distance": lambda: make_interval_point(
                "distance", *self.span(), self.name(), offset, millimeters=self.amount()
            ),
            "sleep": lambda: make_interval_point(
                "sleep",
                *self.span(),
                self.name(),
                offset,
                stages=[generate_sleep_stage(), generate_sleep_stage()],
            ),
            "weight": lambda: make_instant_point(
                "weight",
                self.moment(9, 1) + timedelta(seconds=self.pick(0, 0.5)),
                weightGrams=self.pick(70_000, 70_151),
            ),
            "daily-resting-heart-rate": lambda: make_daily_point(
                "dailyRestingHeartRate",
                self.date(),
                beatsPerMinute=self.pick(55, 55, 56, 60, None),
            ),
            "heart-rate": lambda: {
                "civilStartTime": {"date": make_civil_date(self.date())},
                "heartRate": {
                    "beatsPerMinuteAvg": self.pick(70, "71.5", None),
                    "beatsPerMinuteMax": self.amount(),
                },
            },
            "exercise": lambda: session(
                self.name(),
                self.moment(),
                self.pick(0, 0.01, 5, 10, 20, 150),
                self.pick("RUNNING", "RUNNING", "running ", None),
                distanceMillimeters=self.amount(),
                caloriesKcal=self.amount(),
            ),
        }
        data_type = self.pick(*point_factories)
        page = make_page(
            data_type,
            *(point_factories[data_type]() for _ in range(8)),
            token=self.pick(None, "", "next"),
        )
        truncated_payload = (
            {"payload": page["payload"][:50]} if self.chance.random() < 0.1 else {}
        )
        return (
            page | truncated_payload | self.landed() | {"page_no": self.pick(1, 2, 4)}
        )

    def synced_records(self) -> dict:
        record_type = self.pick(
            apple.STEPS, apple.STEPS, apple.SLEEP, apple.SYSTOLIC, apple.DIASTOLIC, None
        )
        interval = (
            self.span()
            if record_type in (apple.STEPS, apple.SLEEP)
            else (self.moment(2), at())
        )
        value = (
            self.pick("Asleep", "InBed")
            if record_type == apple.SLEEP
            else self.amount()
        )
        metadata = {
            "source_name": self.pick("Phone", "phone", None),
            "unit_name": self.pick("count", "", None),
        }
        return make_synced_record(
            record_type, *interval, value, **metadata, **self.landed()
        )

    def heart_rate_samples(self) -> dict:
        sample_time = (
            self.moment(50) + timedelta(seconds=self.pick(0, 0, 0, 0, 0.25))
            if self.chance.random() < 0.98
            else None
        )
        bpm = self.pick(90, 119, *[120, 126, 153] * 3, 0, 255, None)
        return sample(
            sample_time,
            bpm,
            utc_offset_s=self.pick(0, None, -3600, 3600),
            **self.landed(),
        )

    def rollup_requests(self) -> dict:
        date_range = {
            "start_date": self.pick(self.date(), day(-900), None),
            "end_date": self.date(),
        }
        return date_range | {
            "subject_id": self.pick(1, 2, 4),
            "chunk_days": self.pick(None, 0, 1, 7, 2**31 - 1),
        }


_ROW_COUNTS = {
    "weather_responses": 30,
    "withings_responses": 30,
    "apple_exports": 30,
    "google_pages": 120,
    "synced_records": 600,
    "heart_rate_samples": 700,
    "rollup_requests": 30,
}


def generate_fact_tables(seed: int) -> dict:
    """Generate the fact tables, with rows shuffled and some duplicated."""
    generator, tables = RandomRowGenerator(seed), {}
    for name, row_count in _ROW_COUNTS.items():
        row_indices = [
            *range(row_count),
            *generator.chance.choices(range(row_count), k=row_count // 5),
        ]
        generator.chance.shuffle(row_indices)
        tables[name] = make_input_table(
            name, [getattr(generator, name)() for _ in range(row_count)]
        ).take(row_indices)
    return tables


def land_config_tables(landing: Landing) -> None:
    """Write one or two rows to each user-maintained config table."""
    distance_config = {
        "data_type": "distance",
        "shape": "interval",
        "value_key": "distance",
        "value_path": "millimeters",
    }
    landing.land(
        "metric_registry", [{"metric": "metres", "factor": 0.001, **distance_config}]
    )
    pivot_metrics = [
        DailyMetric("steps", apple.STEPS, "mean"),
        DailyMetric("in_bed", apple.SLEEP, "sum", "hours", "Bed"),
    ]
    landing.land("pivot_metrics", map(asdict, pivot_metrics))


def land_random_tables(landing: Landing, seed: int) -> None:
    """Write all input tables. Subject 9 has data but no `subjects` row; subject 4 has a row but no readings."""
    subjects = [(1, 1, 1985), (2, 2, 1900), (3, None, 2000), (4, 7, None)]
    landing.land(
        "subjects",
        [
            {"subject_id": subject_id, "location_id": location_id, "birth_year": year}
            for subject_id, location_id, year in subjects
        ],
    )
    land_config_tables(landing)
    for name, table in generate_fact_tables(seed).items():
        landing.land(name, table)
