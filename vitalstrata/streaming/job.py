"""Run Structured Streaming jobs that ingest files into the lake."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vitalstrata.lake import Lake
from vitalstrata.operators.frames import repartition_small_scan, union_all
from vitalstrata.sources.inputs import Inputs
from vitalstrata.streaming.derived import DerivedTable


@dataclass(frozen=True)
class StreamJob:
    """Streams each input table into bronze using its handler in `absorb`, then updates the `derived` tables.

    Spark may replay a micro-batch after a failure. This is safe because every step is idempotent.
    """

    name: str
    absorb: dict[str, Callable[[Lake, DataFrame], None]]
    derived: Sequence[DerivedTable] = ()

    def start(
        self, lake: Lake, inputs: Inputs, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start from the last checkpoint. Without a `trigger_interval`, stop once all available data is processed."""
        streams = [
            inputs.stream(name).selectExpr("*", f"'{name}' AS input_name")
            for name in self.absorb
        ]
        columns_by_input = {
            name: stream.columns[:-1]
            for name, stream in zip(self.absorb, streams, strict=True)
        }

        def process_batch(batch: DataFrame, _batch_id: int) -> None:
            batch = (
                repartition_small_scan(batch) if "payload" in batch.columns else batch
            )
            with lake.write_lock:
                for name, handler in self.absorb.items():
                    handler(
                        lake,
                        batch.filter(f"input_name = '{name}'").selectExpr(
                            *columns_by_input[name]
                        ),
                    )
                for table in self.derived:
                    table.update(lake)

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            union_all(streams)
            .writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option(
            "checkpointLocation", f"{lake.root}/streams/{self.name}"
        ).start()

    def catch_up(self, lake: Lake, inputs: Inputs) -> None:
        """Process everything that has landed since the job last ran, then return."""
        self.start(lake, inputs).awaitTermination()
