"""Jobs recover from executor loss, which drops the executor's shuffle output and cached blocks."""

from tests.building import day, collect_sorted_rows, make_weather_response
from vitalstrata.plans import bronze
from vitalstrata.session import materialize
from vitalstrata.sources import weather


def simulate_executor_loss(spark) -> None:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().removeRdd(rdd_id)


def test_materialized_df_survives_executor_loss(spark):
    counts_df = materialize(
        spark.range(100).selectExpr("id DIV 40 AS part").groupBy("part").count()
    )
    simulate_executor_loss(spark)
    assert collect_sorted_rows(counts_df) == [(0, 40), (1, 40), (2, 20)]


def test_load_survives_executor_loss_between_parse_and_merge(spark, landing, lake):
    def lose_executor_and_continue() -> bool:
        simulate_executor_loss(spark)
        return False

    for high in (5, 8):
        landing.land(
            weather.INPUT,
            [make_weather_response([day(1), day(high)], highs=[high, high])],
        )
        entries_df = weather.entries(landing.inputs.read(weather.INPUT))
        bronze.load(
            lake,
            bronze.WEATHER,
            entries_df,
            run=bronze.RunContext(should_stop=lose_executor_and_continue),
        )
    assert collect_sorted_rows(lake.read(weather.DAILY), "date", "temp_max") == [
        (day(1), 8),
        (day(5), 5),
        (day(8), 8),
    ]
