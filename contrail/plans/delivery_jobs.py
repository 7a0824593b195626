"""Jobs over flights that land late or more than once, each ``(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import daily_delays, risk_backtest
from contrail.operators.deliveries import latest_deliveries
from contrail.session import run_folder
from contrail.sources.tables import read_flight_legs


def daily_delay_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights and departure delays per flight date and carrier, loaded one landing month at a time."""
    table = run_folder(spark, "daily_delay_table")
    for landed in daily_delays.landing_months(read_flight_legs(spark, base_dir)):
        daily_delays.load_landed_flights(landed, table)
    return daily_delays.read_daily_delays(spark, table)


def delay_risk_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted against actual long delays per risk group, for every month but the first."""
    legs = read_flight_legs(spark, base_dir)
    flights_path = os.path.join(run_folder(spark, "delay_risk_backtest"), "flights")
    latest_deliveries(legs).write.parquet(flights_path)
    return risk_backtest.delay_risk_backtest(spark.read.schema(legs.schema).parquet(flights_path))
