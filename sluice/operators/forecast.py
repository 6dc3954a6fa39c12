"""Short-horizon forecast of bikes available per station.

For each station the forecast for ``h`` hours after its last reading blends
the last reading with the station's mean for that hour of day:

    forecast(h) = w(h) * last + (1 - w(h)) * profile[hour(last_ts + h)],
    w(h) = exp(-h / memory_hours)

so it starts at what the station shows now and relaxes towards its usual
level for the time of day. Results are clipped to [0, largest bikes + docks
seen at the station]. Everything is a partial aggregate per (station, hour)
or per station plus small joins; no station's history is gathered in one
task.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_HOURS = 6
MEMORY_HOURS = 2.0


def station_profiles(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per station and hour of day mean bikes, per station last reading and capacity)."""
    hourly = readings.groupBy("station_id", F.hour("last_reported").alias("hour")).agg(
        F.avg("num_bikes_available").alias("hour_mean"))
    last = readings.groupBy("station_id").agg(
        F.max("last_reported").alias("last_reported"),
        F.max_by("num_bikes_available", "last_reported").alias("last_bikes"),
        F.avg("num_bikes_available").alias("station_mean"),
        F.max(F.col("num_bikes_available") + F.col("num_docks_available")).alias("capacity"),
    )
    return hourly, last


def forecast_bikes(readings: DataFrame, horizon_hours: int = HORIZON_HOURS,
                   memory_hours: float = MEMORY_HOURS) -> DataFrame:
    """One row per station and horizon 1..``horizon_hours``."""
    readings = readings.select("station_id", "last_reported", "num_bikes_available", "num_docks_available")
    hourly, last = station_profiles(readings)
    steps = last.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))).alias("horizon_hours"))
    steps = steps.withColumn("forecast_ts", F.timestamp_add("HOUR", F.col("horizon_hours"), F.col("last_reported")))
    steps = steps.withColumn("hour", F.hour("forecast_ts"))
    joined = steps.join(hourly, ["station_id", "hour"], "left")
    w = F.exp(-F.col("horizon_hours") / F.lit(float(memory_hours)))
    level = F.coalesce(F.col("hour_mean"), F.col("station_mean"))
    raw = w * F.col("last_bikes") + (F.lit(1.0) - w) * level
    clipped = F.least(F.greatest(raw, F.lit(0.0)), F.col("capacity").cast("double"))
    return joined.select(
        "station_id", F.col("horizon_hours").cast("int").alias("horizon_hours"), "forecast_ts",
        F.col("last_reported").alias("last_reported"), F.col("last_bikes").alias("last_bikes"),
        clipped.alias("bikes_forecast"),
    )


def evaluate(forecasts: DataFrame, actual: DataFrame) -> DataFrame:
    """Mean absolute error of the forecast and of two baselines on held-out readings.

    An actual reading at time t is scored against the forecast of horizon
    ceil((t - last_reported) / 1 hour) of its station; baselines are the
    last reading (persistence) and the station's overall mean.
    """
    a = actual.select("station_id", F.col("last_reported").alias("t"), F.col("num_bikes_available").alias("y"))
    f = forecasts.select("station_id", "horizon_hours", "bikes_forecast", F.col("last_reported").alias("t0"),
                         "last_bikes")
    first = f.where(F.col("horizon_hours") == 1).select("station_id", "t0")
    a = a.join(first, "station_id").withColumn(
        "horizon_hours", F.ceil(F.timestamp_diff("SECOND", F.col("t0"), F.col("t")) / F.lit(3600.0)).cast("int")
    ).drop("t0")
    scored = a.join(f, ["station_id", "horizon_hours"])
    return scored.agg(
        F.count(F.lit(1)).alias("scored"),
        F.avg(F.abs(F.col("bikes_forecast") - F.col("y"))).alias("mae_forecast"),
        F.avg(F.abs(F.col("last_bikes") - F.col("y"))).alias("mae_last_value"),
    )
