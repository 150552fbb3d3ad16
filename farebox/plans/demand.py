"""Forecasting how many trips start in each zone on each day of the coming month.

A zone's forecast for a day is its mean demand on the same weekday over the last weeks
of history. How many weeks count is decided on history alone: the last stretch of it,
as long as the forecast, is forecast from what came before, and the number of weeks
with the smallest squared error wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from farebox.functions.time_parts import in_days
from farebox.operators.joins import bounded_broadcast
from farebox.session import run_folder
from farebox.sinks.tables import read_back, replace_table
from farebox.sources.tables import green_trips, taxi_zones, yellow_trips

# Numbers of past weeks that the trial on history chooses from.
WEEKS = (1, 2, 4, 6, 8, 12, 16)


def _day(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def daily_demand(spark: SparkSession, root: str, first: str, last: str) -> DataFrame:
    """``zone, day, trips``: pickups of both taxis, for zones and days that have any."""
    starts = [trips.select(F.col("PULocationID").alias("zone"), F.col(pickup).alias("at"))
              for trips, pickup in ((yellow_trips(spark, root), "tpep_pickup_datetime"),
                                    (green_trips(spark, root), "lpep_pickup_datetime"))]
    inside = starts[0].unionByName(starts[1]).where(in_days(F.col("at"), first, last) & F.col("zone").isNotNull())
    return inside.groupBy("zone", F.to_date("at").alias("day")).agg(F.count(F.lit(1)).alias("trips"))


def weekday_means(demand: DataFrame, zones: DataFrame, last: dt.date, days: int, weeks: tuple[int, ...]) -> DataFrame:
    """Forecasts ``mean_{w}`` and the ``actual`` demand of each zone for ``days`` days after ``last``.

    Only demand up to ``last`` enters the forecasts; a day without trips counts as zero.
    """
    ago = F.floor(F.datediff(_day(last), "day") / 7)
    past = demand.where(F.col("day") <= _day(last)).groupBy(
        F.col("zone").alias("_zone"), F.dayofweek("day").alias("_weekday")).agg(
        *[(F.sum(F.when(ago < w, F.col("trips")).otherwise(0)) / w).alias(f"mean_{w}") for w in weeks])
    ahead = zones.select("LocationID", F.explode(F.sequence(
        _day(last + dt.timedelta(days=1)), _day(last + dt.timedelta(days=days)))).alias("pickup_date"))
    found = demand.select(F.col("zone").alias("_z"), F.col("day").alias("_d"), "trips")
    zero = F.lit(0).cast("long")
    return (ahead.join(bounded_broadcast(past), (F.col("LocationID") == F.col("_zone")) &
                       (F.dayofweek("pickup_date") == F.col("_weekday")), "left")
                 .join(bounded_broadcast(found), (F.col("LocationID") == F.col("_z")) &
                       (F.col("pickup_date") == F.col("_d")), "left")
                 .select("LocationID", "pickup_date", F.coalesce("trips", zero).alias("actual"),
                         *[F.coalesce(f"mean_{w}", F.lit(0.0)).alias(f"mean_{w}") for w in weeks]))


def zone_demand_forecast(spark: SparkSession, root: str, first: str = "2019-01-01", last: str = "2019-05-31",
                         days: int = 30) -> DataFrame:
    """Forecast each zone's daily pickups for ``days`` days after ``last``, beside what happened."""
    end = dt.date.fromisoformat(last)
    counted = daily_demand(spark, root, first, (end + dt.timedelta(days=days)).isoformat())
    path = run_folder(spark, "daily_demand")
    replace_table(counted, path)
    demand = read_back(spark, path, counted.schema)
    zones = taxi_zones(spark, root)

    trial_end = end - dt.timedelta(days=days)
    known = (trial_end - dt.date.fromisoformat(first)).days // 7
    weeks = tuple(w for w in WEEKS if w <= known) or WEEKS[:1]
    trial = weekday_means(demand.where(F.col("day") <= _day(end)), zones, trial_end, days, weeks)
    errors = trial.agg(*[F.avg((F.col("actual") - F.col(f"mean_{w}")) ** 2).alias(f"mean_{w}") for w in weeks]).first()
    best = min(weeks, key=lambda w: (errors[f"mean_{w}"] or 0.0, w))
    return weekday_means(demand, zones, end, days, (best,)).select(
        "LocationID", "pickup_date", F.col("actual").alias("actual_trips"),
        F.col(f"mean_{best}").alias("forecast_trips"))
