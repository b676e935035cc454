"""Forecasting how many pickups each zone will have in each hour.

The model is a table: an expected number of pickups per zone and hour of the week.  A quiet zone
has too few pickups to show its own weekly rhythm, so its counts are blended with the rhythm of
the whole city at the zone's own level; the busier the zone, the more its own counts weigh.  How
much the city's rhythm weighs is chosen by forecasting the last weeks before the cut from those
before them.  Saved as Parquet, the model forecasts any later hours without being fitted again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityframe.plans.trips import pickup_zone_assignment
from cityframe.session import cut_lineage, scratch_path

WEEK = 168
MODEL = "zone_id bigint, week_hour int, expected double"


def week_hour(time: Column) -> Column:
    """Hour of the week, 0 on Monday at midnight."""
    return (F.weekday(time) * 24 + F.hour(time)).cast("int")


def hourly_pickups(pickups: DataFrame) -> DataFrame:
    """Pickups per zone and wall-clock hour, without the hours that have none."""
    hour = F.to_timestamp_ntz(F.date_format("pickup_datetime", "yyyy-MM-dd HH"), F.lit("yyyy-MM-dd HH"))
    return (pickups.where("zone_id is not null and pickup_datetime is not null")
            .groupBy("zone_id", hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("pickups")))


def _rates(hourly: DataFrame, start: dt.datetime, weeks: int, city_weight: float) -> DataFrame:
    """The model from the last ``weeks`` weeks before ``start``, in which each hour of the week occurs ``weeks`` times."""
    since = F.lit(start - dt.timedelta(weeks=weeks)).cast("timestamp_ntz")
    recent = hourly.where((F.col("hour_start") >= since) & (F.col("hour_start") < F.lit(start).cast("timestamp_ntz")))
    own = recent.groupBy("zone_id", week_hour(F.col("hour_start")).alias("week_hour")).agg(F.sum("pickups").alias("n"))
    levels = own.groupBy("zone_id").agg(F.sum("n").alias("level"))
    city = own.groupBy("week_hour").agg(F.sum("n").alias("city"))
    rhythm = city.select("week_hour", (F.col("city") / F.sum("city").over(Window.partitionBy())).alias("share"))  # a week's hours
    zones = hourly.select("zone_id").distinct().join(levels, "zone_id", "left")
    grid = zones.withColumn("week_hour", F.explode(F.sequence(F.lit(0), F.lit(WEEK - 1))))
    usual = F.coalesce(F.col("level") * F.col("share"), F.lit(0.0))  # in ``weeks`` weeks
    blended = grid.join(rhythm, "week_hour", "left").withColumn("usual", usual).join(own, ["zone_id", "week_hour"], "left")
    # ``city_weight`` pickups' worth of trust in the rhythm: the more a zone has, the less it leans on the city.
    trust = F.col("usual") / (F.col("usual") + city_weight)
    expected = trust * F.coalesce("n", F.lit(0)) + (1 - trust) * F.col("usual")
    return blended.select("zone_id", "week_hour", (expected / weeks).alias("expected"))


def forecast(model: DataFrame, start: dt.datetime, hours: int) -> DataFrame:
    """Expected pickups (``zone_id``, ``hour_start``, ``predicted``) of every zone for ``hours`` hours from ``start`` on."""
    first = F.lit(start).cast("timestamp_ntz")
    ahead = model.sparkSession.range(hours).select((first + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("hour_start"))
    return ahead.withColumn("week_hour", week_hour(F.col("hour_start"))).join(model, "week_hour").select(
        "zone_id", "hour_start", F.col("expected").alias("predicted"))


def with_actual(forecasts: DataFrame, hourly: DataFrame) -> DataFrame:
    """Forecasts beside what happened."""
    return forecasts.join(hourly.withColumnRenamed("pickups", "actual"), ["zone_id", "hour_start"], "left").withColumn(
        "actual", F.coalesce("actual", F.lit(0)).cast("bigint"))


def squared_error(compared: DataFrame) -> float:
    """Sum of the squared differences between ``predicted`` and ``actual``."""
    return compared.agg(F.sum((F.col("predicted") - F.col("actual")) ** 2)).first()[0] or 0.0


def fit_demand(pickups: DataFrame, start: dt.datetime, weeks: int = 26, held_back: int = 4,
               city_weights: Sequence[float] = (5.0, 20.0, 80.0, 320.0)) -> DataFrame:
    """Learn from the ``pickups`` (``zone_id``, ``pickup_datetime``) before ``start``; returns the model.

    Uses up to ``weeks`` whole weeks.  The weight of the city's rhythm is the one of ``city_weights``
    that forecasts the last ``held_back`` weeks best, or the first if there are too few weeks to tell.
    """
    past = cut_lineage(hourly_pickups(pickups.where(F.col("pickup_datetime") < F.lit(start).cast("timestamp_ntz"))))
    first = past.agg(F.min("hour_start")).first()[0]
    covered = max(1, min(weeks, (start - first) // dt.timedelta(weeks=1))) if first else 1
    weight = city_weights[0]
    if covered > held_back and len(city_weights) > 1:
        cut = start - dt.timedelta(weeks=held_back)
        before = past.where(F.col("hour_start") < F.lit(cut).cast("timestamp_ntz"))
        errors = {w: squared_error(with_actual(forecast(_rates(before, cut, covered - held_back, w), cut, held_back * WEEK), past))
                  for w in city_weights}
        weight = min(errors, key=errors.get)
    return _rates(past, start, covered, weight)


def save_demand_model(model: DataFrame, path: str) -> None:
    """Keep a model for later forecasts; an existing folder is an error."""
    model.write.parquet(path)


def load_demand_model(spark: SparkSession, path: str) -> DataFrame:
    """A model that ``save_demand_model`` kept."""
    return spark.read.schema(MODEL).parquet(path)


def _zone_pickups(spark: SparkSession, base: str) -> DataFrame:
    return pickup_zone_assignment(spark, base).select(F.col("pickup_zone").alias("zone_id"), "pickup_datetime")


def zone_demand_forecast(spark: SparkSession, base: str, start: dt.datetime = dt.datetime(2016, 6, 1), days: int = 28,
                         model_path: str | None = None) -> DataFrame:
    """Forecast pickups per zone for each hour of the ``days`` days from ``start`` on, beside what happened.

    The model learns from trips before ``start`` only and is saved to ``model_path``, by default in
    the checkpoint folder.
    """
    pickups = _zone_pickups(spark, base)
    path = model_path or scratch_path(spark, "zone-demand-model")
    save_demand_model(fit_demand(pickups, start), path)
    return with_actual(forecast(load_demand_model(spark, path), start, 24 * days), hourly_pickups(pickups)).select(
        "zone_id", "hour_start", "predicted", "actual")


def zone_demand_errors(spark: SparkSession, base: str, start: dt.datetime = dt.datetime(2016, 6, 1), days: int = 28) -> DataFrame:
    """Mean squared error of the forecast per zone, beside that of repeating the zone's pickups of a week earlier."""
    compared = zone_demand_forecast(spark, base, start, days)
    earlier = hourly_pickups(_zone_pickups(spark, base)).select(
        "zone_id", (F.col("hour_start") + F.make_dt_interval(days=F.lit(7))).alias("hour_start"), F.col("pickups").alias("week_earlier"))
    both = compared.join(earlier, ["zone_id", "hour_start"], "left")

    def error(guess: Column) -> Column:
        return F.avg((guess - F.col("actual")) ** 2)

    return both.groupBy("zone_id").agg(F.sum("actual").alias("pickups"), error(F.col("predicted")).alias("forecast_error"),
                                       error(F.coalesce("week_earlier", F.lit(0))).alias("week_earlier_error"))
