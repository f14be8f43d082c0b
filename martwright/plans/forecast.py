"""Daily sales forecast per store from its weekdays and the weather expected for the days ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.contracts import STORES
from martwright.operators.dedup import latest_per_key
from martwright.plans import reports
from martwright.plans import snapshots as snap
from martwright.plans.mart import STORE_COLUMNS
from martwright.plans.weather import with_coordinate_key
from martwright.sources.files import replace_table
from martwright.sources.tables import read_table, run_folder

WEATHER = ["temperature_avg", "precipitation"]


def sales_history(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Each store's gap-free daily ``sales`` with the day's weather, and each store's rounded coordinates."""
    stores = with_coordinate_key(snap.snapshot_of(spark, tables_dir, STORES, STORE_COLUMNS), "str_lat", "str_lon").select("str_id", "lat4", "lon4")
    weather = snap.current_weather(spark, tables_dir).select(F.col("weather_date").alias("day"), "lat4", "lon4", *WEATHER)
    sales = reports.store_daily_series(spark, tables_dir).select("str_id", "day", F.col("sales_total").cast("double").alias("sales"))
    return sales.join(stores, "str_id").join(weather, ["day", "lat4", "lon4"], "left").select("str_id", "day", "sales", *WEATHER), stores


def known_outlook(outlook: DataFrame, stores: DataFrame, last_day: dt.date) -> DataFrame:
    """The weather expected at each store on each later day, by the last issue before the end of ``last_day`` that has values."""
    end = F.lit(last_day + dt.timedelta(days=1)).cast("timestamp_ntz")
    usable = with_coordinate_key(outlook.where((F.col("issued_at") < end) & (F.col("weather_date") > F.lit(last_day)) & F.col("temperature_avg").isNotNull() & F.col("precipitation").isNotNull()))
    latest = latest_per_key(usable.select("weather_date", "lat4", "lon4", "issued_at", "outlook_id", *WEATHER), ["weather_date", "lat4", "lon4"], ["issued_at", "outlook_id"])
    return latest.join(stores, ["lat4", "lon4"]).select("str_id", F.col("weather_date").alias("forecast_day"), *WEATHER)


def forecast(history: DataFrame, expected: DataFrame, last_day: dt.date, days: int) -> DataFrame:
    """Sales of the ``days`` after ``last_day``, learned from the days up to it.

    A store's day gets its weekday's mean, plus what warmth and rain have been worth at
    that store: a least-squares fit of how far sales lay from their weekday's mean on how
    far the weather did.  Days without expected weather get the mean alone.
    """
    profile = Window.partitionBy("str_id", F.dayofweek("day"))
    past = history.where(F.col("day") <= F.lit(last_day))
    dry = F.when(F.col("temperature_avg").isNotNull() & F.col("precipitation").isNotNull(), F.lit(1))
    apart = past.select("*", *[(F.col(c) - F.avg(F.when(dry == 1, F.col(c))).over(profile)).alias(a) for c, a in (("sales", "s"), ("temperature_avg", "t"), ("precipitation", "p"))]).where(dry == 1)
    sums = apart.groupBy("str_id").agg(*[F.sum(F.col(a) * F.col(b)).alias(a + b) for a, b in ("tt", "pp", "tp", "ts", "ps")])
    # Where both effects can't be told apart, or one never varies, neither is used.
    room = F.expr("tt * pp - tp * tp")
    fits = room > F.expr("1e-9 * tt * pp")
    worth = sums.select("str_id", F.when(fits, F.expr("ts * pp - ps * tp") / room).alias("per_degree"), F.when(fits, F.expr("ps * tt - ts * tp") / room).alias("per_mm"))
    means = past.groupBy("str_id", F.dayofweek("day").alias("weekday")).agg(
        F.avg("sales").alias("weekday_mean"), *[F.avg(c).alias(f"usual_{c}") for c in WEATHER], F.count(F.lit(1)).alias("history_days"))
    ahead = (means.select("*", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("horizon_day"))
             .withColumn("forecast_day", F.date_add(F.lit(last_day), F.col("horizon_day"))).where(F.dayofweek("forecast_day") == F.col("weekday")))
    effect = (F.col("per_degree") * (F.col("temperature_avg") - F.col("usual_temperature_avg")) + F.col("per_mm") * (F.col("precipitation") - F.col("usual_precipitation")))
    return (ahead.join(expected, ["str_id", "forecast_day"], "left").join(worth, "str_id", "left")
            .select("str_id", "forecast_day", "horizon_day", (F.col("weekday_mean") + F.coalesce(effect, F.lit(0.0))).alias("forecast_sales"),
                    "weekday_mean", *WEATHER, "history_days"))


def store_sales_forecast(spark: SparkSession, tables_dir: str, days: int = 14) -> DataFrame:
    """Forecast each store's sales for the ``days`` after the last sale day.

    ``mean_error`` is how far, on average, the same forecast made ``days`` earlier, with
    what was known then, lay from the sales that followed.
    """
    root = run_folder(spark, "forecast")
    history, stores = sales_history(spark, tables_dir)
    replace_table(history, f"{root}/history")
    history, outlook = spark.read.parquet(f"{root}/history"), read_table(spark, tables_dir, "weather_outlook")
    last = history.agg(F.max("day")).first()[0] or dt.date.min

    def made_on(day: dt.date) -> DataFrame:
        return forecast(history, known_outlook(outlook, stores, day), day, days)

    before = made_on(last - dt.timedelta(days=days)) if last > dt.date.min else made_on(last)
    errors = (before.join(history.select("str_id", F.col("day").alias("forecast_day"), "sales"), ["str_id", "forecast_day"])
              .groupBy("str_id").agg(F.avg(F.abs(F.col("forecast_sales") - F.col("sales"))).alias("mean_error")))
    return made_on(last).join(errors, "str_id", "left")
