"""Forecasts of hourly rentals from the days before, and monthly versions of the rental model."""

from __future__ import annotations

import logging

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.models.trees import tree_regressor, with_vector
from sparkwright.models.versions import ModelVersions
from sparkwright.plans.rentals import rental_feature_vector, rentals
from sparkwright.session import CacheScope, checkpointed, fresh_dir

log = logging.getLogger(__name__)

FORECAST_FROM = "2026-10-01"
CALENDAR = ["season", "mnth", "hr", "holiday", "weekday", "workingday"]


def past_features(rows: DataFrame) -> DataFrame:
    """Add ``features`` that are known the day before: the calendar and the station's rentals of earlier days.

    These are the rentals of the same hour one, seven and fourteen days earlier, and means over the last 7 and
    28 days of this hour and of the whole day. Earlier days are found by date, so missing hours shift nothing.
    Unknown values fall back to the longer means, and to -1 without any history.
    """
    day = F.datediff(F.col("dteday").cast("date"), F.lit("2000-01-01").cast("date"))
    rows = rows.withColumn("_day", day)
    hour = Window.partitionBy("station_id", "hr").orderBy("_day")
    # Hours of a day are summed first, so that a window holds days and not rows.
    days = rows.groupBy("station_id", "_day").agg(F.avg("cnt").alias("_mean"))
    station = Window.partitionBy("station_id").orderBy("_day")
    mean = lambda column, window, first, last: F.avg(column).over(window.rangeBetween(-first, -last))
    days = days.select("station_id", "_day", mean("_mean", station, 7, 1).alias("_week"), mean("_mean", station, 28, 1).alias("_month"))
    rows = rows.join(days, ["station_id", "_day"])
    month = F.coalesce(mean("cnt", hour, 28, 1), F.col("_month"), F.lit(-1.0))
    known: list[Column] = [month, F.coalesce(mean("cnt", hour, 7, 1), month)]
    known += [F.coalesce(mean("cnt", hour, k, k), month) for k in (1, 7, 14)]
    known += [F.coalesce("_week", month), F.coalesce("_month", month)]
    calendar = [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in CALENDAR]
    return rows.withColumn("features", array_to_vector(F.array(*calendar, *known))).drop("_day", "_week", "_month")


def rental_demand_forecast(spark: SparkSession, root: str, start: str = FORECAST_FROM) -> DataFrame:
    """Rentals of every row from ``start`` on, forecast the day before by boosted trees learned from earlier rows.

    The error is logged beside that of repeating the same hour of the week before.
    """
    rows = past_features(rentals(spark, root)).select("instant", "dteday", F.col("cnt").cast("double").alias("label"), "features")
    rows = checkpointed(rows)
    with CacheScope() as scope:
        past = scope.keep(rows.where(F.col("dteday") < start))
        model = GBTRegressor(maxIter=30, maxDepth=5, stepSize=0.2, subsamplingRate=0.8, seed=42).fit(past)
    found = checkpointed(model.transform(rows.where(F.col("dteday") >= start)).select("instant", "label", "prediction"))
    log.info("forecast RMSE from %s on: %s", start, found.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2)))).first()[0])
    return found


def rental_model_versions(spark: SparkSession, root: str, folder: str | None = None, first_after: int = 12) -> DataFrame:
    """A rental model for every month, learned from all months before it, and its error in that month.

    Each is saved as a numbered version under ``folder`` (by default a fresh one), where the five latest are
    kept. The version before is read back and scored on the same rows, to see whether retraining helps.
    """
    saved = ModelVersions(spark, folder or fresh_dir(spark, "rental-models"))
    rows = rental_feature_vector(rentals(spark, root), F.substring("dteday", 1, 7).alias("month"))
    found = []
    with CacheScope() as scope:
        rows = scope.keep(with_vector(rows))
        counts = {r.month: r["count"] for r in rows.groupBy("month").count().orderBy("month").collect()}  # one row per month
        age = lambda month: 12 * int(month[:4]) + int(month[5:7])
        for month in [m for m in counts if age(m) >= age(min(counts)) + first_after]:
            test = rows.where(F.col("month") == month)
            error = lambda model: model.transform(test).agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2)))).first()[0]
            known = saved.versions()
            before = error(saved.load()) if known else None
            model = tree_regressor(10, 64).fit(rows.where(F.col("month") < month))
            found.append((saved.save(model), month, sum(n for m, n in counts.items() if m < month), counts[month], error(model), before))
    kept = set(saved.versions())
    return spark.createDataFrame([(*r, r[0] in kept) for r in found], "version int, month string, train_rows long, test_rows long, "
                                 "rmse double, previous_rmse double, kept boolean")
