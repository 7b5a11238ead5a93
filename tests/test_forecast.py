"""Forecasts that don't look ahead, and numbered model versions."""

import datetime as dt

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from sparkwright.models.versions import ModelVersions
from sparkwright.plans import rental_forecast as forecast


def test_versions_are_numbered_and_five_are_kept(spark, tmp_path):
    def model(slope):
        points = spark.range(5).select(array_to_vector(F.array(F.col("id").cast("double"))).alias("features"), (slope * F.col("id")).cast("double").alias("label"))
        return LinearRegression().fit(points)

    saved = ModelVersions(spark, str(tmp_path / "models"))
    with pytest.raises(FileNotFoundError):
        saved.load()
    assert [saved.save(model(k)) for k in range(1, 8)] == list(range(1, 8))
    again = ModelVersions(spark, str(tmp_path / "models"))
    assert again.versions() == [3, 4, 5, 6, 7]
    assert again.load().coefficients[0] == pytest.approx(7) and again.load(3).coefficients[0] == pytest.approx(3)
    assert sorted(p.name for p in (tmp_path / "models").glob("version*")) == [f"version-0000{k}" for k in range(3, 8)]
    (tmp_path / "models" / "version-00008").mkdir()  # as left by a save that failed
    assert again.load().coefficients[0] == pytest.approx(7) and again.save(model(9)) == 9
    assert (tmp_path / "models" / "version-00003").exists()  # of an earlier writer, so left alone


def test_monthly_versions(spark, sf001):
    got = {r.version: r for r in forecast.rental_model_versions(spark, sf001).collect()}
    assert sorted(got) == list(range(1, 13)) and [v for v in got if got[v].kept] == list(range(8, 13))
    assert got[1].month == "2026-01" and got[1].previous_rmse is None
    assert all(got[v + 1].train_rows == got[v].train_rows + got[v].test_rows for v in range(1, 12))


def test_training_history_falls(spark, sf001):
    from sparkwright.plans import digit_models

    losses = [r.loss for r in digit_models.digits_training_history(spark, sf001).orderBy("step").collect()]
    assert len(losses) > 2 and losses[-1] < losses[0]
