"""Forecast days are made and scored in many tasks, however few rows they come from."""

from pyspark.sql import functions as F

from revline.forecasting import calendar, fit, predict


def made_up_history(spark, accounts=12, days=40):
    """Invented revenue: a slope and a weekly wave for each account."""
    return spark.range(accounts * days).select(
        (F.col("id") % accounts).alias("account_id"), F.date_add(F.lit("2023-01-01").cast("date"), (F.col("id") / accounts).cast("int")).alias("ds"),
        (100 + F.col("id") / accounts + F.col("id") % 7).cast("double").alias("y"))


def tasks_with_rows(rows):
    return rows.select(F.spark_partition_id().alias("task")).distinct().count()


def test_horizon_days_are_made_in_many_tasks(spark):
    assert tasks_with_rows(calendar.future_calendar(made_up_history(spark)).where("is_future")) > 1


def test_one_scoring_serves_any_number_of_horizons(spark):
    history = made_up_history(spark, 6).persist()
    models = fit.fit_models(history).persist()
    ends = history.groupBy("account_id").agg(F.max("ds").alias("end"))
    asked = ends.crossJoin(spark.createDataFrame([("a", 1), ("b", 2)], "request string, months int"))
    days = predict.decompose_horizons(models, asked, "end", F.col("months") * 30)
    assert tasks_with_rows(days) > 1
    found = {(r.request, r.account_id, r.ds): r.yhat for r in days.collect()}
    assert len(found) == 6 * (30 + 60)
    wanted = predict.predict(models, calendar.future_calendar(history, 2)).where("is_future").collect()
    assert len(wanted) == 6 * 60
    assert all(abs(found["b", r.account_id, r.ds] - r.yhat) < 1e-9 for r in wanted)
    assert {key[1:] for key in found if key[0] == "a"} < {key[1:] for key in found if key[0] == "b"}


def test_null_key_is_a_series_of_its_own(spark):
    history = made_up_history(spark, 2).withColumn("account_id", F.nullif("account_id", F.lit(0)))
    scored = predict.predict(fit.fit_models(history), calendar.future_calendar(history, 1))
    assert {r.account_id: r["count"] for r in scored.groupBy("account_id").count().collect()} == {None: 70, 1: 70}
