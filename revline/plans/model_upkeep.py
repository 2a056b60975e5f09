"""Recurring model upkeep: new loads come in, only the models of changed series are fitted again.

Everything stays under one folder, as tables of ``sources.lasting``:

    series     the clean daily series with each day's load time
    models     one model row per account, with the version of ``series`` that it was fitted on
    forecast   every account's daily forecast over the horizon

Models name the series version they were fitted on. A run that stops between the two is therefore
made up for by the next one, which compares with that version again.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.forecasting import calendar, fit, predict
from revline.forecasting.config import DASHBOARD, ModelConfig
from revline.session import scratch_path, ship_package
from revline.sources import daily, lasting, tables

KEYS = ("account_id",)


def series_changes(before: DataFrame, after: DataFrame, keys=KEYS) -> DataFrame:
    """``keys..., status, n_days, last_ds`` for each series of ``after``: what has to be done for its model.

    Only days with a value count. ``too_short``: under two of them now; ``first``: under two before;
    ``refitted``: some day was added, removed or has another value; ``kept``: no difference.
    """
    old = before.where("y is not null").select(*keys, "ds", F.col("y").alias("old_y"))
    days = after.select(*keys, "ds", "y").join(old, [*keys, "ds"], "full")
    found = days.groupBy(*keys).agg(
        F.count("y").alias("n_days"), F.count("old_y").alias("old_days"),
        F.max(F.when(F.col("y").isNotNull(), F.col("ds"))).alias("last_ds"),
        F.bool_or(~F.col("y").eqNullSafe(F.col("old_y"))).alias("changed"))
    status = (F.when(F.col("n_days") < 2, "too_short").when(F.col("old_days") < 2, "first")
              .when(F.col("changed"), "refitted").otherwise("kept"))
    return found.select(*keys, status.alias("status"), "n_days", "last_ds")


def start_models(spark: SparkSession, store: str, loads: DataFrame, models: DataFrame | None = None,
                 config: ModelConfig = DASHBOARD) -> None:
    """Begin a model store from a first set of loads, with ``models`` fitted on them elsewhere or fitted here."""
    version = daily.merge_loads(spark, f"{store}/series", loads)
    if models is None:
        ship_package(spark)
        models = fit.fit_models(lasting.read(spark, f"{store}/series").select(*KEYS, "ds", "y"), config)
    lasting.replace(spark, f"{store}/models", models, series=version, config=asdict(config))


def refresh_models(spark: SparkSession, store: str, loads: DataFrame, months: int = 36) -> DataFrame:
    """Merge new loads into the store, refit the accounts whose series changed, and forecast every account.

    Returns ``account_id, status, n_days, last_ds, forecast_total`` for every account of the store (see
    :func:`series_changes`); the total is null without a model. The model rows of other accounts are
    carried over as they are, so a run without new loads fits nothing.
    """
    _, saved = lasting.latest(spark, f"{store}/models")
    if saved is None:
        raise ValueError(f"no models at {store}; begin with start_models")
    ship_package(spark)
    version = daily.merge_loads(spark, f"{store}/series", loads)
    before, series = (lasting.read(spark, f"{store}/series", v).select(*KEYS, "ds", "y") for v in (saved["series"], version))
    path = scratch_path(spark, "series-changes")
    series_changes(before, series).write.parquet(path)
    changes = spark.read.parquet(path)
    status = lambda *names: changes.where(F.col("status").isin(*names))

    models = lasting.read(spark, f"{store}/models")
    if version != saved["series"]:
        stale = series.join(status("first", "refitted"), list(KEYS), "left_semi")
        models = (models.join(status("kept"), list(KEYS), "left_semi")
                  .unionByName(fit.fit_models(stale, ModelConfig(**saved["config"])))
                  .unionByName(fit.short_models(status("too_short").withColumnRenamed("n_days", "n"))))
        lasting.replace(spark, f"{store}/models", models, series=version, config=saved["config"])
        models = lasting.read(spark, f"{store}/models")
    horizon = calendar.future_calendar(series, months).where("is_future")
    lasting.replace(spark, f"{store}/forecast", predict.predict(models, horizon).drop("is_future"), series=version, months=months)
    totals = lasting.read(spark, f"{store}/forecast").groupBy(*KEYS).agg(F.sum("yhat").alias("forecast_total"))
    return changes.join(totals, list(KEYS), "left")


def refresh_saved_models(spark: SparkSession, folder: str, store: str | None = None, months: int = 36) -> DataFrame:
    """Bring the models kept at ``store`` up to date with the folder's later loads and forecast every account.

    A store without models is begun from the folder's first loads. Without ``store`` a new one is made under the
    checkpoint folder.
    """
    store = store or scratch_path(spark, "models")
    if lasting.latest(spark, f"{store}/models")[0] is None:
        start_models(spark, store, tables.read_table(spark, folder, "daily_revenue"))
    return refresh_models(spark, store, tables.read_table(spark, folder, "daily_revenue_updates"), months)
