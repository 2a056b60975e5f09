"""Publish all dashboard panels for one choice of settings into a named folder.

Each run writes its panels into a folder of its own under the target and, when all of them stand, a small list of
them (see ``sources.lasting``). Readers find the panels through the latest list, so a failed run leaves the
published ones as they were.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.forecasting.config import ModelConfig
from revline.operators import windows
from revline.plans import reports
from revline.plans.forecast_jobs import fitted_models, score_components
from revline.session import scratch_path
from revline.sources import daily, lasting, requests, sinks, tables

KEYS = ("account_id",)
PUBLISHED = "panel string, path string, n_accounts long, n_rows long"


def score_settings(spark: SparkSession, history: DataFrame, config: ModelConfig, months: int, width: float, pct: float) -> DataFrame:
    """Every modelled account's history and horizon days with components, prediction, bounds and scenario, written once."""
    path = scratch_path(spark, "scored")
    score_components(fitted_models(spark, history, config), history, months, width, pct).write.parquet(path)
    return spark.read.parquet(path)


def panel_tables(history: DataFrame, scored: DataFrame) -> dict[str, DataFrame]:
    """The table behind each panel."""
    return {
        "core_kpis": reports.kpi_summary(history, scored),
        "cumulative_revenue": windows.cumulative_revenue(history),
        "historical_data": windows.moving_average(history, name="ma_30"),
        "forecast_chart": reports.forecast_view(scored),
        "forecast_table": reports.forecast_table(scored),
        "time_series_components": scored.select(*KEYS, "ds", "is_future", "trend", "weekly", "yearly", "daily", "yhat"),
        "model_performance": reports.accuracy_report(history, scored),
    }


def publish_panels(spark: SparkSession, history: DataFrame, target: str, months: int = 36, weekly: str = "on", yearly: str = "on",
                   width: float = 0.80, pct: float = 0.0) -> DataFrame:
    """Write all panels and the forecast CSV under ``target`` and list them: ``panel, path, n_accounts, n_rows``.

    Settings are checked before anything is written. An empty history gives no rows and writes nothing.
    """
    requests.check_settings(months, width, pct, weekly=weekly, yearly=yearly)
    if not tables.has_rows(history):
        return spark.createDataFrame([], PUBLISHED)
    scored = score_settings(spark, history, ModelConfig(weekly=weekly, yearly=yearly), months, width, pct)
    run = f"{target.rstrip('/')}/panels-{uuid.uuid4().hex[:12]}"
    paths = {}
    for name, table in panel_tables(history, scored).items():
        paths[name] = f"{run}/{name}"
        table.write.parquet(paths[name])
    paths["forecast_csv"] = sinks.export_forecast_csv(scored.where("is_future"), run, months=months)[0]
    panels = []
    for name, path in paths.items():
        rows = sinks.read_forecast_csv(spark, [path]) if name == "forecast_csv" else spark.read.parquet(path)
        n_accounts, n_rows = rows.agg(F.count_distinct(*KEYS), F.count("*")).first()
        panels.append({"panel": name, "path": path, "n_accounts": n_accounts, "n_rows": n_rows})
    lasting.commit(spark, target, {"panels": panels, "settings": {
        "months": months, "weekly": weekly, "yearly": yearly, "width": width, "pct": pct}})
    return published_panels(spark, target)


def published_panels(spark: SparkSession, target: str) -> DataFrame:
    """The panels last published at ``target``; none if there are none."""
    _, note = lasting.latest(spark, target)
    return spark.createDataFrame([tuple(p.values()) for p in note["panels"]] if note else [], PUBLISHED)


def publish_dashboard(spark: SparkSession, folder: str, target: str | None = None, months: int = 36, weekly: str = "on",
                      yearly: str = "on", width: float = 0.80, pct: float = 0.0) -> DataFrame:
    """Publish every panel and the forecast CSV for the chosen settings under ``target``; returns where each one lies.

    Without ``target`` a new folder is made under the checkpoint folder.
    """
    requests.check_settings(months, width, pct, weekly=weekly, yearly=yearly)
    path = scratch_path(spark, "clean_daily_series")
    daily.clean_daily_series(tables.read_table(spark, folder, "daily_revenue")).write.parquet(path)
    return publish_panels(spark, spark.read.parquet(path), target or scratch_path(spark, "dashboard"), months, weekly, yearly, width, pct)
