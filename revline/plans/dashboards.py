"""Whole jobs: the basic export, the KPI and review dashboards, and batches of forecast requests.

Each job reads the raw tables once, writes the clean series and the fitted
models as tables (cutting lineage, so later steps and retries start from them
rather than from the raw loads), and writes every panel's table under one
output folder. The returned DataFrame is the job's headline table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revline.forecasting import fit, predict
from revline.forecasting.config import AUTOMATIC, DASHBOARD, ModelConfig
from revline.functions.columns import DAYS_PER_HORIZON_MONTH
from revline.operators import forecasts, periods, timeline
from revline.plans import reports
from revline.plans.forecast_jobs import fitted_models, rescore, score_components
from revline.session import scratch_path, ship_package
from revline.sources import daily, requests, sinks, tables

KEYS = ("account_id",)


def _materialise(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """The clean series written once as a table and read back, for reuse within a job."""
    raw = tables.read_table(spark, folder, "daily_revenue")
    return _materialise(spark, daily.clean_daily_series(raw), "clean_daily_series")


def model_scenario(spark: SparkSession, history: DataFrame, config: ModelConfig = DASHBOARD,
                   months: int = 36, width: float = 0.80, pct: float = 0.0):
    """Fit, save, score and apply the what-if change; returns (models, scenario table)."""
    models = fitted_models(spark, history, config)
    scen = _materialise(spark, rescore(models, history, months, width, pct), "forecast")
    return models, scen


def basic_forecast_export(spark: SparkSession, folder: str, since: str = "2020-01-01",
                          months: int = 36) -> DataFrame:
    """Series from ``since`` in day order, automatic model per account, 36-month horizon as CSV.

    Returns the exported rows read back from the files.
    """
    history = _materialise(spark, daily.series_since(daily.clean_daily_series(
        tables.read_table(spark, folder, "daily_revenue")), since).drop("seq"), "series_since")
    _, scen = model_scenario(spark, history, AUTOMATIC, months)
    root = scratch_path(spark, "basic_export")
    paths = sinks.export_forecast_csv(scen.where("is_future"), root, "yhat", KEYS, months)
    return sinks.read_forecast_csv(spark, paths, "yhat")


def kpi_dashboard_run(spark: SparkSession, folder: str, months: int = 36, pct: float = 0.0,
                      width: float = 0.80) -> DataFrame:
    """Load, guard, fit (weekly and yearly on), forecast, what-if, KPIs, accuracy, components, CSV.

    Returns one row per account: headline KPIs, in-sample accuracy and model status.
    """
    out = scratch_path(spark, "kpi_dashboard")
    history = _clean_table(spark, folder)
    if not tables.has_rows(history):
        return spark.createDataFrame([], "account_id bigint, status string")
    models = fitted_models(spark, history, DASHBOARD)
    scen = _materialise(spark, score_components(models, history, months, width, pct), "forecast")
    kpis = reports.kpi_summary(history, scen)
    acc = reports.accuracy_report(history, scen)
    scen.select(*KEYS, "ds", "is_future", "trend", "weekly", "yearly", "daily", "yhat").write.parquet(f"{out}/components")
    predict.seasonal_profiles(models).write.parquet(f"{out}/seasonal_profiles")
    reports.forecast_view(scen).write.parquet(f"{out}/forecast_view")
    sinks.export_forecast_csv(scen.where("is_future"), f"{out}/exports", "yhat_what_if", KEYS, months)
    summary = (models.select(*KEYS, "status")
               .join(kpis, list(KEYS), "right")
               .join(acc, list(KEYS), "left"))
    summary.write.parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def review_dashboard_run(spark: SparkSession, folder: str, months: int = 36, pct: float = 0.0,
                         width: float = 0.80) -> DataFrame:
    """History beside forecast KPIs, growth tables, combined timeline, daily trend, accuracy, CSV.

    Returns the history-beside-forecast table (two rows per account).
    """
    out = scratch_path(spark, "review_dashboard")
    history = _clean_table(spark, folder)
    if not tables.has_rows(history):
        return spark.createDataFrame([], "account_id bigint, type string")
    _, scen = model_scenario(spark, history, DASHBOARD, months, width, pct)
    periods.mom_growth(history).write.parquet(f"{out}/mom_growth")
    periods.yoy_growth(history).write.parquet(f"{out}/yoy_growth")
    forecasts.forecast_mom_growth(scen, KEYS).write.parquet(f"{out}/forecast_mom_growth")
    forecasts.forecast_yoy_growth(scen, KEYS).write.parquet(f"{out}/forecast_yoy_growth")
    timeline.cumulative_timeline(history, scen).write.parquet(f"{out}/cumulative_timeline")
    reports.daily_trend(history, scen).write.parquet(f"{out}/daily_trend")
    reports.accuracy_report(history, scen).write.parquet(f"{out}/accuracy")
    sinks.export_forecast_csv(scen.where("is_future"), f"{out}/exports", "yhat_what_if", KEYS, months)
    reports.kpi_comparison(history, scen).write.parquet(f"{out}/kpi_comparison")
    return spark.read.parquet(f"{out}/kpi_comparison")


def export_forecast_csv(spark: SparkSession, folder: str, pct: float = 0.0) -> DataFrame:
    """Each account's chosen supplied forecast horizon as CSV; returns the files read back."""
    history = daily.clean_daily_series(tables.read_table(spark, folder, "daily_revenue"))
    plan = tables.read_table(spark, folder, "plan_forecasts")
    scen = forecasts.scenario(plan, history, pct, latest_only=True)
    paths = sinks.export_forecast_csv(scen.where("is_future"), scratch_path(spark, "export"))
    return sinks.read_forecast_csv(spark, paths)


# Forecast requests ------------------------------------------------------------------

def _scoped(valid: DataFrame, rows: DataFrame, match: dict[str, str] | None = None) -> DataFrame:
    """Pair rows of accounts with every request whose scope covers their account.

    A request names one account or, with a null account, all of them, so each row is looked
    up under its own account and under the scope of all accounts: one equi-join for any
    number of requests. Request columns that the rows also have are prefixed with ``r_``.
    ``match`` names further row columns that must equal a request column, null being a value.
    """
    req = valid.withColumnsRenamed({c: f"r_{c}" for c in valid.columns if c in rows.columns})
    account = F.col("r_account_id")
    req = req.withColumns({"_every": account.isNull(), "_scope": F.coalesce(account, F.lit(0))})
    looked = rows.withColumn("_s", F.explode(F.array(
        F.struct(F.lit(False).alias("every"), F.col("account_id").alias("scope")),
        F.struct(F.lit(True).alias("every"), F.lit(0).cast("bigint").alias("scope")))))
    agree = (F.col("_s.every") == F.col("_every")) & (F.col("_s.scope") == F.col("_scope"))
    for ours, theirs in (match or {}).items():
        agree = agree & F.col(ours).eqNullSafe(F.col(theirs))
    return looked.join(req, agree).drop("_s", "_every", "_scope")


FIT_SETTINGS = ("since", "weekly_mode", "yearly_mode")


def _setting_scopes(valid: DataFrame) -> DataFrame:
    """Distinct fit settings with the accounts they cover (null account: every account).

    A model depends only on its series, start day and seasonality modes, so
    requests that differ only in horizon, width or what-if share one fit. A
    setting asked for all accounts keeps only its all-account scope.
    """
    scopes = valid.select("account_id", *FIT_SETTINGS).distinct()
    everyone = (scopes.where(F.col("account_id").isNull())
                .select(*FIT_SETTINGS).withColumn("_all", F.lit(True)))
    marked = fit.join_keys(scopes, everyone, FIT_SETTINGS, "left")
    return marked.where(F.col("_all").isNull() | F.col("account_id").isNull()).drop("_all")


def forecast_requests(spark: SparkSession, history: DataFrame, valid: DataFrame) -> DataFrame:
    """Forecast each request's scope from one fit per account and distinct fit setting.

    ``valid`` holds ``request_id, account_id, months, width, what_if_pct, since,
    weekly_mode, yearly_mode``. A model depends only on its series, start day
    and seasonality modes, so requests that differ only in horizon, width or
    what-if share one fit; each request then scores its own horizon, width and
    change from the saved models. A series' daily rows go to the solver once for
    all its settings. Returns the future rows.
    """
    keys = ("account_id", *FIT_SETTINGS)
    ends = history.groupBy("account_id").agg(F.max("ds").alias("_end"))
    ends = (_scoped(_setting_scopes(valid), ends).select(*keys, "_end")
            .where(F.col("since").isNull() | (F.col("_end") >= F.col("since"))))
    ends = _materialise(spark, ends.withColumn("variant", F.concat_ws(" ", *[
        F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in FIT_SETTINGS])), "request_settings")
    variants = ends.select("account_id", "variant", "since", F.col("weekly_mode").alias("weekly"), F.col("yearly_mode").alias("yearly"))
    ship_package(spark)
    model_path = scratch_path(spark, "setting_models")
    fit.save_models(fit.fit_variants(history, variants), model_path)
    models = (fit.load_models(spark, model_path).join(ends.drop("_end"), ["account_id", "variant"]).drop("variant"))
    ends = ends.drop("variant")
    pairs = _scoped(valid, ends, {c: f"r_{c}" for c in FIT_SETTINGS})
    asked = pairs.select("request_id", *keys, "width", "what_if_pct", "months", "_end")
    days = predict.decompose_horizons(models, asked, "_end", F.col("months") * DAYS_PER_HORIZON_MONTH, keys)
    scored = predict.with_intervals(days, F.col("width"))
    return (forecasts.what_if(scored, F.col("what_if_pct"))
            .select("request_id", "account_id", "ds", "yhat", "yhat_what_if", "yhat_lower",
                    "yhat_upper"))


def scenario_request_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Entry point: forecast every valid request's scope with its horizon, seasonality, width, start and what-if.

    Returns ``request_id, account_id, ds, yhat, yhat_what_if, yhat_lower,
    yhat_upper`` for the future days of each request and account in scope.
    """
    history = _clean_table(spark, folder)
    valid = requests.valid_requests(tables.read_table(spark, folder, "scenario_requests")).select(
        "request_id", "account_id", "months", "width", "what_if_pct", *FIT_SETTINGS)
    return forecast_requests(spark, history, valid)


def scenario_totals_by_request(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid request and account in scope: the supplied forecast's total over the request's horizon.

    Future rows are summed into 30-day blocks after each account's last history
    day, and the running total over blocks gives, for every allowed horizon of
    1 to 60 months, the days and sum inside it; each request then looks up its
    horizon with an equi-join, so no forecast row is repeated per request.
    """
    history = daily.clean_daily_series(tables.read_table(spark, folder, "daily_revenue"))
    plan = tables.read_table(spark, folder, "plan_forecasts")
    scen = forecasts.scenario(plan, history, 0.0, latest_only=True)
    fut = scen.where(F.col("is_future") & F.col("history_end").isNotNull())
    block = F.ceil(F.date_diff("ds", "history_end") / F.lit(30)).cast("int")
    blocks = (fut.where(F.date_diff("ds", "history_end") <= 60 * 30)
              .groupBy("account_id", block.alias("m"))
              .agg(F.sum("yhat").alias("_sum"), F.count(F.lit(1)).alias("_days")))
    grid = (blocks.select("account_id").distinct()
            .select("account_id", F.explode(F.sequence(F.lit(1), F.lit(60))).alias("m")))
    running = Window.partitionBy("account_id").orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    cum = (grid.join(blocks, ["account_id", "m"], "left")
           .select("account_id", "m",
                   F.sum(F.coalesce("_sum", F.lit(0.0))).over(running).alias("cum_sum"),
                   F.sum(F.coalesce("_days", F.lit(0))).over(running).alias("n_days")))
    valid = requests.valid_requests(tables.read_table(spark, folder, "scenario_requests")).select(
        "request_id", "account_id", "months", "what_if_pct")
    return (_scoped(valid, cum, {"m": "months"}).where(F.col("n_days") > 0)
            .select("request_id", "account_id", F.col("n_days").cast("bigint").alias("n_days"),
                    (F.col("cum_sum") * (F.lit(1.0) + F.col("what_if_pct") / F.lit(100.0)))
                    .alias("forecast_total")))


SCENARIO_TOTALS_BY_REQUEST_BODY = """,
valid AS (
  SELECT request_id, account_id, months, what_if_pct FROM scenario_requests
  WHERE months BETWEEN 1 AND 60 AND width BETWEEN 0.80 AND 0.99 AND what_if_pct BETWEEN -100 AND 100
    AND lower(trim(weekly)) IN ('on', 'off', 'auto') AND lower(trim(yearly)) IN ('on', 'off', 'auto'))
SELECT v.request_id, s.account_id, count(*) AS n_days, sum(s.yhat) * (1 + v.what_if_pct / 100) AS forecast_total
FROM valid v JOIN latest_scenario s
  ON (v.account_id IS NULL OR v.account_id = s.account_id)
 AND s.is_future AND s.history_end IS NOT NULL
 AND s.ds <= s.history_end + v.months * 30
GROUP BY v.request_id, s.account_id, v.what_if_pct"""


def _forecast_statement(body: str) -> str:
    return forecasts.forecast_sql(body)


SCENARIO_TOTALS_BY_REQUEST_SQL = _forecast_statement(SCENARIO_TOTALS_BY_REQUEST_BODY)

EXPORT_FORECAST_CSV_SQL = _forecast_statement("""
SELECT account_id, ds, yhat_what_if, yhat_lower, yhat_upper FROM latest_scenario WHERE is_future""")
