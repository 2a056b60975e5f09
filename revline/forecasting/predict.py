"""Scoring saved models: trend, seasonal components, prediction and bounds.

A series' days and its model meet in one row, and NumPy works out every term for all of these days at once. Written
as Spark columns, the formula's some fifty terms make a generated method that is too long for the JVM to compile, and each
day then takes many times as long. A row is bounded by the days that are asked for of one series.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revline.forecasting import config as cfg
from revline.forecasting.fit import deal_series, join_keys
from revline.functions.columns import day_axis
from revline.session import ship_package

SCORES = ("noise", "spread", "trend", "weekly", "yearly", "daily", "yhat")


def _seasonal(days: np.ndarray, beta: list[float], period: float) -> np.ndarray:
    """Fourier sum of a seasonal term (0 when it is off).

    The phase is reduced to one cycle before ``sin`` and ``cos`` are taken, which keeps the angles small and accurate.
    """
    out, phase = np.zeros(len(days)), days % period / period
    for i, (a, b) in enumerate(zip(beta[::2], beta[1::2]), 1):
        angle = phase * i % 1.0 * (2.0 * np.pi)
        out += a * np.sin(angle) + b * np.cos(angle)
    return out


def score_days(days: np.ndarray, model: dict) -> dict[str, np.ndarray]:
    """One series' columns of ``SCORES`` for some days (numbers since 1970-01-01).

    The trend is ``m + k t + sum_j delta_j max(t - s_j, 0)``, with ``t`` from 0 to 1 over the history that was fitted.

    ``noise`` is the standard deviation that the model was fitted with, ``y_scale * sigma``. ``spread`` is that of a
    prediction, ``y_scale * sqrt(sigma^2 + 2 S b^2 u^3 / 3)`` with ``u = max(t - 1, 0)``: observation noise plus the variance
    of future trend changes arriving at the historical rate ``S`` per unit of ``t`` with Laplace sizes of scale ``b`` (the
    mean absolute fitted change).
    """
    t = (days - model["first"]) / (model["last"] - model["first"])
    trend = model["m"] + model["k"] * t
    for change, at in zip(model["delta"], model["changepoints"]):
        trend += change * np.maximum(t - at, 0.0)
    parts = [part * model["y_scale"] for part in (
        trend, *(_seasonal(days, model[f"beta_{name}"], period) for name, period, _ in cfg.SEASONALITIES))]
    changes, ahead = np.abs(model["delta"]), np.maximum(t - 1.0, 0.0)
    size = changes.mean() if len(changes) else 0.0
    variance = model["sigma"] * model["sigma"] + 2.0 / 3.0 * len(changes) * size * size * ahead * ahead * ahead
    noise = np.full(len(days), model["y_scale"] * model["sigma"])
    return dict(zip(SCORES, (noise, model["y_scale"] * np.sqrt(variance), *parts, sum(parts))))


def _scored_row(batch: pa.RecordBatch, row: int, days: np.ndarray, own: dict[str, pa.Array], wanted=SCORES) -> pa.RecordBatch:
    """A row for each of ``days``: the row's other columns, ``own`` and the ``wanted`` scores."""
    kept = [c for c in batch.schema.names if not c.startswith("_")]
    series, repeated = batch.slice(row, 1), pa.array(np.zeros(len(days), "int32"))
    scores = score_days(days, batch["_model"][row].as_py())
    return pa.RecordBatch.from_arrays([*(series[c].take(repeated) for c in kept), *own.values(), *(pa.array(scores[c]) for c in wanted)],
                                      [*kept, *own, *wanted])


def _score_lists(wanted) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                asked = batch["_days"][row].values
                own = {f.name: column for f, column in zip(asked.type, asked.flatten())}
                yield _scored_row(batch, row, own.pop("_day").to_numpy(), own, wanted)
    return score


def _score_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, (end, length) in enumerate(zip(batch["_end"].to_pylist(), batch["_length"].to_pylist())):
            days = np.arange(end + 1, end + 1 + length, dtype="int32")
            yield _scored_row(batch, row, days.astype(float), {"ds": pa.array(days, pa.date32())})


def _usable(models: DataFrame, keys, time: T.DataType) -> DataFrame:
    """``keys..., _model`` of the series that have a model."""
    ends = [day_axis(time, f"{end}_ds").cast("double").alias(end) for end in ("first", "last")]
    model = F.struct(*ends, "y_scale", "sigma", "k", "m", "changepoints", "delta", *[f"beta_{name}" for name, *_ in cfg.SEASONALITIES])
    return models.where(F.col("status") == "ok").select(*keys, model.alias("_model"))


def _scored_schema(fields: list[T.StructField], wanted=SCORES) -> T.StructType:
    return T.StructType([*fields, *(T.StructField(c, T.DoubleType()) for c in wanted)])


def decompose(models: DataFrame, calendar: DataFrame, keys=("account_id",), wanted=SCORES) -> DataFrame:
    """``keys..., ds, is_future, noise, spread, trend, weekly, yearly, daily, yhat`` in revenue units.

    The components add up to ``yhat``; :func:`with_intervals` needs ``spread``. Scores that are not ``wanted`` are left out, as
    handing over the columns of every day takes longer than working them out.
    """
    ship_package(calendar.sparkSession)
    time = calendar.schema["ds"].dataType
    own = ["ds", *[c for c in calendar.columns if c not in (*keys, "ds")]]
    days = calendar.select(*keys, F.struct(*own, day_axis(time, "ds").cast("double").alias("_day")).alias("_days"))
    # Grouping takes null keys for equal, so a null key is a series of its own.
    series = (deal_series(days.unionByName(_usable(models, keys, time), allowMissingColumns=True), keys).groupBy(*keys)
              .agg(F.first("_model", ignorenulls=True).alias("_model"), F.collect_list("_days").alias("_days"))
              .where(F.col("_model").isNotNull() & (F.size("_days") > 0)))
    return series.mapInArrow(_score_lists(wanted), _scored_schema([calendar.schema[c] for c in (*keys, *own)], wanted))


def decompose_horizons(models: DataFrame, horizons: DataFrame, end: str, length: Column, keys=("account_id",)) -> DataFrame:
    """Score the ``length`` days after the date ``end`` for every row of ``horizons``; other columns stay beside each day.

    A series may have any number of rows. Days are made where they are scored, so none is sent between tasks.
    """
    ship_package(horizons.sparkSession)
    own = [c for c in horizons.columns if c != end]
    # One row per horizon is so little that adaptive execution would leave all days to a few tasks.
    rows = deal_series(join_keys(horizons, _usable(models, keys, T.DateType()), keys)
                       .select(*own, F.unix_date(end).alias("_end"), length.cast("int").alias("_length"), "_model"), own)
    return rows.mapInArrow(_score_spans, _scored_schema([*(horizons.schema[c] for c in own), T.StructField("ds", T.DateType())]))


def normal_quantile(p: Column) -> Column:
    """Standard normal quantile of a probability column (rational approximation, |error| < 1.2e-9).

    Lets a width that varies per row (one per request) stay a Spark
    expression; a constant width uses the exact library value instead.
    """
    # Coefficients of the rational approximation, central and tail regions.
    a = (-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
         1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00)
    b = (-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
         6.680131188771972e+01, -1.328068155288572e+01)
    c = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
         -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00)
    d = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
         3.754408661907416e+00)
    low = 0.02425

    def poly(coefs, x):
        out = F.lit(coefs[0])
        for co in coefs[1:]:
            out = out * x + F.lit(co)
        return out

    q = p - F.lit(0.5)
    r = q * q
    central = poly(a, r) * q / (poly(b, r) * r + F.lit(1.0))
    ql = F.sqrt(F.lit(-2.0) * F.log(p))
    lower = poly(c, ql) / (poly(d, ql) * ql + F.lit(1.0))
    qu = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - p))
    upper = -poly(c, qu) / (poly(d, qu) * qu + F.lit(1.0))
    return (F.when(p < F.lit(low), lower).when(p > F.lit(1.0 - low), upper).otherwise(central))


def interval_z(width: float | Column) -> Column:
    """Half-width multiplier of a central normal interval of the given coverage."""
    if isinstance(width, Column):
        return normal_quantile((F.lit(1.0) + width) / F.lit(2.0))
    if not 0.0 < width < 1.0:
        raise ValueError("width must be between 0 and 1")
    return F.lit(NormalDist().inv_cdf((1.0 + width) / 2.0))


def with_intervals(scored: DataFrame, width: float | Column = 0.80) -> DataFrame:
    """Adds ``yhat_lower`` and ``yhat_upper``: ``yhat -/+ z * spread``, a deterministic normal approximation of sampled bounds."""
    z = interval_z(width)
    return (scored.withColumn("yhat_lower", F.col("yhat") - z * F.col("spread"))
            .withColumn("yhat_upper", F.col("yhat") + z * F.col("spread")))


def predict(models: DataFrame, calendar: DataFrame, width: float | Column = 0.80,
            keys=("account_id",)) -> DataFrame:
    """``keys..., ds, is_future, yhat, yhat_lower, yhat_upper`` for every calendar row."""
    scored = with_intervals(decompose(models, calendar, keys, ("spread", "yhat")), width)
    extra = [c for c in calendar.columns if c not in (*keys, "ds")]
    return scored.select(*keys, "ds", *extra, "yhat", "yhat_lower", "yhat_upper")


# A fixed week and year on which one cycle of each seasonal term is shown.
PROFILE_START = "2017-01-01"


def seasonal_profiles(models: DataFrame, keys=("account_id",)) -> DataFrame:
    """``keys..., component, day_of_cycle, ds, value``: one cycle of each fitted seasonal term.

    Seven weekdays and 365 days of a fixed year, in revenue units; terms
    that are off are absent. A daily cycle has no day-level shape to show for date series.
    """
    terms = F.array(*[F.struct(F.lit(name).alias("component"), F.lit(math.floor(period)).alias("length"), (F.size(f"beta_{name}") > 0).alias("has"))
                      for name, period, _ in (cfg.WEEKLY, cfg.YEARLY)])
    days = (deal_series(models.where(F.col("status") == "ok").select(*keys, terms.alias("_terms")), keys)
            .select(*keys, F.inline("_terms")).where("has")
            .select(*keys, "component", F.explode(F.sequence(F.lit(0), F.col("length") - 1)).alias("day_of_cycle"))
            .withColumn("ds", F.date_add(F.to_date(F.lit(PROFILE_START)), F.col("day_of_cycle"))))
    value = F.when(F.col("component") == "weekly", F.col("weekly")).otherwise(F.col("yearly"))
    return decompose(models, days, keys).select(*keys, "component", "day_of_cycle", "ds", value.alias("value"))
