"""Fitting one model per series as a Spark job, and saving and loading model tables.

The clean series is already one row per series and day, so each series handed
to the solver is bounded by the number of days in the time span, not by the raw
data volume: a series that owns a third of all transactions is still a few
thousand daily rows here. Series are spread over executors by key.
"""

from __future__ import annotations

import datetime as _dt
import json

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revline.forecasting import seasonality, solver
from revline.forecasting.config import DASHBOARD, ModelConfig
from revline.functions.columns import day_axis

_EPOCH = _dt.date(1970, 1, 1)

MODEL_FIELDS = [
    T.StructField("status", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("first_ds", T.DateType()),
    T.StructField("last_ds", T.DateType()),
    T.StructField("y_scale", T.DoubleType()),
    T.StructField("k", T.DoubleType()),
    T.StructField("m", T.DoubleType()),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("changepoints", T.ArrayType(T.DoubleType())),
    T.StructField("delta", T.ArrayType(T.DoubleType())),
    T.StructField("beta_weekly", T.ArrayType(T.DoubleType())),
    T.StructField("beta_yearly", T.ArrayType(T.DoubleType())),
    T.StructField("beta_daily", T.ArrayType(T.DoubleType())),
]


def model_schema(key_fields: list[T.StructField], time: T.DataType = T.DateType()) -> T.StructType:
    """Keys and model fields; ``first_ds`` and ``last_ds`` have the type of the series' ``ds``."""
    return T.StructType([*key_fields, *(T.StructField(f.name, time) if f.name in ("first_ds", "last_ds") else f for f in MODEL_FIELDS)])


def _model_row(m: dict, epoch: _dt.date = _EPOCH) -> dict:
    """A solver's result as a model row without its keys; ``epoch`` is a datetime for series finer than a day."""
    day = lambda number: None if number is None else epoch + _dt.timedelta(seconds=round(number * 86400))
    return {"first_ds": day(m["first_d"]), "last_ds": day(m["last_d"]),
            **{f.name: m[f.name] for f in MODEL_FIELDS if f.name not in ("first_ds", "last_ds")}}


def _series_bounds(pdf: pd.DataFrame):
    """First and past-the-last row of each series in a frame whose rows are contiguous per series (column ``_g``)."""
    g = pdf["_g"].to_numpy()
    starts = np.flatnonzero(np.r_[True, g[1:] != g[:-1]])
    return zip(starts, np.r_[starts[1:], len(g)])


def _fit_rows(keys: list[str], n_changepoints: int, priors: bool):
    """Fit every series of a frame with the seasonal terms in its rows."""
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        days_all = pdf["_d"].to_numpy(dtype=np.int64)
        y_all = pdf["y"].to_numpy(dtype=float)
        flags_all = pdf[["weekly", "yearly", "daily"]].to_numpy(dtype=bool)
        return pd.DataFrame([{**{k: pdf[k].iloc[a] for k in keys}, **_model_row(solver.fit_series(
            days_all[a:b], y_all[a:b], *flags_all[a], n_changepoints=n_changepoints, priors=priors))}
            for a, b in _series_bounds(pdf)])
    return fit


def _fit_variant_rows(keys: list[str], n_changepoints: int, priors: bool, epoch: _dt.date):
    """Fit every series of a frame once per variant; the variants stand in the series' first row."""
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for a, b in _series_bounds(pdf):
            if not isinstance(pdf["_variants"].iloc[a], str):
                continue
            asked = json.loads(pdf["_variants"].iloc[a])
            names = [v.pop("variant") for v in asked]
            models = solver.fit_variants(pdf["_d"].iloc[a + 1:b].to_numpy(dtype=float), pdf["y"].iloc[a + 1:b].to_numpy(dtype=float),
                                         [solver.Variant(**v) for v in asked], n_changepoints, priors)
            own = {k: pdf[k].iloc[a] for k in keys}
            out += [{**own, "variant": name, **_model_row(m, epoch)} for name, m in zip(names, models)]
        return pd.DataFrame(out, columns=[*keys, "variant", *(f.name for f in MODEL_FIELDS)])
    return fit


def _fit_stream(fit):
    """Fit series as their rows stream past, sorted by series within the partition.

    Every series complete in a batch is fitted at once; the rows of the last
    series of a batch are carried into the next, so memory holds one batch and
    at most one series, however many series the partition has.
    """
    def run(batches):
        carry = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            g = pdf["_g"].to_numpy()
            cut = int(np.argmax(g == g[-1]))
            carry = pdf.iloc[cut:]
            if cut > 0:
                yield fit(pdf.iloc[:cut].reset_index(drop=True))
        if carry is not None and len(carry):
            yield fit(carry.reset_index(drop=True))
    return run


def join_keys(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null as a value, so a null key is a series of its own."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def deal_series(rows: DataFrame, keys) -> DataFrame:
    """Rows partitioned by series, in as many tasks as the session has shuffle partitions.

    The number is given so that adaptive execution keeps it: days are a few bytes each, and it would merge thousands of
    series into one task by their size, though it is their fits that take the time.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def series_tag(keys) -> Column:
    """One exact text value per key tuple (nulls included), to find series boundaries."""
    return F.concat_ws("\u0001", *[F.coalesce(F.col(k).cast("string"), F.lit("\u0000")) for k in keys])


def fit_models(series: DataFrame, config: ModelConfig = DASHBOARD, keys=("account_id",),
               flags: DataFrame | None = None) -> DataFrame:
    """One model row per series.

    ``flags`` (``keys..., weekly, yearly, daily``) overrides the per-series
    seasonality decision; by default it comes from ``config`` through
    :func:`seasonality.select_seasonality`. Series with fewer than two distinct
    days with a value (none at all included) get ``status = 'too_short'`` and
    no coefficients, so they cannot fail the others.

    Rows are hash-partitioned by series and sorted by series and day within
    each partition, then streamed through the solver in Arrow batches: no
    per-series call overhead, and no partition needs to hold more than one
    series at a time.
    """
    valued = series.where(F.col("y").isNotNull())
    if flags is None:
        flags = seasonality.select_seasonality(valued, config.weekly, config.yearly,
                                               config.daily, keys)
    flags = flags.select(*keys, "weekly", "yearly", "daily")
    days = join_keys(valued.select(*keys, F.unix_date("ds").alias("_d"),
                                   F.col("y").cast("double").alias("y")), flags, keys)
    rows = deal_series(days.withColumn("_g", series_tag(keys)), keys).sortWithinPartitions("_g", "_d")
    schema = model_schema([series.schema[k] for k in keys])
    fitted = rows.mapInPandas(_fit_stream(_fit_rows(list(keys), config.n_changepoints, config.priors)), schema)
    return fitted.unionByName(_valueless(series, valued, keys, schema))


def fit_variants(series: DataFrame, variants: DataFrame, config: ModelConfig = DASHBOARD, keys=("account_id",)) -> DataFrame:
    """Several models per series in one pass: ``keys..., variant`` and the model fields.

    ``variants`` has ``keys..., variant`` (a name) and the columns of ``solver.Variant``, with dates for
    ``since`` and ``until``; a column that is missing or null takes its default. Each daily row is sent to the solver once,
    whatever the number of variants. ``ds`` may be a timestamp without a zone. Series without variants are left out; a variant that sees under two valued
    days is ``too_short``.
    """
    named = [F.unix_date(c).alias(c) if c in ("since", "until") else F.col(c)
             for c in ("variant", *solver.Variant._fields) if c in variants.columns]
    asked = variants.groupBy(*keys).agg(F.to_json(F.collect_list(F.struct(*named))).alias("_variants"))
    time = series.schema["ds"].dataType
    days = series.where(F.col("y").isNotNull()).select(*keys, day_axis(time, "ds").alias("_d"), F.col("y").cast("double").alias("y"))
    # A series' variants travel in one row ahead of its days.
    rows = (deal_series(asked.unionByName(days, allowMissingColumns=True).withColumn("_g", series_tag(keys)), keys)
            .sortWithinPartitions("_g", F.asc_nulls_first("_d")))
    schema = model_schema([*(series.schema[k] for k in keys), T.StructField("variant", T.StringType())], time)
    epoch = _EPOCH if isinstance(time, T.DateType) else _dt.datetime(1970, 1, 1)
    return rows.mapInPandas(_fit_stream(_fit_variant_rows(list(keys), config.n_changepoints, config.priors, epoch)), schema)


def _valueless(series: DataFrame, valued: DataFrame, keys, schema: T.StructType) -> DataFrame:
    """``too_short`` rows for series that have days but no value at all."""
    present = valued.select(*keys).distinct()
    missing = join_keys(series.select(*keys).distinct(), present.withColumn("_has", F.lit(True)),
                        keys, "left").where(F.col("_has").isNull()).drop("_has")
    return short_models(missing.withColumn("n", F.lit(0)), keys).select(*schema.fieldNames())


def short_models(series: DataFrame, keys=("account_id",)) -> DataFrame:
    """``too_short`` model rows for ``series`` (``keys..., n``, one row each), which need no fit."""
    empty = F.array().cast(T.ArrayType(T.DoubleType()))
    return series.select(
        *keys, F.lit("too_short").alias("status"), F.col("n").cast("bigint").alias("n"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in MODEL_FIELDS
          if f.name in ("first_ds", "last_ds", "y_scale", "k", "m", "sigma")],
        *[empty.alias(f.name) for f in MODEL_FIELDS if isinstance(f.dataType, T.ArrayType)])


def save_models(models: DataFrame, path: str) -> None:
    """Write a model table as Parquet; a saved model is rescored without refitting."""
    models.write.mode("overwrite").parquet(path)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
