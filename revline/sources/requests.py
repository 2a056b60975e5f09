"""Forecast run requests: range checks and normalised seasonality switches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted seasonality switch values after trimming and lower-casing.
SEASONALITY_MODES = ("on", "off", "auto")
MONTHS_RANGE = (1, 60)
WIDTH_RANGE = (0.80, 0.99)
WHAT_IF_RANGE = (-100.0, 100.0)


def check_settings(months: int, width: float = 0.80, pct: float = 0.0, **modes: str) -> None:
    """Stop with an error if a forecast setting is out of its range; ``modes`` are switches that must be on or off."""
    for name, value, (low, high) in (("months", months, MONTHS_RANGE), ("width", width, WIDTH_RANGE), ("pct", pct, WHAT_IF_RANGE)):
        if not low <= value <= high:
            raise ValueError(f"{name} must be between {low:g} and {high:g}, not {value}")
    for name, value in modes.items():
        if value not in ("on", "off"):
            raise ValueError(f"{name} must be on or off, not {value!r}")


def normalise_mode(c: Column | str) -> Column:
    """``on``, ``off`` or ``auto`` from loosely written text; null for anything else."""
    text = F.lower(F.trim(F.col(c) if isinstance(c, str) else c))
    return F.when(text.isin(*SEASONALITY_MODES), text)


def validate_scenario_requests(requests: DataFrame) -> DataFrame:
    """One row per request with normalised modes, each range check and ``valid``.

    Rejected requests keep their row with ``valid`` false, so the record of what
    was not run is the same table.
    """
    months_ok = F.coalesce(F.col("months").between(*MONTHS_RANGE), F.lit(False))
    width_ok = F.coalesce(F.col("width").between(*WIDTH_RANGE), F.lit(False))
    pct_ok = F.coalesce(F.col("what_if_pct").between(*WHAT_IF_RANGE), F.lit(False))
    out = requests.select(
        "request_id",
        normalise_mode("weekly").alias("weekly_mode"),
        normalise_mode("yearly").alias("yearly_mode"),
        months_ok.alias("months_ok"), width_ok.alias("width_ok"), pct_ok.alias("pct_ok"))
    valid = (F.col("months_ok") & F.col("width_ok") & F.col("pct_ok")
             & F.col("weekly_mode").isNotNull() & F.col("yearly_mode").isNotNull())
    return out.withColumn("valid", valid)


def valid_requests(requests: DataFrame) -> DataFrame:
    """The requests that pass every check, with their settings and normalised modes."""
    checked = validate_scenario_requests(requests).where("valid")
    return requests.join(checked.select("request_id", "weekly_mode", "yearly_mode"), "request_id")


VALIDATE_SCENARIO_REQUESTS_SQL = """
SELECT request_id, weekly_mode, yearly_mode, months_ok, width_ok, pct_ok,
       months_ok AND width_ok AND pct_ok AND weekly_mode IS NOT NULL AND yearly_mode IS NOT NULL AS valid
FROM (
  SELECT request_id,
         CASE WHEN lower(trim(weekly)) IN ('on', 'off', 'auto') THEN lower(trim(weekly)) END AS weekly_mode,
         CASE WHEN lower(trim(yearly)) IN ('on', 'off', 'auto') THEN lower(trim(yearly)) END AS yearly_mode,
         coalesce(months BETWEEN 1 AND 60, false) AS months_ok,
         coalesce(width BETWEEN 0.80 AND 0.99, false) AS width_ok,
         coalesce(what_if_pct BETWEEN -100 AND 100, false) AS pct_ok
  FROM scenario_requests)
"""
