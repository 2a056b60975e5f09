"""Scalar ``Column`` helpers shared by the table operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from revline.functions.columns import (
    DAY_TEXT_PATTERN,
    as_date,
    day_from_text,
    date_parts,
    elapsed_years,
    error_terms,
    format_date,
    format_kpi,
    format_money,
    format_percent,
    horizon_end,
    nan_to_null,
    percent_change,
    period_start,
)

__all__ = [
    "DAY_TEXT_PATTERN", "as_date", "day_from_text", "date_parts", "elapsed_years",
    "error_terms", "format_date", "format_kpi", "format_money", "format_percent", "horizon_end",
    "nan_to_null", "percent_change", "period_start",
]
