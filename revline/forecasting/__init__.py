"""Trend-plus-seasonality forecasting over many series: selection, fitting, scoring."""
