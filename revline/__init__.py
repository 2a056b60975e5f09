"""Revenue time-series analytics and forecasting on Spark.

Every public operator is a lazy ``DataFrame -> DataFrame`` function over keyed
daily series. Nothing is collected to the driver: per-series work is spread over
executors by the series key, and raw fact tables are reduced to daily totals by
native (partial, map-side) aggregation before any per-series step runs.

Subpackages:

* ``functions``   - scalar ``Column`` helpers (date parsing, periods, growth, formats).
* ``sources``     - table scans, the clean daily series, current transactions, sinks.
* ``operators``   - KPIs, period totals and growth, windows, forecast-row operators,
                    accuracy metrics and the combined timeline.
* ``forecasting`` - seasonality selection, model fitting, calendars, scoring,
                    intervals, components and seasonal profiles.
* ``plans``       - report tables and whole jobs over a folder of Parquet tables.
* ``streaming``   - incremental maintenance of the daily and monthly tables.
"""

__all__ = ["functions", "sources", "operators", "forecasting", "plans", "streaming"]
