"""What changed in the units' revenue: from year to year by account, and after a month had closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revline.functions import percent_change
from revline.sources import tables, transactions

MONEY = "decimal(28,2)"


def _sum(value: Column, when: Column | None = None) -> Column:
    """Exact sum of non-null values, 0 without any."""
    return F.coalesce(F.sum(value if when is None else F.when(when, value)), F.lit(0)).cast(MONEY)


def yearly_drivers(current: DataFrame) -> DataFrame:
    """Each unit's change from the year before, split into new, lost, grown and shrunk accounts.

    An account counts in a year in which it has a transaction, whatever the amount; transactions without an account
    count as one. Transactions are summed per account and year first, so busy accounts are no burden.
    """
    years = current.groupBy("unit_id", "account_id", F.year("booked_at").alias("year")).agg(_sum(F.col("amount")).alias("y"))
    # Every total stands in its own year and, as the earlier one, in the next.
    sides = years.select("unit_id", "account_id", F.explode(F.array(
        F.struct(F.col("year").alias("year"), F.col("y").alias("now"), F.lit(None).cast(MONEY).alias("before")),
        F.struct((F.col("year") + 1).alias("year"), F.lit(None).cast(MONEY).alias("now"), F.col("y").alias("before")))).alias("s"))
    pairs = sides.groupBy("unit_id", "account_id", "s.year").agg(F.max("s.now").alias("now"), F.max("s.before").alias("before"))
    now, before = F.col("now"), F.col("before")
    new, lost, change = before.isNull(), now.isNull(), now - before
    found = pairs.groupBy("unit_id", "year").agg(
        _sum(before).alias("previous_total"), _sum(now, new).alias("new_total"), _sum(-before, lost).alias("lost_total"),
        _sum(change, change > 0).alias("grown_total"), _sum(change, change < 0).alias("shrunk_total"), _sum(now).alias("total"),
        F.count_if(new).alias("n_new"), F.count_if(lost).alias("n_lost"), F.count("now").alias("active"))
    # The table has a row per unit and year by now; years before the second and after the last one have nothing to compare.
    everything = Window.partitionBy(F.lit(True))
    active = F.when(F.col("active") > 0, F.col("year"))
    return (found.withColumns({"first": F.min(active).over(everything), "last": F.max(active).over(everything)})
            .where("year > first and year <= last").drop("first", "last", "active")
            .withColumn("growth_pct", percent_change(F.col("total").cast("double"), F.col("previous_total").cast("double"))))


def month_restatements(txns: DataFrame) -> DataFrame:
    """Each unit's revenue of a month as it stood when the month ended and as it stands now.

    A transaction's versions are put in order once. A version stood at its month's end if it had arrived and the next one
    had not. Late transactions had no version by then; what remains of the difference came from corrections.
    """
    arrivals = Window.partitionBy("txn_id").orderBy("ingested_at")
    versions = txns.select("txn_id", "unit_id", "booked_at", "amount", "ingested_at").withColumns({
        "following": F.lead("ingested_at").over(arrivals), "first": F.min("ingested_at").over(Window.partitionBy("txn_id")),
        "month": F.trunc(F.to_date("booked_at"), "month")}).where("following is null or following > ingested_at")
    close = F.add_months("month", 1).cast("timestamp_ntz")
    views = versions.select("unit_id", "month", "amount", F.isnull("following").alias("now"), (F.col("first") >= close).alias("late"), (
        (F.col("ingested_at") < close) & (F.isnull("following") | (F.col("following") >= close))).alias("closed"))
    now, late, amount = F.col("now"), F.col("now") & F.col("late"), F.col("amount")
    found = views.where("now or closed").groupBy("unit_id", "month").agg(
        _sum(amount, F.col("closed")).alias("closed_total"), _sum(amount, now).alias("current_total"),
        F.count_if(late).alias("n_late"), _sum(amount, late).alias("late_total"))
    corrected = (F.col("current_total") - F.col("closed_total") - F.col("late_total")).cast(MONEY)
    return found.withColumns({"corrected_total": corrected, "change_pct": percent_change(
        F.col("current_total").cast("double"), F.col("closed_total").cast("double"))})


def growth_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly growth of every unit by the accounts behind it."""
    txns = tables.read_table(spark, folder, "revenue_txns")
    return yearly_drivers(transactions.current_transactions(txns, ("account_id", "unit_id", "booked_at", "amount")))


def closed_month_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How much every unit's monthly revenue changed after the month had ended."""
    return month_restatements(tables.read_table(spark, folder, "revenue_txns"))


GROWTH_DRIVERS_SQL = "WITH " + transactions.CURRENT_TXNS_CTE + """,
totals AS (SELECT unit_id, coalesce(account_id, -1) AS account, year(booked_at) AS year, coalesce(sum(amount), 0) AS y
           FROM current_txns GROUP BY ALL),
pairs AS (SELECT coalesce(a.unit_id, b.unit_id) AS unit_id, coalesce(a.year, b.year + 1) AS year, a.y AS now, b.y AS before
          FROM totals a FULL JOIN totals b ON a.unit_id = b.unit_id AND a.account = b.account AND a.year = b.year + 1)
SELECT unit_id, year, coalesce(sum(before), 0), coalesce(sum(now) FILTER (before IS NULL), 0), coalesce(-sum(before) FILTER (now IS NULL), 0),
       coalesce(sum(now - before) FILTER (now > before), 0), coalesce(sum(now - before) FILTER (now < before), 0), coalesce(sum(now), 0),
       count(*) FILTER (before IS NULL), count(*) FILTER (now IS NULL),
       (coalesce(sum(now), 0) - coalesce(sum(before), 0))::DOUBLE / nullif(coalesce(sum(before), 0), 0)::DOUBLE * 100
FROM pairs WHERE year > (SELECT min(year) FROM totals) AND year <= (SELECT max(year) FROM totals) GROUP BY unit_id, year"""

CLOSED_MONTH_RESTATEMENTS_SQL = """WITH versions AS (SELECT DISTINCT txn_id, unit_id, booked_at, amount, ingested_at FROM revenue_txns),
months AS (SELECT DISTINCT date_trunc('month', booked_at)::DATE AS month FROM versions),
closed AS (
  SELECT txn_id, month, arg_max(struct_pack(unit_id, booked_at, amount), ingested_at) AS v
  FROM months JOIN versions ON ingested_at < month + INTERVAL 1 MONTH GROUP BY txn_id, month),
latest AS (SELECT txn_id, arg_max(struct_pack(unit_id, booked_at, amount), ingested_at) AS v, min(ingested_at) AS first FROM versions GROUP BY txn_id),
rows AS (
  SELECT v.unit_id, month, v.amount AS closed, NULL AS now, false AS late FROM closed WHERE date_trunc('month', v.booked_at) = month
  UNION ALL
  SELECT v.unit_id, date_trunc('month', v.booked_at)::DATE, NULL, v.amount, first >= date_trunc('month', v.booked_at) + INTERVAL 1 MONTH FROM latest)
SELECT unit_id, month, coalesce(sum(closed), 0) AS closed_total, coalesce(sum(now), 0) AS current_total, count(*) FILTER (late),
       coalesce(sum(now) FILTER (late), 0) AS late_total,
       coalesce(sum(now), 0) - coalesce(sum(closed), 0) - coalesce(sum(now) FILTER (late), 0),
       (coalesce(sum(now), 0) - coalesce(sum(closed), 0))::DOUBLE / nullif(coalesce(sum(closed), 0), 0)::DOUBLE * 100
FROM rows GROUP BY unit_id, month"""
