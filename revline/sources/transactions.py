"""Raw transaction deliveries: the current version of each transaction and daily rollups.

A transaction may be delivered twice (identical copies) and corrected later (a
new row with the same ``txn_id`` and a later ``ingested_at``). The current
version of a transaction is its row with the latest ``ingested_at``.

Keys are transactions, so groups are tiny and evenly spread; the only hot key in
the data, the walk-in account, appears only after the reduction to days, where
Spark's map-side partial aggregation absorbs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revline.sources import lasting

TXN_COLUMNS = ("txn_id", "account_id", "unit_id", "booked_at", "amount", "kind",
               "channel", "ingested_at", "memo")


def current_transactions(txns: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per ``txn_id``: its latest delivery, columns unchanged.

    ``columns`` restricts the output (and so the shuffle) to what a caller
    needs; ``txn_id`` and ``ingested_at`` are always read. The rank-one filter
    lets Spark keep only each partition's latest row per transaction before the
    exchange.
    """
    cols = list(columns) if columns else list(TXN_COLUMNS)
    needed = list(dict.fromkeys(["txn_id", "ingested_at", *cols]))
    latest_first = Window.partitionBy("txn_id").orderBy(F.col("ingested_at").desc())
    return (txns.select(*needed)
            .withColumn("_rank", F.row_number().over(latest_first))
            .where(F.col("_rank") == 1)
            .select(*cols))


def merge_deliveries(current: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert new deliveries into a current-transactions table keyed by ``txn_id``.

    A later delivery replaces the current row; an older or repeated one changes
    nothing, so merging in any order gives the same table.
    """
    cols = list(current.columns)
    return current_transactions(current.unionByName(deliveries.select(*cols)), tuple(cols))


def update_transactions(spark: SparkSession, path: str, deliveries: DataFrame, block: int = 1 << 22) -> DataFrame:
    """Merge deliveries into the current transactions kept at ``path`` and return them, read from there.

    The table is cut into blocks of ``block`` consecutive ids, which must stay the same for one table. New transactions and the
    corrections of recent ones lie in few blocks, and only those are written.
    """
    part = F.expr(f"cast(txn_id div {block} as string)")
    lasting.upsert(spark, path, deliveries.select(*TXN_COLUMNS), part, current_transactions)
    return lasting.read(spark, path)


def daily_revenue_by(current: DataFrame, key: str) -> DataFrame:
    """``key, ds date, y decimal(28,2)``: daily sums of non-null amounts per key.

    ``y`` is null for a day whose amounts are all null; days without
    transactions are absent. A null key forms its own series.
    """
    return (current.groupBy(key, F.to_date("booked_at").alias("ds"))
            .agg(F.sum("amount").alias("y")))


def monthly_revenue_by(current: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``keys..., month date, total decimal(28,2), n_txns``: monthly sums of current transactions.

    Empty sums are 0. Summing the transactions directly, rather than daily
    sums, keeps the money type at ``decimal(28,2)``.
    """
    return (current.groupBy(*keys, F.trunc(F.to_date("booked_at"), "month").alias("month"))
            .agg(F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(28,2)")).alias("total"),
                 F.count(F.lit(1)).alias("n_txns")))


def unit_daily_revenue(txns: DataFrame) -> DataFrame:
    """Daily revenue per business unit from the current transactions."""
    current = current_transactions(txns, ("unit_id", "booked_at", "amount"))
    return daily_revenue_by(current, "unit_id")


def account_daily_revenue(txns: DataFrame) -> DataFrame:
    """Daily revenue per account from the current transactions: many series for forecasting."""
    current = current_transactions(txns, ("account_id", "booked_at", "amount"))
    return daily_revenue_by(current, "account_id")


# DuckDB statements of the same tables, used to test the operators.
CURRENT_TXNS_CTE = """
current_txns AS (
  SELECT * EXCLUDE (_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) AS _rank
    FROM revenue_txns) WHERE _rank = 1
)"""

CURRENT_TRANSACTIONS_SQL = "WITH " + CURRENT_TXNS_CTE + """
SELECT txn_id, account_id, unit_id, booked_at, amount, kind, channel, ingested_at, memo FROM current_txns
"""

UNIT_DAILY_REVENUE_SQL = "WITH " + CURRENT_TXNS_CTE + """
SELECT unit_id, CAST(booked_at AS DATE) AS ds, CAST(sum(amount) AS DECIMAL(28,2)) AS y
FROM current_txns GROUP BY ALL
"""

ACCOUNT_DAILY_REVENUE_SQL = "WITH " + CURRENT_TXNS_CTE + """
SELECT account_id, CAST(booked_at AS DATE) AS ds, CAST(sum(amount) AS DECIMAL(28,2)) AS y
FROM current_txns GROUP BY ALL
"""

UNIT_MONTHLY_REVENUE_SQL = "WITH " + CURRENT_TXNS_CTE + """
SELECT unit_id, CAST(date_trunc('month', booked_at) AS DATE) AS month,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total
FROM current_txns GROUP BY ALL
"""
