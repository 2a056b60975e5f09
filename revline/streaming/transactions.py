"""Daily and monthly revenue per unit kept current from a stream of transaction deliveries.

Deliveries arrive in ingestion order, possibly late, repeated or corrected.
The current version of every transaction is kept in Spark's state store
(``applyInPandasWithState``), keyed by blocks of consecutive ``txn_id`` values,
so each micro-batch touches only the blocks of the transactions it carries:

1. the batch's deliveries of one transaction are reduced to the newest;
2. if it is newer than the stored version it wins: the stored version's amount
   is retracted from its (unit, day) and the new amount is added to its own
   (unit, day), so a correction that moves a transaction moves its amount too;
   repeats and older deliveries change nothing;
3. the batch's changes are summed per (unit, period) and written under its batch
   id; the table is the sum of all changes (see ``versioned``).

No event-time cut-off is applied, so no row is dropped however late it is. The
state store and the per-batch changes make a restart neither lose nor
double-count rows. Amounts travel as whole cents (``decimal(18,2)`` is exact in
a long), so the totals stay exact.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from revline.session import ship_package
from revline.streaming import versioned

MONEY = "decimal(28,2)"
GRAINS = {"day": "ds", "month": "month"}
_EPOCH = _dt.datetime(1970, 1, 1)

# Transactions are kept in blocks of consecutive ids: one state row per block
# holds the current version of at most BLOCK transactions, so the state per key
# is bounded, a micro-batch touches only the blocks of its own transactions, and
# ids that arrive close together share one call of the stateful function. A call
# takes milliseconds whatever its rows, so blocks of a few ids would spend nearly
# all time on calls. State kept with another block size can't be resumed.
BLOCK_BITS = 10
BLOCK = 1 << BLOCK_BITS

# Spark hands rows to the stateful function, and takes them back, with a copy of the state's fields beside each row, which costs
# far more than the row itself. So rows travel packed: whole numbers as bytes, up to PIECE transactions of one block in a row.
# This also bounds the bytes of a batch of rows.
PIECE = 128
PACK_ROWS = 1_000_000

STATE_SCHEMA = "versions binary"
CHANGE_SCHEMA = "key long, day long, cents long, valued long, n long"
_VERSION = ["txn_id", "at", "key", "day", "cents", "valued"]
NO_KEY = -(1 << 63)
_CHANGE_COLUMNS = ["key", "day", "cents", "valued", "n"]


def _unpacked(packed: list[bytes], columns: list[str]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), "int64").reshape(-1, len(columns))


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_block, versions``: deliveries of one block packed together."""
    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        rows = np.concatenate(held)
        rows = rows[rows[:, 0].argsort(kind="stable")]
        blocks = rows[:, 0] >> BLOCK_BITS
        firsts = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1]))
        starts = [i for a, b in zip(firsts, np.append(firsts[1:], len(rows))) for i in range(a, b, PIECE)]
        pieces = [piece.tobytes() for piece in np.split(rows, starts[1:])]
        return pa.RecordBatch.from_arrays([pa.array(blocks[starts]), pa.array(pieces, pa.binary())], ["_block", "versions"])

    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(np.column_stack([column.to_numpy() for column in batch.columns]))
            size += batch.num_rows
        if size >= PACK_ROWS:
            yield packed(held)
            held, size = [], 0
    if held:
        yield packed(held)


def _unpack_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = _unpacked(batch["changes"].to_pylist(), _CHANGE_COLUMNS)
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in rows.T], _CHANGE_COLUMNS)


def _newest_wins(block, pdfs, state):
    """Per block of transactions: retract stored versions that a newer delivery replaces, add the new ones."""
    new = _unpacked([piece for pdf in pdfs for piece in pdf["versions"]], _VERSION)
    new = new[np.lexsort((new[:, 1], new[:, 0]))]
    new = new[np.append(new[1:, 0] != new[:-1, 0], True)]
    old = _unpacked(list(state.get) if state.exists else [], _VERSION)
    at = np.searchsorted(old[:, 0], new[:, 0])
    known = np.isin(new[:, 0], old[:, 0])
    wins = ~known
    wins[known] = new[known, 1] > old[at[known], 1]
    if not wins.any():
        return
    gone, new = at[known & wins], new[wins]
    kept = np.concatenate([np.delete(old, gone, 0), new])
    state.update((kept[kept[:, 0].argsort()].tobytes(),))
    changes = np.concatenate([np.insert(old[gone, 2:] * [1, 1, -1, -1], 4, -1, 1), np.insert(new[:, 2:], 4, 1, 1)])
    yield pd.DataFrame({"changes": [changes[i:i + PIECE].tobytes() for i in range(0, len(changes), PIECE)]})


def transaction_changes(source: DataFrame, key: str = "unit_id") -> DataFrame:
    """Streaming ``key, day, cents, valued, n`` changes from deliveries, newest version per txn winning."""
    slim = source.select(
        F.coalesce("txn_id", F.lit(NO_KEY)).alias("txn_id"),
        F.coalesce(F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col("ingested_at")), F.lit(NO_KEY))
        .alias("at"),
        F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"),
        F.unix_date(F.to_date("booked_at")).cast("long").alias("day"),
        F.coalesce((F.col("amount") * F.lit(100)).cast("long"), F.lit(0).cast("long")).alias("cents"),
        F.col("amount").isNotNull().cast("long").alias("valued"))
    # A block's deliveries meet in one task before they are packed, so that few rows hold them however many blocks there are.
    packed = slim.repartition(F.shiftright("txn_id", BLOCK_BITS)).mapInArrow(_pack_blocks, "_block long, versions binary")
    changes = packed.groupBy("_block").applyInPandasWithState(
        _newest_wins, "changes binary", STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return changes.mapInArrow(_unpack_changes, CHANGE_SCHEMA)


def _apply_changes(spark: SparkSession, changes: DataFrame, batch_id: int, root: str,
                   key: str, grains: tuple[str, ...]) -> None:
    """Write one batch's changes for every grain, each under its own folder."""
    # Summed by day first, so that what is kept for all grains grows with keys and days, not with transactions.
    changes = changes.groupBy("key", "day").agg(*[F.sum(c).alias(c) for c in ("cents", "valued", "n")]).persist()
    try:
        for grain in grains:
            _write_grain(spark, changes, batch_id, f"{root}/{grain}", key, grain)
    finally:
        changes.unpersist()


def _write_grain(spark: SparkSession, changes: DataFrame, batch_id: int, root: str,
                 key: str, grain: str) -> None:
    period = GRAINS[grain]
    day = F.date_from_unix_date(F.col("day").cast("int"))
    when = day if grain == "day" else F.trunc(day, "month")
    delta = _summed(changes.select(F.col("key").alias(key), when.alias(period), F.col("cents").alias("_cents"),
                                   F.col("valued").alias("_valued"), F.col("n").alias("_n")), key, period)
    versioned.add_changes(spark, delta, root, batch_id, lambda rows: _summed(rows, key, period))


def _summed(rows: DataFrame, key: str, period: str) -> DataFrame:
    return rows.groupBy(key, period).agg(*[F.sum(c).alias(c) for c in ("_cents", "_valued", "_n")])


def run_revenue_stream(spark: SparkSession, source: DataFrame, root: str, key: str = "unit_id",
                       grains: tuple[str, ...] | str = ("day",), available_now: bool = True):
    """Start the stream over ``source`` (a streaming DataFrame of deliveries); returns the query.

    One stream, with one copy of the per-transaction state, keeps a table for
    each of ``grains`` (``"day"``, ``"month"``). ``root`` holds the checkpoint
    and the output changes; reuse it to resume after a stop.
    """
    grains = (grains,) if isinstance(grains, str) else tuple(grains)
    if not grains or any(g not in GRAINS for g in grains):
        raise ValueError("grains must be 'day' and/or 'month'")
    versioned.use_disk_backed_state(spark)
    ship_package(spark)
    writer = (transaction_changes(source, key).writeStream
              .foreachBatch(lambda df, bid: _apply_changes(spark, df, bid, root, key, grains))
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_revenue_table(spark: SparkSession, root: str, key: str = "unit_id",
                       grain: str = "day") -> DataFrame:
    """The latest committed output: daily ``y`` (null when all amounts are null) or monthly ``total``."""
    period = GRAINS[grain]
    root = f"{root}/{grain}"
    table = versioned.folded(spark, root, lambda rows: _summed(rows, key, period))
    if table is None:
        name = "y" if grain == "day" else "total"
        return spark.createDataFrame([], f"{key} bigint, {period} date, {name} {MONEY}")
    amount = (F.col("_cents").cast("decimal(38,0)") / F.lit(100)).cast(MONEY)
    if grain == "day":
        value = F.when(F.col("_valued") > 0, amount).alias("y")
    else:
        value = amount.alias("total")
    return table.where("_n > 0").select(F.nullif(F.col(key), F.lit(NO_KEY)).alias(key), period, value)
